"""Queries that train models on the graph and its logs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.learning import classes, layout_tuning, query_time
from tripleloom.queries.inputs import Inputs

HOLDOUT_START = datetime(2026, 3, 22, tzinfo=UTC)


def predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each resource's class from its predicates, so that untyped resources can be assigned a partition."""
    inputs = Inputs(spark, data_dir)
    return classes.train_and_predict_classes(inputs.output(), inputs.graph()).select(
        "uri", "split", "predicted_cls"
    )


def predict_query_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of every logged run with a model trained on runs before ``HOLDOUT_START``."""
    inputs = Inputs(spark, data_dir)
    is_holdout = col("logged_at") >= HOLDOUT_START
    return query_time.forecast_run_times(
        inputs.output(), inputs.table("run_logs"), is_holdout
    ).drop("time_ms")


def workload_aware_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tuned ``class_layout`` that reduces the rows logged queries load while balancing partitions."""
    inputs = Inputs(spark, data_dir)
    query_log = inputs.table("query_patterns")
    current_index = inputs.table("class_layout")
    return layout_tuning.tune_class_index(
        inputs.output(), inputs.graph(), query_log, current_index
    )
