"""Predict query run time from historical run logs.

The model is a ridge regression on log run time, using hashed categorical features and feature crosses. Unseen
values hash to weights near 0, so predictions fall back on the features seen in training.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat_ws,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
)

from tripleloom.operators.relational import union_all
from tripleloom.sources import files
from tripleloom.sources.scratch import materialize, save
from tripleloom.sources.tables import Table, TableFolder

logger = logging.getLogger(__name__)

FEATURE_COLUMNS = ["dataset", "k", "query_name", "n_patterns", "cold"]
FEATURE_CROSSES = [
    ["dataset", "k"],
    ["dataset", "cold"],
    ["n_patterns", "cold"],
    ["dataset", "query_name"],
    ["dataset", "query_name", "cold"],
]

PREDICTIONS = Table(
    "predictions",
    "run_id bigint, held_out boolean, time_ms bigint, predicted_ms double",
)
EVALUATION = Table(
    "evaluation",
    "n_held_out bigint, error double, baseline_error double",
    format="json",
)

_N_FEATURES = 2**16
_MIN_MS = 0.001
_DEFAULT_MS = 1000


def _log_ms(ms: Column | str) -> Column:
    return log1p(greatest(ms, lit(0)))


def _categorical_features() -> dict[str, Column]:
    column_groups = [[name] for name in FEATURE_COLUMNS] + FEATURE_CROSSES
    return {
        f"has_{'_'.join(columns)}": concat_ws("\t", *columns)
        for columns in column_groups
    }


def _model_path(folder: TableFolder) -> str:
    return files.join(folder.root, "model")


def train(folder: TableFolder, runs: DataFrame) -> None:
    """Fit the model on runs with a non-null ``time_ms`` and save it.

    Runs with identical features are first aggregated to their median. This keeps outliers out of the fit and
    makes the cost per iteration independent of the log size.
    """
    medians = save(
        runs.where("time_ms IS NOT NULL")
        .groupBy(FEATURE_COLUMNS)
        .agg(
            percentile_approx(_log_ms("time_ms"), 0.5, 1000).alias("label"),
            count("*").alias("weight"),
        )
    )
    examples = medians.rows
    if not medians.count:
        logger.warning(
            "there are no successful runs to learn from; predicting %d ms for all",
            _DEFAULT_MS,
        )
        fallback = runs.sparkSession.range(1).select(
            _log_ms(lit(_DEFAULT_MS)).alias("label"), lit(1).alias("weight")
        )
        examples = union_all([examples, fallback])
    hasher = FeatureHasher(
        inputCols=list(_categorical_features()),
        outputCol="features",
        numFeatures=_N_FEATURES,
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-5
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        examples.withColumns(_categorical_features())
    )
    model.write().overwrite().save(_model_path(folder))


def predict(folder: TableFolder, runs: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to rows that have the ``FEATURE_COLUMNS``, using a saved model."""
    scored = PipelineModel.load(_model_path(folder)).transform(
        runs.withColumns(_categorical_features())
    )
    return scored.select(
        *runs.columns, greatest(expm1("prediction"), lit(_MIN_MS)).alias("predicted_ms")
    )


def forecast_run_times(
    folder: TableFolder, run_logs: DataFrame, is_held_out: Column
) -> DataFrame:
    """Train on the runs that are not held out, write ``EVALUATION`` and return ``PREDICTIONS`` for all runs.

    The metric is the mean absolute error of log run times. The baseline always predicts the training set's median.
    """
    runs = materialize(
        run_logs.select(
            "run_id", *FEATURE_COLUMNS, "time_ms", is_held_out.alias("held_out")
        ).distinct()
    )
    training_runs = runs.where("NOT held_out")
    train(folder, training_runs)
    predictions = folder.write(PREDICTIONS, predict(folder, runs))

    median_ms = training_runs.agg(percentile_approx("time_ms", 0.5)).scalar()
    evaluation = (
        predictions.where("held_out AND time_ms IS NOT NULL")
        .withColumn("median_ms", median_ms)
        .agg(
            count("*").alias("n_held_out"),
            avg(F.abs(_log_ms("predicted_ms") - _log_ms("time_ms"))).alias("error"),
            avg(F.abs(_log_ms("median_ms") - _log_ms("time_ms"))).alias(
                "baseline_error"
            ),
        )
    )
    logger.info(
        "run time forecast: %s", folder.write(EVALUATION, evaluation).first().asDict()
    )
    return predictions
