"""Test that the models outperform their baselines on held-out data."""

import hashlib
import math
import shutil
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests import brute
from tests.helpers import (
    assert_rows_equal,
    make_graph,
    read_graph,
    read_rows,
    to_tuples,
)
from tripleloom.learning import classes, query_time
from tripleloom.queries import models
from tripleloom.queries.inputs import TYPE, Inputs


def is_held_out(uri):
    return hashlib.md5(uri.encode()).hexdigest()[0] in "012"


def test_class_predictions_beat_majority_baseline(spark, sample_tables):
    graph = read_graph(sample_tables)
    classes_by_uri = brute.classes(graph)
    predictions = to_tuples(models.predict_classes(spark, sample_tables))
    resources = {s for s, p, _ in graph if p != TYPE} | {
        o for _, _, o in brute.links(graph)
    }
    splits = {
        uri: (
            "untyped"
            if not classes_by_uri[uri]
            else "test" if is_held_out(uri) else "train"
        )
        for uri in resources
    }
    assert_rows_equal([row[:2] for row in predictions], splits.items())

    train_counts = Counter(
        cls
        for uri, split in splits.items()
        if split == "train"
        for cls in classes_by_uri[uri]
    )
    assert {predicted for *_, predicted in predictions} <= train_counts.keys()
    test_results = [
        (classes_by_uri[uri], predicted)
        for uri, split, predicted in predictions
        if split == "test"
    ]
    accuracy = statistics.mean(
        predicted in labels for labels, predicted in test_results
    )
    assert accuracy >= 0.4 + statistics.mean(
        max(train_counts, key=train_counts.get) in labels for labels, _ in test_results
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder, odd_tables):
    graph = read_graph(odd_tables)
    masked_graph = {
        (s, p, "<masked>" if p == TYPE and is_held_out(s) else o) for s, p, o in graph
    }
    original_df, masked_df = (
        classes.train_and_predict_classes(
            folder.subfolder(name), make_graph(spark, triples)
        ).select("uri", "predicted_cls")
        for name, triples in (("plain", graph), ("masked", masked_graph))
    )
    assert_rows_equal(masked_df, original_df)
    assert original_df.where("predicted_cls IS NULL").isEmpty()
    assert folder.subfolder("masked").read(classes.EVALUATION).first().accuracy == 0


def test_query_time_predictions_beat_median_baseline(spark, sample_tables):
    runs = {row[0]: row for row in read_rows(sample_tables, "run_logs")}
    predictions = to_tuples(models.predict_query_time(spark, sample_tables))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(run_id, run[-1] >= models.HOLDOUT_START) for run_id, run in runs.items()],
    )

    timed_runs = [
        (held_out, runs[run_id][6], predicted)
        for run_id, held_out, predicted in predictions
        if runs[run_id][6] is not None
    ]
    train_median = statistics.median(
        actual for held_out, actual, _ in timed_runs if not held_out
    )
    error = sum(
        abs(math.log1p(predicted) - math.log1p(actual))
        for held_out, actual, predicted in timed_runs
        if held_out
    )
    assert (
        error
        <= sum(
            abs(math.log1p(train_median) - math.log1p(actual))
            for held_out, actual, _ in timed_runs
            if held_out
        )
        / 2
    )


def test_forecast_handles_unseen_settings_and_ignores_held_out_times(
    spark, folder, odd_tables
):
    logs_df = Inputs(spark, odd_tables).table("run_logs")
    held_out = col("logged_at") >= models.HOLDOUT_START
    altered_df = logs_df.withColumn(
        "time_ms", when(held_out, 1).otherwise(col("time_ms"))
    )
    original_predictions, altered_predictions = (
        to_tuples(
            query_time.forecast_run_times(folder.subfolder(name), df, held_out).select(
                "run_id", "predicted_ms"
            )
        )
        for name, df in (("plain", logs_df), ("altered", altered_df))
    )
    assert_rows_equal(altered_predictions, original_predictions)
    assert all(0 < predicted_ms < math.inf for _, predicted_ms in original_predictions)
    assert (
        folder.subfolder("plain").read(query_time.EVALUATION).first().baseline_error > 0
    )


def test_layout_tuning_uses_only_existing_partition_ids(spark, odd_tables):
    tuned_layout = to_tuples(models.workload_aware_layout(spark, odd_tables))
    assert {partition_id for _, partition_id in tuned_layout} <= {
        partition_id for _, partition_id in read_rows(odd_tables, "class_layout")
    }


@pytest.mark.parametrize(
    "query",
    [models.predict_classes, models.predict_query_time, models.workload_aware_layout],
)
def test_empty_input_returns_empty_result(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
