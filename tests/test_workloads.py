"""Tests for planning and executing query workloads, from Python and from the CLI."""

import csv
import json

import pytest

from tests import brute
from tests.helpers import assert_rows_equal, read_graph, read_rows, parametrize_datasets
from tests.made_up import write_tables
from tripleloom.jobs.execution import RUN_LOG, execute_workload
from tripleloom.jobs.partitioning import Dataset
from tripleloom.operators.replay import TOO_MANY
from tripleloom.queries import workloads
from tripleloom.queries.inputs import DATASET, K


@parametrize_datasets(workloads.execute_workload, "sample", "odd", "empty")
def test_execute_workload(result, data_dir):
    expected = []
    for file_name, query_text in read_rows(data_dir, "query_files"):
        patterns = brute.query_patterns(query_text)
        counts = (
            (len(patterns), len(brute.match_patterns(read_graph(data_dir), patterns)))
            if patterns
            else (None, None)
        )
        expected.append((file_name, patterns is not None, *counts))
    assert_rows_equal(result, expected)


def test_count_overflow_is_logged_without_failing_workload(spark, tmp_path):
    star_queries = [
        (f"{size}.rq", "{" + "".join(f" ?x{i} <p> ?hub ." for i in range(size)) + "}")
        for size in (2, 7)
    ]
    triples = [(f"<{i}>", "<p>", "<hub>") for i in range(1000)]
    data_dir = write_tables(tmp_path, {"triples": triples, "query_files": star_queries})
    base_folder, plans = workloads._write_layout_and_plans(spark, data_dir)
    counts = execute_workload(spark, DATASET, K, base_folder, plans.root)
    assert_rows_equal(counts, [("2.rq", True, 2, 10**6), ("7.rq", True, 7, None)])
    runs = (
        Dataset.at(spark, DATASET, base_folder)
        .folder.read(RUN_LOG)
        .where("time_ms IS NOT NULL")
    )
    assert_rows_equal(
        runs.select("query_name", "load_rows", "problem"),
        [("2.rq", 1000, None), ("7.rq", 1000, TOO_MANY)],
    )
