"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import brute
from tripleloom import Graph
from tripleloom.operators.relational import create_local_df
from tripleloom.queries.inputs import SCHEMAS, TYPE


def parametrize_datasets(query, *datasets: str):
    """Parametrize a test over the named datasets, providing each one's ``data_dir`` and the query's ``result``."""
    return pytest.mark.parametrize(
        ("query", "data"),
        [(query, f"{name}_tables") for name in datasets],
        ids=datasets,
    )


def _fraction_to_float(value):
    if isinstance(value, dict):
        return tuple(map(_fraction_to_float, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_fraction_to_float, value))
    return float(value) if isinstance(value, Fraction) else value


def to_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to tuples, including nested arrays and structs."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return [
        _fraction_to_float(row)
        for row in (table.to_pylist() if isinstance(table, pa.Table) else table)
    ]


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def read_graph(data_dir: str) -> set[tuple]:
    return brute.distinct_non_null_rows(read_rows(data_dir, "triples"))


def make_graph(spark: SparkSession, triples: Iterable[tuple]) -> Graph:
    return Graph.of(create_local_df(spark, triples, SCHEMAS["triples"]), TYPE)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row!r:.400} is not {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_file_mtimes(root) -> dict[str, int]:
    """Return the modification time of every file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _plan_nodes(node) -> list:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _plan_nodes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _plan_nodes(node.plan())
    children = node.children()
    return [
        node,
        *(
            descendant
            for i in range(children.size())
            for descendant in _plan_nodes(children.apply(i))
        ),
    ]


def collect_metric_values(df: DataFrame, name: str) -> list[int]:
    """Execute ``df`` and return the values of a SQL metric across its plan nodes, in ascending order."""
    df.toArrow()
    metrics = [
        node.metrics().get(name)
        for node in _plan_nodes(df._jdf.queryExecution().executedPlan())
    ]
    return sorted(metric.get().value() for metric in metrics if metric.isDefined())


def get_max_metric(df: DataFrame, name: str) -> int:
    """Execute ``df`` and return the maximum value of a SQL metric across its plan nodes."""
    return max(collect_metric_values(df, name), default=0)


@contextmanager
def measuring_writes(
    monkeypatch, spark: SparkSession, name: str
) -> Iterator[list[int]]:
    """Record ``get_max_metric`` for every DataFrame written inside the ``with`` block."""
    df_class, metric_values = type(spark.range(0)), []
    original_write = df_class.write.fget

    def instrumented_write(df: DataFrame):
        metric_values.append(get_max_metric(df, name))
        return original_write(df)

    with monkeypatch.context() as patch:
        patch.setattr(df_class, "write", property(instrumented_write))
        yield metric_values
