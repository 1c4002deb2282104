"""Tests for the predicate index on graphs with many predicates."""

import pytest

from tests.helpers import assert_rows_equal, collect_metric_values
from tripleloom.operators import indexes
from tripleloom.operators.relational import create_local_df
from tripleloom.queries.inputs import TYPE


def test_second_shuffle_writes_one_row_per_term(spark):
    column_exprs = (
        "string(id div 50) AS s",
        "string(id % 50) AS p",
        "'\"text\"' AS o",
        "0 AS partition_no",
    )
    types_df = spark.range(200).selectExpr("string(id) AS uri", "'<Thing>' AS cls")
    index_df = indexes.predicate_index(
        spark.range(200 * 50).selectExpr(*column_exprs), types_df, TYPE
    )
    assert collect_metric_values(index_df, "shuffleRecordsWritten")[-2] <= 200


@pytest.mark.parametrize("by_fragment", [False, True])
def test_lists_all_predicates_when_bitmask_spans_multiple_words(spark, by_fragment):
    predicates = ["", *(f"<p{i}>" for i in range(150))]
    rows = [
        *(("<a>", p, "<untyped>", 0) for p in predicates),
        *(("<b>", p, "<a>", 0) for p in predicates[::7]),
        *(("<a>", p, "<b>", 1) for p in predicates[-2:] * 2),
        ("<a>", TYPE, "<Thing>", 1),
        *(("<Thing>", p, "<Thing>", 1) for p in predicates),
    ]
    partitioned_df = create_local_df(
        spark, rows, "s string, p string, o string, partition_no int"
    )
    types_df = create_local_df(
        spark, [("<a>", "<Thing>"), ("<b>", "<Thing>")], "uri string, cls string"
    )
    expected = [
        (0, "<a>", sorted(predicates), sorted(predicates[::7])),
        (0, "<b>", sorted(predicates[::7]), []),
        (1, "<a>", sorted([TYPE, *predicates[-2:]]), []),
        (1, "<b>", [], sorted(predicates[-2:])),
        (1, "<Thing>", [], [TYPE]),
    ]
    assert_rows_equal(
        indexes.predicate_index(partitioned_df, types_df, TYPE, by_fragment), expected
    )
