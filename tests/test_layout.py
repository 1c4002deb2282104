"""Tests for reading, overwriting, updating and auditing a stored layout."""

import pytest

from tests import brute
from tests.helpers import assert_rows_equal, make_graph, to_tuples
from tests.made_up import START
from tripleloom.functions.terms import local_predicate_key
from tripleloom.layout import FRAGMENT_SIZES, NODE_INDEX, PREDICATE_INDEX, Layout
from tripleloom.operators.placement import PLACED
from tripleloom.operators.relational import create_local_df
from tripleloom.plans.scopes import (
    bind_scoped,
    match_partitioned,
    scope_query,
    get_scoped_fragments,
)
from tripleloom.queries.inputs import SCHEMAS, TYPE
from tripleloom.session import run_concurrently

TRIPLES = {
    ("<ann>", TYPE, "<Person>"),
    ("<ann>", "<name>", '"Ann"'),
    ("<ann>", "<Name>", '"ANN"'),
    ("<ann>", "<livesIn>", "<oslo>"),
    ("<bo>", TYPE, "<Person>"),
    ("<bo>", "<nickname>", '"Bo"'),
    ("<oslo>", TYPE, "<City>"),
    ("<oslo>", "<name>", '"Oslo"'),
    ("<oslo>", "<in>", "<norway>"),
}
CLASS_INDEX = [("<Person>", 0), ("<City>", 1)]
RESIDUAL_PARTITION = 2
FIRST_LINK = ("<bo>", "<visits>", "<oslo>")


def write_layout(folder, triples=TRIPLES, class_index=CLASS_INDEX):
    class_index_df = create_local_df(folder.spark, class_index, SCHEMAS["class_layout"])
    return Layout.write(folder, make_graph(folder.spark, triples), class_index_df)


def make_change_feed(spark, *changes):
    rows = [
        (change_id, op, *triple, START, START)
        for change_id, (op, triple) in enumerate(changes)
    ]
    return create_local_df(spark, rows, SCHEMAS["triple_changes"])


def get_scanned_folders(df):
    return {
        tuple(part.partition("=")[2] for part in path.split("/")[-4:-2])
        for path in df.inputFiles()
    }


def assert_layout_contains(folder, triples):
    layout = Layout.open(folder)
    expected = brute.place(triples, CLASS_INDEX, RESIDUAL_PARTITION)
    assert_rows_equal(layout.scan().select(PLACED), expected)
    assert_rows_equal(layout.node_index(), [(s, o) for s, p, o in triples if p == TYPE])
    assert_rows_equal(
        layout.partition_sizes(),
        [
            (i, sum(row[3] == i for row in expected))
            for i in range(RESIDUAL_PARTITION + 1)
        ],
    )


def test_reads_apply_partition_pruning(folder):
    layout = write_layout(folder)
    assert get_scanned_folders(layout.scan([0], "<name>")) == {
        ("0", local_predicate_key("<name>"))
    }
    assert {
        partition_id for partition_id, _ in get_scanned_folders(layout.scan([1, 2, 9]))
    } == {"1", "2"}
    assert layout.scan([1], "<nickname>").isEmpty() and layout.scan([]).isEmpty()

    names_df = match_partitioned(
        layout, [("?x", "a", "<City>"), ("?x", "<name>", "?name")]
    )
    assert to_tuples(names_df) == [("<oslo>", '"Oslo"')]
    assert get_scanned_folders(names_df) == {
        ("1", local_predicate_key(TYPE)),
        ("2", local_predicate_key(TYPE)),
        ("1", local_predicate_key("<name>")),
    }


def test_variable_predicate_scans_are_pruned_by_predicate_index(spark, folder):
    layout = write_layout(folder)
    layout.ensure_lookups()
    layout.predicate_index()
    queries = [
        ("<oslo>", "?p", "?o"),
        ("?s", "?p", "<oslo>"),
        ("?s", "?p", "<norway>"),
        ("?s", "?p", "<ann>"),
    ]
    tasks = (
        lambda query=query: match_partitioned(layout, [query]) for query in queries
    )
    outgoing_df, incoming_df, untyped_df, empty_df = run_concurrently(spark, *tasks)
    assert_rows_equal(
        outgoing_df, [(TYPE, "<City>"), ("<name>", '"Oslo"'), ("<in>", "<norway>")]
    )
    assert get_scanned_folders(outgoing_df) == {
        ("1", local_predicate_key(p)) for p in (TYPE, "<name>", "<in>")
    }
    assert (to_tuples(incoming_df), get_scanned_folders(incoming_df)) == (
        [("<ann>", "<livesIn>")],
        {("1", local_predicate_key("<livesIn>"))},
    )
    assert to_tuples(untyped_df) == [("<oslo>", "<in>")]
    assert (to_tuples(empty_df), get_scanned_folders(empty_df)) == ([], set())


def test_patterns_are_ranked_by_stored_fragment_sizes(folder):
    layout = write_layout(folder)
    scoped_df = scope_query(
        layout,
        [("?x", "<name>", "?name"), ("?x", "<in>", "?country"), ("?x", "a", "?kind")],
    )
    assert [
        bind_scoped(layout, pattern).size_rank
        for pattern in sorted(scoped_df.collect())
    ] == [2, 1, 3]
    assert get_scoped_fragments(scoped_df, layout).count() == 6


def test_overwrite_replaces_fragments_and_lookups(folder):
    old_triples = TRIPLES | {("<old>", TYPE, "<City>"), ("<old>", "<gone>", "<x>")}
    write_layout(folder, old_triples, [("<City>", 5)]).ensure_lookups()
    write_layout(folder)
    assert_layout_contains(folder, TRIPLES)


def test_open_raises_for_missing_or_incomplete_layout(folder):
    with pytest.raises(FileNotFoundError):
        Layout.open(folder)
    write_layout(folder)
    Layout.create(folder, RESIDUAL_PARTITION, TYPE)
    with pytest.raises(FileNotFoundError):
        Layout.open(folder)
