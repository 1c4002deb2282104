"""Tests for merging dumps and change feeds into the triple store."""

from datetime import timedelta

import pytest

from tests.helpers import assert_rows_equal, make_graph, to_tuples
from tests.made_up import START
from tripleloom.jobs.loading import read_quarantined_lines
from tripleloom.jobs.store import TripleStore
from tripleloom.operators.relational import create_local_df
from tripleloom.queries.inputs import SCHEMAS
from tripleloom.sources.feeds import REJECTED_CHANGES


@pytest.fixture
def store(spark, folder):
    return TripleStore.create(
        folder, make_graph(spark, [("<a>", "<p>", "<x>"), ("<b>", "<p>", "<x>")])
    )


def make_change_feed(spark, *changes):
    rows = [
        (change_id, op, s, "<p>", "<x>", START + timedelta(hours=hour), START)
        for change_id, op, s, hour in changes
    ]
    return create_local_df(spark, rows, SCHEMAS["triple_changes"])


def dump(spark, *lines):
    return create_local_df(
        spark, [("dump.nt", line) for line in lines], "file_name string, line string"
    )


def test_merge_dump_is_idempotent(spark, store):
    for _ in range(2):
        store.merge_dump(dump(spark, "<b> <p> <x> .", "<c> <p> <x> .", "<c> <p> ."))
        assert_rows_equal(
            store.read().select("s", "origin"),
            [("<a>", "store"), ("<b>", "both"), ("<c>", "dump")],
        )
    assert to_tuples(read_quarantined_lines(store.versions()[-1])) == [
        ("dump.nt", "<c> <p> .", "fewer than three terms", 1)
    ]


def test_latest_change_wins_across_feeds(spark, store):
    recent_df = make_change_feed(
        spark, (5, "delete", "<a>", 9), (6, "add", "<c>", 9), (7, "add", None, 9)
    )
    for changes_df in (
        recent_df,
        make_change_feed(spark, (8, "add", "<a>", 1), (4, "delete", "<c>", 9)),
        recent_df,
    ):
        store.apply_changes(changes_df)
        assert_rows_equal(
            store.read().select("s", "last_change_id"), [("<b>", None), ("<c>", 6)]
        )
    assert to_tuples(
        store.versions()[-1].read(REJECTED_CHANGES).select("change_id", "reason")
    ) == [(7, "null term")]


def test_compaction_preserves_tombstones(spark, store):
    store.apply_changes(make_change_feed(spark, (5, "delete", "<a>", 9)))
    store.compact()
    assert {path.split("/")[-3] for path in store.read().inputFiles()} == {"v00000002"}
    store.apply_changes(make_change_feed(spark, (8, "add", "<a>", 1)))
    assert_rows_equal(store.read().select("s"), [("<b>",)])


def test_uncommitted_merge_is_never_visible(spark, store, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(TripleStore, "_commit", lambda *_: None)
        store.merge_dump(dump(spark, "<abandoned> <p> <x> ."))
    assert_rows_equal(store.read().select("s"), [("<a>",), ("<b>",)])
    store.merge_dump(dump(spark, "<c> <p> <x> ."))
    assert_rows_equal(store.read().select("s"), [("<a>",), ("<b>",), ("<c>",)])
