"""Test streaming deduplication against a pure-Python group-by on text."""

import hashlib
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.helpers import assert_rows_equal, to_tuples
from tests.llm import corpus, plain
from tripleloom.llm.exact_dedup import (
    SOURCE_SCHEMA,
    StreamingDeduplicator,
    _as_parquet_source,
    find_exact_duplicates,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def test_edge_cases_match_reference(odd_docs, odd_rows):
    groups_df = find_exact_duplicates(odd_docs)
    assert_rows_equal(groups_df.drop("digest"), plain.exact_duplicate_groups(odd_rows))
    expected_digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, *_ in odd_rows
    ]
    assert_rows_equal(groups_df.select("doc_id", "digest"), expected_digests)


def test_respects_filter_on_parquet_source(spark, inbox):
    corpus.write_table(
        inbox / "all.parquet", [(1, "a"), (2, "a"), (3, "a")], SOURCE_SCHEMA
    )
    groups_df = find_exact_duplicates(
        spark.read.parquet(str(inbox)).where("doc_id < 3")
    )
    assert_rows_equal(groups_df.drop("digest"), [(1, 2, 2, False), (2, 2, 2, True)])


def test_streams_unfiltered_parquet_source_without_copying(spark, inbox):
    for i in range(2):
        corpus.write_table(inbox / f"{i}.parquet", [(i, "a")], SOURCE_SCHEMA)
    for source in map(str, (inbox, inbox / "0.parquet")):
        assert _as_parquet_source(spark.read.parquet(source)).endswith(source)


def test_state_recovers_after_crash_and_keeps_first_seen_id(
    spark, folder, inbox, monkeypatch
):
    job = StreamingDeduplicator(folder)
    original_judge_batch = StreamingDeduplicator._judge_batch

    def process_batch_then_fail(*args):
        original_judge_batch(*args)
        raise InterruptedError(
            "the verdicts are stored but Spark has not recorded the batch"
        )

    corpus.write_table(
        inbox / "monday.parquet", [(5, "old"), (6, "alone")], SOURCE_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="has not recorded"
    ):
        patch.setattr(StreamingDeduplicator, "_judge_batch", process_batch_then_fail)
        job.start(str(inbox)).awaitTermination()
    corpus.write_table(
        inbox / "tuesday.parquet", [(2, "old"), (9, "old"), (7, "Old")], SOURCE_SCHEMA
    )
    job.start(str(inbox)).awaitTermination()

    expected = [(5, 5, False), (6, 6, False), (2, 5, True), (9, 5, True), (7, 7, False)]
    assert_rows_equal(job.verdicts().select("doc_id", "first_id", "is_copy"), expected)
    assert_rows_equal(
        job.groups().where("kept").select("doc_id", "group_size"),
        [(9, 3), (6, 1), (7, 1)],
    )
    assert list(Path(folder.root, "progress", "state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_hash_collisions_do_not_merge_distinct_texts(folder, inbox):
    batches = [
        [(1, "ab"), (2, "cd"), (3, "ab")],
        [(4, "cd"), (5, "ef"), (6, "ab"), (7, "xyz")],
    ]
    for i, rows in enumerate(batches):
        corpus.write_table(inbox / f"{i}.parquet", rows, SOURCE_SCHEMA)
    job = StreamingDeduplicator(folder, digest=lambda text: length(text).cast("string"))
    job.start(str(inbox), files_per_batch=1).awaitTermination()
    assert_rows_equal(
        job.groups().drop("digest"),
        plain.exact_duplicate_groups([*batches[0], *batches[1]]),
    )
    assert ("ef",) in to_tuples(job.verdicts().select("colliding_text"))
