"""Test each corpus pipeline stage in isolation on edge-case rows, and the full pipeline end to end."""

import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal, read_rows, to_tuples
from tests.llm import corpus, plain
from tripleloom.session import run_concurrently

UNKNOWN_LANGUAGE_DOC = (200, "これは別の言語で書かれた文です", None, "source0")
DUPLICATE_ID_DOC = (5, "ther anhe oner", "en", "source0")


@pytest.fixture(scope="module")
def rows(odd_rows):
    return [*odd_rows, UNKNOWN_LANGUAGE_DOC, DUPLICATE_ID_DOC]


@pytest.fixture(scope="module")
def outputs(spark, rows):
    docs, (names, stages) = corpus.documents(spark, rows), zip(*corpus_pipeline.STAGES)
    results = run_concurrently(
        spark,
        *(lambda stage=stage: to_tuples(stage(spark, docs, "")) for stage in stages)
    )
    return dict(zip(names, results))


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {None, 103, 104, 105, 106, 108, 200}),
        ("exact_dedup", {None, 0, 103}),
        ("near_dedup", {None, 100, 101, 102}),
    ],
)
def test_filter_stages_drop_expected_ids(outputs, rows, name, dropped):
    assert {row[0] for row in rows} - {row[0] for row in outputs[name]} == dropped


@pytest.mark.parametrize("name", ["language_id", "exact_dedup", "near_dedup", "mixing"])
def test_rows_pass_through_unchanged(outputs, rows, name):
    assert outputs[name] and set(outputs[name]) < {
        (*row, *["extra"] * len(corpus.CONFLICTING_COLUMNS)) for row in rows
    }


def test_exact_deduplication_leaves_one_row_per_id(outputs):
    assert len({row[0] for row in outputs["exact_dedup"]}) == len(
        outputs["exact_dedup"]
    )


def test_packing_preserves_token_count(outputs, rows):
    assert sum(chunk[2] for chunk in outputs["packing"]) == sum(
        len(plain.token_ids(row[1])) for row in rows
    )


def test_pipeline_end_to_end(spark, larger_tables, tmp_path):
    chunks, empty_corpus_chunks = run_concurrently(
        spark,
        lambda: to_tuples(corpus_pipeline.run(spark, larger_tables)),
        lambda: to_tuples(corpus_pipeline.run(spark, corpus.write_corpus(tmp_path))),
    )
    assert not empty_corpus_chunks
    docs_by_id = {row[0]: row for row in read_rows(larger_tables, "documents")}
    distinct_docs = [
        docs_by_id[row[0]]
        for row in plain.exact_duplicate_groups(docs_by_id.values())
        if row[3]
    ]
    deduplicated_ids = {
        row[0] for row in plain.near_duplicate_groups(distinct_docs, 5) if row[3]
    }
    packed_ids = {chunk[0] for chunk in chunks}
    assert packed_ids < deduplicated_ids and len(packed_ids) / len(
        deduplicated_ids
    ) == pytest.approx(0.5, abs=0.1)
    assert_rows_equal(
        {(chunk[0], chunk[4]) for chunk in chunks},
        [
            (doc_id, len(plain.token_ids(docs_by_id[doc_id][1])))
            for doc_id in packed_ids
        ],
    )
