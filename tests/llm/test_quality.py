"""Tests for the byte-level quality classifier and adaptive quality rules. The low-quality texts are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, to_tuples
from tests.llm import corpus, plain
from tripleloom.llm import quality_classifier, quality_rules
from tripleloom.llm.quality_classifier import (
    CHUNK_OVERLAP,
    ByteNetwork,
    chunk_texts,
    fit_quality_classifier,
    score_quality,
)
from tripleloom.operators.relational import create_local_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def add_symbols(text, interval):
    return " ".join(
        word + "&&" * (i % interval == 0) for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 240, 241, 5000])
def test_chunks_overlap_and_cover_entire_text(size):
    text = random.Random(size).randbytes(size)
    chunks, counts = chunk_texts([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert list(counts) == [1, len(text_chunks), 1] and text_chunks
    assert all(
        any(text[start : start + CHUNK_OVERLAP] in chunk for chunk in text_chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(rng)
    network = replace(
        network,
        filters=network.filters.astype(float),
        output=rng.normal(size=network.output.shape),
    )
    texts = [rng.bytes(size) for size in (20, 300, 700)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.score(texts))).mean()

    for weight, gradient in zip(
        network.weights,
        network.gradients(*chunk_texts(texts), labels, np.zeros((3, 1))),
    ):
        perturbation = rng.normal(size=weight.shape) * 1e-8
        loss_before = compute_loss()
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifier_detects_noise_at_end_of_text(spark, odd_docs, odd_rows):
    rng = random.Random(2)
    texts = [
        corpus.random_text(rng, 80)
        + " "
        + add_symbols(corpus.random_text(rng, 30), 1) * (i % 2)
        for i in range(160)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 1),
        (999, 0),
    ]
    docs_df = corpus.documents_from_texts(spark, texts)
    network = fit_quality_classifier(
        docs_df,
        corpus.with_conflicting_columns(create_local_df(spark, labels, LABELS_SCHEMA)),
        n_steps=100,
    )
    assert all(
        (score < 0.5) == doc_id % 2
        for doc_id, score in to_tuples(score_quality(docs_df, network))
    )

    unbatched_scores = [
        (doc_id, round(network.score([(text or "").encode()])[0], 9))
        for doc_id, text, *_ in odd_rows
    ]
    assert_rows_equal(score_quality(odd_docs, network), unbatched_scores)
    assert all(0 <= score <= 1 for _, score in unbatched_scores)


def test_training_sample_respects_size_limits(spark, odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_train", lambda texts, *_: texts)
    labels_df = create_local_df(
        spark, [(row[0], 1) for row in odd_rows if row[0] != 3], LABELS_SCHEMA
    )
    assert len(fit_quality_classifier(odd_docs, labels_df, max_docs=5)) == 5
    sample = fit_quality_classifier(odd_docs, labels_df, max_bytes=4000)
    assert 2000 < sum(map(len, sample)) <= 4000 and set(sample) <= {
        (row[1] or "").encode() for row in odd_rows
    }


def test_scores_default_to_half_without_labels(spark, odd_docs):
    network = fit_quality_classifier(
        odd_docs, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert {score for _, score in to_tuples(score_quality(odd_docs, network))} == {0.5}


def test_quality_counts_match_reference_on_edge_cases(spark, odd_rows):
    rng = random.Random(3)
    parts = ["a", "b", "é", "#", "<|>", " ", " ", "\n", "\r\n", " ", "\x1c", "\x0b"]
    rows = [
        *odd_rows,
        *(
            (1000 + i, "".join(rng.choices(parts, k=i * 4)), None, None)
            for i in range(60)
        ),
    ]
    result_df = quality_rules.apply_quality_rules(corpus.documents(spark, rows))
    counts_df = result_df.select(
        "doc_id", *quality_rules.COUNT_COLUMNS[:5], "base_failed"
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, *plain.base_quality_counts(text)) for doc_id, text, *_ in rows],
    )
    # The corpus is too small to fit outlier bounds, so only the base rules apply.
    assert result_df.where("kept = base_failed").isEmpty()


def test_outlier_bounds_are_applied_per_group(spark):
    rng = random.Random(4)
    texts = [(corpus.random_text(rng, 60), "en", "web") for _ in range(400)]
    texts += [
        (add_symbols(corpus.random_text(rng, 60), rng.randint(3, 6)), "de", "code")
        for _ in range(110)
    ]
    symbol_heavy_text = add_symbols(corpus.random_text(rng, 60), 4)
    groups = [("en", "web"), ("de", "code"), ("en", "rare"), ("de", None), (None, None)]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*((symbol_heavy_text, *group) for group in groups), *texts]
        )
    ]
    rejected_df = quality_rules.apply_quality_rules(
        corpus.documents(spark, rows)
    ).where("NOT kept")
    # Small groups fall back to their language's bounds, and an unknown language falls back to the corpus-wide bounds.
    assert_rows_equal(
        rejected_df.select("doc_id", "outliers"),
        [(doc_id, ["symbols"]) for doc_id in (0, 2, 4)],
    )


def test_merged_batch_sketches_match_single_pass(spark):
    rng = random.Random(5)
    stats_df = quality_rules.compute_document_stats(
        corpus.documents_from_texts(
            spark, [corpus.random_text(rng, 55) for _ in range(150)]
        )
    )
    first_sketch_df, second_sketch_df = (
        quality_rules.sketch_signals(stats_df.where(f"doc_id % 2 = {i}"))
        for i in range(2)
    )
    assert quality_rules.fit_outlier_bounds(first_sketch_df).first().fences is None
    single_pass_df = quality_rules.fit_outlier_bounds(
        quality_rules.sketch_signals(stats_df)
    )
    assert (
        quality_rules.fit_outlier_bounds(
            first_sketch_df.union(second_sketch_df)
        ).first()
        == single_pass_df.first()
    )
