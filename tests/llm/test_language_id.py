"""Test language identification, checking code lengths against a byte-by-byte reference PPM coder."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, to_tuples
from tests.llm import corpus
from tripleloom.llm import language_id
from tripleloom.llm.language_id import fit_language_model, identify_languages


def iter_byte_contexts(text, order):
    padded = b"\xff" * order + text
    for pos in range(order, len(padded)):
        yield [padded[pos - depth : pos] for depth in range(order, -1, -1)], padded[pos]


def code_length(training_texts, text, order):
    counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for sample in training_texts for step in iter_byte_contexts(sample, order)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for contexts, byte in iter_byte_contexts(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    rng = random.Random(order)
    rows = [
        (doc_id, corpus.random_text(rng, 40, lang), lang, "web")
        for doc_id, lang in enumerate(["de", "en"] * 3)
    ]
    model = fit_language_model(corpus.documents(spark, rows), order)
    texts = [
        text.encode()
        for text in (
            corpus.random_text(rng, 90, "de"),
            "",
            "q",
            rows[1][1],
            "日本語\x00 ther",
        )
    ]
    training_by_lang = {
        lang: [row[1].encode() for row in rows if row[2] == lang]
        for lang in ("de", "en")
    }
    expected = np.array(
        [
            [code_length(samples, text, order) for samples in training_by_lang.values()]
            for text in texts
        ]
    )
    assert model.code_lengths(texts) == pytest.approx(expected)
    monkeypatch.setattr(language_id, "_GRAMS_AT_ONCE", 5)
    assert model.code_lengths(texts) == pytest.approx(expected)

    for context in (b"thereo", b"zzzzzz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-model.trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_documents(odd_docs, odd_rows):
    predictions = to_tuples(identify_languages(odd_docs, fit_language_model(odd_docs)))
    assert_rows_equal([row[:1] for row in predictions], [row[:1] for row in odd_rows])
    assert {row[0]: row[1:] for row in predictions if row[1] == "und"} == dict.fromkeys(
        range(103, 107), ("und", 0.0, None)
    )
    assert {(row[0], row[2]) for row in (*odd_rows[:24], *odd_rows[-2:])} <= {
        row[:2] for row in predictions
    }


def test_size_limited_model_scores_full_text(spark, odd_docs):
    rng = random.Random(1)
    model = fit_language_model(
        odd_docs.where("doc_id BETWEEN 0 AND 99"), docs_per_language=4, max_grams=1500
    )
    assert sum(len(tree.levels[-1].grams) for tree in model.trees.values()) <= 1500
    mostly_french = (
        corpus.random_text(rng, 2000) + " " + corpus.random_text(rng, 9000, "fr")
    )
    assert (
        identify_languages(corpus.documents_from_texts(spark, [mostly_french]), model)
        .first()
        .lang_pred
        == "fr"
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    duplicates_df = corpus.documents(
        spark,
        [(1, "same", "yy", None), (2, "same", "xx", None), (3, "same", None, None)],
    )
    assert {
        row[1:3]
        for row in to_tuples(
            identify_languages(duplicates_df, fit_language_model(duplicates_df))
        )
    } == {("xx", 0.5)}
    empty_model = fit_language_model(duplicates_df.where("lang IS NULL"))
    assert {
        row[1:3] for row in to_tuples(identify_languages(duplicates_df, empty_model))
    } == {("und", 0.0)}
