"""Test token IDs against the reference tokenizer, and sequence packing against a brute-force best-fit search."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, to_tuples
from tests.llm import plain
from tripleloom.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tripleloom.llm.tokens import Vocabulary

EDGE_CASE_STRINGS = [*"aAsÉéßÿµ×.,!)\"'1 \n\x1c\x85 ́Σİ😀", "'ll", "<|endoftext|>"]


def unpack_ids(packed_ids, dtype="<u4"):
    return np.frombuffer(packed_ids, dtype).tolist()


@pytest.fixture(scope="module")
def encode(vocabulary):
    assert vocabulary.works_by_word
    return vocabulary.encoder(2)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    text=st.text()
    | st.text(st.characters(max_codepoint=255))
    | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
)
def test_cached_word_encoding_matches_full_text_encoding(encode, text):
    assert unpack_ids(encode(text.encode()), "<u2") == plain.token_ids(text)


def test_encodes_every_latin_1_character_within_words(encode):
    text = " ".join(f"a{chr(code)}b {chr(code)}. x{chr(code)}" for code in range(256))
    assert unpack_ids(encode(text.encode()), "<u2") == plain.token_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    filename = "byte_bpe_50k.json"
    text = "Two  Spaces\nand a line"
    encode = Vocabulary.load(1, plain.vocabulary_path(filename)).encoder(4)
    assert unpack_ids(encode(text.encode())) == plain.token_ids(text, filename)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(window):
    rng, packer, fill_levels = random.Random(window), BestFitPacker(window), []
    for length in (rng.randint(1, window) for _ in range(400)):
        expected_offset = max(
            (level for level in fill_levels if level + length <= window), default=0
        )
        sequence_idx, offset = packer.place(length)
        fill_levels += [0] * (expected_offset == 0)
        assert offset == expected_offset == fill_levels[sequence_idx]
        fill_levels[sequence_idx] += length
    with pytest.raises(ValueError, match="does not suit"):
        packer.place(window + 1)


def test_edge_case_documents_round_trip_through_packing(odd_docs, odd_rows, vocabulary):
    window = 300
    packed_df = pack_chunks(
        chunk_documents(odd_docs, vocabulary, window), window, pieces_per_group=500
    )
    sequences = {
        row[0]: (row[1], unpack_ids(row[4]))
        for row in to_tuples(assemble_sequences(packed_df, 9, window))
    }
    actual_chunks, fill_levels = [], defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length
        _, ids = sequences[row.sequence_id]
        actual_chunks.append(
            (
                row.doc_id,
                row.start,
                row.doc_tokens,
                ids[row.offset : row.offset + row.length],
            )
        )

    tokenized_docs = [(row[0], plain.token_ids(row[1])) for row in odd_rows]
    expected_chunks = [
        (doc_id, start, len(ids), ids[start : start + window])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), window)
    ]
    assert_rows_equal(actual_chunks, expected_chunks)
    for sequence_id, (n_tokens, ids) in sequences.items():
        assert n_tokens == fill_levels[sequence_id] <= window
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (window - n_tokens)
        )


def test_grouped_packing_is_dense_and_independent_of_partitioning(spark):
    chunks_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "0L AS start",
        "1 + pmod(hash(id), 1500) AS length",
        "'stale' AS offset",
        "id AS piece",
    )
    packed_df, repacked_df = (
        pack_chunks(df, pieces_per_group=5000)
        for df in (chunks_df, chunks_df.repartition(5))
    )
    assert_rows_equal(packed_df, repacked_df)
    assert (
        packed_df.selectExpr(
            "sum(length) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.99
    )
    assert packed_df.where("piece != doc_id").isEmpty()
