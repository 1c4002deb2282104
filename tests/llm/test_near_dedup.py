"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm import corpus, plain
from tripleloom.llm import near_dedup
from tripleloom.llm.minhash import (
    SequentialTest,
    MinHasher,
    SimilarityConfig,
    difference_lower_bounds,
    parity_bitmap,
)
from tripleloom.llm.near_dedup import find_near_duplicates


def make_signature_pairs(n_shared, n_exclusive, n_pairs=400):
    """Return MinHash signatures for pairs of sets with a known overlap, plus the left and right row indices."""
    hasher = MinHasher(SimilarityConfig())
    rng = np.random.default_rng(1)
    signatures = []
    for _ in range(n_pairs):
        elements = rng.integers(2**64, size=n_shared + 2 * n_exclusive, dtype=np.uint64)
        signatures += [hasher(elements[n_exclusive:]), hasher(elements[:-n_exclusive])]
    left_indices = np.arange(0, 2 * n_pairs, 2)
    return (
        np.frombuffer(b"".join(signatures), np.uint8).reshape(2 * n_pairs, -1),
        left_indices,
        left_indices + 1,
    )


def test_pairs_at_threshold_share_lsh_band_and_are_not_pruned():
    signatures, left, right = make_signature_pairs(80, 10)
    match_rates = (signatures[left] == signatures[right]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.8 * 0.2 / SimilarityConfig().n_hashes) ** 0.5, rel=0.15
    )
    assert (
        (signatures.view(np.uint64)[left] == signatures.view(np.uint64)[right])
        .any(axis=1)
        .all()
    )
    assert len(
        SequentialTest(SimilarityConfig()).survivors(signatures, left, right)[0]
    ) == len(left)


def test_dissimilar_pairs_are_pruned():
    assert (
        not SequentialTest(SimilarityConfig())
        .survivors(*make_signature_pairs(60, 20))[0]
        .size
    )


def test_pruning_bounds_match_posterior():
    config = SimilarityConfig(prune_miss=0.01)
    match_rates = np.linspace(0, 1, 200_001)
    bounds = SequentialTest(config).least_agreements

    def posterior_above_threshold(n_matches, n):
        density = match_rates**n_matches * (1 - match_rates) ** (n - n_matches)
        return density[match_rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    for n, min_matches in bounds.items():
        assert (
            posterior_above_threshold(min_matches - 1, n)
            < 0.01 / len(bounds)
            <= posterior_above_threshold(min_matches, n)
        )


def test_parity_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    elements = np.random.default_rng(2).integers(2**64, size=400, dtype=np.uint64)
    subsets = [elements[start : 240 + 2 * start] for start in range(30)]
    bitmaps, (left, right) = [
        parity_bitmap(subset) for subset in subsets
    ], np.triu_indices(30)
    bounds = difference_lower_bounds(bitmaps, left, right)
    differences = 3 * (right - left)
    assert len(set(map(len, bitmaps))) == 2
    assert (bounds <= differences).all() and bounds.sum() > 0.9 * differences.sum()


def test_edge_cases_transitive_chains_and_exact_threshold(spark, odd_rows):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 94]) for start in range(0, 300, 10)]
    below_threshold_text = " ".join(words[301:395])
    texts = [
        *random.Random(2).sample(chain, len(chain)),
        below_threshold_text,
        "wort",
        "a b c",
        "A  b\nc",
        "a b c d",
    ]
    rows = [*odd_rows, *((1000 + i, text, "en", "web") for i, text in enumerate(texts))]
    expected = plain.near_duplicate_groups(rows, 5)
    assert sum(component == 1000 for _, _, component, _ in expected) == len(chain)
    assert_rows_equal(find_near_duplicates(corpus.documents(spark, rows)), expected)


def test_tiled_comparison_finds_pairs_missed_by_pivots(spark, monkeypatch):
    """Every bucket gets a nonexistent pivot id, so all matching pairs must come from the tiled comparison."""

    def bucket_members_with_dummy_pivot(originals, similarity):
        members_df = original_bucket_members(originals, similarity).rows
        all_members_df = members_df.selectExpr(
            "bucket", "band", "stack(2, id, pivot) AS id", "-1L AS pivot"
        ).distinct()
        return near_dedup.save(all_members_df)

    original_bucket_members = near_dedup._bucket_members
    rng = random.Random(3)
    monkeypatch.setattr(near_dedup, "_bucket_members", bucket_members_with_dummy_pivot)
    base_texts = [corpus.random_text(rng, 100) for _ in range(3)]
    texts = [
        corpus.edited(rng, rng.choice(base_texts), rng.randrange(9)) for _ in range(120)
    ]
    groups_df = find_near_duplicates(
        corpus.documents_from_texts(spark, texts),
        SimilarityConfig(shingle_words=2),
        tile_size=4,
    )
    assert_rows_equal(groups_df, plain.near_duplicate_groups(enumerate(texts), 2))


def test_verification_cost_is_linear_for_skewed_buckets(spark, monkeypatch):
    """Each of the two groups of 600 similar documents has about 180,000 possible pairs."""

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    original_verify = near_dedup._verify
    candidate_counts = []
    rng = random.Random(4)
    monkeypatch.setattr(near_dedup, "_verify", count_and_verify)
    base_text = corpus.random_text(rng, 80)
    boilerplate = corpus.random_text(rng, 70)
    texts = [
        corpus.edited(rng, base_text, rng.choice([1, 1, 1, 2, 6])) for _ in range(600)
    ]
    texts += [f"{boilerplate} {corpus.edited(rng, 'x ' * 12, 12)}" for _ in range(600)]
    texts.append(texts[-1] + " more")
    groups_df = find_near_duplicates(
        corpus.documents_from_texts(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert_rows_equal(groups_df, plain.near_duplicate_groups(enumerate(texts), 2))
    assert sum(candidate_counts) < 15 * len(texts)
