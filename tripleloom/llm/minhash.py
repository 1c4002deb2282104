"""Word shingling, MinHash signatures, and a sequential Bayesian test for comparing signatures."""

import functools
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# b-bit MinHash (Li and König, 2010): each hash keeps one byte, so a band of eight hashes is one 64-bit word.
HASHES_PER_BAND = 8
HASHES_PER_BATCH = 32

_SHINGLE_BATCH_SIZE = 256
_MAX_PARITY_BITS = 2**16
_ODD_64 = np.uint64(0x9E3779B97F4A7C15)
_ODD_32 = np.uint32(0x9E3779B1)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def _binomial_cdf(n: int, p: float) -> list[float]:
    """Return the probabilities of at most 0, 1, ..., n successes in n trials."""
    log_pmf = (
        math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
        for k in range(n + 1)
    )
    return list(itertools.accumulate(map(math.exp, log_pmf)))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error bounds for near-duplicate detection.

    Two texts are similar if their word shingle sets have a Jaccard similarity of at least ``percent`` percent.
    ``band_miss`` bounds the probability that two similar texts share no LSH band, and determines the signature
    length. A pair is pruned only if its posterior probability of being similar is below ``prune_miss`` divided by
    the number of hash batches. Both false negative rates drop sharply above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    band_miss: float = 1e-5
    prune_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 60 <= self.percent < 100:
            raise ValueError(
                "shingles need a word, and bands of eight hashes suit thresholds from 60 to 99 percent"
            )
        if not (0 < self.band_miss < 1 and 0 < self.prune_miss < 1):
            raise ValueError("miss probabilities must lie between 0 and 1")

    @property
    def n_hashes(self) -> int:
        n_bands = math.log(self.band_miss) / math.log1p(
            -((self.percent / 100) ** HASHES_PER_BAND)
        )
        return (
            math.ceil(n_bands * HASHES_PER_BAND / HASHES_PER_BATCH) * HASHES_PER_BATCH
        )

    def shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles. Input shorter than a shingle yields one; empty input yields none."""
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the word shingles."""
        width = min(self.shingle_words, len(words)) or 1
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for start in range(width):
            hashes = (hashes + word_hashes[start : start + len(hashes)]) * _ODD_64
            hashes ^= hashes >> 29
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def is_reached(self, intersection_size, left_size, right_size):
        """Return whether the intersection and set sizes meet the Jaccard threshold. Accepts scalars or arrays."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle hash toggles one bit (Sandes et al., 2020).

    The length is a power of two, roughly eight bits per shingle, capped at ``_MAX_PARITY_BITS``.
    """
    n_bits = min(64 << (len(hashes) // 8).bit_length(), _MAX_PARITY_BITS)
    return np.packbits(
        np.bincount((hashes % n_bits).astype(np.intp), minlength=n_bits) % 2
    ).tobytes()


def difference_lower_bounds(
    bitmaps: Sequence[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a guaranteed lower bound on the symmetric difference size of each pair of shingle sets.

    ``left`` and ``right`` index into ``bitmaps``, a sequence of ``parity_bitmap`` results. A shared shingle toggles
    the same bit in both bitmaps and cancels out. Longer bitmaps are XOR-folded to the length of the shortest.
    """
    n_words = min(map(len, bitmaps)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in bitmaps
        ]
    )
    differences = np.zeros(len(left), np.int64)
    for chunk in np.array_split(folded, math.ceil(n_words / 32), axis=1):
        differences += np.bitwise_count(chunk[left] ^ chunk[right]).sum(
            axis=1, dtype=np.int64
        )
    return differences


class MinHasher:
    """Computes the MinHash signature of a non-empty array of shingle hashes."""

    def __init__(self, similarity: SimilarityConfig):
        seeds = (
            xxhash.xxh32_intdigest(b"%d" % i, similarity.seed)
            for i in range(similarity.n_hashes)
        )
        self._multipliers = np.fromiter(seeds, np.uint32) | np.uint32(1)

    def __call__(self, hashes: np.ndarray) -> bytes:
        odd_hashes = (hashes >> 32).astype(np.uint32)[:, None] | np.uint32(1)
        batches = (
            odd_hashes[i : i + _SHINGLE_BATCH_SIZE]
            for i in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = functools.reduce(
            np.minimum, ((batch * self._multipliers).min(axis=0) for batch in batches)
        )
        return ((min_hashes * _ODD_32) >> 24).astype(np.uint8).tobytes()


class SequentialTest:
    """BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012): prunes candidate pairs after each batch of hashes.

    Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the match rate. Its mass
    above the threshold is a binomial tail, which determines the minimum number of matches a pair needs after each
    batch to remain a candidate.
    """

    def __init__(self, similarity: SimilarityConfig):
        threshold = similarity.percent / 100
        # Account for random collisions between the one-byte hashes of different shingles.
        match_rate = threshold + (1 - threshold) / 256
        batch_ends = range(HASHES_PER_BATCH, similarity.n_hashes + 1, HASHES_PER_BATCH)
        epsilon = similarity.prune_miss / len(batch_ends)
        self.least_agreements = {
            n: sum(mass < epsilon for mass in _binomial_cdf(n + 1, match_rate))
            for n in batch_ends
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that remain after pruning. ``left`` and ``right`` are row indices into ``signatures``."""
        match_counts = np.zeros(len(left), np.int64)
        for end, min_matches in self.least_agreements.items():
            if not left.size:
                break
            batch = np.ascontiguousarray(signatures[:, end - HASHES_PER_BATCH : end])
            matches = batch.take(left, axis=0) == batch.take(right, axis=0)
            match_counts += sum(np.bitwise_count(matches.view(np.uint64)).T)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right
