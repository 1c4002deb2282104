"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Moffat's method C, 1990).

Each language has a tree of byte contexts up to a maximum order. A byte is encoded in the longest context in which
it was observed; each longer context adds an escape cost and excludes the bytes it would have predicted. Statistics
are frozen after training, and a text is assigned to the language whose tree encodes it in the fewest bits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from tripleloom.llm.texts import (
    PAD_BYTE,
    text_bytes,
    text_or_empty,
    iter_text_batches,
    append_columns,
)
from tripleloom.sources.scratch import materialize

UNDETERMINED = "und"

# An n-gram is a byte and its preceding context, packed into one integer with the last byte least significant.
_MAX_ORDER = 6
_GRAMS_AT_ONCE = 2**22


@dataclass(frozen=True)
class _ContextTreeLevel:
    """The nodes at one depth of a context tree, stored as sorted keys and their costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n) - 1)


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


@dataclass(frozen=True)
class ContextTree:
    """Frozen PPM statistics for one language, with one level per context order starting at 0."""

    levels: list[_ContextTreeLevel]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> "ContextTree":
        """Build a tree from the highest-order n-gram counts, deriving all lower-order counts from them.

        A context predicts every byte that its extensions predict. After an escape, only the bytes of the escaped
        context therefore need excluding, and the resulting saving is included in the escape cost.
        """
        levels = []
        # Below order 0, fall back to a uniform distribution over the 256 byte values.
        lower_ngrams = np.arange(256)
        lower_counts = np.ones(256)
        lower_totals = np.full(256, 256.0)
        for depth in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx, n_distinct = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, level_counts) + n_distinct
            lower_idx = np.searchsorted(
                lower_ngrams, _last_bytes(level_ngrams, max(depth, 1))
            )
            excluded_prob = np.bincount(
                context_idx, lower_counts[lower_idx] / lower_totals[lower_idx]
            )
            escape_prob = n_distinct / totals / (1 - excluded_prob)
            levels.append(
                _ContextTreeLevel(
                    level_ngrams,
                    -np.log2(level_counts / totals[context_idx]),
                    contexts,
                    -np.log2(escape_prob),
                )
            )
            lower_ngrams = level_ngrams
            lower_counts = level_counts
            lower_totals = totals[context_idx]
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            indices, ngram_found = _search_sorted(level.grams, suffixes)
            bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


def _iter_ngram_batches(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[pa.Array, slice, np.ndarray]]:
    """Yield bounded batches of n-grams, each with the slice of ``texts`` it covers and their start offsets.

    Each text is prefixed with seven ``PAD_BYTE`` bytes. Callers must ignore n-grams that end in padding.
    """
    padding = PAD_BYTE * 7
    buffer = padding.join([padding, *texts])
    windows = np.ndarray(len(buffer) - 7, ">i8", buffer, strides=1)
    offsets = np.cumsum([0, *(len(padding) + len(text) for text in texts[:-1])])
    for start in range(0, len(windows), _GRAMS_AT_ONCE):
        ngrams = _last_bytes(windows[start : start + _GRAMS_AT_ONCE], order + 1)
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + len(ngrams)),
        )
        yield pa.array(ngrams), text_slice, np.maximum(offsets[text_slice] - start, 0)


def _is_text_ngram(ngrams: np.ndarray) -> np.ndarray:
    return _last_bytes(ngrams, 1) != PAD_BYTE[0]


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_slice, offsets in _iter_ngram_batches(texts, self.order):
            # Traverse the trees once per distinct n-gram, in sorted order, rather than once per byte.
            encoded = ngrams.dictionary_encode()
            distinct, ranks = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            ngram_idx = ranks[encoded.indices.to_numpy()]
            for lang_idx, tree in enumerate(self.trees.values()):
                bits = tree.bits(distinct) * _is_text_ngram(distinct)
                lengths[text_slice, lang_idx] += np.add.reduceat(
                    bits[ngram_idx], offsets
                )
        return lengths


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for ngrams, _, _ in _iter_ngram_batches(
                    batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist(),
                    order,
                ):
                    distinct, counts = ngrams.value_counts().flatten()
                    count_batch = pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(distinct)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )
                    yield count_batch.filter(_is_text_ngram(distinct.to_numpy()))

    partial_counts = sample.mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    docs_per_language: int = 4000,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Train one context tree per language from (doc_id, text, lang) rows.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many by hashing the id.
    The model keeps the ``max_grams`` n-grams with the highest relative frequency within their language, which bounds
    the size of the model sent to tasks. Rows with a null language or a null or empty text contribute no n-grams.
    Duplicate rows are counted once per occurrence.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    labelled = docs.select("doc_id", col("lang").cast("string"), text_bytes()).where(
        "lang IS NOT NULL"
    )
    doc_counts = materialize(labelled.groupBy("lang").count())
    sample = labelled.join(doc_counts, "lang").where(
        pmod(xxhash64("doc_id"), "count") < docs_per_language
    )
    ngram_counts = materialize(_count_ngrams(sample.select("lang", "text"), order))
    with_totals = ngram_counts.join(
        materialize(ngram_counts.groupBy("lang").agg(F.sum("n").alias("total"))), "lang"
    )
    top_ngrams = (
        with_totals.orderBy(expr("-n / total"), "lang", "gram")
        .limit(max_grams)
        .drop("total")
        .toArrow()
    )

    trees = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        trees[lang] = ContextTree.of(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, bits_per_byte) for each (doc_id, text) row.

    Each text is scored in full, without a shuffle. ``score`` is the predicted language's posterior probability under
    a uniform prior; ties go to the first language by name. Texts that are null or contain no letters are labelled
    ``und`` with score 0 and null ``bits_per_byte``, as are all texts if the model has no languages. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input produces empty output.
    """
    labels = np.array([*model.trees, UNDETERMINED])

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            lengths = (
                model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
            )
            is_scorable = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
                model.trees
            )
            min_bits = lengths.min(axis=1)
            yield append_columns(
                batch.select(["doc_id"]),
                lang_pred=labels[np.where(is_scorable, lengths.argmin(axis=1), -1)],
                score=np.round(
                    is_scorable / np.exp2(min_bits[:, None] - lengths).sum(axis=1), 9
                ),
                bits_per_byte=pa.array(
                    np.round(min_bits / [len(text) or 1 for text in texts], 9),
                    mask=~is_scorable,
                ),
            )

    input_df = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().rlike(r"\p{L}").alias("has_letter"),
        text_bytes(),
    )
    return input_df.mapInArrow(
        predict_partition,
        "doc_id bigint, lang_pred string, score double, bits_per_byte double",
    )
