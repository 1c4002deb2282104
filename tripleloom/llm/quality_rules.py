"""Quality rules with thresholds fitted to the corpus per language and source.

Typical values vary by group: German words are long, and code contains many symbols. Each signal is therefore
summarized in a KLL quantile sketch per language and source, and a document fails if it falls outside its group's
outlier bounds (Tukey fences), several interquartile ranges beyond the quartiles. Unlike a percentile cutoff, this
removes nothing from a clean group. Sketches are rolled up, so a group with too few documents falls back to
language-level bounds, then to corpus-level bounds.

Null text is treated as empty, and texts may have any length. A null language or source is a valid grouping key.
Null ids and duplicate rows pass through, other columns are ignored, and empty input yields empty output.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    greatest,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tripleloom.llm.texts import text_bytes, iter_text_batches, append_columns
from tripleloom.sources.scratch import materialize

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
# Removing these leaves one byte per non-whitespace UTF-8 character.
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_SKETCH_SIZE = 1024


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``, checked for high outliers and, if ``two_sided``, for low outliers.

    ``least_spread`` is a floor on the interquartile range, for groups in which nearly all values are equal.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator).cast("float")


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.05),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", least_spread=0.1),
)


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return (doc_id, lang, source, ``COUNT_COLUMNS``, base_failed) for each (doc_id, text, lang, source) row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in any trigram that occurs more than once.
    ``base_failed`` flags documents that are too short or too repetitive, regardless of group.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            yield append_columns(
                batch,
                **dict(
                    zip(
                        COUNT_COLUMNS,
                        np.array([_compute_text_counts(text) for text in texts]).T,
                    )
                ),
            )

    text_df = docs.select(
        col("doc_id").cast("long"),
        col("lang").cast("string"),
        col("source").cast("string"),
        text_bytes(),
    )
    schema = ", ".join(
        [
            "doc_id bigint, lang string, source string",
            *(f"{name} bigint" for name in COUNT_COLUMNS),
        ]
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return text_df.mapInArrow(compute_counts, schema).withColumn(
        "base_failed", expr(base_failed)
    )


def sketch_signals(
    doc_stats: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Aggregate the documents that pass the base rules into (lang, source, n_docs, one sketch per signal).

    Sketches from multiple batches can be stored and unioned, since ``fit_outlier_bounds`` merges them.
    """
    sketches = [
        kll_sketch_agg_float(signal.value, _SKETCH_SIZE).alias(signal.name)
        for signal in signals
    ]
    return (
        doc_stats.where("NOT base_failed")
        .groupBy("lang", "source")
        .agg(count("*").alias("n_docs"), *sketches)
    )


def fit_outlier_bounds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Compute (low, high) bounds for each signal, ``iqr_multiplier`` interquartile ranges beyond its quartiles.

    Returns (group, fences), where a group is a (lang, source) pair. Bounds come from the most specific level (group,
    language, corpus) with at least ``min_docs`` documents, and are null if even the corpus has fewer.
    """

    def build_bounds(signal: QualitySignal) -> Column:
        merged = kll_merge_agg_float(signal.name, _SKETCH_SIZE)
        q1, q3 = (
            kll_sketch_get_quantile_float(merged, lit(rank)) for rank in (0.25, 0.75)
        )
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
        lower_bound = q1 - margin if signal.two_sided else lit(0.0)
        return struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    bounds = when(
        F.sum("n_docs") >= min_docs,
        struct([build_bounds(signal) for signal in signals]),
    )
    keyed_sketches = sketches.withColumns(
        {"group": struct("lang", "source"), "language": struct("lang")}
    )
    group_bounds = keyed_sketches.groupBy("group", "language").agg(
        bounds.alias("of_group")
    )
    language_bounds = keyed_sketches.groupBy("language").agg(
        bounds.alias("of_language")
    )
    resolved_bounds = coalesce("of_group", "of_language", sketches.agg(bounds).scalar())
    return group_bounds.join(materialize(language_bounds), "language").select(
        "group", resolved_bounds.alias("fences")
    )


def apply_outlier_bounds(
    doc_stats: DataFrame, bounds: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Add the ``kept`` flag and ``outliers``, the names of the out-of-bounds signals. Bounds are inclusive."""
    outlier_exprs = [
        when(
            ~signal.value.between(
                col("fences")[signal.name].low, col("fences")[signal.name].high
            ),
            signal.name,
        )
        for signal in signals
    ]
    outliers = array_compact(array(outlier_exprs))
    passes_rules = ~col("base_failed") & (size(outliers) == 0)
    joined = doc_stats.join(bounds, struct("lang", "source") == col("group"), "left")
    return joined.select(
        *doc_stats.columns, passes_rules.alias("kept"), outliers.alias("outliers")
    )


def apply_quality_rules(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Compute document stats, fit outlier bounds on the full corpus, and apply them. Texts are read only once."""
    doc_stats = materialize(compute_document_stats(docs))
    bounds = fit_outlier_bounds(
        materialize(sketch_signals(doc_stats, signals)),
        signals,
        iqr_multiplier,
        min_docs,
    )
    return apply_outlier_bounds(doc_stats, materialize(bounds), signals)
