"""Resample a corpus to target proportions using iterative proportional fitting (Deming and Stephan, 1940).

Targets specify the share of tokens for each source, language or topic. They interact, since sampling more of one
source also samples more of its languages. The corpus is therefore aggregated into *cells*, one per combination of
levels (column values), and their sampling rates are scaled to each dimension's targets in turn until all are met.
Documents are then sampled at their cell's rate. Only built-in Spark functions are used, and the cells are never
collected to the driver.

Null is treated as a regular level, and a null token count as 0. Duplicate rows are counted once per occurrence and
sampled identically. Empty input produces no rates and no samples.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tripleloom.llm.texts import WORD_PATTERN
from tripleloom.operators.relational import aggregate_by
from tripleloom.sources.scratch import MaterializedTable, save

logger = logging.getLogger(__name__)

# Keeps scaling factors finite when an infeasible target makes them grow on every iteration.
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class MixtureTarget:
    """Target token shares for the levels of one column.

    Shares are proportional to ``weights``, and unlisted levels get zero weight. Without weights, they are
    proportional to each level's token count raised to ``exponent``: 1 preserves the shares and 0 makes them uniform.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, level: Column, n_tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(n_tokens, self.exponent)
        if not self.weights or min(self.weights.values()) < 0:
            raise ValueError(
                f"the weights of {self.column} must name a level and must not be negative"
            )
        names = array([lit(name).cast("string") for name in self.weights])
        values = array([lit(float(value)) for value in self.weights.values()])
        return array_max(
            zip_with(
                names,
                values,
                lambda name, value: name.eqNullSafe(level).cast("int") * value,
            )
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as (cell, n_tokens, rate) rows.

    ``worst_miss`` is the maximum relative error across all targets in the last iteration.
    """

    columns: list[str]
    rates: DataFrame
    n_sweeps: int
    worst_miss: float


def word_count(text: Column | str) -> Column:
    """Count words to approximate the token count without a tokenizer. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def vocabulary_topic(text: Column | str, n_topics: int = 8) -> Column:
    """Bucket a text by the MinHash of its long words, as a proxy for topic labels in an unlabelled corpus.

    Texts that share more long words are more likely to share a bucket. Returns null if a text has no long words.
    """
    long_words = regexp_extract_all(text, lit(r"\p{L}{12,}"), 0)
    return pmod(
        array_min(transform(long_words, lambda word: xxhash64(word))), lit(n_topics)
    ).cast("int")


def _cell_key(columns: Sequence[str]) -> Column:
    return array([col(name).cast("string") for name in columns]).alias("cell")


def _with_level_sum(cells: DataFrame, dimension: int, value: Column) -> DataFrame:
    """Add ``level_sum``: the marginal sum of ``value`` over cells with the same level in ``dimension``."""
    with_level = cells.withColumn("level", F.slice("cell", dimension + 1, 1))
    return with_level.join(
        aggregate_by(with_level, ["level"], F.sum(value).alias("level_sum")), "level"
    ).drop("level")


def _with_token_targets(
    cells: MaterializedTable, targets: Sequence[MixtureTarget], token_budget: float
) -> DataFrame:
    """Add ``goals`` to (cell, n_tokens) rows: the target token count for the cell's level in each dimension."""
    cell_levels = cells.rows.selectExpr(
        "*", "posexplode(cell) AS (dimension, name)"
    ).selectExpr("cell", "n_tokens", "struct(dimension, name) AS level")
    n_tokens = F.sum("n_tokens")
    dimension = col("level.dimension")
    weight = array([target.weight(col("level.name"), n_tokens) for target in targets])[
        dimension
    ]
    level_weights = save(
        cell_levels.groupBy("level").agg(
            when(n_tokens > 0, weight).otherwise(0.0).alias("weight")
        ),
        **{
            f"total_{i}": F.sum(when(dimension == i, col("weight")))
            for i in range(len(targets))
        },
    )
    total_weight = array(
        [lit(level_weights.metrics[f"total_{i}"] or 1.0) for i in range(len(targets))]
    )[dimension]
    token_target = struct(
        dimension, (token_budget * col("weight") / total_weight).alias("tokens")
    )
    joined = cell_levels.join(level_weights.rows, "level")
    return joined.groupBy("cell", "n_tokens").agg(
        sort_array(collect_list(token_target))["tokens"].alias("goals")
    )


def fit_mixture(
    docs: DataFrame,
    targets: Sequence[MixtureTarget],
    budget_share: float,
    max_rate: float = 1.0,
    tolerance: float = 0.005,
    max_iter: int = 50,
) -> Mixture:
    """Fit per-cell sampling rates by raking. ``docs`` must contain ``n_tokens`` and the target columns.

    The token budget is ``budget_share`` times the corpus token count. Rates are capped at ``max_rate``, and a cap
    above 1 allows oversampling. When a cell is capped, the other cells in its level compensate. The share of a target
    level with no tokens is redistributed to the other levels. Iteration stops once every target is within
    ``tolerance``. Otherwise it stops with a warning, either after ``max_iter`` iterations or when the error plateaus
    because the targets are infeasible.
    """
    if not targets or budget_share <= 0 or max_rate <= 0 or max_iter < 1:
        raise ValueError(
            "a mixture needs a target, and a positive budget, highest rate and number of sweeps"
        )
    columns = [target.column for target in targets]
    token_counts = (
        docs.select(_cell_key(columns), "n_tokens")
        .groupBy("cell")
        .agg(expr("nvl(sum(n_tokens), 0) AS n_tokens"))
    )
    cells = save(token_counts, total=F.sum("n_tokens"))
    cell_targets = _with_token_targets(
        cells, targets, budget_share * (cells.metrics["total"] or 0)
    )
    cells = save(
        cell_targets.withColumn("factor", lit(float(budget_share))), spent=[cells]
    )

    rate = least("factor", lit(float(max_rate)))
    previous_error = float("inf")
    for n_iter in range(1, max_iter + 1):
        scaled_cells = cells.rows.withColumn("miss", lit(0.0))
        for dimension in range(len(targets)):
            scale = coalesce(try_divide(col("goals")[dimension], "level_sum"), lit(1.0))
            scaled_cells = _with_level_sum(
                scaled_cells, dimension, col("n_tokens") * rate
            ).select(
                "cell",
                "n_tokens",
                "goals",
                least(col("factor") * scale, lit(_MAX_FACTOR)).alias("factor"),
                greatest("miss", F.abs(scale - 1)).alias("miss"),
            )
        cells = save(scaled_cells, spent=[cells], worst=F.max("miss"), mean=avg("miss"))
        max_error = cells.metrics["worst"] or 0.0
        mean_error = cells.metrics["mean"] or 0.0
        if (
            max_error <= tolerance
            or abs(previous_error - mean_error) <= 4 * tolerance * mean_error
        ):
            break
        previous_error = mean_error
    if max_error > tolerance:
        logger.warning(
            "after %d sweeps, a target of the mixture is missed by %.1f%%",
            n_iter,
            100 * max_error,
        )
    rates = cells.rows.select("cell", "n_tokens", F.round(rate, 9).alias("rate"))
    return Mixture(columns, rates, n_iter, max_error)


def sample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add or replace the columns ``rate`` and ``copies`` (the number of times each document is sampled).

    The expected number of copies is ``rate``. Sampling hashes the seed and ``doc_id``, so it is deterministic across
    runs and task retries. Documents in cells not seen during fitting get rate 0.
    """
    uniform = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id"), 11) / 2**53
    rate = coalesce("rate", lit(0.0))
    keyed_docs = docs.drop("rate", "copies").select(
        struct("*").alias("row"), _cell_key(mixture.columns)
    )
    return keyed_docs.join(mixture.rates.select("cell", "rate"), "cell", "left").select(
        "row.*", rate.alias("rate"), floor(rate + uniform).cast("int").alias("copies")
    )
