"""Evaluate all variable-predicate patterns in a query log in one batch, scanning only the required fragments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, isnull, lit, struct, when

from tripleloom.functions.terms import is_variable
from tripleloom.graph import SPO, Graph
from tripleloom.jobs.planning import collect_fragment_names
from tripleloom.layout import Layout
from tripleloom.operators.relational import aggregate_by, fits_broadcast
from tripleloom.operators.replay import count_log_answers
from tripleloom.operators.sieve import Sieve
from tripleloom.plans.pruning import LOOKUP_KEYS, listed_fragments, with_lookup_terms
from tripleloom.plans.routing import PATTERN_COLUMNS
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import materialize
from tripleloom.sources.tables import Table

# A pattern without a lookup term requires a full scan, indicated by a null ``fragments`` value.
LOOKUP_PLANS = Table(
    "lookup_plans",
    "query_id bigint, pattern_no int, s string, p string, o string, lookup_term string, fragments array<string>, "
    "n_fragments bigint, rows_read bigint",
)


def _build_lookup_plans(
    patterns: DataFrame, fragments: DataFrame, layout: Layout
) -> DataFrame:
    totals = expr(
        "struct(count(*) AS n_fragments, coalesce(sum(n_triples), 0) AS rows_read) AS totals"
    )
    lookup_stats = aggregate_by(
        fragments, LOOKUP_KEYS, totals, collect_fragment_names().alias("fragments")
    )
    is_full_scan = isnull("lookup_term")
    layout_totals = layout.fragment_sizes().agg(totals).scalar()
    return (
        patterns.join(lookup_stats, LOOKUP_KEYS, "left")
        .withColumn(
            "totals", when(is_full_scan, layout_totals).otherwise(col("totals"))
        )
        .withColumn("fragments", when(~is_full_scan, coalesce("fragments", array())))
        .withColumn("query_id", col("query_id").cast("long"))
        .select("*", "totals.*")
        .fillna(0, ["n_fragments", "rows_read"])
    )


def _read_planned_triples(fragments: DataFrame, layout: Layout) -> Graph:
    """Read the triples matching each lookup term, scanning only the fragment folders listed for it."""
    # Safe to collect on the driver: these folders are a subset of those Spark would list for a full scan.
    triples = layout.scan_folders(
        map(
            tuple, fragments.select("partition_no", "pkey").distinct().toLocalIterator()
        )
    )
    endpoints = triples.selectExpr(
        "*", "stack(2, s, true, o, false) AS (lookup_term, as_subject)"
    )
    if not fits_broadcast(fragments):
        endpoints = Sieve.of(fragments.select(LOOKUP_KEYS)).narrow(endpoints)
    return Graph(
        endpoints.join(
            fragments, [*LOOKUP_KEYS, "partition_no", "p"], "left_semi"
        ).select(SPO),
        layout.type_predicate,
    )


def _count_pattern_matches(graph: Graph, plans: DataFrame) -> DataFrame:
    """Return (s, p, o, result_count) for each distinct pattern in ``plans``."""
    single_pattern_queries = plans.select(
        struct(SPO).alias("query_id"), lit(0).alias("pattern_no"), *SPO
    )
    return count_log_answers(graph, single_pattern_queries).select(
        "query_id.*", "result_count"
    )


def answer_variable_predicates(layout: Layout, query_log: DataFrame) -> DataFrame:
    """Count the matches of each variable-predicate pattern in a query log.

    Returns (query_id, pattern_no, lookup_term, n_fragments, rows_read, result_count). Each pattern is counted
    independently, and its count covers the whole graph. The fragments it scans are recorded in ``LOOKUP_PLANS``
    alongside the layout; see ``plans.pruning`` for how they are selected.
    """
    spark = layout.spark
    layout.ensure_lookups()
    patterns = materialize(
        with_lookup_terms(
            query_log.where(is_variable("p")).select(PATTERN_COLUMNS).distinct(), layout
        )
    )
    fragments = listed_fragments(patterns, layout)
    plans = layout.folder.write(
        LOOKUP_PLANS, _build_lookup_plans(patterns, fragments, layout)
    )
    pruned_counts, full_scan_counts = run_concurrently(
        spark,
        lambda: _count_pattern_matches(
            _read_planned_triples(fragments, layout),
            plans.where("lookup_term IS NOT NULL"),
        ),
        lambda: _count_pattern_matches(
            layout.graph(), plans.where("lookup_term IS NULL")
        ),
    )
    results = plans.join(materialize(pruned_counts.union(full_scan_counts)), SPO)
    return results.select(
        "query_id",
        "pattern_no",
        "lookup_term",
        "n_fragments",
        "rows_read",
        "result_count",
    )
