"""The read footprint of a routed workload on a layout.

A pattern *selects* the fragments that match its home partition and predicate. A null home matches all partitions,
and a variable predicate matches all predicates. Query logs are repetitive, so queries with the same selectors are
grouped before the selectors are expanded into fragments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from tripleloom.functions.terms import constant_or_null
from tripleloom.operators.relational import aggregate_by
from tripleloom.sources.scratch import materialize

FRAGMENT_KEYS = ["partition_no", "p"]


def selector(partition_no: Column, p: Column) -> Column:
    """Build a join key in which null represents a wildcard. Unlike plain columns, struct fields compare null-safely."""
    return struct(
        partition_no.cast("int").alias("partition_no"), p.cast("string").alias("p")
    )


def _route_selector() -> Column:
    return selector(col("partition_no"), constant_or_null(col("p")))


def explode_selectors(fragments: DataFrame) -> DataFrame:
    """Explode each (partition_no, p, n_triples) fragment into four rows, one per ``selector`` that matches it."""
    wildcard = lit(None)
    selectors = [
        selector(part, p)
        for part in (col("partition_no"), wildcard)
        for p in (col("p"), wildcard)
    ]
    return fragments.withColumn("selector", explode(array(selectors)))


def sum_rows_by_selector(fragments: DataFrame) -> DataFrame:
    """Return (selector, fragment_rows): the total row count of the fragments that each selector matches."""
    return aggregate_by(
        explode_selectors(fragments),
        ["selector"],
        F.sum("n_triples").alias("fragment_rows"),
    )


def with_fragment_rows(routes: DataFrame, fragments: DataFrame) -> DataFrame:
    """Add ``fragment_rows`` to routes, based on their ``partition_no`` and pattern predicate ``p``."""
    joined = routes.withColumn("selector", _route_selector()).join(
        sum_rows_by_selector(fragments), "selector", "left"
    )
    return joined.select(
        *routes.columns, coalesce("fragment_rows", lit(0)).alias("fragment_rows")
    )


def _aggregate_routes_by_query(routes: DataFrame) -> DataFrame:
    return routes.groupBy("query_id").agg(
        count("*").cast("int").alias("n_patterns"),
        sort_array(collect_set(_route_selector())).alias("selectors"),
        bool_and(isnotnull("partition_no")).alias("indexed"),
    )


def _fragments_read(groups: DataFrame, fragments: DataFrame) -> DataFrame:
    selected = groups.withColumn("selector", explode("selectors")).join(
        explode_selectors(fragments), "selector"
    )
    return selected.drop("selector").distinct()


def workload_footprint(routes: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return (query_id, n_patterns, n_fragments, rows_read, indexed), counting each fragment once per query."""
    queries = materialize(_aggregate_routes_by_query(routes))
    totals = aggregate_by(
        _fragments_read(queries.select("selectors").distinct(), fragments),
        ["selectors"],
        count("*").alias("n_fragments"),
        F.sum("n_triples").alias("rows_read"),
    )
    return (
        queries.join(totals, "selectors", "left")
        .fillna(0, ["n_fragments", "rows_read"])
        .select("query_id", "n_patterns", "n_fragments", "rows_read", "indexed")
    )


def fragment_demand(routes: DataFrame, fragments: DataFrame) -> DataFrame:
    """Add read statistics to every fragment: ``n_queries``, ``n_indexed_queries`` and total ``rows_loaded``."""
    reads = _fragments_read(
        _aggregate_routes_by_query(routes).groupBy("selectors", "indexed").count(),
        fragments,
    )
    read_counts = reads.groupBy(FRAGMENT_KEYS).agg(
        F.sum("count").alias("n_queries"),
        F.sum(when(col("indexed"), col("count"))).alias("n_indexed_queries"),
    )
    return (
        fragments.join(read_counts, FRAGMENT_KEYS, "left")
        .fillna(0, ["n_queries", "n_indexed_queries"])
        .withColumn("rows_loaded", col("n_triples") * col("n_queries"))
    )
