"""Approximate graph statistics in bounded memory, using mergeable sketches built before any shuffle."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tripleloom.graph import Graph
from tripleloom.operators.relational import aggregate_by
from tripleloom.operators.statistics import CLASS_EDGE_COLUMNS, degrees, lift_links
from tripleloom.sources.scratch import materialize

# A frequent-items sketch that tracks m items overcounts by at most this factor * total / m.
_FREQUENT_ITEMS_ERROR = 2.625
_MERGE_FAN_IN = 256


def approx_edge_cardinalities(graph: Graph, lg_k: int = 14) -> DataFrame:
    """Return (src, p, dst, n_links, est_objects): exact link counts and HyperLogLog estimates of distinct objects.

    A sketch has ``2 ** lg_k`` registers; the default gives a standard error below 1%.
    """
    estimates = aggregate_by(
        lift_links(graph).withColumn("o", xxhash64("o")),
        CLASS_EDGE_COLUMNS,
        count("*").alias("n_links"),
        hll_sketch_estimate(hll_sketch_agg("o", lg_k)).alias("estimate"),
    )
    return estimates.select(
        *CLASS_EDGE_COLUMNS,
        "n_links",
        least("estimate", "n_links").alias("est_objects"),
    )


def approx_hubs(graph: Graph, share: float = 0.001) -> DataFrame:
    """Return (uri, est_ends) for resources that account for at least ``share`` of all link endpoints, in one pass.

    Duplicate rows are counted, as they are in a join. There are no false negatives, nothing below ``share / 2`` is
    reported, and counts are overestimated by at most ``share / 4`` of the total.
    """
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    # Merge in two stages so the final task does not receive one sketch per input split. The final stage
    # has a grouping key so that an empty graph yields no row, since Spark cannot combine zero sketches.
    sketch = (
        graph.ignoring_repeats()
        .link_ends()
        .withColumn("tier", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("tier")
        .agg(
            expr(f"approx_top_k_accumulate(uri, {capacity}) AS sketch"),
            count("*").alias("n_ends"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("n_ends").alias("n_ends"),
        )
    )
    frequent_items = sketch.selectExpr(
        "n_ends",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (uri, est_ends)",
    )
    return frequent_items.where(col("est_ends") >= 0.75 * share * col("n_ends")).drop(
        "n_ends"
    )


def approx_degree_quantiles(
    graph: Graph, quantiles: Mapping[str, float], rank_error: float = 1e-4
) -> DataFrame:
    """Return each class's linked instance count (``n_instances``) and one column per named degree quantile."""
    estimates = percentile_approx(
        "degree", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    per_class = aggregate_by(
        degrees(graph).join(graph.types(), "uri"),
        ["cls"],
        count("*").alias("n_instances"),
        estimates.alias("estimates"),
    )
    quantile_cols = [
        col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return per_class.select("cls", "n_instances", *quantile_cols)


def approx_neighbourhood_sizes(graph: Graph, hops: int = 2, lg_k: int = 9) -> DataFrame:
    """Return (uri, est_size): the estimated number of resources within ``hops`` undirected links, including uri.

    Implements HyperANF (Boldi, Rosa and Vigna, 2011). Each hop sends one sketch of at most ``2 ** lg_k``
    registers along each link, so paths through a hub cost no more than any others.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    # Resources are shuffled as 64-bit hashes. A rare collision merges two neighbourhoods, which only adds to the error.
    graph = graph.ignoring_repeats()
    resources = materialize(
        graph.link_ends().distinct().withColumn("v", xxhash64("uri"))
    )
    arcs = graph.links().selectExpr(
        "stack(2, xxhash64(s), xxhash64(o), xxhash64(o), xxhash64(s)) AS (v, w)"
    )
    sketches = (
        arcs.union(resources.select("v", "v"))
        .groupBy("v")
        .agg(hll_sketch_agg("w", lg_k).alias("ball"))
    )
    for _ in range(hops - 1):
        messages = arcs.join(materialize(sketches).withColumnRenamed("v", "w"), "w")
        sketches = messages.groupBy("v").agg(hll_union_agg("ball").alias("ball"))
    return resources.join(
        sketches.select("v", hll_sketch_estimate("ball").alias("est_size")), "v"
    ).drop("v")
