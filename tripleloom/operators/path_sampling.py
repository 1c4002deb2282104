"""Approximate betweenness centrality by sampling shortest paths.

The fraction of uniformly sampled shortest paths that pass through a vertex estimates its normalized betweenness,
and the required sample size does not depend on the size of the graph (Riondato and Kornaropoulos, 2016).

Each path is found by bidirectional BFS, always expanding the side with fewer arcs to traverse (Borassi and
Natale, 2016), until an edge connects the two frontiers. That edge is looked up only from its lower-degree
endpoint. A side that has reached a hub therefore waits for the other, and few searches ever expand a hub.

All searches share one table of (pair, side, v, in_front, degree, sigma, path), which holds the last two levels
of each side. ``path`` is sampled uniformly from the ``sigma`` shortest paths to v and excludes the start vertex.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    least,
    lit,
    size,
)

from tripleloom.operators.adjacency import Adjacency
from tripleloom.operators.relational import broadcast_if_small
from tripleloom.operators.traversal import Network
from tripleloom.sources.scratch import materialize, read_saved_tables, save

logger = logging.getLogger(__name__)


def sample_size(error: float, failure_probability: float, max_hops: int) -> int:
    """Return the path count that keeps all estimates within ``error``, if no shortest path exceeds ``max_hops``."""
    vc_dimension = max(1, max_hops - 1).bit_length()
    return math.ceil(
        0.5 / error**2 * (vc_dimension + math.log(1 / failure_probability))
    )


def _weighted_sample_sql(value: str, weight: str, seed: int) -> str:
    """Build a SQL aggregate that samples one (pair, v, w) row's value, with probability proportional to its weight."""
    uniform = f"(shiftrightunsigned(xxhash64({seed}, pair, v, w), 12) + 0.5D) / {2**52}"
    return f"min_by({value}, -ln({uniform}) / ({weight}))"


def _with_degrees(network: Network) -> tuple[DataFrame, DataFrame]:
    """Return the (v, degree) and (v, w, n_parallel, v_degree, w_degree) tables.

    Edges are stored in one direction and symmetrized on read.
    """
    edge_counts = (
        network.arcs.where("v < w")
        .groupBy("v", "w")
        .agg(count("*").alias("n_parallel"))
    )
    deduped = save(edge_counts.sortWithinPartitions("v"))
    endpoints = deduped.rows.selectExpr("stack(2, v, w) AS v")
    degrees = materialize(endpoints.groupBy("v").agg(count("*").alias("degree")))
    v_degrees, w_degrees = (
        broadcast_if_small(degrees.toDF(end, f"{end}_degree")) for end in "vw"
    )
    edges = save(
        deduped.rows.join(v_degrees, "v")
        .join(w_degrees, "w")
        .sortWithinPartitions("v"),
        spent=[deduped],
    ).rows
    symmetrize_sql = "stack(2, v, w, v_degree, w_degree, w, v, w_degree, v_degree) AS (v, w, v_degree, w_degree)"
    return degrees, edges.selectExpr("n_parallel", symmetrize_sql)


def _init_searches(
    degrees: DataFrame, n_vertices: int, n_pairs: int, seed: int
) -> DataFrame:
    pairs = degrees.sparkSession.range(n_pairs).selectExpr(
        "id AS pair",
        f"pmod(xxhash64({seed}, id, 0), {n_vertices}) AS one_end",
        f"pmod(xxhash64({seed}, id, 1), {n_vertices - 1}) + 1 AS offset",
    )
    endpoints = pairs.selectExpr(
        "pair",
        f"stack(2, 0, one_end, 1, (one_end + offset) % {n_vertices}) AS (side, v)",
    )
    return endpoints.join(degrees, "v").selectExpr(
        "*", "true AS in_front", "1D AS sigma", "CAST(array() AS array<bigint>) AS path"
    )


def _sample_meeting_paths(
    searches: DataFrame, oriented_arcs: Adjacency, seed: int
) -> DataFrame:
    """Return (pair, path): the interior vertices of a sampled shortest path, for pairs with adjacent frontiers."""
    frontiers = searches.where("in_front")
    opposite = frontiers.selectExpr(
        "pair", "1 - side AS side", "v AS w", "sigma AS w_sigma", "path AS w_path"
    )
    path = _weighted_sample_sql(
        "concat(path, w_path)", "sigma * n_parallel * w_sigma", seed
    )
    return (
        oriented_arcs.follow(frontiers)
        .join(opposite, ["pair", "side", "w"])
        .groupBy("pair")
        .agg(expr(path).alias("path"))
    )


def _expand_frontiers(
    searches: DataFrame, completed_pairs: DataFrame, arcs: Adjacency, seed: int
) -> DataFrame:
    """Expand each unfinished search by one level, on the side whose frontier has the lower total degree.

    Pairs with an empty frontier are disconnected and are dropped.
    """
    degree_sums = [
        f"sum(degree) FILTER (WHERE in_front AND side = {side})" for side in (0, 1)
    ]
    next_sides = searches.groupBy("pair").agg(
        expr(f"int({degree_sums[1]} < {degree_sums[0]}) AS turn")
    )
    next_sides = next_sides.dropna().join(completed_pairs, "pair", "left_anti")

    def filter_by_side(side: str) -> DataFrame:
        # Safe to broadcast: there is at most one row per sampled pair, and the sample size is fixed.
        return searches.join(
            broadcast(next_sides.selectExpr("pair", f"{side} AS side")),
            ["pair", "side"],
            "left_semi",
        )

    active_side = filter_by_side("turn")
    idle_side = filter_by_side("1 - turn")
    frontier = active_side.where("in_front")
    next_frontier = (
        arcs.follow(frontier)
        .groupBy("w", "pair", "side", "w_degree")
        .agg(
            expr("sum(sigma * n_parallel) AS sigma"),
            expr(f"{_weighted_sample_sql('path', 'sigma * n_parallel', seed)} AS path"),
        )
        .selectExpr(
            "pair",
            "side",
            "w AS v",
            "w_degree AS degree",
            "sigma",
            "array_append(path, w) AS path",
        )
        .join(active_side, ["v", "pair", "side"], "left_anti")
        .withColumn("in_front", lit(True))
    )
    return idle_side.unionByName(
        frontier.withColumn("in_front", lit(False))
    ).unionByName(next_frontier)


def approx_betweenness(
    network: Network,
    error: float = 0.05,
    failure_probability: float = 0.01,
    max_hops: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return (uri, est_bc): the estimated normalized betweenness of each vertex.

    All estimates are within ``error`` with probability at least ``1 - failure_probability``. ``max_hops`` only
    determines the sample size; longer paths are still fully traversed, with a warning. Results are deterministic
    for a given seed, and a vertex that lies on no shortest path gets exactly 0.
    """
    n_vertices = network.ids.count()
    if n_vertices < 3:
        return network.ids.select("uri", lit(0.0).alias("est_bc"))

    degrees, arcs = _with_degrees(network)

    # Pairs are sampled from all vertices, but a vertex's betweenness is normalized by the pairs that exclude it.
    scale = n_vertices / (n_vertices - 2)
    n_pairs = sample_size(error / scale, failure_probability, max_hops)
    searches = save(_init_searches(degrees, n_vertices, n_pairs, seed))
    samples = []
    with (
        Adjacency(
            arcs.where("v_degree < w_degree OR (v_degree = w_degree AND v < w)"), "v"
        ) as oriented_arcs,
        Adjacency(arcs.where("w_degree > 1"), "v") as non_leaf_arcs,
    ):
        while searches.count or not samples:
            samples.append(
                save(
                    _sample_meeting_paths(searches.rows, oriented_arcs, seed),
                    n_between=F.max(size("path")),
                )
            )
            searches = save(
                _expand_frontiers(searches.rows, samples[-1].rows, non_leaf_arcs, seed),
                spent=[searches],
            )
    if (
        hops := 1 + max(paths.metrics["n_between"] or 0 for paths in samples)
    ) > max_hops:
        logger.warning(
            "a sampled path has %d hops, so the error bound needs a max_hops of at least that",
            hops,
        )

    path_counts = (
        read_saved_tables(samples)
        .select(explode("path").alias("id"))
        .groupBy("id")
        .count()
    )
    estimate = least(coalesce("count", lit(0)) * (scale / n_pairs), lit(1.0))
    return network.ids.join(path_counts, "id", "left").select(
        "uri", estimate.alias("est_bc")
    )
