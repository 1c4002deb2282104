"""Exact betweenness centrality of undirected multigraphs (Brandes, 2001)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide

from tripleloom.operators.adjacency import Adjacency
from tripleloom.operators.components import component_labels
from tripleloom.operators.property_graph import decode
from tripleloom.operators.relational import alike_together
from tripleloom.operators.traversal import Network, compute_bfs_levels
from tripleloom.sources.scratch import MaterializedTable, read_saved_tables, save

# Budget of (source, vertex) rows in scratch space per batch of searches, at roughly 20 bytes each.
STATE_ROWS = 10_000_000_000


def _accumulate(arcs: Adjacency, source_ids: DataFrame) -> list[MaterializedTable]:
    """Run BFS, then back-propagate dependencies, returning one (source, v, sigma, delta) table per depth."""
    levels = compute_bfs_levels(arcs, source_ids)
    # Exclude the sources themselves. If they reach no other vertex, the empty last level gives an empty result.
    deepest, *upper_levels = reversed(levels[1:-1] or levels[-1:])
    agg_exprs = [
        F.max("sigma").alias("sigma"),
        expr("max(sigma) * sum(share) AS delta"),
    ]
    deltas = [save(deepest.rows.selectExpr("source", "v", "sigma", "0D AS delta"))]
    for level in upper_levels:
        shares = arcs.follow(deltas[-1].rows).selectExpr(
            "source", "w", "0D AS none", "(1 + delta) / sigma AS share"
        )
        vertices = level.rows.selectExpr("source", "v", "sigma", "0D AS share")
        aggregated = (
            vertices.union(alike_together(shares, "source"))
            .groupBy("source", "v")
            .agg(*agg_exprs)
        )
        deltas.append(
            save(aggregated.where("sigma > 0").sortWithinPartitions("source", "v"))
        )
    for level in levels:
        level.discard()
    return deltas


def compute_source_dependencies(network: Network, sources: DataFrame) -> DataFrame:
    """Return (source, uri, delta) for every other vertex reachable from each source.

    ``delta`` is the fraction of shortest paths from the source that pass through uri, summed over all other targets.
    """
    source_ids = network.ids_of(sources)
    with Adjacency(network.arcs, "v") as arcs:
        deltas = read_saved_tables(_accumulate(arcs, source_ids)).selectExpr(
            "source", "v AS uri", "delta"
        )
    return decode(decode(deltas, network.ids, "uri"), source_ids, "source")


def _estimate_num_batches(
    network: Network, n_vertices: int, max_state_rows: int
) -> int:
    """Estimate the number of batches needed to stay within ``max_state_rows``.

    A search stores one row per vertex of its component, so component sizes are computed unless the worst case fits.
    """
    if n_vertices**2 <= max_state_rows:
        return 1
    component_sizes = component_labels(network.arcs).groupBy("label").count()
    return math.ceil(
        (component_sizes.agg(F.sum(F.pow("count", 2))).first()[0] or 1) / max_state_rows
    )


def betweenness(edges: DataFrame, max_state_rows: int = STATE_ROWS) -> DataFrame:
    """Return (uri, raw_bc) for every endpoint of the (src, dst) edges, across all components.

    ``raw_bc`` is the fraction of shortest paths through uri, summed over unordered pairs of other vertices. A
    level-synchronous BFS runs from every vertex, in as few batches as ``max_state_rows`` allows.
    """
    network = Network.of(edges)
    totals = save(network.ids.selectExpr("id AS v", "0D AS credit"))
    n_batches = _estimate_num_batches(network, totals.count, max_state_rows)
    with Adjacency(network.arcs, "v") as arcs:
        for batch_no in range(n_batches):
            deltas = _accumulate(
                arcs, network.ids.where(col("id") % n_batches == batch_no)
            )
            contributions = totals.rows.union(
                read_saved_tables(deltas).select("v", "delta")
            )
            totals = save(
                contributions.groupBy("v").agg(F.sum("credit").alias("credit")),
                spent=[totals, *deltas],
            )
    # Halve the totals because each pair was counted once from each endpoint.
    return decode(
        totals.rows.selectExpr("v AS uri", "credit / 2 AS raw_bc"), network.ids, "uri"
    )


def normalize_betweenness(scores: DataFrame, directed: bool = False) -> DataFrame:
    """Add ``bc``: ``raw_bc`` divided by the number of pairs of other vertices, or 0.0 if there are none."""
    n = count("*").cast("double")
    n_pairs = scores.agg((n - 1) * (n - 2) / (1 if directed else 2)).scalar()
    return scores.withColumn("bc", coalesce(try_divide("raw_bc", n_pairs), lit(0.0)))
