"""Multi-source breadth-first search over an undirected multigraph.

Each level takes one join and one aggregation and is written once. A level's neighbours can only be in the
previous, current or next level, so an iteration never reads the rest of the visited set.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tripleloom.graph import Graph
from tripleloom.operators.adjacency import Adjacency
from tripleloom.operators.property_graph import decode, encode_edges, distinct_endpoints
from tripleloom.operators.relational import alike_together, add_dense_ids
from tripleloom.sources.scratch import (
    MaterializedTable,
    materialize,
    read_saved_tables,
    save,
)


@dataclass(frozen=True)
class Network:
    """An undirected multigraph, encoded with integer ids and materialized for repeated joins.

    ``ids`` is the (uri, id) dictionary, with ids assigned in term order. ``arcs`` has (v, w) and (w, v) for
    every edge except self-loops. Parallel edges are preserved because they form distinct paths.
    """

    ids: DataFrame
    arcs: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, vertices: DataFrame | None = None) -> "Network":
        """Build a network from (src, dst) edges.

        ``vertices`` defaults to the edge endpoints. If given, it must have distinct ``uri`` rows that cover them all.
        """
        ids = add_dense_ids(
            distinct_endpoints(edges) if vertices is None else vertices, "uri"
        )
        encoded = encode_edges(edges.select("src", "dst").where("src != dst"), ids)
        arcs = encoded.selectExpr("stack(2, src_id, dst_id, dst_id, src_id) AS (v, w)")
        return cls(ids, materialize(arcs.sortWithinPartitions("v")))

    @classmethod
    def of_links(cls, graph: Graph, sources: DataFrame | None = None) -> "Network":
        """Build a network from a graph's links. Every ``uri`` in ``sources`` is a vertex, even if it is isolated."""
        endpoints = graph.ignoring_repeats().link_ends()
        vertices = (
            endpoints if sources is None else endpoints.union(sources.select("uri"))
        )
        link_graph = replace(
            graph, rows=alike_together(graph.ignoring_repeats().links(), "p")
        )
        return cls.of(link_graph.edges(), vertices.distinct())

    def ids_of(self, terms: DataFrame) -> DataFrame:
        """Return the (uri, id) rows for the given ``uri`` values, materialized so Spark knows the result is small."""
        return materialize(self.ids.join(terms, "uri", "left_semi"))


def compute_bfs_levels(
    arcs: Adjacency, source_ids: DataFrame, with_parents: bool = False
) -> list[MaterializedTable]:
    """Return one (source, v, depth, sigma, parent) table per depth, starting at 0. The last table is empty.

    ``sigma`` is the number of shortest paths to v, stored as a double because it grows exponentially. ``parent`` is
    the smallest neighbour of v in the previous level, or null unless ``with_parents`` is set.
    """

    def parent_expr(name: str) -> str:
        return f"{name if with_parents else 'CAST(NULL AS bigint)'} AS parent"

    initial_frontier = source_ids.selectExpr(
        "id AS source", "id AS v", "0 AS depth", "1D AS sigma", parent_expr("id")
    )
    aggregates = [
        F.max("depth").alias("depth"),
        F.sum("sigma").alias("sigma"),
        F.min("parent").alias("parent"),
        F.max("visited").alias("visited"),
    ]
    levels = [save(initial_frontier)]
    while levels[-1].count:
        messages = arcs.follow(levels[-1].rows).selectExpr(
            "source", "w", "depth + 1", "sigma", parent_expr("v"), "false"
        )
        visited = read_saved_tables(levels[-2:]).selectExpr("*", "true AS visited")
        combined = visited.union(
            alike_together(messages.toDF(*visited.columns), "source")
        )
        next_frontier = (
            combined.groupBy("source", "v").agg(*aggregates).where("NOT visited")
        )
        levels.append(
            save(next_frontier.drop("visited").sortWithinPartitions("source", "v"))
        )
    return levels


def _run_bfs(
    network: Network, source_ids: DataFrame, with_parents: bool = False
) -> DataFrame:
    with Adjacency(network.arcs, "v") as arcs:
        return read_saved_tables(
            compute_bfs_levels(arcs, source_ids, with_parents)
        ).withColumnRenamed("v", "uri")


def bfs(network: Network, sources: DataFrame) -> DataFrame:
    """Return (source, uri, depth, sigma): the hop distance and shortest path count from each ``uri`` in ``sources``."""
    source_ids = network.ids_of(sources)
    reached = _run_bfs(network, source_ids).drop("parent")
    return decode(decode(reached, network.ids, "uri"), source_ids, "source")


def eccentricity(network: Network, sources: DataFrame) -> DataFrame:
    """Return (source, eccentricity, n_reached): each source's maximum depth and count of other reachable vertices."""
    source_ids = network.ids_of(sources)
    eccentricities = (
        _run_bfs(network, source_ids)
        .groupBy("source")
        .agg(F.max("depth").alias("eccentricity"), (count("*") - 1).alias("n_reached"))
    )
    return decode(eccentricities, source_ids, "source")


def bfs_trees(network: Network, roots: DataFrame) -> DataFrame:
    """Return (root, uri, depth, parent, n_children): a BFS spanning tree of each root's connected component.

    A vertex's parent is its first neighbour, in code point order, in the previous level. A root is its own parent.
    """
    root_ids = network.ids_of(roots)
    tree = _run_bfs(network, root_ids, with_parents=True).withColumnRenamed(
        "source", "root"
    )
    child_counts = (
        tree.where("depth > 0").groupBy("root", col("parent").alias("uri")).count()
    )
    tree_with_counts = tree.join(child_counts, ["root", "uri"], "left").select(
        "root", "uri", "depth", "parent", coalesce("count", lit(0)).alias("n_children")
    )
    return decode(
        decode(tree_with_counts, network.ids, "uri", "parent"), root_ids, "root"
    )
