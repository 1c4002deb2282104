"""Traversal, connected component and centrality queries over the links of the instance graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.operators import centrality, components, path_sampling, paths, traversal
from tripleloom.operators.relational import create_local_df
from tripleloom.operators.traversal import Network
from tripleloom.queries.inputs import Inputs, term

TREE_ROOT = term(":university/0")
PREREQUISITE = term(":prerequisite")


def _load_network_and_landmarks(
    spark: SparkSession, data_dir: str
) -> tuple[Network, DataFrame]:
    inputs = Inputs(spark, data_dir)
    landmarks = inputs.table("landmarks")
    return Network.of_links(inputs.graph(), landmarks), landmarks


def landmark_bfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop distance and shortest-path count from each landmark to every reachable resource."""
    return traversal.bfs(
        *_load_network_and_landmarks(spark, data_dir)
    ).withColumnRenamed("source", "landmark")


def landmark_eccentricity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eccentricity and number of reachable resources for each landmark."""
    return traversal.eccentricity(
        *_load_network_and_landmarks(spark, data_dir)
    ).withColumnRenamed("source", "landmark")


def source_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landmark's contribution to the betweenness centrality of every reachable resource."""
    dependencies = centrality.compute_source_dependencies(
        *_load_network_and_landmarks(spark, data_dir)
    )
    return dependencies.withColumnRenamed("source", "landmark")


def landmark_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weighted, directed shortest paths from each landmark, with higher costs for popular resources."""
    inputs = Inputs(spark, data_dir)
    edges = paths.weigh_by_popularity(inputs.graph().edges())
    return paths.shortest_paths(edges, inputs.table("landmarks")).withColumnRenamed(
        "source", "landmark"
    )


def bfs_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a BFS spanning tree of the connected component containing ``TREE_ROOT``."""
    root = create_local_df(spark, [(TREE_ROOT,)], "uri string")
    return traversal.bfs_trees(
        Network.of_links(Inputs(spark, data_dir).graph(), root), root
    ).drop("root")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource with the label and size of its connected component."""
    graph = Inputs(spark, data_dir).graph()
    return components.connected_components(
        Network.of(graph.ignoring_repeats().edges(), graph.resources())
    )


def subgraph_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact betweenness centrality on the course prerequisite subgraph."""
    return centrality.betweenness(
        Inputs(spark, data_dir).graph().where(col("p") == PREREQUISITE).edges()
    )


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normalized betweenness centrality of each linked resource to within 0.05."""
    return path_sampling.approx_betweenness(
        Network.of_links(Inputs(spark, data_dir).graph()), error=0.05
    )
