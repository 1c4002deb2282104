"""Queries that represent the graph as vertex and edge tables."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.graph import SPO
from tripleloom.jobs import loading
from tripleloom.operators import property_graph
from tripleloom.operators.statistics import CLASS_EDGE_COLUMNS
from tripleloom.queries.inputs import TYPE, Inputs


def resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense ID to each resource, ordered by term."""
    return property_graph.resource_ids(Inputs(spark, data_dir).graph())


def instance_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resource with its classes and literal properties."""
    return property_graph.instance_vertices(Inputs(spark, data_dir).graph())


def instance_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link with its endpoints encoded as dense IDs."""
    graph = Inputs(spark, data_dir).graph()
    edges = property_graph.encode_edges(
        graph.edges(), property_graph.resource_ids(graph)
    )
    return edges.select("src_id", "p", "dst_id")


def symmetrize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link in both directions, for undirected graph algorithms."""
    return property_graph.symmetrize(Inputs(spark, data_dir).graph().edges())


def vertices_to_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested vertex table, then reconstruct the type and literal triples from that table alone."""
    inputs = Inputs(spark, data_dir)
    vertices = property_graph.build_vertex_table(inputs.graph())
    return property_graph.vertices_to_triples(
        inputs.output().write(loading.VERTICES, vertices), TYPE
    )


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vertex and edge tables, then read back each edge with its endpoint attributes."""
    inputs = Inputs(spark, data_dir)
    return property_graph.triplets(
        *loading.store_instance_graph(inputs.output(), inputs.graph())
    )


def build_instance_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and load the raw dump, then return its ``triplets``."""
    inputs = Inputs(spark, data_dir)
    vertices, edges = loading.build_instance_graph(
        inputs.output(), lambda: inputs.table("dump_lines"), TYPE
    )
    return property_graph.triplets(vertices, edges)


def build_schema_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw schema file into class and edge tables, then read back each edge with decoded endpoints."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output()
    schema = (
        loading.load_lines(folder, lambda: inputs.text_lines("schema_lines"))
        .select(SPO)
        .toDF(*CLASS_EDGE_COLUMNS)
    )
    classes, edges = loading.store_schema_graph(folder, schema)
    encoded_edges = edges.selectExpr(
        "src_id AS src", "p", "dst_id AS dst", "src_id", "dst_id", "weight"
    )
    return property_graph.decode(encoded_edges, classes, "src", "dst")
