"""Ingest raw statements, and persist a graph or schema as vertex and edge tables.

All functions skip tables that are already fully written to the target folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from tripleloom.functions.terms import RDF_TYPE
from tripleloom.graph import SPO, Graph
from tripleloom.operators.property_graph import (
    encode_edges,
    distinct_endpoints,
    resource_ids,
    build_vertex_table,
)
from tripleloom.operators.relational import add_dense_ids
from tripleloom.sources.ntriples import ACCEPTED, REJECTED, SKIPPED, parse_lines
from tripleloom.sources.tables import Table, TableFolder

# A single scan writes both partitions: status=accepted is the triple table, status=rejected the quarantine.
STATEMENTS = Table(
    "statements",
    "s string, p string, o string, file_name string, line string, reason string, n_lines bigint, status string",
    ("status",),
)
VERTICES = Table(
    "vertices",
    "uri string, piece int, id bigint, n_literals bigint, types array<string>, "
    "labels array<struct<p: string, o: string>>",
)
EDGES = Table("edges", "src_id bigint, p string, dst_id bigint")
CLASSES = Table("classes", "uri string, id bigint")
CLASS_EDGES = Table(
    "class_edges", "src_id bigint, p string, dst_id bigint, weight double"
)


def _count_parsed_lines(parsed: DataFrame) -> DataFrame:
    quarantine_cols = [
        when(col("status") == REJECTED, col(name)).alias(name)
        for name in ("file_name", "line")
    ]
    return (
        parsed.where(col("status") != SKIPPED)
        .groupBy(*SPO, *quarantine_cols, "reason", "status")
        .agg(count("*").alias("n_lines"))
        # This sort order greatly improves compression, both in the output files and in downstream shuffles.
        .sortWithinPartitions("status", "p", "s")
    )


def load_lines(folder: TableFolder, read_lines: Callable[[], DataFrame]) -> DataFrame:
    """Parse (file_name, line) rows, quarantine malformed lines and return the result of ``read_loaded_triples``.

    ``read_lines`` is called only if the folder has not been loaded yet.
    """
    folder.ensure(STATEMENTS, lambda: _count_parsed_lines(parse_lines(read_lines())))
    return read_loaded_triples(folder)


def load_rows(folder: TableFolder, df: DataFrame) -> DataFrame:
    """Load a DataFrame of three term columns, like ``load_lines``. Rows with a null term are quarantined."""
    is_complete = expr("s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL")
    parsed = df.toDF(*SPO).withColumns(
        {
            "file_name": lit(None).cast("string"),
            "line": lit(None).cast("string"),
            "reason": when(~is_complete, "null term"),
            "status": when(is_complete, ACCEPTED).otherwise(REJECTED),
        }
    )
    folder.ensure(STATEMENTS, lambda: _count_parsed_lines(parsed))
    return read_loaded_triples(folder)


def read_loaded_triples(folder: TableFolder) -> DataFrame:
    """Read the distinct triples of a loaded folder with their occurrence counts, as (s, p, o, n_lines)."""
    return (
        folder.read(STATEMENTS).where(col("status") == ACCEPTED).select(*SPO, "n_lines")
    )


def read_quarantined_lines(folder: TableFolder) -> DataFrame:
    """Read the lines rejected during loading, as (file_name, line, reason, n_lines)."""
    return (
        folder.read(STATEMENTS)
        .where(col("status") == REJECTED)
        .select("file_name", "line", "reason", "n_lines")
    )


def store_instance_graph(
    folder: TableFolder, graph: Graph
) -> tuple[DataFrame, DataFrame]:
    """Persist and return the ``VERTICES`` and ``EDGES`` tables of a graph."""
    vertices = folder.ensure(
        VERTICES, lambda: build_vertex_table(graph, resource_ids(graph))
    )
    return vertices, folder.ensure(
        EDGES, lambda: encode_edges(graph.edges(), vertices.where("piece = 0"))
    )


def build_instance_graph(
    folder: TableFolder,
    read_lines: Callable[[], DataFrame],
    type_predicate: str = RDF_TYPE,
) -> tuple[DataFrame, DataFrame]:
    """Load raw lines and run ``store_instance_graph``. The input is not read if both tables are already complete."""
    if folder.has(VERTICES) and folder.has(EDGES):
        return folder.read(VERTICES), folder.read(EDGES)
    triples = load_lines(folder, read_lines).select(SPO)
    return store_instance_graph(
        folder, Graph(triples, type_predicate, has_repeats=False)
    )


def store_schema_graph(
    folder: TableFolder, schema: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Persist and return ``CLASSES`` and ``CLASS_EDGES`` for a (src, p, dst) schema, with weights initialized to 0."""
    classes = folder.ensure(
        CLASSES, lambda: add_dense_ids(distinct_endpoints(schema), "uri")
    )
    return classes, folder.ensure(
        CLASS_EDGES,
        lambda: encode_edges(schema, classes).withColumn("weight", lit(0.0)),
    )
