"""Property graph representation: vertex and edge tables with dense integer ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripleloom.functions.terms import RDF_TYPE
from tripleloom.graph import Graph
from tripleloom.operators.relational import (
    aggregate_by,
    alike_together,
    add_dense_ids,
    fits_broadcast,
    broadcast_if_small,
    union_all,
)
from tripleloom.sources.scratch import materialize

LABELS_PER_ROW = 10_000


def resource_ids(graph: Graph) -> DataFrame:
    """Return (uri, id), numbering resources from 0 in code point order."""
    return add_dense_ids(graph.resources(), "uri")


def distinct_endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints of (src, dst) edges as a ``uri`` column."""
    return edges.select(explode(array("src", "dst")).alias("uri")).distinct()


def encode_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with ``src_id`` and ``dst_id`` from a (uri, id) dictionary."""
    for endpoint in ("src", "dst"):
        dictionary = ids.select(
            col("uri").alias(endpoint), col("id").alias(f"{endpoint}_id")
        )
        edges = edges if fits_broadcast(dictionary) else alike_together(edges)
        edges = edges.join(broadcast_if_small(dictionary), endpoint).drop(endpoint)
    return edges


def decode(df: DataFrame, ids: DataFrame, *id_cols: str) -> DataFrame:
    """Replace the ids in ``id_cols`` with their terms from a (uri, id) dictionary."""
    decoded = df
    for id_col in id_cols:
        dictionary = ids.select(col("id").alias(id_col), col("uri").alias("term"))
        decoded = (
            decoded.join(broadcast_if_small(dictionary), id_col)
            .drop(id_col)
            .withColumnRenamed("term", id_col)
        )
    return decoded.select(df.columns)


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return every (src, dst) edge in both directions, with a ``reversed`` flag. Parallel edges are preserved."""
    directions = array(
        struct("src", "dst", lit(False).alias("reversed")),
        struct(
            col("dst").alias("src"),
            col("src").alias("dst"),
            lit(True).alias("reversed"),
        ),
    )
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(*other_cols, inline(directions)).select(
        *edges.columns, "reversed"
    )


def _labels(graph: Graph) -> DataFrame:
    return graph.literals().select(
        col("s").alias("uri"), struct("p", "o").alias("label")
    )


def _sorted_sets() -> list[Column]:
    return [
        sort_array(collect_set("cls")).alias("types"),
        sort_array(collect_set("label")).alias("labels"),
    ]


def instance_vertices(graph: Graph) -> DataFrame:
    """Return one (uri, types, labels) row per resource, with all its classes and (p, o) literal properties.

    Row size is unbounded. For storage use ``build_vertex_table``, which bounds the size of a row.
    """
    graph = graph.ignoring_repeats()
    return aggregate_by(
        union_all([graph.resources(), graph.types(), _labels(graph)]),
        ["uri"],
        *_sorted_sets(),
    )


def build_vertex_table(
    graph: Graph, ids: DataFrame | None = None, labels_per_row: int = LABELS_PER_ROW
) -> DataFrame:
    """Return (uri, piece, id, n_literals, types, labels): ``instance_vertices`` with ids and bounded row size.

    Piece 0 of a resource holds its id, classes and literal count. A resource with more than ``labels_per_row``
    literals has them hash-bucketed into multiple pieces, which are built by different tasks. Without a (uri, id)
    dictionary the ids are null, which avoids sorting the resources.
    """
    ids = (
        graph.resources().withColumn("id", lit(None).cast("long"))
        if ids is None
        else ids
    )
    labels = _labels(graph)
    oversized_resources = materialize(
        labels.groupBy("uri")
        .agg(count("*").alias("n_literals"))
        .where(col("n_literals") > labels_per_row)
    )
    bucket = pmod(xxhash64("label"), ceil(col("n_literals") / labels_per_row)).cast(
        "int"
    )
    bucketed_labels = labels.join(oversized_resources, "uri", "left").select(
        "uri", "label", bucket.alias("piece")
    )
    vertices = aggregate_by(
        union_all(
            [
                ids,
                oversized_resources,
                graph.ignoring_repeats().types(),
                bucketed_labels,
            ]
        ).fillna({"piece": 0}),
        ["uri", "piece"],
        F.max("id").alias("id"),
        F.max("n_literals").alias("n_literals"),
        *_sorted_sets(),
    )
    n_literals = when(col("piece") == 0, coalesce("n_literals", size("labels")))
    return vertices.withColumn("n_literals", n_literals)


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Enrich each (src_id, p, dst_id) edge with the term, classes and literal count of both endpoints."""
    vertex_attrs = vertices.where(col("piece") == 0).select(
        "id", "uri", "types", "n_literals"
    )
    return (
        edges.join(
            vertex_attrs.toDF("src_id", "s", "src_types", "src_literals"), "src_id"
        )
        .join(vertex_attrs.toDF("dst_id", "o", "dst_types", "dst_literals"), "dst_id")
        .select(
            "s",
            "p",
            "o",
            "src_id",
            "dst_id",
            "src_types",
            "dst_types",
            "src_literals",
            "dst_literals",
        )
    )


def vertices_to_triples(
    vertices: DataFrame, type_predicate: str = RDF_TYPE
) -> DataFrame:
    """Unnest the ``types`` and ``labels`` of vertex rows back into (s, p, o)."""
    type_labels = transform(
        "types", lambda cls: struct(lit(type_predicate).alias("p"), cls.alias("o"))
    )
    return vertices.select(col("uri").alias("s"), inline(concat(type_labels, "labels")))
