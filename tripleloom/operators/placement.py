"""Assign triples to partitions based on the classes of their resources.

A *class index* is a (cls, partition_no) table that maps each class to zero or more partitions.

* A link goes to the partitions of every class of either endpoint.
* A type triple goes to the partitions of its own class, if its subject is linked.
* A literal triple goes to the partitions of every class of its subject, if the subject is linked.
* Any triple left unassigned goes to the *residual* partition, so that no data is lost.

Any partition of a class, together with the residual partition, therefore holds all links and literals of its instances.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from tripleloom.graph import SPO, Graph
from tripleloom.operators.relational import (
    aggregate_by,
    alike_together,
    fits_broadcast,
    broadcast_if_small,
    union_all,
)
from tripleloom.sources.scratch import materialize

PLACED = [*SPO, "partition_no"]


def get_residual_partition_no(class_index: DataFrame) -> int:
    """Return the highest partition number in the index plus one, or 0 if the index is empty."""
    return class_index.agg(coalesce(F.max("partition_no") + 1, lit(0))).first()[0]


def _partition_set() -> Column:
    return sort_array(collect_set("partition_no")).alias("partitions")


def typed_partitions(types: DataFrame, class_index: DataFrame) -> DataFrame:
    """Return (uri, partitions) for each resource in a (uri, cls) table that has an indexed class, linked or not."""
    indexed_types = types.join(
        class_index.select("cls", "partition_no").distinct(), "cls"
    )
    return aggregate_by(indexed_types, ["uri"], _partition_set())


def resource_partitions(graph: Graph, class_index: DataFrame) -> DataFrame:
    """Return (uri, partitions) for the linked resources that have an indexed class."""
    graph = graph.ignoring_repeats()
    # Join first so that grouping by resource reuses the join's shuffle. A hash join avoids a slow sort of IRIs.
    endpoints = graph.link_ends().distinct().hint("shuffle_hash")
    linked_types = alike_together(graph.types(), "cls").join(
        endpoints, "uri", "left_semi"
    )
    return alike_together(typed_partitions(linked_types, class_index), "partitions")


def _with_partitions(
    triples: DataFrame, resources: DataFrame, end: str, name: str
) -> DataFrame:
    """Look up the partitions of the resource in column ``end`` and add them as column ``name``."""
    triples = triples if fits_broadcast(resources) else alike_together(triples, "p")
    return triples.join(broadcast_if_small(resources).toDF(end, name), end, "left")


def link_partitions(graph: Graph, resources: DataFrame) -> DataFrame:
    """Return (s, p, o, partitions) for every link; ``partitions`` is null if unassigned."""
    links = _with_partitions(
        _with_partitions(graph.links(), resources, "s", "of_s"), resources, "o", "of_o"
    )
    return links.select(
        *SPO, coalesce(array_union("of_s", "of_o"), "of_s", "of_o").alias("partitions")
    )


def type_partitions(
    graph: Graph, resources: DataFrame, class_index: DataFrame
) -> DataFrame:
    """Return (s, p, o, partitions) for every type triple; ``partitions`` is null if unassigned."""
    class_partitions = aggregate_by(class_index, ["cls"], _partition_set())
    return (
        _with_partitions(graph.where(graph.is_type).triples(), resources, "s", "of_s")
        .join(class_partitions.toDF("o", "of_class"), "o", "left")
        .select(*SPO, when(isnotnull("of_s"), col("of_class")).alias("partitions"))
    )


def literal_partitions(graph: Graph, resources: DataFrame) -> DataFrame:
    """Return (s, p, o, partitions) for every literal triple; ``partitions`` is null if unassigned."""
    return _with_partitions(graph.literals(), resources, "s", "partitions").select(
        *SPO, "partitions"
    )


def triple_partitions(
    graph: Graph, class_index: DataFrame, resources: DataFrame | None = None
) -> DataFrame:
    """Return (s, p, o, partitions) for every triple. Pass ``resources`` to place a subset of a larger graph.

    Each resource is aggregated to one row first. No join fans out, so the result needs no deduplication,
    and a hub only skews the side of a join that adaptive query execution can split.
    """
    if resources is None:
        resources = materialize(resource_partitions(graph, class_index))
    return union_all(
        [
            link_partitions(graph, resources),
            type_partitions(graph, resources, class_index),
            literal_partitions(graph, resources),
        ]
    )


def explode_replicas(triples: DataFrame, residual: int | None) -> DataFrame:
    """Explode each (s, p, o, partitions) row into one (s, p, o, partition_no, copies) row per partition.

    Unassigned triples go to partition ``residual``, or are dropped if it is None. Other columns are preserved.
    """
    partitions = (
        col("partitions")
        if residual is None
        else coalesce("partitions", array(lit(residual)))
    )
    other_cols = [name for name in triples.columns if name != "partitions"]
    return triples.select(
        *other_cols,
        explode(partitions).alias("partition_no"),
        size(partitions).alias("copies")
    )


def place_triples(
    graph: Graph, class_index: DataFrame, residual: int | None
) -> DataFrame:
    """Return one (s, p, o, partition_no, copies) row per triple replica, where ``copies`` is the replica count."""
    return explode_replicas(triple_partitions(graph, class_index), residual)


def fragment_sizes(placed: DataFrame) -> DataFrame:
    """Return (partition_no, p, n_triples). A *fragment* is the triples of one predicate in one partition."""
    return placed.groupBy("partition_no", "p").agg(count("*").alias("n_triples"))


def all_partitions(class_index: DataFrame, residual: int) -> DataFrame:
    """Return the ``partition_no`` of every partition, including empty ones."""
    residual_row = class_index.sparkSession.range(1, numPartitions=1).select(
        lit(residual)
    )
    return class_index.select("partition_no").union(residual_row).distinct()


def partition_totals(fragments: DataFrame, partitions: DataFrame) -> DataFrame:
    """Sum fragment sizes into (partition_no, n_triples) for each of ``partitions``."""
    sizes = union_all(
        [fragments, partitions.select("partition_no", lit(0).alias("n_triples"))]
    )
    return sizes.groupBy("partition_no").agg(F.sum("n_triples").alias("n_triples"))


def partition_sizes(placed: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return (partition_no, n_triples, n_shared) for each of ``partitions``. ``n_shared`` counts replicated triples."""
    return (
        union_all([placed, partitions])
        .groupBy("partition_no")
        .agg(
            count("copies").alias("n_triples"),
            count_if(col("copies") > 1).alias("n_shared"),
        )
    )


def reconcile(source: Graph, placed: DataFrame) -> DataFrame:
    """Compare a layout with its source graph, returning (s, p, o, copies, status) for each triple.

    The status is ``kept`` (in both), ``lost`` (source only) or ``unexpected`` (layout only).
    """
    combined = union_all(
        [
            alike_together(source.rows, "p").withColumn("in_source", lit(True)),
            placed.select(PLACED),
        ]
    )
    copies = count("partition_no")
    status = (
        when(count("in_source") == 0, "unexpected")
        .when(copies == 0, "lost")
        .otherwise("kept")
    )
    return combined.groupBy(SPO).agg(
        copies.cast("int").alias("copies"), status.alias("status")
    )
