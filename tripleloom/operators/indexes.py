"""Lookup tables that route a query to the relevant partitions and fragments of a layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    bit_get,
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    length,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tripleloom.functions.terms import is_literal
from tripleloom.graph import Graph
from tripleloom.operators.relational import aggregate_by, alike_together
from tripleloom.sources.scratch import materialize

_WORD_BITS = 64


def node_index(placed: DataFrame, type_predicate: str) -> DataFrame:
    """Return the distinct (uri, cls) pairs of typed resources across all partitions."""
    return Graph(placed.select("s", "p", "o"), type_predicate).types()


def get_term_roles(placed: DataFrame) -> DataFrame:
    """Return (partition_no, p, uri, as_subject) for the subject and object of every placed triple."""
    subjects = placed.selectExpr("partition_no", "p", "s AS uri", "true AS as_subject")
    return subjects.union(placed.selectExpr("partition_no", "p", "o", "false"))


def assign_predicate_bits(placed: DataFrame) -> DataFrame:
    """Return (p, word_no, bit_no), assigning each predicate a bit in a 64-bit word, most frequent first."""
    # A global window is safe: predicates never outnumber a layout's directories, which the driver lists anyway.
    rank = row_number().over(Window.orderBy(desc("count"), "p")) - 1
    position_cols = floor(rank / _WORD_BITS).alias("word_no"), (
        rank % _WORD_BITS
    ).alias("bit_no")
    return materialize(placed.groupBy("p").count().select("p", *position_cols))


def predicate_index(
    placed: DataFrame, types: DataFrame, type_predicate: str, by_fragment: bool = False
) -> DataFrame:
    """Return (partition_no, uri, subject_preds, object_preds): the predicates of each typed term per partition.

    A class is listed as an object of the type predicate even if it is untyped itself. Set ``by_fragment`` if the
    rows are already clustered by fragment, to skip the sort that improves shuffle compression.
    """
    return build_index_entries(
        get_term_roles(placed),
        assign_predicate_bits(placed),
        types,
        type_predicate,
        by_fragment,
    )


def build_index_entries(
    roles: DataFrame,
    predicate_bits: DataFrame,
    types: DataFrame,
    type_predicate: str,
    by_fragment: bool = False,
) -> DataFrame:
    """Build ``predicate_index`` entries from the output of ``get_term_roles`` and ``assign_predicate_bits``.

    ``roles`` may cover a subset of terms, but must contain all roles of those terms. The first shuffle aggregates
    a term's predicates into bitmasks, usually one per partition. These are decoded back to predicate names only
    after the last shuffle.
    """
    as_subject = col("as_subject")
    is_typed = isnotnull("typed")
    is_class = (col("p") == type_predicate) & ~as_subject
    if types.where(is_literal("uri")).isEmpty():
        roles = roles.where(is_class | ~is_literal("uri"))
    if not by_fragment:
        roles = alike_together(roles, "partition_no", "p", "as_subject")

    bit = expr("shiftleft(1L, bit_no)")
    bitmasks = (
        roles.join(broadcast(predicate_bits), "p")
        .groupBy("partition_no", "word_no", "uri")
        .agg(
            bit_or(when(as_subject, bit).otherwise(0)).alias("subject_bits"),
            bit_or(when(~as_subject, bit).otherwise(0)).alias("object_bits"),
            bool_or(is_class).alias("is_class"),
        )
    )
    # The aggregation removed the skew from hubs, so the join and the grouping can share a shuffle on uri.
    typed_uris = types.select("uri").distinct().withColumn("typed", lit(True))
    names = predicate_bits.groupBy("word_no").agg(
        sort_array(collect_list(struct("bit_no", "p")))["p"].alias("names")
    )
    entries = (
        alike_together(bitmasks, "partition_no", "subject_bits", "object_bits")
        .repartition("uri")
        .join(typed_uris.hint("shuffle_hash"), "uri", "left")
        .where(is_typed | col("is_class"))
        .join(broadcast(names), "word_no")
    )

    def decode_bitmask(mask: str, untyped_default: Column) -> Column:
        set_bits = F.filter(
            sequence(lit(0), length(F.bin(mask)) - 1),
            lambda pos: bit_get(mask, pos) == 1,
        )
        predicates = transform(set_bits, lambda pos: col("names")[pos])
        return when(~is_typed, untyped_default).when(col(mask) != 0, predicates)

    predicate_cols = {
        "subject_preds": decode_bitmask("subject_bits", array()),
        "object_preds": decode_bitmask("object_bits", array(lit(type_predicate))),
    }
    # Decode before grouping, which sorts its input: otherwise every row would carry all the names through the sort.
    agg_exprs = [
        sort_array(flatten(collect_list(name))).alias(name) for name in predicate_cols
    ]
    return aggregate_by(
        entries.withColumns(predicate_cols), ["partition_no", "uri"], *agg_exprs
    )


def _class_partition_candidates(class_index: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return (cls, options), listing each class's partitions as (n_triples, partition_no), smallest first."""
    candidate = struct(coalesce("n_triples", lit(0)).alias("n_triples"), "partition_no")
    with_sizes = class_index.join(sizes, "partition_no", "left")
    return aggregate_by(
        with_sizes, ["cls"], sort_array(collect_set(candidate)).alias("options")
    )


def class_homes(class_index: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each class's smallest partition as (cls, partition_no, n_triples).

    ``sizes`` is a (partition_no, n_triples) table.
    """
    return _class_partition_candidates(class_index, sizes).selectExpr(
        "cls",
        "options[0].partition_no AS partition_no",
        "options[0].n_triples AS n_triples",
    )


def resource_homes(
    types: DataFrame, class_index: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return (uri, partition_no): the smallest partition shared by all of a resource's classes.

    If they share none, falls back to the smallest partition of any of them. ``partition_no`` is null if any of
    the classes is not indexed. Duplicate (uri, cls) rows in ``types`` do not affect the result.
    """
    resources = aggregate_by(
        types.join(
            materialize(_class_partition_candidates(class_index, sizes)), "cls", "left"
        ),
        ["uri"],
        collect_set("options").alias("per_class"),
        bool_and(isnotnull("options")).alias("indexed"),
    )
    candidates = flatten("per_class")
    shared = F.filter(
        candidates,
        lambda x: forall("per_class", lambda options: array_contains(options, x)),
    )
    smallest_partition = coalesce(array_min(shared), array_min(candidates))[
        "partition_no"
    ]
    return resources.select(
        "uri", when(col("indexed"), smallest_partition).alias("partition_no")
    )
