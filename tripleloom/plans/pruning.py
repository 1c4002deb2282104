"""Fragment pruning for patterns with a variable predicate, using the predicate index.

The index lists, per partition, the predicates that each typed term has as subject and as object. A pattern is looked
up by its subject if that is a typed constant, or else by its object if that is a typed, non-literal constant. A term's
home partition holds all its links and literals, so a predicate listed there is read only from that partition. Type
triples are partitioned by class instead, and are read from every partition that lists them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, collect_set, explode, when

from tripleloom.functions.terms import is_resource, is_variable
from tripleloom.layout import Layout
from tripleloom.operators.indexes import resource_homes
from tripleloom.operators.relational import (
    aggregate_by,
    filter_by_keys,
    create_local_df,
)
from tripleloom.sources.scratch import materialize, save

LOOKUP_KEYS = ["lookup_term", "as_subject"]

_LISTING_SCHEMA = "lookup_term string, as_subject boolean, partition_no int, p string, pkey string, n_triples bigint"


def with_lookup_terms(patterns: DataFrame, layout: Layout) -> DataFrame:
    """Add ``lookup_term`` and ``as_subject`` to (s, p, o) patterns. Both are null if the index does not apply."""
    constants = (
        patterns.where(is_variable("p"))
        .selectExpr("stack(2, s, o) AS uri")
        .where(~is_variable("uri"))
    )
    typed_uris = materialize(
        filter_by_keys(layout.node_index(), constants).select("uri").distinct()
    )
    as_subject = when(col("typed_s"), True).when(
        col("typed_o") & is_resource("o"), False
    )
    as_subject = when(is_variable("p"), as_subject)
    lookup_term = when(as_subject, col("s")).when(~as_subject, col("o"))
    return (
        patterns.join(typed_uris.selectExpr("uri AS s", "true AS typed_s"), "s", "left")
        .join(typed_uris.selectExpr("uri AS o", "true AS typed_o"), "o", "left")
        .select(
            *patterns.columns,
            lookup_term.alias("lookup_term"),
            as_subject.alias("as_subject")
        )
    )


def listed_fragments(patterns: DataFrame, layout: Layout) -> DataFrame:
    """Find the fragments to read for the output of ``with_lookup_terms``.

    Returns (lookup_term, as_subject, partition_no, p, pkey, n_triples).
    """
    lookups = save(patterns.select(LOOKUP_KEYS).dropna().distinct())
    if not lookups.count:
        return create_local_df(layout.spark, [], _LISTING_SCHEMA)

    terms = lookups.rows.selectExpr("lookup_term AS uri")
    homes = resource_homes(
        filter_by_keys(layout.node_index(), terms),
        layout.class_index(),
        layout.partition_sizes(),
    )
    index_entries = (
        filter_by_keys(layout.predicate_index(), terms)
        .withColumnRenamed("uri", "lookup_term")
        .join(lookups.rows, "lookup_term")
        .join(homes.toDF("lookup_term", "home"), "lookup_term")
        .selectExpr(
            *LOOKUP_KEYS,
            "home",
            "partition_no",
            "explode(IF(as_subject, subject_preds, object_preds)) AS p"
        )
    )
    partitions = collect_set("partition_no")
    use_home_partition = array_contains(partitions, col("home")) & (
        col("p") != layout.type_predicate
    )
    partitions_to_read = (
        when(use_home_partition, array("home")).otherwise(partitions).alias("chosen")
    )
    return materialize(
        aggregate_by(index_entries, [*LOOKUP_KEYS, "home", "p"], partitions_to_read)
        .withColumn("partition_no", explode("chosen"))
        .join(layout.fragment_sizes(), ["partition_no", "p"])
        .select(*LOOKUP_KEYS, "partition_no", "p", "pkey", "n_triples")
    )
