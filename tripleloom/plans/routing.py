"""Anchor and home partition resolution for a table of (query_id, pattern_no, s, p, o) patterns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, when

from tripleloom.functions.terms import is_resource, is_variable
from tripleloom.graph import SPO
from tripleloom.operators.indexes import class_homes, resource_homes
from tripleloom.operators.relational import aggregate_by, filter_by_keys
from tripleloom.sources.scratch import materialize

PATTERN_COLUMNS = ["query_id", "pattern_no", *SPO]


def anchor_patterns(patterns: DataFrame, type_predicate: str) -> DataFrame:
    """Deduplicate patterns and add ``anchor``: the class or resource that determines where their matches are stored.

    A type pattern is anchored at its class and assigns that class to its variable. If a query has several for one
    variable, the last takes precedence. Other patterns prefer a variable's class to a constant resource, and the
    object to the subject.
    """
    patterns = patterns.select(PATTERN_COLUMNS).distinct()
    is_type_pattern = (col("p") == type_predicate) & is_resource("o")
    variable_classes = aggregate_by(
        patterns.where(is_type_pattern & is_variable("s")),
        ["query_id", "s"],
        max_by("o", "pattern_no"),
    )
    anchor = coalesce(
        when(is_type_pattern, col("o")),
        "class_of_o",
        "class_of_s",
        when(is_resource("o"), col("o")),
        when(is_resource("s"), col("s")),
    )
    return (
        patterns.join(
            variable_classes.toDF("query_id", "o", "class_of_o"),
            ["query_id", "o"],
            "left",
        )
        .join(
            variable_classes.toDF("query_id", "s", "class_of_s"),
            ["query_id", "s"],
            "left",
        )
        .select(*PATTERN_COLUMNS, anchor.alias("anchor"))
    )


def route_anchored(
    anchored: DataFrame, types: DataFrame, class_index: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Add the anchor's home ``partition_no`` to the output of ``anchor_patterns``.

    The anchor is resolved as a class first, then as a resource; the partition is null if neither matches. Home
    partitions are computed only for the resources that the patterns reference, not for all of (uri, cls) ``types``.
    """
    anchor_uris = anchored.selectExpr("anchor AS uri")
    resources = anchor_uris.join(
        class_index.selectExpr("cls AS uri"), "uri", "left_anti"
    )
    homes = (
        class_homes(class_index, sizes)
        .select(col("cls").alias("anchor"), "partition_no")
        .union(resource_homes(filter_by_keys(types, resources), class_index, sizes))
    )
    return anchored.join(materialize(homes), "anchor", "left").select(
        *PATTERN_COLUMNS, "anchor", "partition_no"
    )


def route_patterns(
    patterns: DataFrame,
    types: DataFrame,
    class_index: DataFrame,
    sizes: DataFrame,
    type_predicate: str,
) -> DataFrame:
    """Return the distinct patterns with their ``anchor`` and its home ``partition_no``, given the partition sizes."""
    return route_anchored(
        materialize(anchor_patterns(patterns, type_predicate)),
        types,
        class_index,
        sizes,
    )
