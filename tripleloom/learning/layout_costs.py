"""Compute the cost of a class index for a query log without repartitioning the graph.

A triple's partition assignment depends only on a set of classes. The graph is therefore aggregated once by class set
and predicate, and exact fragment sizes for any class index are derived from that summary.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    sort_array,
    when,
)

from tripleloom.functions.terms import is_variable
from tripleloom.graph import Graph
from tripleloom.operators import placement
from tripleloom.operators.relational import add_dense_ids, union_all
from tripleloom.plans.footprint import fragment_demand
from tripleloom.plans.routing import anchor_patterns, route_anchored
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import materialize

# Wildcard for all predicates. It uses variable syntax, so it cannot collide with a predicate in a pattern.
ANY_PREDICATE = "?"


class LayoutStats(NamedTuple):
    rows_loaded: int
    rows_stored: int
    largest_partition: int
    squared_sizes: float


@dataclass(frozen=True)
class WorkloadSummary:
    """Aggregated graph and query log statistics for computing the cost of a class index.

    ``class_ids`` (cls, id) maps classes to IDs, and ``groups`` (ids, p, count) counts triples by predicate and by the
    set of class IDs that determines their partitions. ``anchored`` is the ``anchor_patterns`` output for the query
    log, and ``anchor_types`` holds the (uri, cls) rows of its anchors.
    """

    class_ids: DataFrame
    groups: DataFrame
    anchored: DataFrame
    anchor_types: DataFrame

    @classmethod
    def of(
        cls, graph: Graph, patterns: DataFrame, class_index: DataFrame
    ) -> "WorkloadSummary":
        types = graph.ignoring_repeats().types()

        def summarize_graph() -> tuple[DataFrame, DataFrame]:
            class_ids = add_dense_ids(
                types.select("cls").union(class_index.select("cls")).distinct(), "cls"
            )
            # With one partition per class, a triple's partitions are the IDs of the classes that determine its placement.
            assignments = placement.triple_partitions(
                graph, class_ids.selectExpr("cls", "id AS partition_no")
            )
            return class_ids, materialize(
                assignments.groupBy(sort_array("partitions").alias("ids"), "p").count()
            )

        def summarize_query_log() -> tuple[DataFrame, DataFrame]:
            anchored = materialize(anchor_patterns(patterns, graph.type_predicate))
            anchor_uris = anchored.selectExpr("anchor AS uri").distinct()
            return anchored, materialize(
                types.join(anchor_uris, "uri", "left_semi").distinct()
            )

        graph_summary, log_summary = run_concurrently(
            patterns.sparkSession, summarize_graph, summarize_query_log
        )
        return cls(*graph_summary, *log_summary)

    def fragment_sizes(self, class_index: DataFrame, residual: int) -> DataFrame:
        exploded_groups = self.groups.withColumn("id", explode_outer("ids"))
        return (
            exploded_groups.join(class_index.join(self.class_ids, "cls"), "id", "left")
            .groupBy(self.groups.columns)
            .agg(collect_set("partition_no").alias("partitions"))
            .withColumn("partition_no", explode_outer("partitions"))
            .fillna({"partition_no": residual})
            .groupBy("partition_no", "p")
            .agg(F.sum("count").alias("n_triples"))
        )

    def figures(self, class_index: DataFrame, residual: int) -> LayoutStats:
        """Compute exact cost statistics for a (cls, partition_no) index."""
        fragment_sizes = materialize(self.fragment_sizes(class_index, residual))
        partition_sizes = placement.partition_totals(fragment_sizes, class_index)
        routes = route_anchored(
            self.anchored, self.anchor_types, class_index, partition_sizes
        )
        totals = union_all(
            [
                fragment_demand(routes, fragment_sizes).select("rows_loaded"),
                partition_sizes,
            ]
        ).agg(
            F.sum("rows_loaded"),
            F.sum("n_triples"),
            F.max("n_triples"),
            F.sum(F.pow("n_triples", 2)),
        )
        return LayoutStats(*(total or 0 for total in totals.first()))

    def members(self) -> DataFrame:
        """Explode the groups into (ids, p, count, id), one row per class, including totals under ``ANY_PREDICATE``."""
        totals = self.groups.groupBy("ids", lit(ANY_PREDICATE).alias("p")).agg(
            F.sum("count").alias("count")
        )
        return self.groups.unionByName(totals).withColumn("id", explode("ids"))

    def demand(self) -> DataFrame:
        """Estimate how often each class's fragments are read, as (id, p, reads). A null id means all partitions.

        Reads of a resource with several classes are split evenly among them, since its partition is not yet known.
        """
        predicate = when(is_variable("p"), ANY_PREDICATE).otherwise(col("p")).alias("p")
        read_counts = (
            self.anchored.select("query_id", "anchor", predicate)
            .distinct()
            .groupBy("anchor", "p")
            .count()
        )
        class_anchors = self.class_ids.selectExpr("cls AS anchor", "id")
        resource_anchors = self.anchor_types.join(self.class_ids, "cls").selectExpr(
            "uri AS anchor", "id"
        )
        anchor_classes = class_anchors.union(
            resource_anchors.join(class_anchors, "anchor", "left_anti")
        )
        reads_per_class = col("count") / count("*").over(
            Window.partitionBy("anchor", "p")
        )
        weighted_reads = read_counts.join(anchor_classes, "anchor", "left").withColumn(
            "share", reads_per_class
        )
        return weighted_reads.groupBy("id", "p").agg(F.sum("share").alias("reads"))
