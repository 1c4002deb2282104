"""Apply a change feed to a graph and its partition placement.

A feed has the columns change_id, op, s, p, o and changed_at. Changes may arrive out of order or be duplicated.
The latest change to each triple wins, with ties broken by the highest change_id.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tripleloom.graph import SPO, Graph
from tripleloom.operators.placement import (
    PLACED,
    explode_replicas,
    triple_partitions,
    typed_partitions,
)
from tripleloom.operators.relational import aggregate_by, union_all
from tripleloom.operators.sieve import Sieve
from tripleloom.sources.scratch import MaterializedTable, materialize, save

ADD = "add"
DELETE = "delete"
INSERT = "insert"
REMOVE = "remove"


def _rejection_reason() -> Column:
    return when(
        ~coalesce(col("op").isin(ADD, DELETE), lit(False)), "unknown operation"
    ).when(isnull("s") | isnull("p") | isnull("o"), "null term")


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.where(_rejection_reason().isNull())


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied, with a ``reason`` column."""
    return changes.withColumn("reason", _rejection_reason()).where(isnotnull("reason"))


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest (s, p, o, present, change_id, changed_at) row for each triple."""
    latest = aggregate_by(
        states, SPO, F.max(struct("changed_at", "change_id", "present")).alias("newest")
    )
    return latest.select(
        *SPO, "newest.present", "newest.change_id", "newest.changed_at"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change to each triple as (s, p, o, present, change_id, changed_at)."""
    return latest_states(valid_changes(changes).withColumn("present", col("op") == ADD))


def apply_edits(graph: Graph, edits: DataFrame) -> Graph:
    """Apply the materialized output of ``get_latest_changes`` to a graph. Unchanged triples are not shuffled."""
    unchanged = Sieve.of(edits.select(SPO)).drop(graph.rows)
    return replace(graph, rows=unchanged.union(edits.where("present").select(SPO)))


def _explode_endpoints(df: DataFrame, graph: Graph) -> DataFrame:
    """Emit each row once per resource whose classes determine its placement, adding that resource as ``uri``."""
    return df.withColumn(
        "uri", explode(when(graph.is_link, array("s", "o")).otherwise(array("s")))
    )


def _get_affected_resources(
    graph: Graph, edits: DataFrame, class_index: DataFrame
) -> MaterializedTable:
    """Return (uri, old, new, linked) for each endpoint of an edited triple.

    ``old`` and ``new`` are its partitions before and after the edits, or null if it has no link or no indexed class.
    """
    edited_endpoints = _explode_endpoints(edits, graph)
    group_keys = [
        "uri",
        when(graph.is_type, col("o")).alias("cls"),
        graph.is_link.alias("is_link"),
    ]
    with Sieve.of(edited_endpoints.select("uri")) as affected, Sieve.of(
        edits.where("NOT present").select(SPO)
    ) as deleted:
        existing = affected.narrow(
            _explode_endpoints(
                deleted.flag(graph.rows).select("row.*", "possible"), graph
            )
        )
        # Only deletion candidates get separate groups, so partial aggregation reduces a hub's other links to one
        # row per task.
        grouped = (
            union_all(
                [existing, edited_endpoints.withColumn("possible", ~col("present"))]
            )
            .groupBy(
                *group_keys,
                *(
                    when(col("possible"), col(name)).alias(f"deleted_{name}")
                    for name in SPO
                ),
            )
            .agg(
                expr("bool_or(present IS NULL) AS before"),
                expr("coalesce(bool_or(present), true) AS after"),
            )
            .where("before OR after")
        )

        def collect_partitions(state_col: str) -> Column:
            partitions_sql = (
                f"sort_array(collect_set(partition_no) FILTER (WHERE {state_col}))"
            )
            return expr(
                f"IF(bool_or(is_link AND {state_col}) AND size({partitions_sql}) > 0, {partitions_sql}, NULL)"
            )

        resources = aggregate_by(
            grouped.join(class_index.select("cls", "partition_no"), "cls", "left"),
            ["uri"],
            collect_partitions("before").alias("old"),
            collect_partitions("after").alias("new"),
            expr("bool_or(is_link AND after) AS linked"),
        )
        return save(resources)


def compute_placement_delta(
    placement: DataFrame,
    types: DataFrame,
    edits: DataFrame,
    class_index: DataFrame,
    residual: int,
    type_predicate: str,
) -> DataFrame:
    """Return the (s, p, o, partition_no, action, piece) rows to ``insert`` or ``remove`` to apply edits to a placement.

    ``placement`` includes the ``piece`` that stores each row, and ``types`` holds its (uri, cls) pairs. An edit can
    change a resource's classes, add its first link or remove its last, which also moves its other triples. Only
    endpoints of edited triples are re-evaluated, and only edited triples and those of moved resources are reassigned.
    Each of these two steps scans the placement once and shuffles only the affected rows.
    """
    graph = Graph(placement.select(SPO), type_predicate)
    resources = _get_affected_resources(graph, edits, class_index).rows

    # Always reassign a resource with no remaining links, because its last link may not have been stored.
    moved = resources.where("old IS DISTINCT FROM new OR NOT linked").select(
        array("uri")
    )
    # A single filter matches rows on either kind of key: the full triple or one of its endpoints.
    lookup_keys = array(array(SPO), array("s"), when(graph.is_link, array("o")))
    with Sieve.of(edits.select(array(SPO).alias("reason")).union(moved)) as affected:
        old_rows = affected.pick(placement.withColumn("reason", explode(lookup_keys)))
        old_rows = materialize(old_rows.select(*PLACED, "piece").distinct())
    retained = old_rows.select(SPO).join(edits.where("NOT present"), SPO, "left_anti")
    updated_subgraph = Graph(
        retained.union(edits.where("present").select(SPO)), type_predicate
    ).stored()

    # Any other resource here is an endpoint of a retained link, so its classes alone determine its partitions.
    neighbors = materialize(
        updated_subgraph.link_ends().distinct().join(resources, "uri", "left_anti")
    )
    with Sieve.of(neighbors) as neighbor_filter:
        unchanged = typed_partitions(neighbor_filter.pick(types), class_index)
        partitions = materialize(
            unchanged.union(resources.where("new IS NOT NULL").select("uri", "new"))
        )
    new_rows = explode_replicas(
        triple_partitions(updated_subgraph, class_index, partitions), residual
    )

    grouped = union_all([old_rows, new_rows.select(PLACED)]).groupBy(PLACED)
    delta = grouped.agg(F.max("piece").alias("piece"), count("*").alias("n")).where(
        "n = 1"
    )
    return delta.select(
        *PLACED,
        when(isnull("piece"), INSERT).otherwise(REMOVE).alias("action"),
        "piece",
    )
