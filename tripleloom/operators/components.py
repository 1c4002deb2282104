"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every vertex merges into the vertex with the lowest hash within two hops, so a hub and all its neighbours merge
at once. Each iteration removes a constant fraction of the vertices in expectation, so the number of iterations is
logarithmic regardless of graph diameter, and each one processes a smaller table than the last. The hashes are
seeded, and the resulting components do not depend on them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tripleloom.operators.property_graph import decode
from tripleloom.operators.relational import aggregate_by
from tripleloom.operators.traversal import Network
from tripleloom.sources.scratch import materialize, save


def _init_labels(arcs: DataFrame, seed: int) -> DataFrame:
    min_hash_label = expr(f"min_by(label, xxhash64('{seed}', label)) AS label")
    one_hop_labels = aggregate_by(
        arcs.selectExpr("v", "stack(2, v, w) AS label"), ["v"], min_hash_label
    )
    return (
        arcs.join(one_hop_labels.toDF("w", "label"), "w")
        .groupBy("v")
        .agg(min_hash_label)
    )


def component_labels(arcs: DataFrame) -> DataFrame:
    """Return (v, label) for every vertex, where the label is a representative vertex of its component.

    ``arcs`` must be a materialized, symmetric (v, w) table.
    """
    iterations, contracted = [], None
    while contracted is None or contracted.count:
        iterations.append(save(_init_labels(arcs, seed=len(iterations))))
        label_map = iterations[-1].rows
        relabelled = arcs.join(label_map.toDF("v", "v_label"), "v").join(
            label_map.toDF("w", "w_label"), "w"
        )
        previous = contracted
        contracted = save(
            relabelled.selectExpr("v_label AS v", "w_label AS w")
            .where("v != w")
            .distinct()
        )
        arcs = contracted.rows
        if previous:
            previous.discard()

    labels = iterations[-1].rows
    for label_map in reversed(iterations[:-1]):
        with_final_labels = label_map.rows.join(
            labels.toDF("label", "final_label"), "label", "left"
        )
        labels = with_final_labels.selectExpr(
            "v", "coalesce(final_label, label) AS label"
        )
    return save(labels, spent=[contracted, *iterations]).rows


def connected_components(network: Network) -> DataFrame:
    """Return (uri, component, component_size) for each vertex. A component is identified by its first term."""
    labels = component_labels(network.arcs)
    summaries = labels.groupBy("label").agg(
        F.min("v").alias("component"), count("*").alias("component_size")
    )
    members = labels.join(
        materialize(decode(summaries, network.ids, "component")), "label"
    )
    return network.ids.join(members.withColumnRenamed("v", "id"), "id", "left").select(
        "uri",
        coalesce("component", "uri").alias("component"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )
