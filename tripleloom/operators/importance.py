"""Class schema scores used to select partition centroids and assign the remaining classes to them.

A schema is a table of distinct (src, p, dst) edges between classes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tripleloom.operators.centrality import betweenness, normalize_betweenness
from tripleloom.operators.paths import preferred_paths
from tripleloom.operators.property_graph import distinct_endpoints, symmetrize
from tripleloom.operators.relational import min_max_scaled
from tripleloom.operators.statistics import CLASS_EDGE_COLUMNS
from tripleloom.sources.scratch import materialize

# Scores are compared at this precision, so that the order of floating-point sums never breaks a tie.
_DECIMALS = 9


def clean_schema(raw_schema: DataFrame) -> DataFrame:
    """Select the (src, p, dst) columns of an unvalidated table, dropping duplicates and rows with nulls."""
    return raw_schema.select(CLASS_EDGE_COLUMNS).dropna().distinct()


def schema_betweenness(schema: DataFrame) -> DataFrame:
    """Return (cls, raw_bc, bc): the exact raw and normalized betweenness of each class, over undirected edges."""
    return normalize_betweenness(materialize(betweenness(schema))).withColumnRenamed(
        "uri", "cls"
    )


def class_importance(class_betweenness: DataFrame, frequency: DataFrame) -> DataFrame:
    """Return (cls, bc, freq, importance), summing min-max scaled schema centrality and data frequency."""
    scores = class_betweenness.join(frequency, "cls", "left").select(
        "cls", "bc", coalesce("freq", lit(0)).alias("freq")
    )
    return scores.withColumn(
        "importance", min_max_scaled(scores, "bc") + min_max_scaled(scores, "freq")
    )


def choose_centroids(importance: DataFrame, k: int) -> DataFrame:
    """Return (partition_no, cls, importance) for the k most important classes with an http IRI, numbered from 0."""
    candidates = importance.where(col("cls").contains("http")).select(
        (-F.round("importance", _DECIMALS)).alias("order"), "cls", "importance"
    )
    top_k = (
        candidates.orderBy("order", "cls")
        .limit(k)
        .agg(sort_array(collect_list(struct("*"))).alias("top"))
    )
    numbered = top_k.select(posexplode("top").alias("partition_no", "centroid"))
    return numbered.select("partition_no", "centroid.cls", "centroid.importance")


def cardinality_closeness(edges: DataFrame, cardinalities: DataFrame) -> DataFrame:
    """Add cardinality closeness (``cc``) to class edges. It increases with the ratio of objects to links.

    An edge with no links falls back to the ratio of the reverse edge.
    """
    n_classes = distinct_endpoints(edges).agg(count("*")).scalar()
    ratios = cardinalities.select(
        *CLASS_EDGE_COLUMNS, col("n_objects") / col("n_links")
    )
    closeness = (1 + n_classes) / n_classes + coalesce("forward", "backward", lit(0.0))
    return (
        edges.join(
            ratios.toDF("src", "p", "dst", "forward"), CLASS_EDGE_COLUMNS, "left"
        )
        .join(ratios.toDF("dst", "p", "src", "backward"), CLASS_EDGE_COLUMNS, "left")
        .select(*edges.columns, closeness.alias("cc"))
    )


def weighted_schema(
    schema: DataFrame, importance: DataFrame, cardinalities: DataFrame
) -> DataFrame:
    """Return (src, p, dst, reversed, cc, weight) edges in both directions, weighted by ``importance(dst) / cc``."""
    edges = cardinality_closeness(symmetrize(schema), cardinalities)
    return edges.join(importance.withColumnRenamed("cls", "dst"), "dst").select(
        *edges.columns, (col("importance") / col("cc")).alias("weight")
    )


def centroid_paths(weighted_edges: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return (partition_no, cls, dist, hops, path): minimum-weight paths from each centroid to reachable classes."""
    paths = preferred_paths(weighted_edges, centroids.select(col("cls").alias("uri")))
    return paths.join(centroids.withColumnRenamed("cls", "source"), "source").select(
        "partition_no", col("uri").alias("cls"), "dist", "hops", "path"
    )


def class_dependence(paths: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return (partition_no, cls, dep, path): the dependence of each non-centroid class on each centroid.

    Dependence increases with the centroid's importance and decreases with the path's weight and squared length.
    """
    margins = paths.join(centroids.drop("cls"), "partition_no").withColumn(
        "margin", expr("importance - dist")
    )
    dep = F.round(min_max_scaled(margins, "margin") / F.pow("hops", 2), _DECIMALS)
    return margins.join(centroids, "cls", "left_anti").select(
        "partition_no", "cls", dep.alias("dep"), "path"
    )


def rank_dependents(dependence: DataFrame) -> DataFrame:
    """Add ``dep_rank``, the 1-based rank of each class per centroid by descending dependence."""
    rank_window = Window.partitionBy("partition_no").orderBy(desc("dep"), "cls")
    return dependence.withColumn("dep_rank", row_number().over(rank_window))
