"""Exact statistics for a graph's predicates, resources and classes, and for past query runs.

Links are pre-aggregated per resource before joining the class table, so a hub contributes one row to those joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnull, lit, when

from tripleloom.functions.terms import predicate_key, predicate_slug
from tripleloom.graph import Graph
from tripleloom.operators.relational import exact_median, min_max_scaled

CLASS_EDGE_COLUMNS = ["src", "p", "dst"]


def predicate_catalog(graph: Graph) -> DataFrame:
    """Return (p, slug, pkey, n_triples): every predicate with its storage key and triple count."""
    counts = graph.triples().groupBy("p").agg(count("*").alias("n_triples"))
    return counts.select(
        "p",
        predicate_slug("p").alias("slug"),
        predicate_key("p").alias("pkey"),
        "n_triples",
    )


def degrees(graph: Graph) -> DataFrame:
    """Return (uri, degree) for every linked resource. A self-loop counts twice."""
    return graph.link_ends().groupBy("uri").agg(count("*").alias("degree"))


def scaled_degrees(graph: Graph) -> DataFrame:
    """Return ``degrees`` with a ``scaled`` column: the degree min-max scaled to [0, 1] over the whole graph."""
    degrees_df = degrees(graph)
    return degrees_df.withColumn("scaled", min_max_scaled(degrees_df, "degree"))


def class_usage(graph: Graph) -> DataFrame:
    """Return (cls, freq, link_load): the number of linked instances per class and the sum of their degrees."""
    return (
        degrees(graph)
        .join(graph.types(), "uri")
        .groupBy("cls")
        .agg(count("*").alias("freq"), F.sum("degree").alias("link_load"))
    )


def class_frequency(graph: Graph) -> DataFrame:
    """Return only the (cls, freq) columns of ``class_usage``, which avoids deduplicating the links."""
    linked_uris = graph.ignoring_repeats().link_ends().distinct()
    return (
        graph.types()
        .join(linked_uris, "uri", "left_semi")
        .groupBy("cls")
        .agg(count("*").alias("freq"))
    )


def lift_links(graph: Graph) -> DataFrame:
    """Return (src, p, dst, s, o): one row per link and (subject class, object class) pair."""
    types = graph.types()
    typed_links = (
        graph.links()
        .join(types.toDF("s", "src"), "s")
        .join(types.toDF("o", "dst"), "o")
    )
    return typed_links.select(*CLASS_EDGE_COLUMNS, "s", "o")


def edge_cardinalities(graph: Graph) -> DataFrame:
    """Return (src, p, dst, n_links, n_objects): the link count and distinct object count per class edge.

    Grouping by object before joining its classes turns the distinct count into a plain count.
    """
    types = graph.types()
    per_object = (
        graph.links().join(types.toDF("s", "src"), "s").groupBy("src", "p", "o").count()
    )
    return (
        per_object.join(types.toDF("o", "dst"), "o")
        .groupBy(CLASS_EDGE_COLUMNS)
        .agg(F.sum("count").alias("n_links"), count("*").alias("n_objects"))
    )


def schema_conformance(schema: DataFrame, cardinalities: DataFrame) -> DataFrame:
    """Return (src, p, dst, status, n_links), labelling each class edge ``used``, ``unused`` or ``undeclared``."""
    joined = schema.withColumn("declared", lit(True)).join(
        cardinalities, CLASS_EDGE_COLUMNS, "full"
    )
    status = (
        when(isnull("declared"), "undeclared")
        .when(isnull("n_links"), "unused")
        .otherwise("used")
    )
    return joined.select(
        *CLASS_EDGE_COLUMNS,
        status.alias("status"),
        coalesce("n_links", lit(0)).alias("n_links")
    )


def summarize_runs(run_logs: DataFrame) -> DataFrame:
    """Aggregate run counts, failures, query time and load time by dataset, layout, cache state and query.

    A run with a null ``time_ms`` counts as failed and is excluded from all timings.
    """
    keys = ["dataset", "k", "cold", "query_name"]
    runs = run_logs.select(
        "run_id", *keys, "time_ms", "load_ms", "load_rows"
    ).distinct()
    succeeded = col("time_ms").isNotNull()
    totals = runs.groupBy(keys).agg(
        count("*").alias("n_runs"),
        count_if(~succeeded).alias("n_failed"),
        F.sum("time_ms").alias("total_ms"),
        avg(when(succeeded, col("load_ms"))).alias("mean_load_ms"),
        avg(when(succeeded, col("load_rows"))).alias("mean_load_rows"),
    )
    medians = exact_median(runs, keys, "time_ms").withColumnRenamed(
        "median", "median_ms"
    )
    return totals.join(medians, keys, "left").select(
        *keys,
        "n_runs",
        "n_failed",
        "total_ms",
        "median_ms",
        "mean_load_ms",
        "mean_load_rows"
    )
