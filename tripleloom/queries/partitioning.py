"""Queries that derive a partition layout from the schema, as individual steps and as an end-to-end job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tripleloom.jobs import partitioning
from tripleloom.jobs.clustering import ClassClusters, ClassMetrics
from tripleloom.jobs.partitioning import Stage
from tripleloom.layout import CLASS_INDEX
from tripleloom.operators import importance, placement
from tripleloom.operators.cleaning import CleaningConfig
from tripleloom.operators.placement import PLACED
from tripleloom.queries.inputs import DATASET, TYPE, Inputs, K


def _build_class_measures(
    spark: SparkSession, data_dir: str, store_graph: bool = False
) -> ClassMetrics:
    inputs = Inputs(spark, data_dir)
    return ClassMetrics(
        inputs.output(),
        inputs.graph().stored() if store_graph else inputs.graph(),
        inputs.schema(),
    )


def _build_class_clusters(
    spark: SparkSession, data_dir: str, store_graph: bool = False
) -> ClassClusters:
    metrics = _build_class_measures(spark, data_dir, store_graph)
    return ClassClusters(metrics.folder, metrics, K)


def _build_job_kwargs(spark: SparkSession, data_dir: str) -> dict:
    inputs = Inputs(spark, data_dir)
    table_names = "dump_lines", "schema_lines"
    separator = inputs.line_separator(*table_names)
    instance_path, schema_path = (
        inputs.as_text_files(name, separator) for name in table_names
    )
    return {
        "name": DATASET,
        "k": K,
        "base_folder": inputs.output().root,
        "instance_path": instance_path,
        "schema_path": schema_path,
        "type_predicate": TYPE,
        "line_separator": separator,
    }


def schema_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness centrality of each schema class, raw and normalized."""
    return importance.schema_betweenness(Inputs(spark, data_dir).schema())


def class_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each schema class by its centrality in the schema and its frequency in the data."""
    return _build_class_measures(spark, data_dir).importance


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four most important classes as partition centroids."""
    return _build_class_clusters(spark, data_dir).centroids


def cardinality_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each declared schema edge by how close it is to having one distinct object per link."""
    metrics = _build_class_measures(spark, data_dir)
    return importance.cardinality_closeness(metrics.schema, metrics.cardinalities)


def weighted_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schema edge in both directions, weighted by target importance divided by edge closeness."""
    return _build_class_measures(spark, data_dir).weighted_schema


def centroid_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weighted shortest path through the schema from each centroid to each class."""
    return _build_class_clusters(spark, data_dir).paths


def class_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each centroid's classes by their dependence on it."""
    return _build_class_clusters(spark, data_dir).dependence().drop("path")


def assign_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each class to one centroid by dependence, subject to a per-partition load cap."""
    return _build_class_clusters(spark, data_dir, store_graph=True).assignment()


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the class index: each partition's centroid, assigned classes and replicated intermediate classes."""
    clusters = _build_class_clusters(spark, data_dir, store_graph=True)
    return clusters.folder.write(CLASS_INDEX, clusters.class_index())


def partition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every triple to partitions using the derived class index, without writing a layout."""
    clusters = _build_class_clusters(spark, data_dir, store_graph=True)
    index = clusters.folder.write(CLASS_INDEX, clusters.class_index())
    return placement.place_triples(clusters.measures.graph, index, residual=K).select(
        PLACED
    )


def partition_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full partitioning job on the raw dump and schema files, and read the stored layout back."""
    return (
        partitioning.partition_dataset(spark, **_build_job_kwargs(spark, data_dir))
        .layout(K)
        .scan()
        .select(PLACED)
    )


def partition_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``partition_dataset``, dropping ontology axioms from the schema and excluded predicates from the layout."""
    job_kwargs = _build_job_kwargs(spark, data_dir) | {
        "cleaning": CleaningConfig(axioms=True, predicates=True)
    }
    return (
        partitioning.partition_dataset(spark, **job_kwargs)
        .layout(K)
        .scan()
        .select(PLACED)
    )


def resume_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job through the class index stage, resume it, and count triples and distinct subjects per fragment."""
    job_kwargs = _build_job_kwargs(spark, data_dir)
    partitioning.partition_dataset(spark, **job_kwargs, until=Stage.CLASS_INDEX)
    stored_triples = (
        partitioning.partition_dataset(spark, **job_kwargs).layout(K).scan()
    )
    return stored_triples.groupBy("partition_no", "p").agg(
        count("*").alias("n_triples"), count_distinct("s").alias("n_subjects")
    )


def repartition_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and compare layouts with four and eight partitions, reusing the same class metrics."""
    inputs = Inputs(spark, data_dir)
    dataset = partitioning.import_dataset(
        DATASET, inputs.output().root, inputs.graph(), inputs.schema()
    )
    partition_counts = [K, 2 * K]
    for k in partition_counts:
        partitioning.add_layout(dataset, k, until=Stage.FRAGMENTS)
    return partitioning.compare_layouts(dataset, partition_counts)
