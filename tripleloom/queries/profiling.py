"""Exact and approximate graph statistics."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.jobs.clustering import CARDINALITIES
from tripleloom.operators import sketches, statistics
from tripleloom.queries.inputs import Inputs


def lift_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each link to the class level, with one row per (subject class, object class) pair."""
    return statistics.lift_links(Inputs(spark, data_dir).graph())


def edge_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link count and distinct object count for each observed (class, predicate, class)."""
    inputs = Inputs(spark, data_dir)
    return inputs.output().write(
        CARDINALITIES, statistics.edge_cardinalities(inputs.graph())
    )


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instances of each class that have at least one link."""
    return statistics.class_frequency(Inputs(spark, data_dir).graph())


def class_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link endpoints per class, which measures the load the class adds to a partition."""
    return statistics.class_usage(Inputs(spark, data_dir).graph()).select(
        "cls", "link_load"
    )


def scaled_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of each linked resource, both raw and min-max scaled to [0, 1]."""
    return statistics.scaled_degrees(Inputs(spark, data_dir).graph())


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data with the schema and label each class edge as used, unused or undeclared."""
    inputs = Inputs(spark, data_dir)
    return statistics.schema_conformance(
        inputs.schema(), statistics.edge_cardinalities(inputs.graph())
    )


def approx_edge_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``edge_cardinalities`` with distinct object counts estimated from fixed-size sketches."""
    return sketches.approx_edge_cardinalities(Inputs(spark, data_dir).graph())


def approx_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources with at least 0.1% of all link endpoints. These hot keys cause join skew."""
    return sketches.approx_hubs(Inputs(spark, data_dir).graph(), share=0.001)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 degree for each class."""
    return sketches.approx_degree_quantiles(
        Inputs(spark, data_dir).graph(), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of resources within two hops of each resource."""
    return sketches.approx_neighbourhood_sizes(Inputs(spark, data_dir).graph(), hops=2)
