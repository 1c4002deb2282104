"""Queries that partition, write, index and scan the graph using the manually maintained ``class_layout``."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.jobs import maintenance
from tripleloom.operators import indexes, placement
from tripleloom.operators.placement import PLACED
from tripleloom.plans import scopes
from tripleloom.queries.inputs import Inputs, patterns, term
from tripleloom.sources import csv
from tripleloom.sources.scratch import materialize

ENROLLED_IN = term(":enrolledIn")
LOCAL_SOFTWARE = patterns(
    "?company a :Company",
    "?company :foundedIn :city/0",
    "?product :madeBy ?company",
    "?product a :Software",
    "?company a ?kind",
)


class InputPlacement:
    """Partition assignments from ``class_layout``, for queries that need rows or sizes without writing a layout."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inputs = Inputs(spark, data_dir)
        self.graph = self.inputs.graph()
        self.class_index = self.inputs.table("class_layout")

    def resources(self) -> DataFrame:
        return materialize(placement.resource_partitions(self.graph, self.class_index))

    def rows(self) -> DataFrame:
        return placement.place_triples(
            self.graph,
            self.class_index,
            placement.get_residual_partition_no(self.class_index),
        )

    def sizes(self) -> tuple[DataFrame, DataFrame]:
        """Return the fragment sizes and the partition sizes."""
        fragments = materialize(placement.fragment_sizes(self.rows()))
        return fragments, placement.partition_totals(fragments, self.class_index)


def place_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each triple to the partitions of its classes, falling back to the residual partition."""
    return InputPlacement(spark, data_dir).rows().select(PLACED)


def place_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each link to the partitions of its subject's and object's classes."""
    source = InputPlacement(spark, data_dir)
    return placement.explode_replicas(
        placement.link_partitions(source.graph, source.resources()), None
    ).select(PLACED)


def place_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each type triple of a linked resource to the partitions of the class it asserts."""
    source = InputPlacement(spark, data_dir)
    types = placement.type_partitions(
        source.graph, source.resources(), source.class_index
    )
    return placement.explode_replicas(types, None).select(PLACED)


def place_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each literal triple of a linked resource to the partitions of its subject's classes."""
    source = InputPlacement(spark, data_dir)
    return placement.explode_replicas(
        placement.literal_partitions(source.graph, source.resources()), None
    ).select(PLACED)


def fragment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each fragment without writing the layout."""
    return placement.fragment_sizes(InputPlacement(spark, data_dir).rows())


def class_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's smallest partition, to which queries on that class are routed."""
    source = InputPlacement(spark, data_dir)
    return indexes.class_homes(source.class_index, source.sizes()[1])


def resource_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition to which queries on each typed resource are routed."""
    source = InputPlacement(spark, data_dir)
    return indexes.resource_homes(
        source.graph.ignoring_repeats().types(), source.class_index, source.sizes()[1]
    )


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset per partition and report its total and replicated triple counts."""
    inputs = Inputs(spark, data_dir)
    return maintenance.store_partitions(
        inputs.output(), inputs.graph(), inputs.table("class_layout")
    )


def write_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layout with one directory per partition and predicate, and return their row counts."""
    return Inputs(spark, data_dir).stored_layout().fragment_sizes()


def scan_fragment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layout, then scan only the ``:enrolledIn`` fragment of partition 1."""
    return (
        Inputs(spark, data_dir).stored_layout().scan([1], ENROLLED_IN).select("s", "o")
    )


def scan_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layout, then return the deduplicated triples of partitions 1 and 2."""
    return Inputs(spark, data_dir).stored_layout().graph([1, 2]).triples()


def node_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layout and its resource-to-class index."""
    return Inputs(spark, data_dir).stored_layout().node_index()


def predicate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layout and its index of predicates per typed resource and partition."""
    index = Inputs(spark, data_dir).stored_layout().predicate_index()
    return index.select("partition_no", "uri", "subject_preds", "object_preds")


def match_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find software made by companies founded in one city, scanning only in-scope fragments."""
    return scopes.match_partitioned(
        Inputs(spark, data_dir).stored_layout(), LOCAL_SOFTWARE
    )


def export_sorted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored partition as sorted CSV, and read it back with row numbers."""
    return csv.read_sorted_partitions(
        spark, maintenance.export_partitions(Inputs(spark, data_dir).stored_layout())
    )
