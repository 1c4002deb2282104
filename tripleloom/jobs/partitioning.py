"""Partition a named dataset, from raw files to a persisted layout.

Every stage writes tables and skips those that are already complete, so an interrupted run resumes when rerun,
and a layout with a different k reuses everything that does not depend on k::

    <base>/<name>/instances/   statements, vertices, edges
                  schema/      statements, classes, class_edges
                  feeds/       change feeds received since the initial load
                  measures/    betweenness, frequency, loads, cardinalities, importance, weighted_schema
                  k<k>/        centroids, class_index, fragments, sizes, node and predicate index

The statements are immutable. Derived tables are versioned by the cleaning config and the number of feeds,
and are rebuilt if either changes.
"""

import enum
import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tripleloom.functions.terms import RDF_TYPE
from tripleloom.graph import SPO, Graph
from tripleloom.jobs import loading
from tripleloom.jobs.clustering import CENTROIDS, ClassClusters, ClassMetrics
from tripleloom.jobs.edit_log import EditLog
from tripleloom.layout import Layout
from tripleloom.operators.cleaning import CleaningConfig
from tripleloom.operators.relational import union_all
from tripleloom.operators.statistics import CLASS_EDGE_COLUMNS
from tripleloom.session import run_concurrently
from tripleloom.sources import files
from tripleloom.sources.ntriples import read_lines
from tripleloom.sources.tables import TableFolder

logger = logging.getLogger(__name__)

_SETTINGS_FILE = "dataset.json"


class Stage(enum.IntEnum):
    """Pipeline stages in execution order, used to choose where a run stops."""

    STATEMENTS = enum.auto()
    CLASS_INDEX = enum.auto()
    FRAGMENTS = enum.auto()
    INDEXES = enum.auto()


@dataclass(frozen=True)
class Dataset:
    name: str
    folder: TableFolder

    @classmethod
    def at(cls, spark: SparkSession, name: str, base_folder: str) -> "Dataset":
        if not base_folder:
            raise ValueError("the base folder must not be empty")
        return cls(
            name,
            TableFolder(
                spark, files.join(base_folder, files.validate_folder_name(name))
            ),
        )

    @classmethod
    def owning(cls, layout_folder: TableFolder) -> "Dataset | None":
        """Return the loaded dataset that a layout belongs to, or None if there is none."""
        root = posixpath.dirname(layout_folder.root.rstrip("/"))
        dataset = cls(posixpath.basename(root), TableFolder(layout_folder.spark, root))
        return dataset if dataset.settings() else None

    @property
    def edit_log(self) -> EditLog:
        return EditLog(self.folder.subfolder("feeds"))

    @property
    def instance_folder(self) -> TableFolder:
        return self.folder.subfolder("instances")

    @property
    def schema_folder(self) -> TableFolder:
        return self.folder.subfolder("schema")

    def layout_folder(self, k: int) -> TableFolder:
        if isinstance(k, bool) or not isinstance(k, int) or k < 1:
            raise ValueError(f"k must be a positive integer, not {k!r}")
        return self.folder.subfolder(f"k{k}")

    def layout(self, k: int) -> Layout:
        return Layout.open(self.layout_folder(k))

    def settings(self) -> dict | None:
        return files.read_json(
            self.folder.spark, files.join(self.folder.root, _SETTINGS_FILE)
        )

    def claim(self, **settings: str | None) -> None:
        """Record the dataset's input settings, or raise ValueError if it was built from different inputs."""
        stored_settings = self.settings()
        if stored_settings is None:
            files.write_json(
                self.folder.spark,
                files.join(self.folder.root, _SETTINGS_FILE),
                settings,
            )
        elif stored_settings != settings:
            raise ValueError(
                f"data set {self.name} was made from {stored_settings}; choose another name for {settings}"
            )

    def graph(self) -> Graph:
        """Return the loaded triples with all subsequent change feeds applied."""
        triples = loading.read_loaded_triples(self.instance_folder).select(SPO)
        return self.edit_log.applied_to(
            Graph(triples, self.settings()["type_predicate"], has_repeats=False)
        )

    def measures(self, cleaning: CleaningConfig = CleaningConfig()) -> ClassMetrics:
        """Return the class metrics for the current graph and schema."""
        schema = (
            loading.read_loaded_triples(self.schema_folder)
            .select(SPO)
            .toDF(*CLASS_EDGE_COLUMNS)
        )
        folder = self.folder.subfolder("measures").stamped(
            f"{cleaning.label}-{len(self.edit_log.feeds())}"
        )
        graph = self.graph().where(cleaning.is_counted)
        return ClassMetrics(folder, graph, cleaning.of_schema(schema), cleaning.label)

    def stage_report(self) -> dict[str, str]:
        """Map each table this run needed to its status, ``built`` or ``reused``."""
        return {
            path.removeprefix(f"{self.folder.root}/"): status
            for path, status in sorted(self.folder.stages.items())
        }


def add_layout(
    dataset: Dataset,
    k: int,
    until: Stage = Stage.INDEXES,
    cleaning: CleaningConfig = CleaningConfig(),
) -> None:
    """Add a layout with k partitions plus a residual partition to a loaded dataset.

    An existing layout with the same k but a different cleaning config is replaced. Other layouts are unaffected.
    """
    spark = dataset.folder.spark
    folder = dataset.layout_folder(k)
    if until < Stage.CLASS_INDEX:
        return
    metrics, layout = dataset.measures(cleaning), Layout.find(folder)
    if layout is None or layout.cleaning != cleaning:
        layout = Layout.create(folder, k, metrics.graph.type_predicate, cleaning)
    stamp = metrics.folder.stamp

    def build_class_index() -> DataFrame:
        clusters = ClassClusters(folder.stamped(stamp), metrics, k)
        run_concurrently(spark, lambda: clusters.paths, lambda: metrics.n_triples)
        return clusters.class_index()

    run_concurrently(
        spark,
        lambda: layout.ensure_class_index(build_class_index),
        lambda: loading.store_instance_graph(
            dataset.instance_folder.stamped(stamp), metrics.graph
        ),
        lambda: loading.store_schema_graph(
            dataset.schema_folder.stamped(cleaning.label), metrics.schema
        ),
    )
    if until >= Stage.FRAGMENTS:
        layout.ensure_fragments(metrics.graph)
    if until >= Stage.INDEXES:
        run_concurrently(spark, layout.partition_sizes, layout.predicate_index)
    logger.info("data set %s, k = %d: %s", dataset.name, k, dataset.stage_report())


def partition_dataset(
    spark: SparkSession,
    name: str,
    k: int,
    base_folder: str,
    instance_path: str,
    schema_path: str,
    type_predicate: str = RDF_TYPE,
    line_separator: str | None = None,
    until: Stage = Stage.INDEXES,
    cleaning: CleaningConfig = CleaningConfig(),
) -> Dataset:
    """Load instances and class edges from N-Triples files, and split the instances into k partitions."""
    dataset = Dataset.at(spark, name, base_folder)
    dataset.layout_folder(k)
    inputs = [
        (dataset.instance_folder, instance_path),
        (dataset.schema_folder, schema_path),
    ]
    for folder, path in inputs:
        if not folder.has(loading.STATEMENTS) and not (
            path and files.glob_exists(spark, path)
        ):
            raise FileNotFoundError(f"there is no input at {path!r}")
    dataset.claim(
        instance_path=instance_path,
        schema_path=schema_path,
        type_predicate=type_predicate,
    )

    run_concurrently(
        spark,
        lambda: loading.load_lines(
            dataset.instance_folder,
            lambda: read_lines(spark, instance_path, line_separator),
        ),
        lambda: loading.load_lines(
            dataset.schema_folder,
            lambda: read_lines(spark, schema_path, line_separator),
        ),
    )
    add_layout(dataset, k, until, cleaning)
    return dataset


def import_dataset(
    name: str, base_folder: str, graph: Graph, schema: DataFrame
) -> Dataset:
    """Load a dataset from DataFrames instead of files, ready for ``add_layout``."""
    dataset = Dataset.at(schema.sparkSession, name, base_folder)
    dataset.claim(
        instance_path=None, schema_path=None, type_predicate=graph.type_predicate
    )
    run_concurrently(
        schema.sparkSession,
        lambda: loading.load_rows(dataset.instance_folder, graph.rows),
        lambda: loading.load_rows(
            dataset.schema_folder, schema.select(CLASS_EDGE_COLUMNS)
        ),
    )
    return dataset


def compare_layouts(dataset: Dataset, k_values: list[int]) -> DataFrame:
    """Return (k, partition_no, centroid, n_classes, n_triples, replication) for the layouts with the given k values.

    ``replication`` is the replication factor: the layout's total row count divided by the graph's triple count.
    """
    n_triples = dataset.measures().n_triples

    def summarize_layout(k: int) -> DataFrame:
        layout = dataset.layout(k)
        partition_sizes = layout.partition_sizes()
        class_counts = layout.class_index().groupBy("partition_no").count()
        return (
            partition_sizes.join(layout.folder.read(CENTROIDS), "partition_no", "left")
            .join(class_counts, "partition_no", "left")
            .select(
                lit(k).alias("k"),
                "partition_no",
                col("cls").alias("centroid"),
                coalesce("count", lit(0)).alias("n_classes"),
                "n_triples",
                (
                    partition_sizes.agg(F.sum("n_triples")).scalar() / max(n_triples, 1)
                ).alias("replication"),
            )
        )

    return union_all(summarize_layout(k) for k in k_values)
