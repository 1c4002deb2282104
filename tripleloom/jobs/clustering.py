"""Build a class index from a graph and its schema, persisting intermediate tables.

Each table is computed lazily, unless it already exists in the folder. Only ``ClassMetrics`` reads the
instance data. It is independent of the partition count, so layouts of any size can share it.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tripleloom.graph import Graph
from tripleloom.operators import importance, statistics
from tripleloom.session import run_concurrently
from tripleloom.sources.tables import Table, TableFolder

GRAPH_SIZE = Table("graph_size", "n_triples bigint")
BETWEENNESS = Table("betweenness", "cls string, raw_bc double, bc double")
FREQUENCY = Table("frequency", "cls string, freq bigint")
LOADS = Table("loads", "cls string, freq bigint, link_load bigint")
CARDINALITIES = Table(
    "cardinalities",
    "src string, p string, dst string, n_links bigint, n_objects bigint",
)
IMPORTANCE = Table(
    "importance", "cls string, bc double, freq bigint, importance double"
)
WEIGHTED_SCHEMA = Table(
    "weighted_schema",
    "src string, p string, dst string, reversed boolean, cc double, weight double",
)
CENTROIDS = Table("centroids", "partition_no int, cls string, importance double")
CENTROID_PATHS = Table(
    "centroid_paths",
    "partition_no int, cls string, dist double, hops int, path array<string>",
)


@dataclass(frozen=True)
class ClassMetrics:
    """Lazily computed, persisted class metrics.

    If ``schema_stamp`` is set, tables that depend only on the schema stay valid when the folder's stamp changes.
    """

    folder: TableFolder
    graph: Graph
    schema: DataFrame
    schema_stamp: str | None = None

    @cached_property
    def n_triples(self) -> int:
        size_df = self.folder.ensure(
            GRAPH_SIZE, lambda: self.graph.triples().selectExpr("count(*) AS n_triples")
        )
        return size_df.first().n_triples

    @cached_property
    def betweenness(self) -> DataFrame:
        folder = (
            self.folder.stamped(self.schema_stamp) if self.schema_stamp else self.folder
        )
        return folder.ensure(
            BETWEENNESS, lambda: importance.schema_betweenness(self.schema)
        )

    @cached_property
    def loads(self) -> DataFrame:
        return self.folder.ensure(LOADS, lambda: statistics.class_usage(self.graph))

    @cached_property
    def frequency(self) -> DataFrame:
        """Class frequencies, reused from ``loads`` unless computing that would require deduplicating the links."""
        return self.folder.ensure(
            FREQUENCY,
            lambda: (
                statistics.class_frequency(self.graph)
                if self.graph.has_repeats
                else self.loads
            ),
        )

    @cached_property
    def cardinalities(self) -> DataFrame:
        return self.folder.ensure(
            CARDINALITIES, lambda: statistics.edge_cardinalities(self.graph)
        )

    @cached_property
    def importance(self) -> DataFrame:
        inputs = run_concurrently(
            self.folder.spark, lambda: self.betweenness, lambda: self.frequency
        )
        return self.folder.ensure(
            IMPORTANCE, lambda: importance.class_importance(*inputs)
        )

    @cached_property
    def weighted_schema(self) -> DataFrame:
        inputs = run_concurrently(
            self.folder.spark, lambda: self.importance, lambda: self.cardinalities
        )
        return self.folder.ensure(
            WEIGHTED_SCHEMA, lambda: importance.weighted_schema(self.schema, *inputs)
        )


@dataclass(frozen=True)
class ClassClusters:
    folder: TableFolder
    measures: ClassMetrics
    k: int

    @cached_property
    def centroids(self) -> DataFrame:
        return self.folder.ensure(
            CENTROIDS,
            lambda: importance.choose_centroids(self.measures.importance, self.k),
        )

    @cached_property
    def paths(self) -> DataFrame:
        inputs = self.measures.weighted_schema, self.centroids
        return self.folder.ensure(
            CENTROID_PATHS, lambda: importance.centroid_paths(*inputs)
        )

    def dependence(self) -> DataFrame:
        return importance.rank_dependents(
            importance.class_dependence(self.paths, self.centroids)
        )

    def assignment(self) -> DataFrame:
        ranked, n_triples = run_concurrently(
            self.folder.spark, self.dependence, lambda: self.measures.n_triples
        )
        return assignment.assign_classes(ranked, self.measures.loads, n_triples, self.k)

    def class_index(self) -> DataFrame:
        return assignment.class_index(self.assignment(), self.paths)
