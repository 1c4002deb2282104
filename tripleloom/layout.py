"""A persisted layout: plain Parquet with one folder per partition and predicate, plus its lookup tables.

Each fragment is split into *pieces* (subpartitions of bounded size), so that an update can rewrite a single piece.
"""

import itertools
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, pmod

from tripleloom.functions.terms import local_predicate_key, predicate_key
from tripleloom.graph import SPO, Graph
from tripleloom.operators import indexes, placement
from tripleloom.operators.cleaning import CleaningConfig
from tripleloom.operators.placement import PLACED
from tripleloom.operators.relational import alike_together, create_local_df
from tripleloom.session import run_concurrently
from tripleloom.sources import files
from tripleloom.sources.scratch import MaterializedTable, save
from tripleloom.sources.tables import Table, TableFolder

CLASS_INDEX = Table("class_index", "cls string, partition_no int, role string")
FRAGMENTS = Table(
    "fragments",
    "s string, p string, o string, partition_no int, pkey string, piece bigint",
    ("partition_no", "pkey", "piece"),
)
FRAGMENT_SIZES = Table(
    "fragment_sizes", "partition_no int, p string, pkey string, n_triples bigint"
)
PARTITION_SIZES = Table("partition_sizes", "partition_no int, n_triples bigint")
NODE_INDEX = Table("node_index", "uri string, cls string")
PREDICATE_INDEX = Table(
    "predicate_index",
    "uri string, subject_preds array<string>, object_preds array<string>, partition_no int",
    ("partition_no",),
)

UPDATE_STARTED = "_STARTED"
UPDATE_FINISHED = "_FINISHED"

_SETTINGS = "layout.json"
_TASKS_PER_CORE = 4
_MIN_ROWS_PER_FILE = 25_000
# Each task sorts a few pieces of this size, including their replicas, in memory.
_MAX_ROWS_PER_FILE = 250_000


def _glob_any(names: Iterable) -> str:
    """Build a glob pattern that matches any of the names."""
    return "{" + ",".join(map(str, sorted(set(names)))) + "}"


def count_predicates(triples: DataFrame) -> MaterializedTable:
    """Return (p, count, pkey), with the total count as metric ``n_rows``. Keys are computed once per predicate."""
    return save(
        triples.groupBy("p").count().withColumn("pkey", predicate_key("p")),
        n_rows=F.sum("count"),
    )


def repartition_by_fragment(
    triples: DataFrame,
    predicates: MaterializedTable,
    residual: int,
    first_piece: int = 0,
    has_repeats: bool = False,
) -> DataFrame:
    """Repartition and replicate (s, p, o, partitions) rows for writing, in pieces numbered from ``first_piece``.

    A small fragment becomes one piece, and a large one is salted across tasks based on the ``count_predicates``
    output. The task count is set explicitly because adaptive query execution coalesces by byte size and would have one
    task write hundreds of small files sequentially. Sorting by subject lets lookups skip most of each file.

    Pieces are assigned to tasks round-robin, largest predicates first, so that no task has to sort many large
    pieces. Each triple is shuffled once, with its predicate encoded as an integer; deduplication and replication
    happen after the shuffle, in the task that writes it.
    """
    n_cores = triples.sparkSession.sparkContext.defaultParallelism
    n_rows = predicates.metrics["n_rows"] or 0
    n_tasks = max(_TASKS_PER_CORE * n_cores, n_rows // _MAX_ROWS_PER_FILE)
    rows_per_file = max(n_rows // n_tasks, _MIN_ROWS_PER_FILE)
    n_pieces = ceil(col("count") / rows_per_file)
    # An unpartitioned window is safe: there are no more predicates than folders, which Spark lists on the driver anyway.
    start_offset = F.sum(n_pieces).over(Window.orderBy(desc("count"), "p")) - n_pieces
    offsets = predicates.rows.withColumns({"n_pieces": n_pieces, "start": start_offset})

    bucket = col("start") + pmod(F.hash("s", "o"), col("n_pieces"))
    encoded = triples.join(broadcast(offsets), "p").select(
        "start", bucket.alias("turn"), "partitions", "s", "o"
    )
    shuffled = (
        alike_together(encoded, "start", "partitions")
        .withColumn("task", (col("turn") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
    )
    decoded = (shuffled.distinct() if has_repeats else shuffled).join(
        broadcast(offsets), "start"
    )
    replicas = placement.explode_replicas(decoded, residual).withColumn(
        "piece", first_piece + col("turn") - col("start")
    )
    return replicas.select(*PLACED, "pkey", "piece").sortWithinPartitions(
        *FRAGMENTS.partition_by, "s"
    )


@dataclass(frozen=True)
class Layout:
    """A graph's triples, partitioned according to a class index.

    Lookup tables are built lazily and versioned by the layout's ``revision``. When the fragments change, the tables
    are invalidated and rebuilt on next access, unless the update has already maintained them incrementally.
    """

    folder: TableFolder
    residual: int
    type_predicate: str
    build_id: str
    cleaning: CleaningConfig = CleaningConfig()
    n_updates: int = 0

    @classmethod
    def create(
        cls,
        folder: TableFolder,
        residual: int,
        type_predicate: str,
        cleaning: CleaningConfig = CleaningConfig(),
    ) -> "Layout":
        """Initialize a layout with no tables, replacing any existing layout in the folder."""
        settings = {
            "residual": residual,
            "type_predicate": type_predicate,
            "build_id": uuid.uuid4().hex[:12],
        }
        files.write_json(
            folder.spark,
            files.join(folder.root, _SETTINGS),
            settings | {"cleaning": asdict(cleaning)},
        )
        return cls(folder, **settings, cleaning=cleaning)

    @classmethod
    def find(cls, folder: TableFolder) -> "Layout | None":
        """Return the layout in the folder, even if it is incomplete, or None if there is none."""
        settings = files.read_json(folder.spark, files.join(folder.root, _SETTINGS))
        if settings is None:
            return None
        settings["cleaning"] = CleaningConfig(**settings.get("cleaning", {}))
        return cls(
            folder,
            **settings,
            n_updates=len(cls(folder, **settings).updates(UPDATE_FINISHED)),
        )

    @classmethod
    def all_in(cls, parent: TableFolder) -> "list[Layout]":
        """List the layouts in the subfolders of ``parent`` whose fragments have been written."""
        names = files.list_marked_subfolders(parent.spark, parent.root, _SETTINGS)
        layouts = [cls.find(parent.subfolder(name)) for name in names]
        return [layout for layout in layouts if layout and layout._base.has(FRAGMENTS)]

    @classmethod
    def open(cls, folder: TableFolder) -> "Layout":
        """Open a layout for reading, checking that its fragments exist and it has no interrupted updates."""
        layout = cls.find(folder)
        if layout is None:
            raise FileNotFoundError(f"there is no layout in {folder.root}")
        layout._base.require(FRAGMENTS)
        if interrupted_updates := layout.stopped_updates():
            raise RuntimeError(
                f"update {interrupted_updates[0]} of {folder.root} was stopped; run it again first"
            )
        return layout

    @classmethod
    def write(
        cls, folder: TableFolder, graph: Graph, class_index: DataFrame
    ) -> "Layout":
        """Write a graph partitioned by a (cls, partition_no) index, replacing any existing layout in the folder."""
        layout = cls.create(
            folder,
            placement.get_residual_partition_no(class_index),
            graph.type_predicate,
        )
        layout.ensure_class_index(
            lambda: class_index.selectExpr(
                "cls", "partition_no", "'given' AS role"
            ).distinct()
        )
        layout.ensure_fragments(graph)
        return layout

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def revision(self) -> str:
        return f"{self.build_id}-{self.n_updates}"

    @property
    def journals(self) -> TableFolder:
        """The folder of update journals, with one subfolder per update."""
        return self.folder.subfolder("updates", self.build_id)

    @property
    def _base(self) -> TableFolder:
        return self.folder.stamped(self.build_id)

    def updates(self, marker: str) -> list[str]:
        return files.list_marked_subfolders(self.spark, self.journals.root, marker)

    def stopped_updates(self) -> list[str]:
        return sorted(
            set(self.updates(UPDATE_STARTED)) - set(self.updates(UPDATE_FINISHED))
        )

    def ensure_class_index(self, build: Callable[[], DataFrame]) -> None:
        self._base.ensure(CLASS_INDEX, build)

    def ensure_fragments(self, graph: Graph) -> None:
        def build() -> DataFrame:
            triples, predicate_counts = run_concurrently(
                self.spark,
                lambda: placement.triple_partitions(
                    graph.ignoring_repeats(), self.class_index()
                ),
                lambda: count_predicates(graph.rows),
            )
            cleaned_triples = triples.where(self.cleaning.is_stored)
            return repartition_by_fragment(
                cleaned_triples,
                predicate_counts,
                self.residual,
                has_repeats=graph.has_repeats,
            )

        self._base.ensure(FRAGMENTS, build)

    def fragment_path(self, partition_no: int | str, pkey: str) -> str:
        return files.join(
            self.folder.path(FRAGMENTS), f"partition_no={partition_no}", f"pkey={pkey}"
        )

    def _read_folders(self, path_globs: Iterable[str]) -> DataFrame:
        self._base.require(FRAGMENTS)
        existing_paths = [
            path for path in path_globs if files.glob_exists(self.spark, path)
        ]
        if not existing_paths:
            return create_local_df(self.spark, [], FRAGMENTS.schema)
        reader = self.spark.read.schema(FRAGMENTS.schema).option(
            "basePath", self.folder.path(FRAGMENTS)
        )
        return reader.parquet(*existing_paths)

    def scan(
        self, partitions: Iterable[int] | None = None, predicate: str | None = None
    ) -> DataFrame:
        """Read (s, p, o, partition_no, pkey, piece) for the given partitions and predicate; None selects all.

        Only the requested folders are listed and read. Missing folders are skipped.
        """
        partition_glob = "*" if partitions is None else _glob_any(map(int, partitions))
        if predicate is None:
            return self._read_folders(
                [
                    files.join(
                        self.folder.path(FRAGMENTS), f"partition_no={partition_glob}"
                    )
                ]
            )
        return self._read_folders(
            [self.fragment_path(partition_glob, local_predicate_key(predicate))]
        ).where(col("p") == predicate)

    def scan_folders(self, folders: Iterable[tuple[int, str]]) -> DataFrame:
        """Like ``scan``, but read the fragments identified by (partition_no, pkey) pairs."""
        by_partition = itertools.groupby(sorted(folders), key=lambda folder: folder[0])
        return self._read_folders(
            self.fragment_path(partition_no, _glob_any(pkey for _, pkey in group))
            for partition_no, group in by_partition
        )

    def graph(
        self, partitions: Iterable[int] | None = None, predicate: str | None = None
    ) -> Graph:
        """Return ``scan`` as a graph that deduplicates replicas. The residual partition never contains replicas."""
        partitions = None if partitions is None else set(partitions)
        has_replicas = partitions is None or len(partitions - {self.residual}) > 1
        return Graph(
            self.scan(partitions, predicate).select(SPO),
            self.type_predicate,
            has_replicas,
        )

    def class_index(self) -> DataFrame:
        return self._base.read(CLASS_INDEX)

    @property
    def lookups(self) -> TableFolder:
        """The folder of lookup tables for the current revision."""
        return self.folder.stamped(self.revision)

    def fragment_sizes(self) -> DataFrame:
        return self.lookups.ensure(
            FRAGMENT_SIZES,
            lambda: placement.fragment_sizes(self.scan()).withColumn(
                "pkey", predicate_key("p")
            ),
        )

    def partition_sizes(self) -> DataFrame:
        def build() -> DataFrame:
            partitions = placement.all_partitions(self.class_index(), self.residual)
            return placement.partition_totals(self.fragment_sizes(), partitions)

        return self.lookups.ensure(PARTITION_SIZES, build)

    def node_index(self) -> DataFrame:
        def build() -> DataFrame:
            types = indexes.node_index(
                self.scan(predicate=self.type_predicate), self.type_predicate
            )
            return types.sortWithinPartitions("uri")

        return self.lookups.ensure(NODE_INDEX, build)

    def predicate_index(self) -> DataFrame:
        def build() -> DataFrame:
            return indexes.predicate_index(
                self.scan(), self.node_index(), self.type_predicate, by_fragment=True
            )

        return self.lookups.ensure(PREDICATE_INDEX, build)

    def ensure_lookups(self) -> None:
        """Build the size tables and node index used for query routing, if they are missing or stale."""
        run_concurrently(self.spark, self.partition_sizes, self.node_index)
