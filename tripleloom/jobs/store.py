"""A versioned, merge-on-read triple table that ingests dumps and change feeds.

A merge scans the store for the incoming triples, shuffles only those, and writes only their updated rows as a new
numbered version. Readers take each triple from the latest committed version that contains it, so an interrupted merge
has no effect and can be retried. ``compact`` combines the versions into a single snapshot. Merges must not run
concurrently. Old versions are never deleted; retention is up to the store's owner.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct, when

from tripleloom.graph import SPO, Graph
from tripleloom.jobs.loading import load_lines
from tripleloom.operators.changes import get_latest_changes, find_invalid_changes
from tripleloom.operators.relational import aggregate_by, union_all
from tripleloom.operators.sieve import Sieve
from tripleloom.session import run_concurrently
from tripleloom.sources import files
from tripleloom.sources.feeds import REJECTED_CHANGES
from tripleloom.sources.scratch import materialize, save
from tripleloom.sources.tables import Table, TableFolder

# Deleted triples are kept as tombstones, so that a late-arriving older change cannot restore them.
TRIPLES = Table(
    "triples",
    "s string, p string, o string, origin string, present boolean, last_change_id bigint, changed_at timestamp",
)

_COMMITTED = "_COMMITTED"
# Marks a full snapshot, so readers can skip all earlier versions.
_WHOLE = "_WHOLE"


def _merge_layers(layers: DataFrame) -> DataFrame:
    """Deduplicate triples, keeping the row with the highest ``layer`` for each."""
    payload = struct([name for name in layers.columns if name not in (*SPO, "layer")])
    return aggregate_by(layers, SPO, max_by(payload, "layer").alias("details")).select(
        *SPO, "details.*"
    )


@dataclass(frozen=True)
class TripleStore:
    folder: TableFolder

    @classmethod
    def create(cls, folder: TableFolder, graph: Graph) -> "TripleStore":
        """Create a store whose latest version is a full snapshot of the graph."""
        store = cls(folder)
        rows = graph.triples().selectExpr(
            "*",
            "'store' AS origin",
            "true AS present",
            "bigint(NULL) AS last_change_id",
            "timestamp(NULL) AS changed_at",
        )
        store._write_whole(rows)
        return store

    def versions(self) -> list[TableFolder]:
        """Return the committed versions, oldest first. Each also contains the records its merge quarantined."""
        names = files.list_marked_subfolders(
            self.folder.spark, self.folder.root, _COMMITTED
        )
        return [self.folder.subfolder(name) for name in names]

    def _next_version(self) -> TableFolder:
        names = files.list_marked_subfolders(
            self.folder.spark, self.folder.root, _COMMITTED
        )
        version_no = int(names[-1].removeprefix("v")) + 1 if names else 0
        # A unique stamp prevents reuse of partial output left in the same folder by an interrupted merge.
        return self.folder.subfolder(f"v{version_no:08d}").stamped(
            uuid.uuid4().hex[:12]
        )

    def _commit(self, version: TableFolder) -> None:
        files.write_marker(self.folder.spark, version.root, _COMMITTED)

    def _write_whole(self, rows: DataFrame) -> None:
        version = self._next_version()
        version.write(TRIPLES, rows)
        files.write_marker(self.folder.spark, version.path(TRIPLES), _WHOLE)
        self._commit(version)

    def _layers(self) -> list[DataFrame]:
        """Return the latest snapshot and subsequent deltas, oldest first, each with its version number as ``layer``."""
        layers = []
        for version_no, version in reversed(list(enumerate(self.versions()))):
            layers.insert(0, version.read(TRIPLES).withColumn("layer", lit(version_no)))
            if files.exists(
                self.folder.spark, files.join(version.path(TRIPLES), _WHOLE)
            ):
                break
        if not layers:
            raise FileNotFoundError(f"there is no triple store in {self.folder.root}")
        return layers

    def _current(self) -> DataFrame:
        snapshot, *deltas = self._layers()
        if not deltas:
            return snapshot.drop("layer")
        changed_rows = materialize(_merge_layers(union_all(deltas)))
        return (
            Sieve.of(changed_rows.select(SPO))
            .drop(snapshot.drop("layer"))
            .unionByName(changed_rows)
        )

    def _merge(
        self,
        version: TableFolder,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Left-join ``updates`` to the existing rows, apply ``merge_fn`` and write the result to ``version``.

        ``updates`` must be materialized and have one row per triple.
        """
        with Sieve.of(updates.select(SPO)) as key_filter:
            existing_rows = _merge_layers(key_filter.narrow(union_all(self._layers())))
            version.write(TRIPLES, merge_fn(updates.join(existing_rows, SPO, "left")))

    def read(self) -> DataFrame:
        """Return (s, p, o, origin, last_change_id, changed_at) for the current triples, excluding tombstones."""
        return self._current().where("present").drop("present")

    def compact(self) -> None:
        """Rewrite the store as a single snapshot, which speeds up reads after many merges."""
        self._write_whole(self._current())

    def merge_dump(self, lines: DataFrame) -> None:
        """Upsert the triples parsed from (file_name, line) rows, setting their ``origin`` to ``dump`` or ``both``."""
        version = self._next_version()
        origin = when(col("present") & (col("origin") != "dump"), "both").otherwise(
            "dump"
        )
        dump_triples = load_lines(version, lambda: lines).select(SPO)
        self._merge(
            version,
            dump_triples,
            lambda rows: rows.withColumns({"origin": origin, "present": lit(True)}),
        )
        self._commit(version)

    def apply_changes(self, changes: DataFrame) -> None:
        """Apply a change feed's inserts and deletes where they are newer than the triple's last applied change."""
        version = self._next_version()
        state = struct("changed_at", "last_change_id", "present")
        latest_changes = get_latest_changes(changes).withColumnRenamed(
            "change_id", "last_change_id"
        )
        staged_changes, _ = run_concurrently(
            self.folder.spark,
            lambda: save(latest_changes.select(*SPO, state.alias("edit"))),
            lambda: version.write(REJECTED_CHANGES, find_invalid_changes(changes)),
        )

        def select_latest_state(rows: DataFrame) -> DataFrame:
            origin = coalesce("origin", lit("store")).alias("origin")
            return rows.select(
                *SPO, origin, greatest("edit", state).alias("newest")
            ).select("*", "newest.*")

        self._merge(version, staged_changes.rows, select_latest_state)
        self._commit(version)
        staged_changes.discard()
