"""Change log for a graph, which prevents late or duplicate edits from overwriting newer ones."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripleloom.graph import SPO, Graph
from tripleloom.operators.changes import (
    get_latest_changes,
    find_invalid_changes,
    latest_states,
    apply_edits,
)
from tripleloom.operators.sieve import Sieve
from tripleloom.session import run_concurrently
from tripleloom.sources import files
from tripleloom.sources.feeds import REJECTED_CHANGES
from tripleloom.sources.scratch import MaterializedTable, materialize, save
from tripleloom.sources.tables import Table, TableFolder

EDITS = Table(
    "edits",
    "s string, p string, o string, present boolean, change_id bigint, changed_at timestamp",
)

_RECORDED = "_RECORDED"


@dataclass(frozen=True)
class EditLog:
    """Stores one folder per change feed, with its latest ``EDITS`` (including deletes) and ``REJECTED_CHANGES``."""

    folder: TableFolder

    def feeds(self) -> list[str]:
        return files.list_marked_subfolders(
            self.folder.spark, self.folder.root, _RECORDED
        )

    def feed_folder(self, feed_name: str) -> TableFolder:
        return self.folder.subfolder(files.validate_folder_name(feed_name))

    def record(self, feed_name: str, changes: DataFrame) -> None:
        """Persist a change feed, unless one with the same name is already recorded."""
        if feed_name not in self.feeds():
            feed_folder = self.feed_folder(feed_name)
            run_concurrently(
                feed_folder.spark,
                lambda: feed_folder.write(EDITS, get_latest_changes(changes)),
                lambda: feed_folder.write(
                    REJECTED_CHANGES, find_invalid_changes(changes)
                ),
            )
            files.write_marker(feed_folder.spark, feed_folder.root, _RECORDED)

    def _edits(self, feed_names: Iterable[str]) -> DataFrame:
        paths = [self.feed_folder(name).path(EDITS) for name in feed_names]
        return self.folder.spark.read.schema(EDITS.schema).parquet(*paths)

    def outcome_of(
        self, feed_name: str, applied_feeds: Iterable[str] = ()
    ) -> MaterializedTable:
        """Return the latest edit across all feeds for each triple in the given recorded feed.

        Triples whose latest edit is in one of ``applied_feeds`` are excluded, as they are already up to date.
        """
        with Sieve.of(
            self.feed_folder(feed_name).read(EDITS).select(SPO)
        ) as key_filter:
            latest_edits = latest_states(key_filter.pick(self._edits(self.feeds())))
            if applied_names := sorted(set(applied_feeds) & set(self.feeds())):
                latest_edits = latest_edits.join(
                    key_filter.narrow(self._edits(applied_names)),
                    EDITS.columns,
                    "left_anti",
                )
            return save(latest_edits)

    def applied_to(self, graph: Graph) -> Graph:
        """Return the graph with all recorded feeds applied."""
        feeds = self.feeds()
        return (
            apply_edits(graph, materialize(latest_states(self._edits(feeds))))
            if feeds
            else graph
        )
