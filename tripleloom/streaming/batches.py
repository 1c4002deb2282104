"""Shared streaming utilities: an exactly-once ``foreachBatch`` sink and a helper for starting queries."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripleloom.operators.relational import filter_by_keys, create_local_df, union_all
from tripleloom.operators.sieve import Sieve
from tripleloom.sources import files
from tripleloom.sources.scratch import save
from tripleloom.sources.tables import Table, TableFolder

FAN_IN = 16

_MERGED = "_merged"


@dataclass(frozen=True)
class BatchTable:
    """A table with one folder per micro-batch. Writes are idempotent: a replayed batch overwrites its own folder.

    If ``merge`` is set, it must reduce rows to one per key, and writes become merge-on-read upserts: each batch
    stores only its own rows and readers merge them with earlier batches. Every ``FAN_IN`` batches are also
    compacted into a run, every ``FAN_IN`` runs into a larger run, and so on. Readers use the largest runs
    available, so the number of folders read and the write amplification grow only logarithmically with the
    number of batches. Compacted runs are sorted by ``sort_by``, if set.
    """

    folder: TableFolder
    table: Table
    merge: Callable[[DataFrame], DataFrame] | None = None
    sort_by: str | None = None

    def _run(self, first: int, last: int) -> Table:
        name = (
            f"batch_id={last}"
            if first == last
            else files.join(_MERGED, f"{first}-{last}")
        )
        return replace(self.table, name=files.join(self.table.name, name))

    def _read_range(self, first: int, last: int) -> DataFrame:
        run_names = files.list_marked_subfolders(
            self.folder.spark, files.join(self.folder.path(self.table), _MERGED)
        )
        compacted_ranges = [tuple(map(int, name.split("-"))) for name in run_names]
        dfs = []
        while last >= first:
            start = min(
                (
                    start
                    for start, end in compacted_ranges
                    if end == last and start >= first
                ),
                default=last,
            )
            dfs.append(self.folder.read(self._run(start, last)))
            last = start - 1
        if not dfs:
            return create_local_df(self.folder.spark, [], self.table.schema)
        return (
            self.merge(union_all(dfs))
            if self.merge and len(dfs) > 1
            else union_all(dfs)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all completed batches, or only those with a batch ID less than ``before``."""
        if before is None:
            before = len(
                files.list_marked_subfolders(
                    self.folder.spark, self.folder.path(self.table)
                )
            )
        return self._read_range(0, before - 1)

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and read it back. ``rows`` must already be merged, and batch IDs must have no gaps."""
        saved_df = self.folder.write(self._run(batch_id, batch_id), rows)
        run_length = 1
        while (batch_id + 1) % (run_length * FAN_IN) == 0:
            run_length *= FAN_IN
        if run_length > 1:
            first = batch_id + 1 - run_length
            df = self._read_range(first, batch_id)
            df = (
                df.orderBy(self.sort_by)
                if self.sort_by
                else df.hint("rebalance", *self.table.partition_by)
            )
            self.folder.write(self._run(first, batch_id), df)
        return saved_df

    def write_unseen(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` within the batch and against earlier batches, then ``write`` the result.

        Only matching partitions are scanned, and existing rows are prefiltered so few non-duplicates are shuffled.
        """
        batch = save(rows.select(self.table.columns).distinct())
        existing_df = self.read(before=batch_id)
        for partition_col in self.table.partition_by:
            existing_df = filter_by_keys(existing_df, batch.rows.select(partition_col))
        with Sieve.of(batch.rows) as prefilter:
            new_df = batch.rows.join(
                prefilter.narrow(existing_df), self.table.columns, "left_anti"
            )
            saved_df = self.write(
                batch_id, new_df.hint("rebalance", *self.table.partition_by)
            )
        batch.discard()
        return saved_df


def start_stream(
    stream: DataFrame,
    folder: TableFolder,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_fn`` on each micro-batch.

    The query triggers every ``interval`` if one is given; otherwise it processes all available data and stops.
    The checkpoint is stored in the job's folder, so a restarted job resumes where it left off.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", files.join(folder.root, "progress")
    )
    return writer.trigger(**trigger).start()
