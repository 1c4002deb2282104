"""Hourly counts of change events per partition."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from tripleloom.graph import Graph
from tripleloom.operators.changes import ADD, DELETE, valid_changes
from tripleloom.operators.placement import get_residual_partition_no
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import save
from tripleloom.sources.tables import Table, TableFolder
from tripleloom.streaming.batches import BatchTable, start_stream

SUBJECT_PARTITIONS = Table("subject_partitions", "s string, partition_no int")
SEEN_CHANGE_IDS = Table("seen_ids", "change_id bigint")
HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_start timestamp, partition_no int, n_adds bigint, n_deletes bigint, n_late bigint",
)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_adds", "n_deletes", "n_late")]
    return counts.groupBy("hour_start", "partition_no").agg(*sum_exprs)


class PartitionTraffic:
    """Counts each valid change once per partition of its subject's classes, defaulting to the residual partition.

    Class membership is a snapshot of the graph taken when the job first started. A change is late if it arrives
    more than ``late_after`` after its event time; it is still counted in the UTC hour of its event time. A
    watermark would drop late changes, so they are deduplicated against a stored table of change IDs instead.
    """

    def __init__(
        self,
        folder: TableFolder,
        graph: Graph,
        class_index: DataFrame,
        late_after: timedelta = timedelta(hours=1),
    ):
        self.folder = folder
        self.late_after = late_after
        self.residual = get_residual_partition_no(class_index)
        self.seen = BatchTable(folder, SEEN_CHANGE_IDS, sort_by="change_id")
        self.counts = BatchTable(folder, HOURLY_COUNTS, _sum_hourly_counts)
        assignments = (
            graph.ignoring_repeats().types().join(class_index.distinct(), "cls")
        )
        self.subjects = folder.ensure(
            SUBJECT_PARTITIONS,
            assignments.selectExpr("uri AS s", "partition_no").distinct,
        )

    def _hourly_counts(self, changes: DataFrame) -> DataFrame:
        # Pre-aggregate by subject so a hot key contributes only one row per hour to the join.
        delay_us = unix_micros("received_at") - unix_micros("changed_at")
        per_subject = changes.groupBy(
            window("changed_at", "1 hour")["start"].alias("hour_start"), "s"
        ).agg(
            count_if(col("op") == ADD).alias("n_adds"),
            count_if(col("op") == DELETE).alias("n_deletes"),
            count_if(delay_us > self.late_after // timedelta(microseconds=1)).alias(
                "n_late"
            ),
        )
        return _sum_hourly_counts(
            per_subject.join(self.subjects, "s", "left").fillna(
                {"partition_no": self.residual}
            )
        )

    def process(self, changes: DataFrame, batch_id: int) -> None:
        batch = save(
            changes.drop("p", "o").distinct(),
            first=F.min("change_id"),
            last=F.max("change_id"),
        )
        # IDs are roughly time-ordered, so pushing this range filter down to Parquet skips most of a long history.
        in_range = col("change_id").between(
            batch.metrics["first"], batch.metrics["last"]
        )
        new_changes = batch.rows.join(
            self.seen.read(before=batch_id).where(in_range), "change_id", "left_anti"
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.seen.write(batch_id, new_changes),
            lambda: self.counts.write(batch_id, self._hourly_counts(new_changes)),
        )
        batch.discard()

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(valid_changes(changes), self.folder, self.process, interval)
