"""Intermediate tables in the cluster's shared checkpoint directory.

Writing an intermediate result to Parquet truncates its lineage in a way that survives executor loss. Unlike
``checkpoint()``, it also gives Spark accurate size statistics, so the next join broadcasts the result only if
it is small, and it enables column pruning in downstream steps.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripleloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()


def _make_run_folder(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if checkpoint_dir is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = f"file:{tempfile.gettempdir()}"
    folder = files.join(checkpoint_dir, f"tripleloom-{uuid.uuid4().hex}")
    files.make_folder(spark, folder)
    file_system, hadoop_path = files.get_fs_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _run_folders_lock:
        if key not in _run_folders:
            _run_folders[key] = _make_run_folder(spark, checkpoint_dir)
    return files.join(_run_folders[key], f"{prefix}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class MaterializedTable:
    """A table written by ``save``, with the metrics collected during the write."""

    rows: DataFrame
    metrics: dict
    _folder: str

    @property
    def count(self) -> int:
        return self.metrics["count"]

    def discard(self) -> None:
        """Delete the table's files. Call this only when nothing will read them again."""
        file_system, hadoop_path = files.get_fs_and_path(
            self.rows.sparkSession, self._folder
        )
        file_system.delete(hadoop_path, True)


def _write(rows: DataFrame) -> tuple[DataFrame, str]:
    folder = new_scratch_path(rows.sparkSession, "step")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once."""
    return _write(rows)[0]


def save(
    rows: DataFrame, spent: Iterable[MaterializedTable] = (), **metrics: Column
) -> MaterializedTable:
    """Materialize ``rows``, collecting the row count and any additional ``metrics`` in the same pass.

    The tables in ``spent`` are deleted after the write completes and must not be read again.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    saved_df, folder = _write(
        rows.observe(observation, F.count("*").alias("count"), *metric_exprs)
    )
    for table in spent:
        table.discard()
    return MaterializedTable(saved_df, observation.get, folder)


def save_partitioned(
    rows: DataFrame, partition_col: str, n_partitions: int
) -> list[MaterializedTable]:
    """Materialize ``rows`` in a single pass as one table per ``partition_col`` value (0, 1, ...)."""
    spark = rows.sparkSession
    observation = Observation()
    count_exprs = [
        expr(f"count_if({partition_col} = {i}) AS `{i}`") for i in range(n_partitions)
    ]
    folder = new_scratch_path(spark, "split")
    rows.observe(observation, *count_exprs).write.partitionBy(partition_col).parquet(
        folder
    )

    reader = spark.read.schema(rows.drop(partition_col).schema)
    tables = []
    for i in range(n_partitions):
        path = files.join(folder, f"{partition_col}={i}")
        files.make_folder(spark, path)
        tables.append(
            MaterializedTable(
                reader.parquet(path), {"count": observation.get[str(i)]}, path
            )
        )
    return tables


def read_saved_tables(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read multiple materialized tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table._folder for table in tables)
    )
