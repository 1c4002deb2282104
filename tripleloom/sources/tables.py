"""Named tables with explicit schemas, stored under a common root folder."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tripleloom.sources import files
from tripleloom.sources.scratch import new_scratch_path

BUILT = "built"
REUSED = "reused"


@dataclass(frozen=True)
class Table:
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def options(self) -> dict[str, str]:
        """Writer options for the table's file format."""
        return {"compression": "zstd"} if self.format == "parquet" else {}


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole table, even if the cluster defaults to dynamic partition overwrite."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


@dataclass(frozen=True)
class TableFolder:
    """Reads and writes tables under a root folder.

    ``stamp`` is an optional version tag. When set, only tables written with the same stamp are considered
    complete, so changing it invalidates them all without modifying any files. ``stages`` records the paths
    that ``ensure`` built or reused.
    """

    spark: SparkSession
    root: str
    stamp: str | None = None
    stages: dict[str, str] = field(default_factory=dict)

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str) -> "TableFolder":
        return cls(spark, new_scratch_path(spark, prefix))

    def subfolder(self, *names: str) -> "TableFolder":
        return replace(self, root=files.join(self.root, *names))

    def stamped(self, stamp: str) -> "TableFolder":
        return replace(self, stamp=stamp)

    @property
    def _marker(self) -> str:
        return f"_STAMP-{self.stamp}" if self.stamp else files.SUCCESS_MARKER

    def path(self, table: Table) -> str:
        return files.join(self.root, table.name)

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, files.join(self.path(table), self._marker))

    def require(self, table: Table) -> None:
        if not self.has(table):
            raise FileNotFoundError(
                f"{self.path(table)} is missing or was not written to the end"
            )

    def read(self, table: Table) -> DataFrame:
        self.require(table)
        return (
            self.spark.read.schema(table.schema)
            .format(table.format)
            .load(self.path(table))
        )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        writer = get_overwrite_writer(df.select(table.columns))
        writer.save(
            self.path(table),
            table.format,
            partitionBy=list(table.partition_by),
            **table.options,
        )
        files.write_marker(self.spark, self.path(table), self._marker)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        df.select(table.columns).write.save(
            self.path(table), table.format, mode="append", **table.options
        )
        files.write_marker(self.spark, self.path(table), self._marker)

    def adopt(self, table: Table) -> None:
        """Mark a table completed under another stamp as also complete under the current stamp."""
        files.write_marker(self.spark, self.path(table), self._marker)

    def ensure(self, table: Table, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, first writing it from ``build()`` if it is not already complete."""
        if self.has(table):
            self.stages.setdefault(self.path(table), REUSED)
            return self.read(table)
        saved_df = self.write(table, build())
        self.stages[self.path(table)] = BUILT
        return saved_df
