"""CSV readers and writers that round-trip RDF terms losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tripleloom.sources.scratch import materialize

ROWS_PER_FILE = 5_000_000

_SORT_ORDER = ["s", "o", "p"]

# Use RFC 4180 quoting. Spark's defaults would trim whitespace and treat backslashes and NULs as escapes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str],
    rows_per_file: int,
    compression: str = "none",
) -> None:
    # Terms may contain newlines, which makes the files non-splittable, so cap their size.
    options = _CSV_OPTIONS | {
        "quoteAll": True,
        "maxRecordsPerFile": rows_per_file,
        "partitionOverwriteMode": "static",
    }
    df.write.save(
        path, "csv", mode, list(partition_by), compression=compression, **options
    )


def _read(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *partition_fields: StructField,
) -> DataFrame:
    schema = StructType(
        [*(StructField(name, StringType()) for name in columns), *partition_fields]
    )
    return spark.read.load(path, "csv", schema, multiLine=True, **_CSV_OPTIONS)


def write_solutions(solutions: DataFrame, path: str, mode: str = "error") -> None:
    """Write query results as CSV files with a header. ``mode`` is Spark's save mode."""
    _write(solutions, path, mode, [], ROWS_PER_FILE)


def read_solutions(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of ``write_solutions``. Solutions have no nulls, so empty fields become empty strings."""
    return _read(spark, path, columns).fillna("")


def write_sorted_partitions(
    triples: DataFrame,
    path: str,
    mode: str = "error",
    rows_per_file: int = ROWS_PER_FILE,
    compression: str = "none",
) -> None:
    """Write one folder per partition, sorted by (s, o, p) within each file and across files in name order.

    Rows are range-partitioned so that sorting a large partition is spread across multiple tasks.
    """
    sort_columns = ["partition_no", *_SORT_ORDER]
    sorted_triples = (
        triples.select(sort_columns)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
    )
    _write(sorted_triples, path, mode, ["partition_no"], rows_per_file, compression)


def read_sorted_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as (partition_no, row_no, s, o, p), with 1-based row numbers within each partition.

    Each file is read sequentially by a single task, so its rows get consecutive IDs. The CSV is therefore
    parsed only once, and row numbers are derived by adding a per-file offset.
    """
    parsed = _read(spark, path, _SORT_ORDER, StructField("partition_no", IntegerType()))
    rows_with_ids = materialize(
        parsed.selectExpr(
            "*", "_metadata.file_name AS file", "monotonically_increasing_id() AS no"
        )
    )
    file_stats = rows_with_ids.groupBy("partition_no", "file").agg(
        count("*").alias("n"), F.max("no").alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy("partition_no").orderBy("file"))
    offsets = materialize(
        file_stats.select(
            "partition_no", "file", (running_count - col("last")).alias("shift")
        )
    )
    rows_with_offsets = rows_with_ids.join(offsets, ["partition_no", "file"])
    return rows_with_offsets.selectExpr(
        "partition_no", "no + shift AS row_no", *_SORT_ORDER
    ).fillna("")
