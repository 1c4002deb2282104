"""General DataFrame operations that avoid concentrating a hot key or a large table in a single task."""

import itertools
import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import materialize, save

# Approximate ratio of the in-memory size of rows on the driver to their size in Parquet.
_UNPACKED_RATIO = 8
_LARGE_FILE_BYTES = 16 * 2**20
_KEYS_IN_FILTER = 100
_PAIRS_PER_TILE = 1_000_000
_VALUES_PER_BAND = 4096
_ROW_NUMBER_BITS = 33
_RELATIVE_NOISE = 1e-13


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` with a hash of the keys as the leading grouping column.

    Returns the distinct keys if no aggregates are given.

    The hash does not affect the result but has two benefits. First, aggregates over strings, structs and sets sort
    their input, and hashes sort much faster than IRIs, which share long prefixes. Second, the output is not
    partitioned by the keys, so a later join on them has a plain shuffle on both sides. That is the only plan shape
    in which adaptive query execution (AQE) splits a skewed key on the other side.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    if not aggregates:
        return rows.select(key_hash, *keys).distinct().drop("key_hash")
    return rows.groupBy(key_hash, *keys).agg(*aggregates).drop("key_hash")


def alike_together(rows: DataFrame, *columns: str) -> DataFrame:
    """Cluster similar rows within each partition, reducing the size of the next shuffle by about a third.

    Rows are sorted by a hash of ``columns`` and the lengths of all string columns. The sort is cheap because its key
    is a single integer.
    """
    lengths = [octet_length(name) for name, dtype in rows.dtypes if dtype == "string"]
    if not (columns or lengths):
        return rows
    # The optimizer eliminates a sort directly before a shuffle, but keeps one before a generator.
    return rows.sortWithinPartitions(F.hash(*columns, *lengths)).select(
        inline(array(F.struct("*")))
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_large_files(table: DataFrame) -> bool:
    """Return whether the table's average file is too large for one task to hold its rows.

    Regardless of the split size, a task reads at least one full Parquet row group, which may be an entire file.
    """
    n_bytes = 0 if table.isStreaming else estimated_bytes(table)
    return (
        n_bytes > _LARGE_FILE_BYTES
        and 0 < len(table._jdf.inputFiles()) * _LARGE_FILE_BYTES < n_bytes
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated in-memory size is within the session's broadcast threshold."""
    return (
        estimated_bytes(table) * _UNPACKED_RATIO
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Allow a broadcast join only if the table ``fits_broadcast``, and otherwise hint a shuffled hash join.

    Expects a materialized table with one row per join key.
    """
    return table if fits_broadcast(table) else table.hint("shuffle_hash")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    return spark._jconf.numShufflePartitions()


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows``."""
    head = rows.take(max_rows + 1)
    return head if len(head) <= max_rows else None


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose key is in the single-column DataFrame ``keys``.

    Small key sets use an IN filter to enable predicate pushdown. Larger ones use a semi join.
    """
    (key_col,), keys = keys.columns, keys.dropna().distinct()
    collected_keys = collect_if_small(keys, _KEYS_IN_FILTER)
    if collected_keys is None:
        return table.join(keys, key_col, "left_semi")
    return table.where(col(key_col).isin([key for (key,) in collected_keys]))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so Spark knows its size and starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def min_max_scaled(rows: DataFrame, name: str) -> Column:
    """Scale column ``name`` to [0, 1] across ``rows``. A column that is constant within float tolerance becomes 0.0."""
    low, high = F.min(name), F.max(name)
    value_range = when(high - low > F.abs(high) * _RELATIVE_NOISE, high - low)
    bounds = rows.agg(F.struct(low.alias("low"), value_range.alias("width"))).scalar()
    return coalesce((col(name) - bounds["low"]) / bounds["width"], lit(0.0))


def add_dense_ids(rows: DataFrame, key: str) -> DataFrame:
    """Add a consecutive, zero-based ``id`` ordered by the unique column ``key``.

    Each range partition is numbered independently, and only the partition sizes are collected. The partitions are
    materialized first because their bounds are sampled and would change on recomputation.
    """
    partitioned = materialize(
        rows.repartitionByRange(key)
        .sortWithinPartitions(key)
        .select(
            "*",
            spark_partition_id().alias("range_no"),
            (monotonically_increasing_id() % 2**_ROW_NUMBER_BITS).alias("position"),
        )
    )
    sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = itertools.accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]")
    return partitioned.select(*rows.columns, (offset + col("position")).alias("id"))


def combinations(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join ``left`` and ``right``, for cases where the full Cartesian product is the required result.

    Both sides are counted, and the output is split into roughly equal tiles whose coordinates form the join key.
    This avoids broadcasting a side of unknown size and keeps each task's share from growing with the input.
    """
    sides = run_concurrently(left.sparkSession, lambda: save(left), lambda: save(right))
    smaller, larger = sorted(sides, key=lambda side: side.count)
    n_rows = max(1, math.ceil(smaller.count / math.sqrt(_PAIRS_PER_TILE)))
    n_columns = max(
        1, math.ceil(smaller.count * larger.count / (n_rows * _PAIRS_PER_TILE))
    )

    def assign_tiles(
        side: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return side.select(
            "*",
            pmod(F.hash(*side.columns), lit(n_buckets)).alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )

    small_df = assign_tiles(smaller.rows, "tile_row", n_rows, "tile_column", n_columns)
    large_df = assign_tiles(larger.rows, "tile_column", n_columns, "tile_row", n_rows)
    if n_rows * n_columns > 1:
        # The output can be far larger than the inputs, so base the partition count on the number of tiles.
        n_partitions = min(
            n_rows * n_columns, get_shuffle_partitions(left.sparkSession)
        )
        small_df, large_df = (
            df.repartition(n_partitions, "tile_row", "tile_column")
            for df in (small_df, large_df)
        )
        small_df = small_df.hint("merge")
    return large_df.join(small_df, ["tile_row", "tile_column"]).select(
        *left.columns, *right.columns
    )


def exact_median(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return (keys, median) for the integer column ``name``, ignoring nulls, without collecting a group's values.

    Value counts are rolled up into bands of adjacent values, and only the one or two bands that contain the
    middle ranks are searched.
    """
    keys = list(keys)
    value_counts = (
        rows.where(col(name).isNotNull())
        .groupBy(*keys, col(name).alias("value"))
        .agg(count("*").alias("n"))
        .withColumn("band", floor(col("value") / _VALUES_PER_BAND))
    )
    n = col("n")
    total = col("total")
    end = col("end")
    contains_median = (2 * end >= total) & (2 * (end - n) <= total)
    window = Window.partitionBy(keys)
    median_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum(n).alias("n"))
        .withColumns(
            {
                "total": F.sum(n).over(window),
                "end": F.sum(n).over(window.orderBy("band")),
            }
        )
        .where(contains_median)
        .select(*keys, "band", "total", (end - n).alias("start"))
    )
    return (
        value_counts.join(median_bands, [*keys, "band"])
        .withColumn(
            "end",
            col("start")
            + F.sum(n).over(Window.partitionBy(*keys, "band").orderBy("value")),
        )
        .where(contains_median)
        .groupBy(keys)
        .agg(avg("value").alias("median"))
    )
