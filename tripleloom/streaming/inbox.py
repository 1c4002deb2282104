"""Streaming file sources for landing directories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, width_bucket
from pyspark.sql.streaming import StreamingQuery

from tripleloom.sources.scratch import new_scratch_path


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, **options: str | int
) -> DataFrame:
    """Stream the Parquet files in ``input_dir``. ``options`` such as ``maxBytesPerTrigger`` are passed to Spark."""
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def read_text_stream(
    spark: SparkSession, input_dir: str, **options: str | int
) -> DataFrame:
    """Stream the text files in ``input_dir`` as (file_name, line) rows."""
    lines = spark.readStream.schema("line string").options(**options).text(input_dir)
    return lines.select(col("_metadata.file_path").alias("file_name"), "line")


def run_backfill(
    df: DataFrame,
    schema: str,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_buckets: int = 3,
) -> None:
    """Backfill a streaming job from ``df`` in equal-width buckets of the numeric or timestamp ``arrival_col``.

    The job stops after each bucket and restarts for the next, as it would under a scheduler.
    """
    spark = df.sparkSession
    arrival_time = col(arrival_col).cast("double")
    input_dir = new_scratch_path(spark, "inbox")
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    bucket_expr = least(
        width_bucket(arrival_time, lit(min_time), lit(max_time), n_buckets),
        lit(n_buckets),
    )
    for bucket in range(1, n_buckets + 1):
        df.where(bucket_expr == bucket).write.mode("append").parquet(input_dir)
        start_query(read_parquet_stream(spark, input_dir, schema)).awaitTermination()
