"""Spark configuration tuned for graph data, and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

GRAPH_SETTINGS = {
    # Hub vertices skew nearly every join. Split skewed partitions aggressively, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # IRIs share long prefixes and sort slowly, so prefer a shuffled hash join when AQE finds one side fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Triples compress more than 10x, so even a fraction of a megabyte justifies a separate task.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each partition has one folder per predicate. Avoid launching a Spark job just to list ~100 folders.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# In memory, triples take roughly 20x their Parquet size and 5x their shuffle size.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_STORED_BYTES_PER_PARTITION = 4 * 2**20


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = GRAPH_SETTINGS
) -> SparkSession:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def configure_task_sizes(spark: SparkSession, stored_bytes: int) -> None:
    """Tune partitioning for ``stored_bytes`` of Parquet triples, scaling task count rather than task size.

    ``TASK_SIZES`` are upper bounds, so smaller session values are preserved. The initial shuffle partition
    count is only ever increased; adaptive query execution (AQE) coalesces any excess partitions.
    """
    for key, max_size in TASK_SIZES.items():
        if (current := spark.conf.get(key)) != max_size and _parse_byte_size(
            spark, current
        ) > _parse_byte_size(spark, max_size):
            spark.conf.set(key, max_size)
    n_partitions = stored_bytes // _STORED_BYTES_PER_PARTITION
    # The first setting only applies when partition coalescing is enabled. Otherwise, fall back to the second.
    for key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    ):
        if n_partitions > spark._jconf.numShufflePartitions():
            spark.conf.set(key, n_partitions)


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned session. Set the master, memory and checkpoint folder via ``settings`` or ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording a Python call site for every column expression slows iterative jobs down noticeably.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single job exceeds the default codegen cache of 100 classes, forcing recompilation on every iteration.
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    return apply_default_settings(
        SparkSession.builder.appName(app_name)
        .config(map=defaults | dict(settings or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable, max_workers: int = 4
) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
