"""Join successive frontiers to the same edge table without reshuffling the edges on every iteration."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, expr, pmod, xxhash64

from tripleloom.operators.relational import fits_broadcast, get_shuffle_partitions
from tripleloom.sources.scratch import save

# Many searches may expand the same vertex at once, so salting starts well before its edges would fill a partition.
_SALTS_PER_PARTITION = 64
_MAX_BROADCAST_HUBS = 500_000


class Adjacency:
    """Materialized edges that an iterative search joins on the ``key`` column. Use as a context manager.

    While either side is small, Spark broadcasts it and the edges are only scanned. The first large frontier
    triggers caching a copy of the edges partitioned by the join key, with each hub salted in proportion to its
    degree. After that, only frontiers are shuffled. Lost cached partitions are recomputed from storage.
    """

    def __init__(self, edges: DataFrame, key: str):
        self._edges = edges
        self._key = key
        self._hubs: DataFrame | None = None
        self._partitioned: DataFrame | None = None

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *_) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        return df.join(self._hubs, self._key, "left").fillna({"n_salts": 1})

    def _partition(self) -> None:
        n_partitions = get_shuffle_partitions(self._edges.sparkSession)
        edges_per_salt = (
            self._edges.count() // (n_partitions * _SALTS_PER_PARTITION) + 1
        )
        salt_counts = self._edges.groupBy(self._key).agg(
            ceil(count("*") / edges_per_salt).alias("n_salts")
        )
        hubs = save(salt_counts.where("n_salts > 1"))
        self._hubs = (
            broadcast(hubs.rows) if hubs.count <= _MAX_BROADCAST_HUBS else hubs.rows
        )
        self._partitioned = (
            self._with_salt_count(self._edges)
            .select(
                *self._edges.columns,
                pmod(xxhash64(*self._edges.columns), "n_salts").alias("salt"),
            )
            .repartition(n_partitions, "salt", self._key)
            .sortWithinPartitions("salt", self._key)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._partitioned.count()

    def follow(self, frontier: DataFrame) -> DataFrame:
        """Inner join ``frontier`` to the edges on the join key."""
        if fits_broadcast(frontier) or fits_broadcast(self._edges):
            return frontier.join(self._edges, self._key)
        if self._partitioned is None:
            self._partition()
        salted = self._with_salt_count(frontier).withColumn(
            "salt", expr("explode(sequence(0, n_salts - 1))")
        )
        return salted.join(self._partitioned, ["salt", self._key]).drop(
            "salt", "n_salts"
        )
