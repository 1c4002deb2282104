"""Exact deduplication of a stream of Parquet files against all previously ingested documents.

Structured Streaming keeps one state row per SHA-256 digest in RocksDB. There is no watermark, so state never
expires. Each row holds the id of the first document with that digest and the file and row index of its text. The
texts themselves are excluded from the state and its shuffle. When a digest recurs, the first text is read from that
location and compared byte for byte, so a hash collision never merges two different texts.

Source files must not change after ingestion. Null texts are treated as empty, and text length is unbounded.
Every input row gets its own verdict, including rows with null ids and duplicate rows. Other columns are ignored,
and empty input produces no verdicts.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tripleloom.llm.texts import text_or_empty
from tripleloom.operators.relational import aggregate_by, create_local_df
from tripleloom.operators.sieve import Sieve
from tripleloom.sources import files
from tripleloom.sources.scratch import new_scratch_path, save
from tripleloom.sources.tables import Table, TableFolder
from tripleloom.streaming.batches import BatchTable

SOURCE_SCHEMA = "doc_id bigint, text string"
VERDICTS = Table(
    "verdicts",
    "doc_id bigint, digest string, first_id bigint, is_copy boolean, colliding_text string",
)

_STATE_UPDATES = Table(
    "touched", "key string, n_seen bigint, first_id bigint, file string, row_no bigint"
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A commit uploads only the batch's changes, not a full state snapshot.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor opens one store per partition, so cap their combined memory and disable disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return sha2(text, 256)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults to queries started in this context, without overriding existing session settings."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


@dataclass(frozen=True)
class StreamingDeduplicator:
    """A streaming deduplication job that stores its state, checkpoints and verdicts in ``folder``."""

    folder: TableFolder
    digest: Callable[[Column], Column] = sha256

    @property
    def _verdicts(self) -> BatchTable:
        return BatchTable(self.folder, VERDICTS)

    def _located(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            "doc_id",
            self.digest(text_or_empty()).alias("digest"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row_no"),
            text_or_empty().alias("text"),
        )

    def _read(self, uris: Iterable[str]) -> DataFrame:
        paths = [_escape_glob(unquote(uri)) for uri in sorted(uris)]
        return self._located(
            self.folder.spark.read.schema(SOURCE_SCHEMA).parquet(*paths)
        )

    def _keyed_state(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream into ``_STATE_UPDATES`` rows, keyed by digest.

        File paths are also used as keys, so a micro-batch's state updates identify its input files. Partial
        aggregation reduces each task to one row per key before the shuffle, so heavily duplicated texts cause no skew.
        """
        occurrence = struct(
            current_timestamp().alias("batch_time"), "doc_id", "file", "row_no"
        )
        return (
            self._located(stream)
            .select(
                explode(array("digest", "file")).alias("key"),
                occurrence.alias("sighting"),
            )
            .groupBy("key")
            .agg(count("*").alias("n_seen"), F.min("sighting").alias("first"))
            .selectExpr(
                "key",
                "n_seen",
                "first.doc_id AS first_id",
                "first.file",
                "first.row_no",
            )
        )

    def _judge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_updates = self.folder.write(_STATE_UPDATES, batch_df)
        new_files = {
            row.file
            for row in state_updates.where("key = file").select("file").collect()
        }
        if not new_files:
            self._verdicts.write(
                batch_id, create_local_df(self.folder.spark, [], VERDICTS.schema)
            )
            return

        duplicate_digests = state_updates.where(
            "key != file AND n_seen > 1"
        ).withColumnRenamed("key", "digest")
        with Sieve.of(duplicate_digests.select("digest")) as digest_filter:
            self._compare_hits(batch_id, new_files, duplicate_digests, digest_filter)

    def _compare_hits(
        self,
        batch_id: int,
        new_files: set[str],
        duplicate_digests: DataFrame,
        digest_filter: Sieve,
    ) -> None:
        """Write a micro-batch's verdicts, materializing and shuffling only texts that pass the digest filter."""
        new_docs = save(
            digest_filter.flag(self._read(new_files)).selectExpr(
                "row.doc_id",
                "row.digest",
                "row.file",
                "row.row_no",
                "IF(possible, row.text, NULL) AS text",
            )
        )
        candidates = lookup_docs = new_docs.rows.where("text IS NOT NULL")
        if (
            old_files := {
                row.file
                for row in duplicate_digests.select("file").distinct().collect()
            }
            - new_files
        ):
            lookup_docs = candidates.union(digest_filter.narrow(self._read(old_files)))

        first_occurrences = lookup_docs.join(
            duplicate_digests, ["digest", "file", "row_no"]
        ).selectExpr(
            "digest",
            "first_id",
            "struct(file, row_no) AS first_place",
            "text AS first_text",
        )
        candidate_verdicts = candidates.join(
            first_occurrences, "digest", "left"
        ).selectExpr(
            "doc_id",
            "digest",
            "CASE WHEN first_text IS NULL THEN doc_id WHEN text = first_text THEN first_id END AS first_id",
            "text <=> first_text AND struct(file, row_no) != first_place AS is_copy",
            "IF(text != first_text, text, NULL) AS colliding_text",
        )
        unique_verdicts = new_docs.rows.where("text IS NULL").selectExpr(
            "doc_id", "digest", "doc_id", "false", "text"
        )
        self._verdicts.write(batch_id, candidate_verdicts.union(unique_verdicts))
        new_docs.discard()

    def start(
        self, source: str, files_per_batch: int = 2000, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that deduplicates the Parquet files at ``source``.

        The query triggers every ``interval`` if one is given; otherwise it processes the available files and stops.
        A restart resumes from the checkpoint and never produces a second verdict for a row.
        """
        spark = self.folder.spark
        file_system, hadoop_path = files.get_fs_and_path(spark, source)
        if file_system.isFile(hadoop_path):
            # Streaming sources require a directory or glob, so use a glob that matches only this file.
            source = files.join(
                posixpath.dirname(source), "{" + hadoop_path.getName() + "}"
            )
        stream = (
            spark.readStream.schema(SOURCE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source)
        )
        writer = (
            self._keyed_state(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._judge_batch)
            .option("checkpointLocation", files.join(self.folder.root, "progress"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _use_rocksdb_state_store(spark):
            return writer.start()

    def verdicts(self) -> DataFrame:
        """Return one ``VERDICTS`` row per processed document. Verdicts never change once written.

        ``first_id`` is the first document with identical bytes, and ``is_copy`` is true for all later occurrences.
        If a text differs from the first one with its digest (a hash collision), ``first_id`` is null and
        ``colliding_text`` holds the text.
        """
        return self._verdicts.read()

    def groups(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, digest) for each processed document.

        The largest id in each group of identical texts is kept, with null ids ranked lowest. All rows with that id
        and text are marked ``kept``.
        """
        group_key = struct("first_id", "digest", "colliding_text").alias("same_text")
        members = self.verdicts().select("doc_id", group_key)
        groups = aggregate_by(
            members,
            ["same_text"],
            F.max("doc_id").alias("keep_id"),
            count("*").alias("size"),
        )
        return members.join(groups, "same_text").selectExpr(
            "doc_id",
            "keep_id",
            "size AS group_size",
            "doc_id <=> keep_id AS kept",
            "same_text.digest",
        )


def _as_parquet_source(docs: DataFrame) -> str:
    """Return the source path if ``docs`` is a plain scan of a whole Parquet table, else the path of a staged copy."""
    spark = docs.sparkSession
    uris = docs.inputFiles()
    plan = docs._jdf.queryExecution().analyzed()
    is_plain_scan = (
        uris
        and plan.nodeName() == "LogicalRelation"
        and plan.relation().toString() == "parquet"
    )
    if is_plain_scan and {("doc_id", "bigint"), ("text", "string")} <= set(docs.dtypes):
        path = unquote(uris[0] if len(uris) == 1 else posixpath.dirname(uris[0]))
        if path == _escape_glob(path):
            source_df = spark.read.parquet(path)
            if (source_df.dtypes, set(source_df.inputFiles())) == (
                docs.dtypes,
                set(uris),
            ):
                return path
    staging_path = new_scratch_path(spark, "inbox")
    docs.select(col("doc_id").cast("long"), col("text").cast("string")).write.parquet(
        staging_path
    )
    return staging_path


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``docs`` through a new ``StreamingDeduplicator`` and return its duplicate ``groups``."""
    job = StreamingDeduplicator(
        TableFolder.in_scratch(docs.sparkSession, "exact-dedup")
    )
    job.start(_as_parquet_source(docs)).awaitTermination()
    return job.groups()
