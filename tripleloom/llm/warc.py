"""Write pages as WARC files, make whole-file gzip archives seekable, and read records by index.

An archive gzipped as a single stream is not splittable: one task must read it from the start. ``normalize_archives``
decompresses each such file once and rewrites every record as a separate gzip member, with a sidecar offset index.
The result is still a valid ``.warc.gz``, but tasks can read it in parallel and fetch any record with a single seek.

Tasks stream their files one record at a time, and an output file becomes visible only once it is complete.
"""

import gzip
import hashlib
import io
import itertools
import json
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    left,
    length,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.llm.storage import create_file, open_file, create_output_folder
from tripleloom.llm.texts import text_or_empty, append_columns
from tripleloom.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    RECORD_END,
    RESPONSE,
    REVISIT,
    MalformedRecordError,
    format_record,
    payload_digest,
    extract_payload,
    read_block,
    read_header,
)
from tripleloom.operators.relational import aggregate_by, union_all
from tripleloom.operators.sieve import Sieve
from tripleloom.sources.scratch import materialize, save

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "offset bigint, length bigint, record_id string, record_type string, url string"
)
REPORT_SCHEMA = (
    "source string, archive string, n_records bigint, n_bytes bigint, defect string"
)

_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BYTES_PER_BATCH = 8 * 2**20


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic UUID from the page id and payload hash."""
    digest = md5(concat_ws(" ", page_id_col, "sha256"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Build one ``write_archives`` input row per (page_id, url, html) page, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the
    response record and the others become revisits. Null HTML is an empty payload, and null ids sort lowest. Duplicate
    rows produce duplicate records, and extra columns are ignored. Apart from revisits, very few payloads are shuffled.
    """
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        length(payload).alias("n_bytes"),
        sha2(payload, 256).alias("sha256"),
    )
    fingerprints = save(
        hashed.where(col("n_bytes") >= min_revisit_bytes).select(
            "page_id", "url", "sha256"
        )
    )
    originals = aggregate_by(
        fingerprints.rows, ["sha256"], F.max(struct("page_id", "url")).alias("original")
    )
    duplicates = fingerprints.rows.join(originals, "sha256").where(
        "NOT page_id <=> original.page_id"
    )
    duplicates = save(
        duplicates.select("page_id", "sha256", "original").distinct(),
        spent=[fingerprints],
    ).rows

    flagged = Sieve.of(duplicates.select("page_id", "sha256")).flag(hashed)
    revisits = duplicates.select(struct("page_id", "sha256").alias("key"), "original")
    planned = union_all(
        [
            flagged.where("NOT possible"),
            flagged.where("possible").join(revisits, "key", "left"),
        ]
    )
    return planned.select("row.*", "original").select(
        "page_id",
        "url",
        "payload",
        _record_id("page_id").alias("record_id"),
        when(isnotnull("original"), _record_id("original.page_id")).alias("refers_to"),
        col("original.url").alias("refers_to_url"),
    )


def _as_uri(url: str | None) -> str:
    """Percent-encode a URL as single-line ASCII, defaulting to ``about:blank`` if it is missing."""
    return quote(url or "about:blank", safe=string.punctuation)


def _format_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if page["refers_to"] is None:
        return format_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Refers-To-Target-URI": _as_uri(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)


def write_archives(
    records: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    level: int = 1,
) -> DataFrame:
    """Write the output of ``plan_records`` to a new folder as WARC files, each gzipped as a single stream.

    Files roll over at ``file_bytes`` uncompressed bytes. Returns (archive, n_records) for each file written; empty
    input writes no files. Use this result instead of listing the folder: a retried task may leave an extra complete
    file behind.
    """
    uri = create_output_folder(records.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = (
            _format_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in formatted:
            archive = posixpath.join(uri, f"pages-{uuid.uuid4().hex}.warc.gz")
            n_records = 0
            n_bytes = 0
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            with create_file(archive) as out:
                for record in itertools.chain([first_record], formatted):
                    out.write(compressor.compress(record))
                    n_records, n_bytes = n_records + 1, n_bytes + len(record)
                    if n_bytes >= file_bytes:
                        break
                out.write(compressor.flush())
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    return materialize(
        records.mapInArrow(write_partition, "archive string, n_records bigint")
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``archive`` URI of each ``.warc.gz`` file matching a path or glob, without reading its content."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files_df.select(col("_metadata.file_path").alias("archive"))


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record in a decompressed stream."""
    while parsed := read_header(stream):
        header, fields = parsed
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = itertools.chain([header], read_block(stream, fields), [RECORD_END])
        yield fields, b"".join(map(compressor.compress, chunks)) + compressor.flush()


def _normalize_file(source: str, folder_uri: str, level: int) -> dict:
    """Rewrite and index one archive. Output names and content depend only on the source, so retries are idempotent."""
    stem = re.sub(
        r"[^A-Za-z0-9-]+", "-", posixpath.basename(source).removesuffix(".warc.gz")
    )
    archive = posixpath.join(
        folder_uri, f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    )
    n_records, offset, error = 0, 0, None
    with open_file(source) as raw, create_file(
        archive + INDEX_SUFFIX
    ) as index, create_file(archive) as out:
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=raw, mode="rb"), level
            ):
                entry = {
                    name: fields.get(field) for name, field in _INDEXED_FIELDS.items()
                }
                index.write(
                    json.dumps(
                        {"offset": offset, "length": len(member)} | entry
                    ).encode()
                    + b"\n"
                )
                out.write(member)
                n_records, offset = n_records + 1, offset + len(member)
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": archive,
        "n_records": n_records,
        "n_bytes": offset,
        "defect": error,
    }


def normalize_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the gzipped WARC files in column ``archive`` to a new folder, one gzip member per record, with indexes.

    Each file is processed by one task regardless of its existing members, and headers and blocks are preserved byte
    for byte. Returns one ``REPORT_SCHEMA`` row per file. For a corrupt file, complete records before the corruption
    are kept and ``defect`` holds the error message. Null and duplicate paths are ignored.
    """
    uri = create_output_folder(archives.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))
    sources = save(archives.select("archive").dropna().distinct())

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalize_file(source, uri, level)
                for source in batch["archive"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    reports = sources.rows.repartition(max(1, sources.count)).mapInArrow(
        normalize_partition, REPORT_SCHEMA
    )
    return save(reports, spent=[sources]).rows


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive`` and the ``INDEX_SCHEMA`` columns for every record in a folder of normalized archives."""
    entries = spark.read.schema(INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    index_path = col("_metadata.file_path")
    return entries.select(
        left(index_path, length(index_path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def _fetch_records(entries: pa.RecordBatch) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and payload of the record that each index entry points to."""
    locations = entries.select(["archive", "offset", "length"]).to_pylist()
    for uri, archive_locations in itertools.groupby(
        locations, lambda location: location["archive"]
    ):
        with open_file(uri) as raw, io.BufferedReader(raw, 2**20) as archive:
            for location in archive_locations:
                archive.seek(location["offset"])
                record = io.BytesIO(
                    zlib.decompress(archive.read(location["length"]), _GZIP_WBITS)
                )
                _, fields = read_header(record)
                yield fields, extract_payload(
                    b"".join(read_block(record, fields)), fields
                )


def read_records(index: DataFrame) -> DataFrame:
    """Add ``fields``, ``payload`` and ``payload_digest`` to any subset of the rows from ``read_index``.

    ``fields`` maps lowercase header names to their values. The digest is computed from the bytes read. A revisit's
    payload is stored in another record, so it gets an empty payload and the corresponding digest.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers, payloads, n_bytes = [], [], 0
            for n_read, (fields, payload) in enumerate(_fetch_records(batch), 1):
                headers.append(fields)
                payloads.append(payload)
                n_bytes += len(payload)
                if n_bytes >= _BYTES_PER_BATCH or n_read == len(batch):
                    yield append_columns(
                        batch.slice(n_read - len(payloads), len(payloads)),
                        fields=pa.array(headers, pa.map_(pa.string(), pa.string())),
                        payload=payloads,
                        payload_digest=[
                            payload_digest(payload) for payload in payloads
                        ],
                    )
                    headers, payloads, n_bytes = [], [], 0

    entries = index.select("archive", *StructType.fromDDL(INDEX_SCHEMA).names)
    record_schema = "fields map<string, string>, payload binary, payload_digest string"
    return entries.mapInArrow(
        read_partition, f"archive string, {INDEX_SCHEMA}, {record_schema}"
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for each page from ``read_records``.

    A revisit takes its payload size and digest from the response it references, and ``refers_to`` is that
    response's page id. All three are null if the response is missing.
    """
    pages = materialize(
        records.where(col("record_type").isin(RESPONSE, REVISIT)).selectExpr(
            "try_cast(fields['page-id'] AS bigint) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            f"IF(record_type = '{RESPONSE}', record_id, fields['warc-refers-to']) AS response_id",
        )
    )
    responses = pages.where(col("record_type") == RESPONSE)
    original = F.max(
        struct("payload_bytes", "payload_digest", col("page_id").alias("refers_to"))
    ).alias("stored")
    revisits = (
        pages.where(col("record_type") == REVISIT)
        .join(aggregate_by(responses, ["response_id"], original), "response_id", "left")
        .select("page_id", "record_type", "stored.*")
    )
    return union_all([responses.drop("response_id"), revisits])
