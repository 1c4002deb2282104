"""Write a tokenized corpus to shards in training order.

The documents' token ids are concatenated into one stream and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a *slot*, its position in the training order. This needs no global sort or lookup
table, so the tokens are shuffled exactly once, directly to the task that writes their slot range::

    <folder>/shard-000000.bin   slots 0, 1, ... at a fixed stride, as unsigned little-endian integers
             documents/         (doc_id, start, n_tokens): each document's position in the stream
             order.json         manifest describing the shard layout, written last

A trainer reads the shards sequentially and can resume from any slot with a single seek.
"""

import hashlib
import itertools
import math
import posixpath
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, format_string, lit

from tripleloom.llm.storage import (
    create_file,
    open_file,
    create_output_folder,
    resolve_uri,
)
from tripleloom.llm.texts import text_bytes, iter_text_batches, append_columns
from tripleloom.llm.tokens import Vocabulary
from tripleloom.operators.relational import create_local_df
from tripleloom.sources import files
from tripleloom.sources.scratch import save

_MANIFEST_FILE = "order.json"
_DOCUMENTS_DIR = "documents"
_FEISTEL_ROUNDS = 8
_SEQUENCES_PER_READ = 1024
_MAX_BROADCAST_BLOCKS = 1_000_000


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map indices through the permutation of 0..size-1 determined by ``key``, or through its inverse.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range results are permuted again
    until they are below ``size`` (cycle-walking: Black and Rogaway, 2002), which takes at most four passes on average.
    """
    half_bits = max(1, math.ceil((size - 1).bit_length() / 2))
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    values = np.array(indices, np.uint64)
    if (values >= size).any():
        raise ValueError(f"only numbers below {size} can be permuted")
    pending = np.arange(len(values))
    while pending.size:
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (_splitmix64_finalize(right ^ round_key) & mask)
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


@dataclass(frozen=True)
class TrainingOrder:
    """Metadata and reader for the shards stored at ``uri``. Reading does not require Spark."""

    uri: str
    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    pad_id: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    def shard_tokens(self, shard_no: int) -> int:
        """Return a shard's token count, excluding the padding of the stream's last sequence."""
        first_slot = shard_no * self.sequences_per_shard
        slots = np.arange(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )
        starts = (
            permute(slots, self.n_sequences, self.key, inverse=True)
            * self.sequence_length
        )
        return int(np.minimum(self.n_tokens - starts, self.sequence_length).sum())

    def shard_uri(self, shard_no: int) -> str:
        return posixpath.join(self.uri, f"shard-{shard_no:06d}.bin")

    def read(
        self, first_slot: int = 0, end_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the sequences in slots ``[first_slot, end_slot)`` as 2D arrays with one sequence per row."""
        slot = first_slot
        end_slot = (
            self.n_sequences if end_slot is None else min(end_slot, self.n_sequences)
        )
        while slot < end_slot:
            shard_no, row_no = divmod(slot, self.sequences_per_shard)
            n_rows = min(
                _SEQUENCES_PER_READ, self.sequences_per_shard - row_no, end_slot - slot
            )
            with open_file(self.shard_uri(shard_no)) as shard:
                content = shard.read_at(n_rows * self.stride, row_no * self.stride)
            yield np.frombuffer(content, f"<u{self.id_bytes}").reshape(
                n_rows, self.sequence_length
            )
            slot += n_rows


def storage_order_key(docs: DataFrame) -> Column:
    """Return a block key that preserves a file-based table's storage order, regardless of how its files are split."""
    metadata = docs.metadataColumn("_metadata")
    return format_string(
        "%s %020d", metadata["file_path"], metadata["file_block_start"]
    )


def _tokenize(docs: DataFrame, vocabulary: Vocabulary, id_bytes: int) -> DataFrame:
    """Tokenize documents into (doc_id, block, start, n_tokens, ids) rows.

    A block never spans tasks, and ``start`` is the token offset within the block.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder(id_bytes)
        block_sizes = Counter()
        for batch, texts in iter_text_batches(batches):
            encoded = [encode(text) for text in texts]
            starts = []
            lengths = [len(ids) // id_bytes for ids in encoded]
            blocks = [
                f"{block} {TaskContext.get().partitionId():010d}"
                for block in batch["block"].to_pylist()
            ]
            for block, length in zip(blocks, lengths):
                starts.append(block_sizes[block])
                block_sizes[block] += length
            yield append_columns(
                batch.select(["doc_id"]),
                block=blocks,
                start=starts,
                n_tokens=lengths,
                ids=encoded,
            )

    return docs.mapInArrow(
        tokenize_partition,
        "doc_id bigint, block string, start bigint, n_tokens bigint, ids binary",
    )


def _split_by_sequence(docs: DataFrame, order: TrainingOrder) -> DataFrame:
    """Split (start, ids) documents at sequence boundaries into (slot, offset, packed) chunks.

    Chunks are compressed here because the shuffle codec has no entropy coder and compresses token ids poorly.
    """

    def split_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            chunks = []
            for start, ids in zip(batch["start"].to_pylist(), batch["ids"].to_pylist()):
                start_byte = start * order.id_bytes
                boundaries = [
                    0,
                    *range(
                        order.stride - start_byte % order.stride, len(ids), order.stride
                    ),
                    len(ids),
                ]
                for low, high in itertools.pairwise(boundaries):
                    chunks.append(
                        (
                            *divmod(start_byte + low, order.stride),
                            compress(ids[low:high]),
                        )
                    )
            seq_nos, offsets, compressed = zip(*chunks)
            slots = permute(np.array(seq_nos), order.n_sequences, order.key)
            yield pa.record_batch(
                {"slot": slots, "offset": offsets, "packed": compressed}
            )

    return docs.select("start", "ids").mapInArrow(
        split_docs, "slot bigint, offset bigint, packed binary"
    )


def write_shard(
    order: TrainingOrder, shard_no: int, chunks: Iterable[tuple[int, bytes]]
) -> int:
    """Write one shard from sorted (slot, ids) chunks and return its token count.

    If an executor dies, its task may see what looks like a normal end of input. The token count is therefore
    validated before the file is committed, so a truncated shard never overwrites one completed by another attempt.
    """
    padding = order.pad_id.to_bytes(order.id_bytes, "little") * order.sequence_length
    n_tokens = 0
    with create_file(order.shard_uri(shard_no)) as shard:
        for _, slot_chunks in itertools.groupby(chunks, lambda chunk: chunk[0]):
            sequence = b"".join(ids for _, ids in slot_chunks)
            shard.write(sequence + padding[len(sequence) :])
            n_tokens += len(sequence) // order.id_bytes
        if n_tokens != (expected := order.shard_tokens(shard_no)):
            raise RuntimeError(
                f"shard {shard_no} got {n_tokens} tokens instead of {expected}"
            )
    return n_tokens


def _write_shards(chunks: DataFrame, order: TrainingOrder) -> None:
    """Write each shard in its own task. A shard's content depends only on its slot range, so retries are idempotent."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = (
            row
            for batch in batches
            for row in zip(batch["slot"].to_pylist(), batch["packed"].to_pylist())
        )
        for shard_no, shard_rows in itertools.groupby(
            rows, lambda row: row[0] // order.sequences_per_shard
        ):
            decompressed = (
                (slot, decompress(compressed)) for slot, compressed in shard_rows
            )
            yield pa.record_batch(
                {"n_tokens": [write_shard(order, shard_no, decompressed)]}
            )

    shard_no = expr(f"int(slot DIV {order.sequences_per_shard})")
    partitioned = chunks.repartitionById(
        max(1, order.n_shards), shard_no
    ).sortWithinPartitions("slot", "offset")
    n_written = (
        partitioned.mapInArrow(write_partition, "n_tokens bigint")
        .agg(F.sum("n_tokens"))
        .first()[0]
        or 0
    )
    if n_written != order.n_tokens:
        raise RuntimeError(
            f"the shards hold {n_written} tokens instead of {order.n_tokens}"
        )


def write_training_order(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    pad_id: int = 0,
    block: Column | None = None,
) -> TrainingOrder:
    """Tokenize (doc_id, text) rows and write them to a new ``folder`` in the order determined by ``key``.

    The token stream is ordered by the string column ``block``, then by input partition, then by row position. With
    ``storage_order_key`` as the block, the shards are identical regardless of input partitioning.

    Every token is written exactly once, and only the stream's last sequence is padded. Null or empty text produces
    only the end-of-document token, and long text spans sequences. Null doc ids and duplicate rows are kept, extra
    columns are ignored, and empty input produces an order with no shards.
    """
    spark = docs.sparkSession
    id_bytes = 2 if max(vocabulary.size - 1, pad_id) < 2**16 else 4
    uri = create_output_folder(spark, folder)
    block = lit("") if block is None else block
    input_df = docs.select(
        col("doc_id").cast("long"), block.alias("block"), text_bytes()
    )
    tokens = save(_tokenize(input_df, vocabulary, id_bytes))

    # Safe to collect: there is one block per input split, and Spark already lists all splits on the driver.
    sizes = dict(sorted(tokens.rows.groupBy("block").sum("n_tokens").collect()))
    block_starts = zip(sizes, itertools.accumulate(sizes.values(), initial=0))
    blocks = create_local_df(spark, block_starts, "block string, block_start bigint")
    with_offsets = tokens.rows.join(
        broadcast(blocks) if len(sizes) <= _MAX_BROADCAST_BLOCKS else blocks, "block"
    )
    with_offsets = with_offsets.selectExpr(
        "doc_id", "block_start + start AS start", "n_tokens", "ids"
    )

    order = TrainingOrder(
        uri,
        key,
        sum(sizes.values()),
        sequence_length,
        sequences_per_shard,
        id_bytes,
        pad_id,
    )
    _write_shards(_split_by_sequence(with_offsets, order), order)
    with_offsets.drop("ids").write.parquet(files.join(folder, _DOCUMENTS_DIR))
    files.write_json(spark, files.join(folder, _MANIFEST_FILE), asdict(order))
    tokens.discard()
    return order


def open_training_order(spark: SparkSession, folder: str) -> TrainingOrder:
    """Load a completed training order from its manifest, even if the folder has been moved."""
    manifest = files.read_json(spark, files.join(folder, _MANIFEST_FILE))
    if manifest is None:
        raise FileNotFoundError(f"there is no complete training order in {folder}")
    return TrainingOrder(**manifest | {"uri": resolve_uri(spark, folder)})


def read_sequences(
    spark: SparkSession, order: TrainingOrder, first_slot: int = 0
) -> DataFrame:
    """Return (slot, sequence_no, ids, shard_no, byte_offset, n_tokens) for each slot, starting at ``first_slot``.

    ``sequence_no`` is the sequence's position in the token stream, and ``n_tokens`` excludes padding.
    """
    per_shard = order.sequences_per_shard
    seq_len = order.sequence_length

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_no in (no for batch in batches for no in batch["id"].to_pylist()):
            slot = max(first_slot, shard_no * per_shard)
            for matrix in order.read(slot, (shard_no + 1) * per_shard):
                slots = slot + np.arange(len(matrix))
                slot += len(matrix)
                seq_nos = permute(slots, order.n_sequences, order.key, inverse=True)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_no": seq_nos,
                        "ids": [row.tobytes() for row in matrix],
                    }
                )

    shards = spark.range(
        first_slot // per_shard, order.n_shards, numPartitions=max(1, order.n_shards)
    )
    return shards.mapInArrow(
        read_shards, "slot bigint, sequence_no bigint, ids binary"
    ).selectExpr(
        "*",
        f"slot DIV {per_shard} AS shard_no",
        f"slot % {per_shard} * {order.stride} AS byte_offset",
        f"least({seq_len}, {order.n_tokens} - sequence_no * {seq_len}) AS n_tokens",
    )
