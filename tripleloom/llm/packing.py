"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than the context length are split, into full-length chunks and a remainder. Chunks are
hash-partitioned into groups of roughly equal size, regardless of source or text. Spark sorts each group by descending
length, and a single pass assigns each chunk to the best-fitting open sequence.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripleloom.llm.texts import text_bytes, iter_text_batches, append_columns
from tripleloom.llm.tokens import Vocabulary
from tripleloom.sources.scratch import save

CONTEXT_LENGTH = 2048
ID_BYTES = 4

_SEQUENCE_BITS = 32


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity in a segment tree.

    There is a leaf for each capacity from 0 to the context length. Each node stores the maximum remaining capacity
    in its subtree, so one root-to-leaf traversal finds the best fit. The full-capacity leaf is always set and
    represents a new sequence.
    """

    def __init__(self, context_length: int):
        self._window = context_length
        self._n_leaves = 1 << context_length.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._n_sequences = 0
        self._set_leaf(context_length, context_length)

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._n_leaves + capacity
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._n_leaves

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence and return the sequence number and the chunk's offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not suit a window of {self._window}"
            )
        capacity = self._tightest_room(length)
        if capacity == self._window:
            sequence_no, self._n_sequences = self._n_sequences, self._n_sequences + 1
        else:
            sequence_no = self._with_room[capacity].pop()
            if not self._with_room[capacity]:
                self._set_leaf(capacity, 0)
        if remaining := capacity - length:
            self._with_room[remaining].append(sequence_no)
            self._set_leaf(remaining, remaining)
        return sequence_no, self._window - capacity


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each (doc_id, text) row and split it into chunks of at most ``context_length`` tokens.

    Returns (doc_id, start, length, doc_tokens, ids). ``ids`` holds unsigned little-endian 32-bit integers, and
    ``start`` is the chunk's token offset in the document. A null or empty text yields one chunk containing only the
    EOS token. Null document ids pass through, duplicate rows are chunked independently, and other columns are ignored.
    """
    chunk_bytes = context_length * ID_BYTES

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder(ID_BYTES)
        for batch, texts in iter_text_batches(batches):
            row_indices, starts, doc_lengths, chunks = zip(
                *(
                    (
                        row_idx,
                        start // ID_BYTES,
                        len(ids) // ID_BYTES,
                        ids[start : start + chunk_bytes],
                    )
                    for row_idx, ids in enumerate(map(encode, texts))
                    for start in range(0, len(ids), chunk_bytes)
                )
            )
            lengths = [len(chunk) // ID_BYTES for chunk in chunks]
            yield append_columns(
                batch.take(list(row_indices)),
                start=starts,
                length=lengths,
                doc_tokens=doc_lengths,
                ids=chunks,
            )

    text_df = docs.select(col("doc_id").cast("long"), text_bytes())
    return text_df.mapInArrow(
        chunk_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to (doc_id, start, length) chunks, replacing those columns if present.

    Other columns pass through, so drop ``ids`` to plan the packing without shuffling tokens. Each sequence is
    filled contiguously from offset 0. Sequence ids are unique but not consecutive. Ties on length are broken by
    ``doc_id`` and ``start``, so the result does not depend on input partitioning. Empty input yields empty output.
    """
    saved = save(chunks.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(saved.count / pieces_per_group))
    group_no = pmod(xxhash64("doc_id", "start", "length"), lit(n_groups))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            lengths = batch["piece"].field("length").to_pylist()
            for row_idx, (group, length) in enumerate(
                zip(batch["group_no"].to_pylist(), lengths)
            ):
                if group != current_group:
                    current_group = group
                    packer = BestFitPacker(context_length)
                sequence_no, offset = packer.place(length)
                placements[:, row_idx] = (group << _SEQUENCE_BITS) + sequence_no, offset
            yield append_columns(
                batch.select(["piece"]), sequence_id=placements[0], offset=placements[1]
            )

    sorted_chunks = (
        saved.rows.select(group_no.alias("group_no"), struct("*").alias("piece"))
        .repartition("group_no")
        .sortWithinPartitions(
            "group_no", desc("piece.length"), "piece.doc_id", "piece.start"
        )
    )
    schema = sorted_chunks.selectExpr(
        "piece", "group_no AS sequence_id", "group_no AS offset"
    ).schema
    return sorted_chunks.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into (sequence_id, n_tokens, doc_ids, offsets, ids) rows.

    A sequence is padded to the context length unless its length is a power of two. ``offsets`` holds the start
    position of each entry in ``doc_ids``, for masking attention between documents.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("own")
    )
    n_tokens = col("n_tokens")
    padded_size = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(context_length) * ID_BYTES
    )
    tokens = aggregate("own.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = call_function(
        "rpad",
        tokens,
        padded_size.cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("own.doc_id").alias("doc_ids"),
        col("own.offset").alias("offsets"),
        padded.alias("ids"),
    )
