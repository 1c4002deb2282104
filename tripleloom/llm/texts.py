"""Helpers for passing text to Python tasks as UTF-8 bytes in size-bounded batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# This byte never occurs in valid UTF-8, so it is safe as padding before or after a text.
PAD_BYTE = b"\xff"

_BATCH_BYTES = 4 * 2**20


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (other columns, texts) for batch slices with a few megabytes of ``text`` each. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(np.cumsum(sizes) // _BATCH_BYTES, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            rows = batch.slice(start, end - start)
            yield rows.drop_columns(["text"]), rows["text"].to_pylist()


def append_columns(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return ``rows`` with the given columns appended."""
    return pa.record_batch(dict(zip(rows.schema.names, rows.columns)) | columns)
