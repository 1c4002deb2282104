"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import random

import duckdb
import pytest

from tests.helpers import assert_rows_equal, to_tuples
from tripleloom.sources.tables import Table
from tripleloom.streaming import batches
from tripleloom.streaming.dump_loader import DumpLoader
from tripleloom.streaming.inbox import read_text_stream


def test_batch_table_reads_from_compacted_directories(spark, folder, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    table = batches.BatchTable(folder, Table("numbers", "id bigint"))
    for batch_id in range(7):
        table.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert_rows_equal(table.read(), spark.range(7))
    assert_rows_equal(table.read(before=3), spark.range(3))
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0-3",
        "4-5",
        "batch_id=6",
    }
    assert spark.read.parquet(folder.path(table.table)).count() == 7


def test_text_files_are_loaded_incrementally(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    loader = DumpLoader(folder)
    input_dir.mkdir()
    # Synthetic data that includes one truncated line.
    for name, text in {
        "1.nt": "<a> <p> <b> .\n<a> <p>\n",
        "2.nt": "<a> <p> <b> .\n<a> <q> <c> .\n",
    }.items():
        (input_dir / name).write_text(text)
        loader.start(read_text_stream(spark, str(input_dir))).awaitTermination()
    assert_rows_equal(
        loader.triples.read().drop("pkey"),
        [("<a>", "<p>", "<b>"), ("<a>", "<q>", "<c>")],
    )
    ((file_name, line, reason),) = to_tuples(loader.quarantine.read())
    assert file_name.endswith("/1.nt") and (line, reason) == (
        "<a> <p>",
        "fewer than three terms",
    )
