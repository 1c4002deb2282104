"""Incremental ingestion of dump files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tripleloom.functions.terms import predicate_key
from tripleloom.session import run_concurrently
from tripleloom.sources.ntriples import REJECTED, select_accepted_triples, parse_lines
from tripleloom.sources.scratch import save
from tripleloom.sources.tables import Table, TableFolder
from tripleloom.streaming.batches import BatchTable, start_stream

TRIPLES = Table("triples", "s string, p string, o string, pkey string", ("pkey",))
REJECTED_LINES = Table("rejected_lines", "file_name string, line string, reason string")


class DumpLoader:
    """Loads deduplicated triples from a stream of (file_name, line) rows, partitioned by predicate key.

    Duplicates can arrive arbitrarily far apart, so new triples are deduplicated against the target table.
    Using the state store would require a second copy of the entire graph.
    """

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.triples = BatchTable(folder, TRIPLES)
        self.quarantine = BatchTable(folder, REJECTED_LINES)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        parsed = save(
            parse_lines(lines).withColumn(
                "line", when(col("status") == REJECTED, col("line"))
            )
        )
        accepted_df = select_accepted_triples(parsed.rows).withColumn(
            "pkey", predicate_key("p")
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.triples.write_unseen(batch_id, accepted_df),
            lambda: self.quarantine.write(
                batch_id, parsed.rows.where(col("status") == REJECTED)
            ),
        )
        parsed.discard()

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(lines, self.folder, self.process, interval)
