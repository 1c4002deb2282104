"""Maintain the latest state of each changed triple from a stream of change events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripleloom.operators.changes import (
    get_latest_changes,
    find_invalid_changes,
    latest_states,
)
from tripleloom.sources.feeds import REJECTED_CHANGES
from tripleloom.sources.tables import Table, TableFolder
from tripleloom.streaming.batches import BatchTable, start_stream

STATE = Table(
    "state",
    "s string, p string, o string, present boolean, change_id bigint, changed_at timestamp",
)


class LatestState:
    """Upserts the latest change for each triple. No watermark is used, so late events are always processed."""

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.state = BatchTable(folder, STATE, latest_states)
        self.quarantine = BatchTable(folder, REJECTED_CHANGES)

    def process(self, changes: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_id, find_invalid_changes(changes))
        self.state.write(batch_id, get_latest_changes(changes))

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(changes, self.folder, self.process, interval)
