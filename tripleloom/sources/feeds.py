"""Schemas for the raw line feed, the change feed and the rejected changes table."""

from tripleloom.sources.tables import Table

LINE_SCHEMA = "line_id bigint, file_name string, line string"

_BASE_CHANGE_SCHEMA = (
    "change_id bigint, op string, s string, p string, o string, changed_at timestamp"
)
CHANGE_SCHEMA = f"{_BASE_CHANGE_SCHEMA}, received_at timestamp"
REJECTED_CHANGES = Table("rejected_changes", f"{_BASE_CHANGE_SCHEMA}, reason string")
