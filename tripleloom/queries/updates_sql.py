"""DuckDB SQL equivalents of the ``updates`` queries."""

from tripleloom.queries.inputs_sql import (
    CHANGES_CTE,
    EDITED_CTE,
    GRAPH_CTE,
    PLACED_CTE,
    RESIDUAL_PARTITION_SQL,
    parsed_lines_cte,
    placement_cte,
    bgp_sql,
    build_statement,
    storage_key_sql,
)
from tripleloom.queries.updates import SUPERVISOR_EMPLOYERS

_DELIVERED_CTE = f"{parsed_lines_cte('dump_lines')}, delivered AS (SELECT DISTINCT s, p, o FROM parsed WHERE accepted)"

MERGE_DUMP = build_statement(
    GRAPH_CTE,
    _DELIVERED_CTE,
    """SELECT s, p, o,
        CASE WHEN delivered.s IS NULL THEN 'store' WHEN graph.s IS NULL THEN 'dump' ELSE 'both' END AS origin
    FROM graph FULL JOIN delivered USING (s, p, o)""",
)

APPLY_CHANGES = build_statement(
    GRAPH_CTE,
    CHANGES_CTE,
    EDITED_CTE,
    "SELECT s, p, o, change_id AS last_change_id FROM edited LEFT JOIN deciding USING (s, p, o)",
)

UPDATE_LAYOUT = build_statement(
    PLACED_CTE,
    CHANGES_CTE,
    EDITED_CTE,
    placement_cte("updated", "edited"),
    """SELECT *, 'insert' AS action FROM (FROM updated EXCEPT FROM placed)
    UNION ALL SELECT *, 'remove' FROM (FROM placed EXCEPT FROM updated)""",
)

RECONCILE_LAYOUT = build_statement(
    PLACED_CTE,
    CHANGES_CTE,
    EDITED_CTE,
    "held AS (SELECT s, p, o, count(*) AS n FROM placed_by_class GROUP BY ALL)",
    """SELECT s, p, o, coalesce(n, 0)::INT AS copies,
        CASE WHEN n IS NULL THEN 'lost' WHEN edited.s IS NULL THEN 'unexpected' ELSE 'kept' END AS status
    FROM edited FULL JOIN held USING (s, p, o)""",
)

STREAM_LOAD_DUMP = build_statement(
    _DELIVERED_CTE, f"SELECT *, {storage_key_sql('p')} AS pkey FROM delivered"
)

STREAM_LATEST_STATE = build_statement(
    CHANGES_CTE,
    "SELECT s, p, o, op = 'add' AS present, change_id, changed_at FROM deciding",
)

STREAM_PARTITION_TRAFFIC = build_statement(
    GRAPH_CTE,
    CHANGES_CTE,
    "subjects AS (SELECT DISTINCT uri AS s, partition_no FROM types JOIN class_layout USING (cls))",
    f"""SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
        coalesce(partition_no, {RESIDUAL_PARTITION_SQL}) AS partition_no,
        count(*) FILTER (op = 'add') AS n_adds, count(*) FILTER (op = 'delete') AS n_deletes,
        count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600e6) AS n_late
    FROM valid_changes LEFT JOIN subjects USING (s) GROUP BY 1, 2""",
)

STREAM_STANDING_QUERY = build_statement(
    CHANGES_CTE,
    "added AS (SELECT DISTINCT s, p, o FROM valid_changes WHERE op = 'add')",
    bgp_sql(SUPERVISOR_EMPLOYERS, table="added"),
)
