"""DuckDB SQL equivalents of the BFS queries in ``searches``."""

from tripleloom.queries.inputs_sql import GRAPH_CTE, build_statement
from tripleloom.queries.searches import TREE_ROOT

_ARCS_CTE = "arcs AS MATERIALIZED (SELECT s AS v, o AS w FROM links UNION ALL SELECT o, s FROM links)"


def _bfs_cte(sources: str) -> str:
    return f"""
reached(landmark, uri, depth, sigma) USING KEY (landmark, uri) AS (
    SELECT DISTINCT uri, uri, 0, 1.0::DOUBLE FROM {sources}
    UNION ALL
    SELECT r.landmark, w, r.depth + 1, sum(r.sigma)
    FROM reached r JOIN arcs ON r.uri = v
    ANTI JOIN recurring.reached seen ON seen.landmark = r.landmark AND seen.uri = w
    GROUP BY ALL)"""


LANDMARK_BFS = build_statement(
    GRAPH_CTE, _ARCS_CTE, _bfs_cte("landmarks"), "SELECT * FROM reached"
)

LANDMARK_ECCENTRICITY = build_statement(
    GRAPH_CTE,
    _ARCS_CTE,
    _bfs_cte("landmarks"),
    "SELECT landmark, max(depth) AS eccentricity, count(*) - 1 AS n_reached FROM reached GROUP BY landmark",
)

BFS_TREE = build_statement(
    GRAPH_CTE,
    _ARCS_CTE,
    _bfs_cte(f"(SELECT '{TREE_ROOT}' AS uri)"),
    """parents AS (
        SELECT w AS uri, min(v) AS parent
        FROM arcs JOIN reached a ON v = a.uri JOIN reached b ON w = b.uri WHERE a.depth + 1 = b.depth GROUP BY w)""",
    "children AS (SELECT parent AS uri, count(*) AS n FROM parents GROUP BY parent)",
    """SELECT uri, depth, coalesce(parent, uri) AS parent, coalesce(n, 0) AS n_children
    FROM reached LEFT JOIN parents USING (uri) LEFT JOIN children USING (uri)""",
)
