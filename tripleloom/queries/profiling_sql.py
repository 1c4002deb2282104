"""DuckDB SQL equivalents of the exact ``profiling`` queries."""

from tripleloom.queries.inputs_sql import GRAPH_CTE, SCHEMA_CTE, build_statement

_LIFTED_CTE = """
lifted AS (SELECT a.cls AS src, p, b.cls AS dst, s, o FROM links JOIN types a ON s = a.uri JOIN types b ON o = b.uri),
observed AS (SELECT src, p, dst, count(*) AS n_links, count(DISTINCT o) AS n_objects FROM lifted GROUP BY ALL)"""

LIFT_LINKS = build_statement(GRAPH_CTE, _LIFTED_CTE, "SELECT * FROM lifted")

EDGE_CARDINALITIES = build_statement(GRAPH_CTE, _LIFTED_CTE, "SELECT * FROM observed")

CLASS_FREQUENCY = build_statement(
    GRAPH_CTE,
    "SELECT cls, count(DISTINCT uri) AS freq FROM types JOIN link_ends USING (uri) GROUP BY cls",
)

CLASS_LOAD = build_statement(
    GRAPH_CTE,
    "SELECT cls, count(*) AS link_load FROM types JOIN link_ends USING (uri) GROUP BY cls",
)

SCALED_DEGREES = build_statement(
    GRAPH_CTE,
    "degrees AS (SELECT uri, count(*) AS degree FROM link_ends GROUP BY uri)",
    """SELECT *, coalesce((degree - min(degree) OVER ()) / nullif(max(degree) OVER () - min(degree) OVER (), 0), 0.0)
        AS scaled
    FROM degrees""",
)

SCHEMA_CONFORMANCE = build_statement(
    GRAPH_CTE,
    SCHEMA_CTE,
    _LIFTED_CTE,
    """SELECT src, p, dst,
        CASE WHEN declared.p IS NULL THEN 'undeclared' WHEN observed.p IS NULL THEN 'unused' ELSE 'used' END AS status,
        coalesce(n_links, 0) AS n_links
    FROM declared FULL JOIN observed USING (src, p, dst)""",
)
