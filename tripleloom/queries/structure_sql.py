"""DuckDB SQL equivalents of the ``structure`` queries."""

from tripleloom.queries.inputs import TYPE
from tripleloom.queries.inputs_sql import GRAPH_CTE, parsed_lines_cte, build_statement

_IDS_CTE = (
    "ids AS (SELECT uri, row_number() OVER (ORDER BY uri) - 1 AS id FROM resources)"
)

_VERTICES_CTE = """
vertices AS (
    SELECT uri, coalesce(t.types, []) AS types, coalesce(l.labels, []) AS labels
    FROM resources
    LEFT JOIN (SELECT uri, list(cls ORDER BY cls) AS types FROM types GROUP BY uri) t USING (uri)
    LEFT JOIN (SELECT s AS uri, list({p: p, o: o} ORDER BY p, o) AS labels FROM literals GROUP BY s) l USING (uri))"""

_TRIPLETS_SELECT = """
SELECT s, p, o, a.id AS src_id, b.id AS dst_id, v.types AS src_types, w.types AS dst_types,
    len(v.labels) AS src_literals, len(w.labels) AS dst_literals
FROM links JOIN ids a ON s = a.uri JOIN ids b ON o = b.uri JOIN vertices v ON s = v.uri JOIN vertices w ON o = w.uri"""

RESOURCE_IDS = build_statement(GRAPH_CTE, _IDS_CTE, "SELECT * FROM ids")

INSTANCE_VERTICES = build_statement(GRAPH_CTE, _VERTICES_CTE, "SELECT * FROM vertices")

INSTANCE_EDGES = build_statement(
    GRAPH_CTE,
    _IDS_CTE,
    "SELECT a.id AS src_id, p, b.id AS dst_id FROM links JOIN ids a ON s = a.uri JOIN ids b ON o = b.uri",
)

SYMMETRIZE_LINKS = build_statement(
    GRAPH_CTE,
    "SELECT s AS src, p, o AS dst, false AS reversed FROM links UNION ALL SELECT o, p, s, true FROM links",
)

VERTICES_TO_TRIPLES = build_statement(
    GRAPH_CTE, f"""SELECT * FROM graph WHERE p = '{TYPE}' OR starts_with(o, '"')"""
)

TRIPLETS = build_statement(GRAPH_CTE, _IDS_CTE, _VERTICES_CTE, _TRIPLETS_SELECT)

BUILD_INSTANCE_GRAPH = build_statement(
    parsed_lines_cte("dump_lines"),
    "triples AS (SELECT s, p, o FROM parsed WHERE accepted)",
    GRAPH_CTE,
    _IDS_CTE,
    _VERTICES_CTE,
    _TRIPLETS_SELECT,
)

BUILD_SCHEMA_GRAPH = build_statement(
    parsed_lines_cte("schema_lines"),
    "edges AS (SELECT DISTINCT s AS src, p, o AS dst FROM parsed WHERE accepted)",
    "resources AS (SELECT src AS uri FROM edges UNION SELECT dst FROM edges)",
    _IDS_CTE,
    """SELECT src, p, dst, a.id AS src_id, b.id AS dst_id, 0.0::DOUBLE AS weight
    FROM edges JOIN ids a ON src = a.uri JOIN ids b ON dst = b.uri""",
)
