"""DuckDB common table expressions (CTEs) shared by the SQL versions of the queries."""

from collections.abc import Sequence

from tripleloom.operators.matching import Pattern
from tripleloom.queries.inputs import TYPE


def build_statement(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)}\n{select}"


def bracket_iri_sql(term: str) -> str:
    return f"CASE WHEN starts_with({term}, 'http') THEN '<' || {term} || '>' ELSE {term} END"


def slug(predicate: str) -> str:
    return f"lower(regexp_replace({predicate}, '[^A-Za-z0-9]', '_', 'g'))"


def storage_key_sql(predicate: str) -> str:
    return f"left({slug(predicate)}, 100) || '_' || left(md5({predicate}), 8)"


def bgp_sql(
    query: Sequence[Pattern], select: Sequence[str] = (), table: str = "graph"
) -> str:
    """Translate a basic graph pattern into a self-join query over a table of distinct triples."""
    var_columns: dict[str, str] = {}
    conditions = []
    for i, pattern in enumerate(query):
        for position, term in zip("spo", pattern):
            column = f"t{i}.{position}"
            quoted = "'" + term.replace("'", "''") + "'"
            conditions.append(
                f"{column} = {var_columns.setdefault(term, column) if term.startswith('?') else quoted}"
            )
    columns = ", ".join(
        f'{var_columns[variable]} AS "{variable[1:]}"'
        for variable in select or var_columns
    )
    tables = ", ".join(f"{table} t{i}" for i in range(len(query)))
    return f"SELECT {columns} FROM {tables} WHERE {' AND '.join(conditions)}"


GRAPH_CTE = f"""
graph AS (SELECT DISTINCT s, p, o FROM triples WHERE s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL),
types AS (SELECT s AS uri, o AS cls FROM graph WHERE p = '{TYPE}'),
literals AS (SELECT * FROM graph WHERE p <> '{TYPE}' AND starts_with(o, '"')),
links AS (SELECT * FROM graph WHERE p <> '{TYPE}' AND NOT starts_with(o, '"')),
link_ends AS (SELECT s AS uri FROM links UNION ALL SELECT o FROM links),
resources AS (SELECT s AS uri FROM graph UNION SELECT o FROM links)"""

SCHEMA_CTE = """
declared AS (
    SELECT DISTINCT src, p, dst FROM schema_edges WHERE src IS NOT NULL AND p IS NOT NULL AND dst IS NOT NULL)"""

_TERM_REGEX = r'((?:[^ \t"]|"(?:[^"\\]|\\.)*")+)'


def parsed_lines_cte(table: str) -> str:
    """Build the ``parsed`` CTE, which adds ``skipped``, ``accepted`` and the three terms to a table of raw lines."""
    return rf"""
trimmed AS (SELECT *, trim(line, ' ' || chr(9)) AS text FROM {table}),
matched AS (
    SELECT *, coalesce(text = '' OR starts_with(text, '#'), true) AS skipped,
        regexp_extract(regexp_replace(text, '\.$', ''), '(?s)^{_TERM_REGEX}[ \t]+{_TERM_REGEX}[ \t]+{_TERM_REGEX}(?:[ \t]|$)',
            ['s', 'p', 'o']) AS t
    FROM trimmed),
parsed AS (
    SELECT * EXCLUDE (t), NOT skipped AND t.s <> '' AS accepted,
        {bracket_iri_sql("t.s")} AS s, {bracket_iri_sql("t.p")} AS p, {bracket_iri_sql("t.o")} AS o
    FROM matched)"""


def placement_cte(name: str, graph: str) -> str:
    """Build the CTE ``name`` (s, p, o, partition_no), which partitions distinct triples by ``class_layout``."""
    return f"""
{name}_links AS (SELECT * FROM {graph} WHERE p <> '{TYPE}' AND NOT starts_with(o, '"')),
{name}_homes AS (
    SELECT s AS uri, cls, partition_no FROM {graph} JOIN class_layout ON o = cls
    WHERE p = '{TYPE}' AND s IN (SELECT s FROM {name}_links UNION SELECT o FROM {name}_links)),
{name}_by_class AS (
    SELECT s, p, o, partition_no FROM {graph} JOIN {name}_homes ON s = uri WHERE p <> '{TYPE}' OR o = cls
    UNION SELECT s, p, o, partition_no FROM {name}_links JOIN {name}_homes ON o = uri),
{name} AS (
    SELECT * FROM {name}_by_class
    UNION ALL SELECT s, p, o, {RESIDUAL_PARTITION_SQL} FROM {graph} ANTI JOIN {name}_by_class USING (s, p, o))"""


RESIDUAL_PARTITION_SQL = "(SELECT coalesce(max(partition_no) + 1, 0) FROM class_layout)"

PLACED_CTE = f"""{GRAPH_CTE}, {placement_cte("placed", "graph")},
fragments AS (SELECT partition_no, p, count(*) AS n_triples FROM placed GROUP BY ALL)"""

HOME_PARTITIONS_CTE = """
options AS (
    SELECT DISTINCT cls, partition_no,
        (SELECT count(*) FROM placed WHERE placed.partition_no = class_layout.partition_no) AS n_triples
    FROM class_layout),
class_homes AS (
    SELECT * FROM options QUALIFY row_number() OVER (PARTITION BY cls ORDER BY n_triples, partition_no) = 1),
class_counts AS (
    SELECT uri, count(*) AS n_classes, bool_and(cls IN (SELECT cls FROM options)) AS indexed FROM types GROUP BY uri),
candidates AS (
    SELECT uri, partition_no, n_triples, count(*) AS n_sharing FROM types JOIN options USING (cls) GROUP BY ALL),
resource_homes AS (
    SELECT uri, CASE WHEN indexed THEN partition_no END AS partition_no
    FROM class_counts LEFT JOIN candidates c USING (uri)
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY n_sharing < n_classes, n_triples, c.partition_no) = 1)"""

CHANGES_CTE = """
valid_changes AS (
    SELECT DISTINCT * FROM triple_changes
    WHERE op IN ('add', 'delete') AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL),
deciding AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY s, p, o ORDER BY changed_at DESC, change_id DESC) = 1)"""

EDITED_CTE = """
edited AS (
    SELECT s, p, o FROM deciding WHERE op = 'add'
    UNION ALL SELECT s, p, o FROM graph ANTI JOIN deciding USING (s, p, o))"""
