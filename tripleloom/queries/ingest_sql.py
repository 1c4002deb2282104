"""DuckDB SQL equivalents of the ``ingest`` queries."""

from collections.abc import Callable

from tripleloom.queries.inputs import PREFIXES, TYPE
from tripleloom.queries.inputs_sql import (
    GRAPH_CTE,
    parsed_lines_cte,
    slug,
    build_statement,
    storage_key_sql,
)


def _map_terms_sql(transform: Callable[[str], str]) -> str:
    return ", ".join(f"{transform(column)} AS {column}" for column in "spo")


def _normalize_term_sql(t: str) -> str:
    return f"""CASE
        WHEN starts_with({t}, '"') OR starts_with({t}, '_:') THEN {t}
        WHEN starts_with({t}, 'http') OR starts_with({t}, '<') OR ends_with({t}, '>')
            THEN if(starts_with({t}, '<'), '', '<') || {t} || if(ends_with({t}, '>'), '', '>')
        ELSE {t} END"""


def _expand_prefix_sql(t: str) -> str:
    cases = [
        f"WHEN starts_with({t}, '{prefix}:') THEN '<{namespace}' || substr({t}, {len(prefix) + 2}) || '>'"
        for prefix, namespace in PREFIXES.items()
    ]
    type_shorthand = f"WHEN p = 'a' THEN '{TYPE}'" if t == "p" else ""
    return f"CASE {' '.join(cases)} {type_shorthand} ELSE {t} END"


def _strip_brackets_sql(t: str) -> str:
    return f"if(starts_with({t}, '<'), regexp_replace({t}, '[<>]', '', 'g'), {t})"


def _trimmed(t: str) -> str:
    return f"trim({t}, ' ' || chr(9))"


_UPLOADS_CTE = (
    f"uploads AS (SELECT row_id, {_map_terms_sql(_trimmed)} FROM staged_triples)"
)

LOAD_TRIPLES = build_statement(
    parsed_lines_cte("dump_lines"),
    "SELECT s, p, o, count(*) AS n_lines FROM parsed WHERE accepted GROUP BY ALL",
)

DUMP_LINE_REPORT = build_statement(
    parsed_lines_cte("dump_lines"),
    """SELECT file_name, count(*) AS n_lines, count(*) FILTER (skipped) AS n_skipped,
        count(*) FILTER (NOT skipped AND NOT accepted) AS n_rejected, count(*) FILTER (accepted) AS n_accepted,
        count(DISTINCT (s, p, o)) FILTER (accepted) AS n_triples,
        min(line_id) FILTER (NOT skipped AND NOT accepted) AS first_rejected_id
    FROM parsed GROUP BY file_name""",
)

DROP_ONTOLOGY_AXIOMS = build_statement(
    parsed_lines_cte("schema_lines"),
    """SELECT DISTINCT s AS src, p, o AS dst FROM parsed
    WHERE accepted AND NOT regexp_matches(p, 'inverseOf|subPropertyOf') AND contains(s, 'http') AND contains(o, 'http')
        AND NOT regexp_matches(s || ' ' || o, 'ObjectProperty|TransitiveProperty|DatatypeProperty|Class|Restriction')
    """,
)

NORMALIZE_TERMS = build_statement(
    _UPLOADS_CTE, f"SELECT row_id, {_map_terms_sql(_normalize_term_sql)} FROM uploads"
)

EXPAND_PREFIXES = build_statement(
    _UPLOADS_CTE, f"SELECT row_id, {_map_terms_sql(_expand_prefix_sql)} FROM uploads"
)

CLASSIFY_TRIPLES = build_statement(
    GRAPH_CTE,
    f"""SELECT *, CASE WHEN p = '{TYPE}' THEN 'type' WHEN starts_with(o, '"') THEN 'literal' ELSE 'link' END AS kind
    FROM graph""",
)

PREDICATE_KEYS = build_statement(
    GRAPH_CTE,
    f"SELECT p, {slug('p')} AS slug, {storage_key_sql('p')} AS pkey, count(*) AS n_triples FROM graph GROUP BY p",
)

FILTER_PREDICATES = build_statement(
    GRAPH_CTE,
    "SELECT * FROM graph WHERE length(p) < 150 AND NOT contains(p, 'wikiPageWikiLink')",
)

STRIP_BRACKETS = build_statement(
    GRAPH_CTE, f"SELECT {_map_terms_sql(_strip_brackets_sql)} FROM graph"
)

HASH_TERM_IDS = build_statement(
    GRAPH_CTE,
    "SELECT *, ('0x' || left(md5(s), 15))::BIGINT AS s_id, ('0x' || left(md5(o), 15))::BIGINT AS o_id FROM graph",
)
