"""DuckDB SQL equivalents of the ``workloads`` queries, except those that execute arbitrary graph patterns."""

from tripleloom.queries.inputs import TYPE
from tripleloom.queries.inputs_sql import (
    GRAPH_CTE,
    HOME_PARTITIONS_CTE,
    PLACED_CTE,
    bracket_iri_sql,
    bgp_sql,
    build_statement,
)
from tripleloom.queries.workloads import FILM_CASTS

_LOG_PATTERNS_CTE = (
    "patterns AS (SELECT DISTINCT query_id, pattern_no, s, p, o FROM query_patterns)"
)

_FILE_PATTERNS_CTE = rf"""
bodies AS (SELECT file_name, regexp_extract(query_text, '(?s)\{{(.*)\}}', 1) AS body FROM query_files),
token_lists AS (
    SELECT file_name, regexp_extract_all(body, '(?s)(?:[^[:space:]"]|"(?:[^"\\]|\\.)*")+') AS tokens
    FROM bodies WHERE regexp_full_match(body, '(?s)(?:[^"]|"(?:[^"\\]|\\.)*")*')),
tokens AS (SELECT file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS i FROM token_lists),
valid AS (
    SELECT file_name FROM tokens GROUP BY file_name
    HAVING count(*) % 4 IN (0, 3) AND bool_and((token = '.') = (i % 4 = 3))),
grouped AS (
    SELECT file_name, (i // 4)::INT AS pattern_no, list({bracket_iri_sql("token")} ORDER BY i) AS t
    FROM tokens JOIN valid USING (file_name) GROUP BY ALL),
patterns AS (
    SELECT file_name AS query_id, pattern_no, t[1] AS s, if(t[2] IN ('a', 'rdf:type'), '{TYPE}', t[2]) AS p, t[3] AS o
    FROM grouped)"""

_ROUTES_CTE = f"""
variable_classes AS (
    SELECT query_id, s AS variable, arg_max(o, pattern_no) AS cls FROM patterns
    WHERE p = '{TYPE}' AND left(s, 1) = '?' AND left(o, 1) NOT IN ('?', '"') GROUP BY ALL),
anchored AS (
    SELECT q.*, coalesce(
        CASE WHEN p = '{TYPE}' AND left(o, 1) NOT IN ('?', '"') THEN o END, of_o.cls, of_s.cls,
        CASE WHEN left(o, 1) NOT IN ('?', '"') THEN o WHEN left(s, 1) NOT IN ('?', '"') THEN s END) AS anchor
    FROM patterns q
    LEFT JOIN variable_classes of_o ON of_o.query_id = q.query_id AND of_o.variable = o
    LEFT JOIN variable_classes of_s ON of_s.query_id = q.query_id AND of_s.variable = s),
routes AS (
    SELECT anchored.*, coalesce(c.partition_no, r.partition_no) AS partition_no
    FROM anchored LEFT JOIN class_homes c ON anchor = c.cls LEFT JOIN resource_homes r ON anchor = r.uri),
queries AS (
    SELECT query_id, count(*)::INT AS n_patterns, count(partition_no) = count(*) AS indexed FROM routes GROUP BY ALL),
pattern_reads AS (
    SELECT query_id, pattern_no, f.* FROM routes r JOIN fragments f
    ON coalesce(r.partition_no = f.partition_no, true) AND (r.p = f.p OR left(r.p, 1) = '?')),
query_reads AS (SELECT DISTINCT * EXCLUDE (pattern_no) FROM pattern_reads)"""

ROUTE_PATTERNS = build_statement(
    PLACED_CTE,
    HOME_PARTITIONS_CTE,
    _LOG_PATTERNS_CTE,
    _ROUTES_CTE,
    "SELECT query_id, pattern_no, anchor, partition_no FROM routes",
)

WORKLOAD_FOOTPRINT = build_statement(
    PLACED_CTE,
    HOME_PARTITIONS_CTE,
    _LOG_PATTERNS_CTE,
    _ROUTES_CTE,
    """SELECT query_id, n_patterns, count(p) AS n_fragments, coalesce(sum(n_triples), 0)::BIGINT AS rows_read, indexed
    FROM queries LEFT JOIN query_reads USING (query_id) GROUP BY ALL""",
)

FRAGMENT_DEMAND = build_statement(
    PLACED_CTE,
    HOME_PARTITIONS_CTE,
    _LOG_PATTERNS_CTE,
    _ROUTES_CTE,
    """SELECT partition_no, p, n_triples, count(query_id) AS n_queries, count(*) FILTER (indexed) AS n_indexed_queries,
        n_triples * count(query_id) AS rows_loaded
    FROM fragments LEFT JOIN query_reads USING (partition_no, p, n_triples) LEFT JOIN queries USING (query_id)
    GROUP BY partition_no, p, n_triples""",
)

TRANSLATE_WORKLOAD = build_statement(
    PLACED_CTE,
    HOME_PARTITIONS_CTE,
    _FILE_PATTERNS_CTE,
    _ROUTES_CTE,
    """SELECT query_id AS file_name, pattern_no, s, p, o, anchor, partition_no, indexed
    FROM routes JOIN queries USING (query_id)""",
)

REORDER_WORKLOAD = build_statement(
    PLACED_CTE,
    HOME_PARTITIONS_CTE,
    _FILE_PATTERNS_CTE,
    _ROUTES_CTE,
    """sized AS (
        SELECT query_id AS file_name, pattern_no, coalesce(sum(n_triples), 0)::BIGINT AS fragment_rows
        FROM routes LEFT JOIN pattern_reads USING (query_id, pattern_no) GROUP BY ALL)""",
    """SELECT *,
        (row_number() OVER (PARTITION BY file_name ORDER BY fragment_rows, pattern_no) - 1)::INT AS join_position
    FROM sized""",
)

EXPORT_QUERY_ANSWERS = build_statement(GRAPH_CTE, bgp_sql(FILM_CASTS))

RUN_LOG_SUMMARY = """
SELECT dataset, k, cold, query_name, count(*) AS n_runs, count(*) - count(time_ms) AS n_failed,
    sum(time_ms)::BIGINT AS total_ms, median(time_ms) AS median_ms,
    avg(load_ms) FILTER (time_ms IS NOT NULL) AS mean_load_ms,
    avg(load_rows) FILTER (time_ms IS NOT NULL) AS mean_load_rows
FROM (SELECT DISTINCT * FROM run_logs) GROUP BY ALL"""

PRUNE_VARIABLE_PREDICATES = build_statement(
    PLACED_CTE,
    HOME_PARTITIONS_CTE,
    f"""positioned AS (
        SELECT DISTINCT query_id, pattern_no, s, p, o,
            CASE WHEN s[1] <> '?' AND s IN (SELECT uri FROM types) THEN true
                WHEN o[1] NOT IN ('?', '"') AND o IN (SELECT uri FROM types) THEN false END AS as_subject
        FROM query_patterns WHERE p[1] = '?'),
    looked_up AS (SELECT *, CASE as_subject WHEN true THEN s WHEN false THEN o END AS uri FROM positioned),
    listings AS (
        SELECT s AS uri, true AS as_subject, partition_no, p FROM placed
        UNION SELECT o, false, partition_no, p FROM placed),
    planned AS (
        SELECT l.* FROM listings l JOIN resource_homes h USING (uri)
        QUALIFY p = '{TYPE}' OR l.partition_no = h.partition_no
            OR bool_or(l.partition_no = h.partition_no) OVER (PARTITION BY uri, as_subject, p) IS NOT TRUE),
    totals AS (
        SELECT uri, as_subject, count(*) AS n, sum(n_triples) AS size
        FROM planned JOIN fragments USING (partition_no, p) GROUP BY ALL
        UNION ALL SELECT NULL, NULL, count(*), sum(n_triples) FROM fragments)""",
    """SELECT query_id, pattern_no, q.uri AS lookup_term, coalesce(n, 0) AS n_fragments,
        coalesce(size, 0)::BIGINT AS rows_read,
        (SELECT count(*) FROM graph g
        WHERE (q.s[1] = '?' OR g.s = q.s) AND (q.o[1] = '?' OR g.o = q.o)
            AND (q.s <> q.p OR g.s = g.p) AND (q.s <> q.o OR g.s = g.o) AND (q.p <> q.o OR g.p = g.o)) AS result_count
    FROM looked_up q
    LEFT JOIN totals t ON q.uri IS NOT DISTINCT FROM t.uri AND q.as_subject IS NOT DISTINCT FROM t.as_subject""",
)
