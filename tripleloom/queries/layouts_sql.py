"""DuckDB SQL equivalents of the ``layouts`` queries."""

from tripleloom.queries.inputs import TYPE
from tripleloom.queries.inputs_sql import (
    GRAPH_CTE,
    HOME_PARTITIONS_CTE,
    PLACED_CTE,
    RESIDUAL_PARTITION_SQL,
    bgp_sql,
    build_statement,
    storage_key_sql,
)
from tripleloom.queries.layouts import ENROLLED_IN, LOCAL_SOFTWARE

PLACE_TRIPLES = build_statement(PLACED_CTE, "SELECT * FROM placed")

PLACE_LINKS = build_statement(
    PLACED_CTE, "SELECT * FROM placed_by_class SEMI JOIN links USING (s, p, o)"
)

PLACE_TYPES = build_statement(
    PLACED_CTE, f"SELECT * FROM placed_by_class WHERE p = '{TYPE}'"
)

PLACE_LITERALS = build_statement(
    PLACED_CTE, "SELECT * FROM placed_by_class SEMI JOIN literals USING (s, p, o)"
)

FRAGMENT_SIZES = build_statement(PLACED_CTE, "SELECT * FROM fragments")

CLASS_HOME = build_statement(
    PLACED_CTE, HOME_PARTITIONS_CTE, "SELECT * FROM class_homes"
)

RESOURCE_HOME = build_statement(
    PLACED_CTE, HOME_PARTITIONS_CTE, "SELECT * FROM resource_homes"
)

PARTITION_SIZES = build_statement(
    PLACED_CTE,
    "counted AS (SELECT partition_no, count(*) OVER (PARTITION BY s, p, o) AS copies FROM placed)",
    f"""SELECT partition_no, count(copies) AS n_triples, count(*) FILTER (copies > 1) AS n_shared
    FROM (SELECT partition_no FROM class_layout UNION SELECT {RESIDUAL_PARTITION_SQL}) LEFT JOIN counted USING (partition_no)
    GROUP BY partition_no""",
)

WRITE_FRAGMENTS = build_statement(
    PLACED_CTE,
    f"SELECT partition_no, p, {storage_key_sql('p')} AS pkey, n_triples FROM fragments",
)

SCAN_FRAGMENT = build_statement(
    PLACED_CTE,
    f"SELECT s, o FROM placed WHERE partition_no = 1 AND p = '{ENROLLED_IN}'",
)

SCAN_PARTITIONS = build_statement(
    PLACED_CTE, "SELECT DISTINCT s, p, o FROM placed WHERE partition_no IN (1, 2)"
)

NODE_INDEX = build_statement(GRAPH_CTE, "SELECT * FROM types")

PREDICATE_INDEX = build_statement(
    PLACED_CTE,
    f"""entries AS (
        SELECT partition_no, s AS uri, p, true AS as_subject FROM placed WHERE s IN (SELECT uri FROM types)
        UNION SELECT partition_no, o, p, false FROM placed WHERE p = '{TYPE}' OR o IN (SELECT uri FROM types))""",
    """SELECT partition_no, uri, coalesce(list(p ORDER BY p) FILTER (as_subject), []) AS subject_preds,
        coalesce(list(p ORDER BY p) FILTER (NOT as_subject), []) AS object_preds
    FROM entries GROUP BY partition_no, uri""",
)

MATCH_PARTITIONED = build_statement(GRAPH_CTE, bgp_sql(LOCAL_SOFTWARE))

EXPORT_SORTED_PARTITIONS = build_statement(
    PLACED_CTE,
    """SELECT partition_no, row_number() OVER (PARTITION BY partition_no ORDER BY s, o, p) AS row_no, s, o, p
    FROM placed""",
)
