"""DuckDB SQL equivalents of the ``patterns`` queries."""

from tripleloom.queries import patterns
from tripleloom.queries.inputs_sql import GRAPH_CTE, bgp_sql, build_statement

MATCH_SUBJECTS = build_statement(GRAPH_CTE, bgp_sql(patterns.POSTGRADUATES))
MATCH_OBJECTS = build_statement(GRAPH_CTE, bgp_sql(patterns.HELD_PAPERS))
MATCH_PAIRS = build_statement(GRAPH_CTE, bgp_sql(patterns.ENROLMENTS))
MATCH_OUTGOING = build_statement(GRAPH_CTE, bgp_sql(patterns.UNIVERSITY_FACTS))
MATCH_INCOMING = build_statement(GRAPH_CTE, bgp_sql(patterns.COUNTRY_MENTIONS))
MATCH_BETWEEN = build_statement(GRAPH_CTE, bgp_sql(patterns.STAFF_TIES))
MATCH_ALL = build_statement(GRAPH_CTE, bgp_sql(patterns.PROFESSOR_FACTS))
BGP_TYPED_LOOKUP = build_statement(GRAPH_CTE, bgp_sql(patterns.COURSE_POSTGRADUATES))
BGP_STAR = build_statement(GRAPH_CTE, bgp_sql(patterns.PROFESSOR_CONTACTS))
BGP_CHAIN = build_statement(GRAPH_CTE, bgp_sql(patterns.POSTGRADUATE_EMAILS))
BGP_SHARED_OBJECT = build_statement(GRAPH_CTE, bgp_sql(patterns.TAUGHT_UNDERGRADUATES))
BGP_CYCLE = build_statement(GRAPH_CTE, bgp_sql(patterns.HOME_GROWN_POSTGRADUATES))
BGP_TRIANGLE = build_statement(GRAPH_CTE, bgp_sql(patterns.SUPERVISOR_SEMINARS))
BGP_SELF_JOIN = build_statement(GRAPH_CTE, bgp_sql(patterns.CO_STARS))
BGP_INTERSECTION = build_statement(GRAPH_CTE, bgp_sql(patterns.CROSSOVER_BANDS))
BGP_DISCONNECTED = build_statement(GRAPH_CTE, bgp_sql(patterns.KINDS_AND_PAPERS))
PROJECT_SOLUTIONS = build_statement(
    GRAPH_CTE, bgp_sql(patterns.AUTHORED_PAPERS, ["?title", "?published"])
)
JOIN_SOLUTIONS = build_statement(
    GRAPH_CTE,
    bgp_sql(
        patterns.SUPERVISIONS + patterns.APPOINTMENTS,
        ["?staff", "?institute", "?student", "?name"],
    ),
)
COUNT_SOLUTIONS = build_statement(
    GRAPH_CTE, f"SELECT count(*) AS n_answers FROM ({bgp_sql(patterns.CLASSMATES)})"
)
