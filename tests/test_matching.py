"""Test every query execution path against a nested-loop reference, using pattern queries of random shapes."""

import random
from collections import defaultdict

import pytest

from tests import brute, made_up
from tests.helpers import (
    assert_rows_equal,
    make_graph,
    read_graph,
    read_rows,
    to_tuples,
)
from tripleloom.operators import replay
from tripleloom.operators.matching import count_matches, match, get_variables
from tripleloom.operators.relational import create_local_df
from tripleloom.plans.scopes import match_partitioned
from tripleloom.queries import workloads
from tripleloom.queries.inputs import Inputs, patterns, term
from tripleloom.session import run_concurrently

LOG_SCHEMA = "query_id int, pattern_no int, s string, p string, o string"

QUERY_SHAPES = [
    patterns("?x :sameAs ?x"),
    patterns("?x a :Film", ":staff/0 a :Professor"),
    patterns("?x a :Film", ":staff/0 a :Film"),
    patterns("?x :nothing ?y", "?y a :Film"),
    patterns("?x a :Professor", "?x ?p ?o"),
    patterns(":hermit/0 ?p ?o"),
    patterns("?x ?p :Film"),
    patterns("?x a :Tutor", "?x a ?kind", "?x :email ?email"),
    patterns("?maker a :Company", "?product :madeBy ?maker"),
    patterns(
        "?a :prerequisite ?b",
        "?b :prerequisite ?c",
        "?c :prerequisite ?d",
        "?d :prerequisite ?a",
    ),
    patterns(
        "?x :supervisor ?y",
        "?y :teaches ?z",
        "?x :enrolledIn ?z",
        "?x :email ?e",
        "?z :prerequisite ?w",
    ),
    patterns("?a a :Band", "?b a :Film", "?c :unitOf ?d"),
    [("?x", "?p", "<http://kg.example/it's?x=1>")],
    [("?x", term(":madeBy"), '"a literal as subject"')],
]


@pytest.fixture(scope="module")
def cases(odd_tables):
    """Return test cases as (patterns, selected variables, expected rows) tuples."""
    rng = random.Random(3)
    graph = sorted(read_graph(odd_tables))
    queries = QUERY_SHAPES + [
        made_up.random_query(rng, graph, n_patterns)
        for n_patterns in (1, 2, 2, 3, 3, 3, 4, 4, 4, 5)
    ]
    projections = [
        [variable for variable in get_variables(query) if variable != "?X"]
        for query in queries
    ]
    return [
        (
            query,
            select,
            [
                tuple(binding[variable] for variable in select)
                for binding in brute.match_patterns(graph, query)
            ],
        )
        for query, select in zip(queries, projections)
        if select
    ]


def assert_all_cases(spark, cases, run_query):
    results = run_concurrently(
        spark,
        *(lambda case=case: to_tuples(run_query(*case[:2])) for case in cases),
        max_workers=6,
    )
    for result, (_, _, expected) in zip(results, cases):
        assert_rows_equal(result, expected)


def test_match(spark, odd_tables, cases):
    graph = Inputs(spark, odd_tables).graph()
    assert_all_cases(spark, cases, lambda query, select: match(graph, query, select))


def test_count_matches(spark, odd_tables, cases):
    graph = Inputs(spark, odd_tables).graph()
    count_cases = [
        (query, select, [(len(expected),)]) for query, select, expected in cases
    ]
    count_cases += [
        (patterns(":staff/0 a :Professor"), [], [(1,)]),
        (patterns(":staff/0 a :Film"), [], [(0,)]),
    ]
    assert_all_cases(spark, count_cases, lambda query, _: count_matches(graph, query))


def test_match_partitioned_equals_full_graph_results(spark, odd_tables, cases):
    layout = Inputs(spark, odd_tables).stored_layout()
    layout.ensure_lookups()
    assert_all_cases(
        spark, cases, lambda query, select: match_partitioned(layout, query, select)
    )


def test_replay_counts_match_reference(spark, tables):
    graph = read_graph(tables)
    queries = defaultdict(list)
    for query_id, _, s, p, o, _ in sorted(set(read_rows(tables, "query_patterns"))):
        queries[query_id].append((s, p, o))
    expected = [
        (query_id, len(brute.match_patterns(graph, query)))
        for query_id, query in queries.items()
    ]
    assert_rows_equal(workloads.execute_query_log(spark, tables), expected)


def test_replay_handles_cycles_and_duplicate_patterns(spark, odd_tables):
    queries = [
        *QUERY_SHAPES,
        patterns("?x :teaches ?y", "?x :teaches ?y"),
        patterns("?s ?p ?o", "?o ?p ?s"),
    ]
    log_rows = [
        (query_id, i, *pattern)
        for query_id, query in enumerate(queries)
        for i, pattern in enumerate(query)
    ]
    counts_df = replay.count_log_answers(
        Inputs(spark, odd_tables).graph(), create_local_df(spark, log_rows, LOG_SCHEMA)
    )
    graph = read_graph(odd_tables)
    assert_rows_equal(
        counts_df,
        [
            (query_id, len(brute.match_patterns(graph, query)), None)
            for query_id, query in enumerate(queries)
        ],
    )


@pytest.mark.parametrize(
    "edges", ["ab bc cd de ea", "ab bc ca cd da", "ab bc ca cd de ec bf"]
)
def test_long_and_overlapping_cycles(spark, edges):
    rng = random.Random(8)
    triples = {
        (f"<{rng.randrange(9)}>", "<p>", f"<{rng.randrange(9)}>") for _ in range(25)
    }
    query = [(f"?{s}", "<p>", f"?{o}") for s, o in edges.split()]
    graph = make_graph(spark, triples)
    expected = [
        [binding[variable] for variable in get_variables(query)]
        for binding in brute.match_patterns(triples, query)
    ]
    log_df = create_local_df(
        spark, [(0, i, *pattern) for i, pattern in enumerate(query)], LOG_SCHEMA
    )
    matched_rows, match_count, replay_count = run_concurrently(
        spark,
        lambda: to_tuples(match(graph, query)),
        lambda: count_matches(graph, query).first().n_answers,
        lambda: replay.count_log_answers(graph, log_df).first().result_count,
    )
    assert_rows_equal(matched_rows, expected)
    assert match_count == replay_count == len(expected) > 0


def test_replay_of_empty_log_returns_no_rows(spark, empty_tables):
    assert workloads.execute_query_log(spark, empty_tables).isEmpty()


def test_large_counts_are_exact_or_report_overflow(spark):
    graph = make_graph(spark, [(f"<s{i}>", "<p>", "<hub>") for i in range(10_000)])
    star_queries = {
        n_patterns: [(f"?x{i}", "<p>", "?hub") for i in range(n_patterns)]
        for n_patterns in (4, 5)
    }
    assert count_matches(graph, star_queries[4]).first().n_answers == 10**16
    log_rows = [
        (n_patterns, i, *pattern)
        for n_patterns, query in star_queries.items()
        for i, pattern in enumerate(query)
    ]
    counts_df = replay.count_log_answers(
        graph, create_local_df(spark, log_rows, LOG_SCHEMA)
    )
    assert_rows_equal(counts_df, [(4, 10**16, None), (5, None, replay.TOO_MANY)])


@pytest.mark.parametrize(
    ("query", "select", "complaint"),
    [
        ([], None, "at least one pattern"),
        ([("?x", "a", "?X")], None, "ignore case"),
        ([("?x", "a", "?y")], ["?z"], "no pattern"),
    ],
)
def test_invalid_queries_raise_value_error(spark, query, select, complaint):
    with pytest.raises(ValueError, match=complaint):
        match(make_graph(spark, []), query, select)
