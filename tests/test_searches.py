"""Tests for graph searches, connected components and betweenness against brute-force reference implementations."""

import random
from collections import Counter

import pytest

from tests import brute
from tests.helpers import assert_rows_equal, read_graph, read_rows, to_tuples
from tripleloom.operators import centrality, components, path_sampling, traversal
from tripleloom.operators.relational import create_local_df
from tripleloom.operators.traversal import Network
from tripleloom.queries import searches
from tripleloom.session import run_concurrently

# A diamond with a parallel edge and a pendant vertex, a disconnected pair, and a vertex with only a self-loop.
EDGE_CASE_EDGES = [tuple(pair) for pair in "ab ba ac bd cd de dd xy zz".split()]


def make_edges_df(spark, edges):
    return create_local_df(spark, edges, "src string, dst string")


def make_uris_df(spark, *uris):
    return create_local_df(spark, [(uri,) for uri in uris], "uri string")


def landmarks(data_dir):
    return {uri for (uri,) in read_rows(data_dir, "landmarks")}


def test_parallel_edges_count_as_distinct_paths(spark):
    reached_df = traversal.bfs(
        Network.of(make_edges_df(spark, EDGE_CASE_EDGES)), make_uris_df(spark, "a", "z")
    )
    expected_from_a = [
        ("a", "a", 0, 1.0),
        ("a", "b", 1, 2.0),
        ("a", "c", 1, 1.0),
        ("a", "d", 2, 3.0),
        ("a", "e", 3, 3.0),
    ]
    assert_rows_equal(reached_df, [*expected_from_a, ("z", "z", 0, 1.0)])


def test_source_dependencies(spark, tables):
    adjacency = brute.build_adjacency(brute.links(read_graph(tables)))
    expected = [
        (s, *item)
        for s in landmarks(tables)
        for item in brute.brandes_dependencies(adjacency, s).items()
    ]
    assert_rows_equal(searches.source_dependencies(spark, tables), expected)


def test_connected_components(spark, tables):
    graph = read_graph(tables)
    adjacency = brute.build_adjacency(brute.links(graph))
    expected = {}
    for resource in sorted({s for s, _, _ in graph} | set(adjacency)):
        if resource not in expected:
            members = brute.bfs(adjacency, resource)
            expected |= {member: (member, resource, len(members)) for member in members}
    assert_rows_equal(searches.connected_components(spark, tables), expected.values())


def test_long_path_forms_single_component(spark):
    uris = [f"{i:04d}" for i in range(3000)]
    components_df = components.connected_components(
        Network.of(make_edges_df(spark, zip(uris, uris[1:])))
    )
    assert_rows_equal(components_df, [(uri, "0000", 3000) for uri in uris])


def test_subgraph_betweenness(spark, tables):
    edges = [
        link
        for link in brute.links(read_graph(tables))
        if link[1] == searches.PREREQUISITE
    ]
    assert_rows_equal(
        searches.subgraph_betweenness(spark, tables), brute.betweenness(edges).items()
    )


@pytest.mark.parametrize(("state_rows", "n_batches"), [(64, 1), (29, 1), (28, 2)])
def test_betweenness_is_batched_by_component_state_size(
    spark, monkeypatch, state_rows, n_batches
):
    def spy_accumulate(*args):
        calls.append(args)
        return original_accumulate(*args)

    original_accumulate = centrality._accumulate
    calls = []
    monkeypatch.setattr(centrality, "_accumulate", spy_accumulate)
    scores_df = centrality.betweenness(
        make_edges_df(spark, EDGE_CASE_EDGES), state_rows
    )
    assert len(calls) == n_batches
    assert_rows_equal(scores_df, brute.betweenness(EDGE_CASE_EDGES).items())


def test_betweenness_on_dense_graph(spark):
    rng = random.Random(1)
    edges = [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(2500)]
    scores_df = centrality.betweenness(make_edges_df(spark, edges))
    assert_rows_equal(scores_df, brute.betweenness(edges).items())


def test_normalized_betweenness(spark):
    star_df = create_local_df(
        spark,
        [("hub", 3.0), ("a", 0.0), ("b", 0.0), ("c", 0.0)],
        "uri string, raw_bc double",
    )
    assert (
        centrality.normalize_betweenness(star_df).where("uri = 'hub'").first().bc == 1.0
    )
    assert (
        centrality.normalize_betweenness(star_df, directed=True)
        .where("uri = 'hub'")
        .first()
        .bc
        == 0.5
    )
    assert [
        row.bc
        for row in centrality.normalize_betweenness(
            star_df.where("uri < 'c'")
        ).collect()
    ] == [0.0, 0.0]


def test_approx_betweenness_is_within_tolerance_for_all_vertices(spark, sample_tables):
    exact = brute.normalize_scores(
        brute.betweenness(brute.links(read_graph(sample_tables)))
    )
    estimates = dict(to_tuples(searches.approx_betweenness(spark, sample_tables)))
    assert estimates.keys() == exact.keys()
    assert max(abs(estimates[uri] - exact[uri]) for uri in exact) <= 0.05
    assert all(estimates[uri] == 0 for uri in exact if exact[uri] == 0)


def test_path_sampling_is_unbiased_and_deterministic(spark):
    edges = EDGE_CASE_EDGES + [tuple(pair) for pair in "ab ab ef eg eg fh gh".split()]

    def estimate(edge_list):
        return dict(
            to_tuples(
                path_sampling.approx_betweenness(
                    Network.of(make_edges_df(spark, edge_list)), error=0.01
                )
            )
        )

    first, second = run_concurrently(
        spark, lambda: estimate(edges), lambda: estimate(edges[::-1])
    )
    assert first == second
    assert first == pytest.approx(
        brute.normalize_scores(brute.betweenness(edges)), abs=0.01
    )


def test_landmark_shortest_paths(spark, tables):
    links = set(brute.links(read_graph(tables)))
    in_degree = Counter(o for _, _, o in links)
    edges = [(s, o, in_degree[o]) for s, _, o in links]
    actual = to_tuples(searches.landmark_shortest_paths(spark, tables))

    expected = [
        (s, uri, *shortest[:2])
        for s in landmarks(tables)
        for uri, shortest in brute.weighted_shortest_paths(edges, s).items()
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for source, uri, dist, hops, path in actual:
        assert (
            set(path) <= links
            and len(path) == hops
            and sum(in_degree[o] for _, _, o in path) == dist
        )
        assert [source, *(o for _, _, o in path)] == [*(s for s, _, _ in path), uri]


def test_logs_when_sampled_path_exceeds_max_hops(spark, caplog):
    path_sampling.approx_betweenness(
        Network.of(make_edges_df(spark, zip("abc", "bcd"))), max_hops=2
    )
    assert "has 3 hops" in caplog.text


def test_searches_return_no_rows_for_empty_graph(spark, empty_tables):
    queries = [
        searches.source_dependencies,
        searches.landmark_shortest_paths,
        searches.connected_components,
        searches.subgraph_betweenness,
        searches.approx_betweenness,
    ]
    assert (
        run_concurrently(
            spark,
            *(
                lambda query=query: query(spark, empty_tables).count()
                for query in queries
            ),
        )
        == [0] * 5
    )
