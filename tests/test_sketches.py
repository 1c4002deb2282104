"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.helpers import read_graph, read_rows, to_tuples
from tripleloom import Graph
from tripleloom.operators import sketches
from tripleloom.queries import profiling


@pytest.fixture(params=["larger_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_edge_cardinalities(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in to_tuples(profiling.edge_cardinalities(spark, data_dir))
    }
    approximate = {
        row[:3]: row[3:]
        for row in to_tuples(profiling.approx_edge_cardinalities(spark, data_dir))
    }
    assert approximate.keys() == exact.keys()
    for edge, (n_links, estimate) in approximate.items():
        assert n_links == exact[edge][0] and 1 <= estimate <= n_links
        assert estimate == pytest.approx(exact[edge][1], rel=0.05, abs=2)


def test_approx_hubs(spark, data_dir):
    rows = [row for row in read_rows(data_dir, "triples") if None not in row]
    degrees = Counter(endpoint for s, _, o in brute.links(rows) for endpoint in (s, o))
    hubs = dict(to_tuples(profiling.approx_hubs(spark, data_dir)))
    threshold = degrees.total() / 1000
    assert {
        uri for uri, degree in degrees.items() if degree >= threshold
    } <= hubs.keys()
    for uri, estimate in hubs.items():
        assert (
            degrees[uri] >= threshold / 2
            and 0 <= estimate - degrees[uri] <= threshold / 4
        )


def test_approx_hubs_when_cardinality_far_exceeds_sketch_capacity(spark):
    """Hub n accounts for 40 * n of the 400,000 link endpoints; nearly all other endpoints are unique."""
    links_df = spark.range(200_000, numPartitions=8).selectExpr(
        "concat('<s', id, '>') AS s",
        "'<p>' AS p",
        "IF(id % 100 < 20 AND id DIV 100 % 50 < id % 100, string(id % 100), concat('<o', id, '>')) AS o",
    )
    hubs = {
        int(uri): estimate
        for uri, estimate in to_tuples(sketches.approx_hubs(Graph(links_df)))
    }
    assert set(range(10, 20)) <= hubs.keys() <= set(range(5, 20))
    assert all(0 <= estimate - 40 * hub_id <= 100 for hub_id, estimate in hubs.items())


def test_approx_degree_quantiles(spark, data_dir):
    graph = read_graph(data_dir)
    degrees_by_class = defaultdict(list)
    classes = brute.classes(graph)
    for uri, neighbours in brute.build_adjacency(brute.links(graph)).items():
        for cls in classes[uri]:
            degrees_by_class[cls].append(len(neighbours))
    actual = to_tuples(profiling.approx_degree_quantiles(spark, data_dir))
    assert {cls: n for cls, n, *_ in actual} == {
        cls: len(degrees) for cls, degrees in degrees_by_class.items()
    }
    for cls, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in degrees_by_class[cls]
            assert (
                sum(degree < estimate for degree in degrees_by_class[cls]) / n
                <= quantile + 0.005
            )
            assert (
                sum(degree <= estimate for degree in degrees_by_class[cls]) / n
                >= quantile - 0.005
            )


def test_approx_neighbourhood_sizes(spark, data_dir):
    neighbourhoods = {
        uri: {uri, *neighbours}
        for uri, neighbours in brute.build_adjacency(
            brute.links(read_graph(data_dir))
        ).items()
    }
    estimates = dict(to_tuples(profiling.approx_neighbourhood_sizes(spark, data_dir)))
    assert estimates.keys() == neighbourhoods.keys() and all(
        estimate >= 1 for estimate in estimates.values()
    )
    two_hop_sizes = {
        uri: len(set().union(*(neighbourhoods[member] for member in members)))
        for uri, members in neighbourhoods.items()
    }
    n_within_tolerance = sum(
        estimates[uri] == pytest.approx(size, rel=0.2, abs=2)
        for uri, size in two_hop_sizes.items()
    )
    assert n_within_tolerance >= 0.95 * len(two_hop_sizes)
