"""Tests for large-table behaviour, run on small tables with Spark's size thresholds scaled down."""

import statistics
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size, spark_partition_id

from tests import brute
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    make_graph,
    get_max_metric,
    measuring_writes,
    to_tuples,
)
from tests.test_layout import make_change_feed
from tests.test_matching import LOG_SCHEMA
from tests.test_searches import EDGE_CASE_EDGES, make_edges_df, make_uris_df
from tripleloom import Graph, layout
from tripleloom.jobs.store import TripleStore
from tripleloom.operators import (
    centrality,
    matching,
    property_graph,
    relational,
    replay,
)
from tripleloom.operators.adjacency import Adjacency
from tripleloom.operators.relational import create_local_df
from tripleloom.operators.sieve import Sieve
from tripleloom.operators.statistics import lift_links
from tripleloom.operators.traversal import Network
from tripleloom.queries import patterns
from tripleloom.queries.inputs import SCHEMAS, TYPE
from tripleloom.sources import csv, scratch
from tripleloom.sources.scratch import materialize
from tripleloom.streaming.dump_loader import DumpLoader


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="module")
def star(spark) -> Graph:
    """Return a skewed star graph in which half of the triples link to a single hub."""
    fans_df = spark.range(20_000, numPartitions=8).selectExpr(
        "concat('<fan', id, '>') AS s",
        f"stack(2, '<likes>', '<hub>', '{TYPE}', '<Fan>') AS (p, o)",
    )
    return Graph(
        materialize(fans_df.union(make_graph(spark, [("<hub>", TYPE, "<Idol>")]).rows)),
        TYPE,
    )


def make_star_index(graph):
    return create_local_df(
        graph.rows.sparkSession, [("<Fan>", 0), ("<Idol>", 1)], SCHEMAS["class_layout"]
    )


def test_large_frontier_joins_salted_edges_without_reshuffling_them(
    spark, star, as_if_large
):
    edges_df = materialize(star.links())
    with Adjacency(edges_df, "o") as incoming:
        joined_df = incoming.follow(materialize(make_uris_df(spark, "<hub>").toDF("o")))
        assert_rows_equal(joined_df.select(edges_df.columns), edges_df)
        assert get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 20_000 / 3


def test_searches_work_without_auto_broadcast(spark, as_if_large):
    actual_df = centrality.compute_source_dependencies(
        Network.of(make_edges_df(spark, EDGE_CASE_EDGES)), make_uris_df(spark, "a")
    )
    assert_rows_equal(
        actual_df.drop("source"),
        brute.brandes_dependencies(brute.build_adjacency(EDGE_CASE_EDGES), "a").items(),
    )


def test_cyclic_pattern_avoids_join_explosion_at_hub(spark):
    """Each of the three fixed join orders would produce 2.5 billion intermediate rows."""
    spokes_df = spark.range(50_000).selectExpr(
        "string(id) AS spoke", "explode(array('<a>', '<b>', '<c>')) AS p"
    )
    graph = Graph(
        spokes_df.selectExpr("stack(2, '0', p, spoke, spoke, p, '0') AS (s, p, o)"),
        TYPE,
    )
    triangle = [("?x", "<a>", "?y"), ("?y", "<b>", "?z"), ("?z", "<c>", "?x")]
    assert matching.match(graph, triangle).count() == 3 * 50_000 - 2
    log_df = create_local_df(
        spark, [(0, i, *pattern) for i, pattern in enumerate(triangle)], LOG_SCHEMA
    )
    assert (
        replay.count_log_answers(graph, log_df).first().result_count == 3 * 50_000 - 2
    )


@pytest.mark.parametrize(
    ("beyond_the_hub", "n_answers"),
    [
        ([("?z", "<rare>", "?w")], 0),
        ([("?z", "<c>", "?w"), ("?w", "<d>", "?x")], 50_000),
    ],
    ids=["chain", "cycle of four"],
)
def test_hub_join_keeps_intermediate_results_bounded(
    spark, monkeypatch, beyond_the_hub, n_answers
):
    """Starting with a join of the first two patterns would produce 2.5 billion rows."""
    spokes_df = spark.range(50_000).selectExpr(
        *(f"concat('{name}', id) AS {name}" for name in "xzw")
    )
    stack_args = (
        "x, '<a>', 'hub', 'hub', '<b>', z, z, '<c>', w, w, '<d>', x, w, '<rare>', w"
    )
    graph = Graph(
        materialize(spokes_df.selectExpr(f"stack(5, {stack_args}) AS (s, p, o)")), TYPE
    )
    with measuring_writes(monkeypatch, spark, "numOutputRows") as row_counts:
        solutions_df = matching.match(
            graph, [("?x", "<a>", "?y"), ("?y", "<b>", "?z"), *beyond_the_hub]
        )
    assert max([*row_counts, get_max_metric(solutions_df, "numOutputRows")]) <= 250_000
    assert solutions_df.count() == n_answers


def test_replay_expands_hub_once_for_all_queries(spark, star):
    """Expanding the hub once per query would produce 400 million rows."""
    log_df = spark.range(20_000).selectExpr(
        "id AS query_id",
        f"""stack(3, 0, concat('<fan', id, '>'), '<likes>', '?idol', 1, '?other', '<likes>', '?idol',
            2, '?other', '{TYPE}', '<Fan>') AS (pattern_no, s, p, o)""",
    )
    assert_rows_equal(
        replay.count_log_answers(star, log_df).groupBy("result_count").count(),
        [(20_000, 20_000)],
    )


def test_large_fragment_is_written_by_multiple_tasks(folder, star, monkeypatch):
    monkeypatch.setattr(layout, "_MIN_ROWS_PER_FILE", 100)
    monkeypatch.setattr(layout, "_MAX_ROWS_PER_FILE", 2_000)
    stored_layout = layout.Layout.write(folder, star, make_star_index(star))
    assert len(stored_layout.scan([1], "<likes>").inputFiles()) >= 4
    assert len(stored_layout.scan([1], TYPE).inputFiles()) == 1


def test_merges_and_micro_batches_do_not_shuffle_existing_data(
    spark, folder, star, as_if_large, monkeypatch
):
    store = TripleStore.create(folder.subfolder("store"), star)
    loader = DumpLoader(folder.subfolder("stream"))
    loader.process(
        star.rows.selectExpr(
            "'old.nt' AS file_name", "concat_ws(' ', s, p, o) AS line"
        ),
        0,
    )
    lines_df = spark.range(19_900, 20_100).selectExpr(
        "'new.nt' file_name", "concat('<fan', id, '> <likes> <hub>') line"
    )
    with measuring_writes(
        monkeypatch, spark, "shuffleRecordsWritten"
    ) as shuffle_counts:
        store.merge_dump(lines_df)
        store.apply_changes(
            make_change_feed(spark, ("delete", ("<fan0>", "<likes>", "<hub>")))
        )
        loader.process(lines_df, 1)
    assert (
        max(*shuffle_counts, get_max_metric(store.read(), "shuffleRecordsWritten"))
        < 1_000
    )
    assert (store.read().count(), loader.triples.read().count()) == (40_100, 40_101)


def test_subject_with_many_literals_is_split_across_rows(spark):
    triples = [("<a>", "<says>", f'"{i}"') for i in range(200)] + [
        ("<a>", TYPE, "<C>"),
        ("<b>", "<says>", '"0"'),
    ]
    graph = make_graph(spark, [*triples, *triples, ("<a>", "<knows>", "<b>")])
    ids_df = property_graph.resource_ids(graph)
    vertices_df = materialize(
        property_graph.build_vertex_table(graph, ids_df, labels_per_row=20)
    )
    assert vertices_df.agg(F.max(size("labels"))).first()[0] <= 40
    assert_rows_equal(property_graph.vertices_to_triples(vertices_df, TYPE), triples)
    triplets_df = property_graph.triplets(
        vertices_df, property_graph.encode_edges(graph.edges(), ids_df)
    )
    assert to_tuples(triplets_df) == [
        ("<a>", "<knows>", "<b>", 0, 1, ("<C>",), (), 200, 1)
    ]


def test_dense_ids_are_contiguous_across_range_partitions(spark, as_if_large):
    ids_df = relational.add_dense_ids(
        spark.range(20_000).selectExpr("md5(string(id)) AS uri"), "uri"
    )
    assert len(ids_df.inputFiles()) > 1
    assert [dense_id for _, dense_id in sorted(to_tuples(ids_df))] == list(
        range(20_000)
    )


def test_sorted_export_preserves_order_across_files(spark, star, as_if_large, tmp_path):
    partitioned_df = star.rows.withColumn("partition_no", length("s") % 2)
    csv.write_sorted_partitions(
        partitioned_df, str(tmp_path / "export"), rows_per_file=1_500
    )
    exported_rows = sorted(
        to_tuples(csv.read_sorted_partitions(spark, str(tmp_path / "export")))
    )
    for partition in (0, 1):
        expected = sorted(
            (s, o, p)
            for s, p, o, partition_no in to_tuples(partitioned_df)
            if partition_no == partition
        )
        assert [row[1:] for row in exported_rows if row[0] == partition] == [
            (i, *row) for i, row in enumerate(expected, 1)
        ]


def test_cross_product_uses_tiled_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(relational, "_PAIRS_PER_TILE", 100)
    left_df = spark.range(40).selectExpr("id % 30 AS a")
    right_df = spark.range(70).toDF("b")
    pairs_df = relational.combinations(left_df, right_df)
    assert_rows_equal(pairs_df, [(a % 30, b) for a in range(40) for b in range(70)])
    assert "SortMergeJoin" in get_executed_plan(pairs_df)


@pytest.mark.parametrize("keys_in_filter", [100, 0], ids=["few keys", "many keys"])
def test_filter_by_keys_is_independent_of_key_count_threshold(
    spark, monkeypatch, keys_in_filter
):
    monkeypatch.setattr(relational, "_KEYS_IN_FILTER", keys_in_filter)
    df = create_local_df(spark, [(1, "a"), (2, "b")], "key int, old string")
    assert_rows_equal(
        relational.filter_by_keys(df, create_local_df(spark, [(2,), (3,)], "key int")),
        [(2, "b")],
    )


@pytest.mark.parametrize("max_words", [1_000, 1], ids=["sparse filter", "full filter"])
def test_sieve_semi_and_anti_joins_are_exact(spark, monkeypatch, max_words):
    monkeypatch.setattr("tripleloom.operators.sieve._MAX_WORDS", max_words)
    rows = [(key, "x") for key in (None, *range(2_000))]
    keys = {None, *range(0, 3_000, 7)}
    df = create_local_df(spark, rows, "key int, row string")
    with Sieve.of(
        create_local_df(spark, [(key,) for key in (*keys, 7)], "key int")
    ) as key_filter:
        assert_rows_equal(key_filter.pick(df), [row for row in rows if row[0] in keys])
        assert_rows_equal(
            key_filter.drop(df), [row for row in rows if row[0] not in keys]
        )
        assert (key_filter.narrow(df).count() < 350) == (max_words > 1)


def test_exact_median_across_value_buckets(spark):
    groups = {
        "one": [5],
        "even": [-9000, 1, 9000, 9001],
        "ties": [3] * 5 + [10**15] * 5,
        "odd": [1, 1, 5000, 9000, 9000],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = relational.exact_median(
        create_local_df(spark, rows, "name string, ms bigint"), ["name"], "ms"
    )
    assert_rows_equal(
        medians_df,
        [(name, float(statistics.median(values))) for name, values in groups.items()],
    )


@pytest.mark.parametrize(
    "query", [patterns.bgp_chain, patterns.bgp_cycle, patterns.count_solutions]
)
def test_pattern_queries_use_filter_pushdown_and_equi_joins(
    spark, sample_tables, query
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(query(spark, sample_tables))
    assert plan.count("FileScan") == plan.count("EqualTo(p,") > 0
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_table = scratch.save(spark.range(3, numPartitions=1))
    (file_path,) = (
        Path(path.removeprefix("file:")) for path in scratch_table.rows.inputFiles()
    )
    assert (
        file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and scratch_table.count == 3
    )
    scratch_table.discard()
    assert not file_path.exists()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._make_run_folder(spark, None)
