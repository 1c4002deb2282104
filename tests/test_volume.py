"""Tests for the volume of data that the graph jobs shuffle, write and broadcast."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    get_max_metric,
    measuring_writes,
    to_tuples,
)
from tests.test_layout import write_layout
from tests.test_matching import LOG_SCHEMA
from tripleloom import Graph, session
from tripleloom.jobs import loading, lookups
from tripleloom.layout import Layout
from tripleloom.operators import (
    indexes,
    path_sampling,
    placement,
    property_graph,
    replay,
    traversal,
)
from tripleloom.operators.adjacency import Adjacency
from tripleloom.operators.relational import estimated_bytes, create_local_df
from tripleloom.queries import ingest
from tripleloom.queries.inputs import SCHEMAS, TYPE
from tripleloom.sources.scratch import materialize
from tripleloom.sources.tables import TableFolder

N_FANS = 5_000


@pytest.fixture
def unbroadcast(spark):
    new_session = session.apply_default_settings(spark.newSession())
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


def make_star_graph(spark) -> Graph:
    triples_df = spark.range(N_FANS, numPartitions=2).selectExpr(
        "concat('<fan', id, '>') AS s",
        f"stack(2, '<likes>', '<hub>', '{TYPE}', '<Fan>') AS (p, o)",
    )
    return Graph(materialize(triples_df), TYPE)


def make_star_layout(spark, base_dir) -> Layout:
    """Write a star graph layout that replicates every triple across three partitions."""
    index_df = create_local_df(
        spark,
        [("<Fan>", partition_no) for partition_no in range(3)],
        SCHEMAS["class_layout"],
    )
    return Layout.write(
        TableFolder(spark, str(base_dir)), make_star_graph(spark), index_df
    )


def make_mixed_predicate_graph(spark) -> Graph:
    """Build a graph of unsorted links over 100 predicates, with subject and object URIs correlated with the predicate."""
    kinds_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "md5(string(pmod(hash(id), 100))) AS kind"
    )
    column_exprs = (
        "concat('<', kind, '/', id, '>') AS s",
        "concat('<', md5(kind), '>') AS p",
        "concat('<', sha(kind), '>') o",
    )
    return Graph(
        materialize(kinds_df.selectExpr(*column_exprs)), TYPE, has_repeats=False
    )


def is_stored_sorted(df) -> bool:
    rows_per_file = [
        to_tuples(pq.read_table(path.removeprefix("file://"), columns=["p", "s"]))
        for path in df.inputFiles()
    ]
    return any(rows_per_file) and all(rows == sorted(rows) for rows in rows_per_file)


def test_loaded_triples_are_sorted_by_predicate_and_subject(spark, folder):
    assert is_stored_sorted(
        loading.load_rows(folder, make_mixed_predicate_graph(spark).rows)
    )


def test_pattern_without_constants_does_not_shuffle_graph_to_single_key(
    unbroadcast, monkeypatch
):
    graph = make_star_graph(unbroadcast)
    log_df = create_local_df(unbroadcast, [(0, 0, "?x", "?p", "?x")], LOG_SCHEMA)
    with measuring_writes(
        monkeypatch, unbroadcast, "shuffleRecordsWritten"
    ) as shuffle_counts:
        counts_df = replay.count_log_answers(graph, log_df)
    assert max(shuffle_counts) < 100 and to_tuples(counts_df) == [(0, 0, None)]


def test_replay_counts_both_broadcast_and_shuffled_patterns(spark, monkeypatch):
    monkeypatch.setattr(replay, "_BROADCAST_TEMPLATES", 1)
    patterns = [
        ("?x", "<likes>", "?y"),
        ("<fan1>", "?p", "?y"),
        ("<nobody>", "?p", "?y"),
    ]
    log_df = create_local_df(
        spark,
        [(query_id, 0, *pattern) for query_id, pattern in enumerate(patterns)],
        LOG_SCHEMA,
    )
    assert_rows_equal(
        replay.count_log_answers(make_star_graph(spark), log_df).drop("problem"),
        [(0, N_FANS), (1, 2), (2, 0)],
    )


def test_triples_are_replicated_after_final_shuffle(spark, tmp_path, monkeypatch):
    with measuring_writes(
        monkeypatch, spark, "shuffleRecordsWritten"
    ) as shuffle_counts:
        layout = make_star_layout(spark, tmp_path)
    assert max(shuffle_counts) <= 2 * N_FANS and layout.scan().count() == 6 * N_FANS


def test_fragments_use_zstd_compression(folder):
    file_metadata = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in write_layout(folder).scan().inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_lookups_shuffle_only_rows_matching_lookup_terms(unbroadcast, tmp_path):
    layout = make_star_layout(unbroadcast, tmp_path)
    lookup_plan_df = layout.fragment_sizes().selectExpr(
        "*", "'<fan1>' AS lookup_term", "true AS as_subject"
    )
    triples_df = lookups._read_planned_triples(
        materialize(lookup_plan_df), layout
    ).triples()
    assert get_max_metric(triples_df, "shuffleRecordsWritten") < N_FANS / 5
    assert_rows_equal(
        triples_df, [("<fan1>", "<likes>", "<hub>"), ("<fan1>", TYPE, "<Fan>")]
    )


def sorting_reduces_shuffle(monkeypatch, module, build_df) -> bool:
    """Return whether pre-sorting reduces the size of the largest shuffle in ``build_df()`` by more than 10%."""
    sorted_bytes = get_max_metric(build_df(), "shuffleBytesWritten")
    monkeypatch.setattr(module, "alike_together", lambda df, *_: df)
    return sorted_bytes < 0.9 * get_max_metric(build_df(), "shuffleBytesWritten")


def test_link_partitions_sorts_for_shuffle_compression(unbroadcast, monkeypatch):
    graph = make_mixed_predicate_graph(unbroadcast)
    resources_df = materialize(
        graph.rows.selectExpr("o AS uri", "array(0) AS partitions").distinct()
    )
    assert sorting_reduces_shuffle(
        monkeypatch, placement, lambda: placement.link_partitions(graph, resources_df)
    )


def test_predicate_index_sorts_for_shuffle_compression(spark, monkeypatch):
    partitioned_df = make_mixed_predicate_graph(spark).rows.withColumn(
        "partition_no", F.hash("p") % 4
    )
    types_df = materialize(
        partitioned_df.selectExpr("o AS uri", "'<Thing>' AS cls").distinct()
    )
    assert sorting_reduces_shuffle(
        monkeypatch,
        indexes,
        lambda: indexes.predicate_index(partitioned_df, types_df, TYPE),
    )


def test_degree_join_shuffles_only_one_edge_direction(unbroadcast, monkeypatch):
    arcs_df = materialize(
        unbroadcast.range(1_600)
        .selectExpr("id div 40 AS v", "id % 40 AS w")
        .where("v != w")
    )
    network = traversal.Network(
        unbroadcast.range(40).selectExpr("string(id) AS uri", "id"), arcs_df
    )
    with measuring_writes(
        monkeypatch, unbroadcast, "shuffleRecordsWritten"
    ) as shuffle_counts:
        _, joined_df = path_sampling._with_degrees(network)
    assert max(shuffle_counts) <= 40 * 39 / 2
    assert_rows_equal(joined_df, [(1, v, w, 39, 39) for v, w in to_tuples(arcs_df)])


def test_reconcile_sorts_for_shuffle_compression(spark, monkeypatch):
    source = make_mixed_predicate_graph(spark)
    partitioned_df = materialize(
        source.rows.limit(1).withColumn("partition_no", lit(0))
    )
    assert sorting_reduces_shuffle(
        monkeypatch, placement, lambda: placement.reconcile(source, partitioned_df)
    )


def test_stored_graph_is_sorted_by_predicate_and_subject(spark):
    assert is_stored_sorted(make_mixed_predicate_graph(spark).stored().rows)


def test_bfs_tracks_parents_only_when_requested(spark):
    with Adjacency(
        create_local_df(spark, [(0, 1), (1, 0)], "v bigint, w bigint"), "v"
    ) as adjacency:
        results = [
            traversal.compute_bfs_levels(adjacency, spark.range(1), with_parents)
            for with_parents in (False, True)
        ]
    assert [levels[1].rows.first().parent for levels in results] == [None, 0]


ROW_QUERIES = [
    ingest.classify_triples,
    ingest.hash_term_ids,
    ingest.strip_brackets,
    ingest.predicate_keys,
]


@pytest.mark.parametrize("query", ROW_QUERIES)
def test_deduplication_parallelism_scales_with_table_size(
    spark, tmp_path, monkeypatch, query
):
    path = str(tmp_path / "triples.parquet")
    make_mixed_predicate_graph(spark).rows.write.parquet(path)
    monkeypatch.setattr(
        session,
        "_STORED_BYTES_PER_PARTITION",
        estimated_bytes(spark.read.parquet(path)) // 30,
    )
    new_session = spark.newSession()
    assert ", 30), ENSURE_REQUIREMENTS" in get_executed_plan(
        query(new_session, str(tmp_path))
    )
    assert {
        key: new_session.conf.get(key) for key in session.TASK_SIZES
    } == session.TASK_SIZES


def test_highly_compressed_tables_are_not_broadcast(spark):
    new_session = spark.newSession()
    ids_df = materialize(
        new_session.range(50_000, numPartitions=1).selectExpr(
            "concat('<course/', id, '>') AS uri", "id"
        )
    )
    arcs_df = materialize(
        new_session.range(50_000, numPartitions=1).selectExpr("id AS v", "id % 7 AS w")
    )
    new_session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimated_bytes(ids_df)
    )
    plan = (
        property_graph.decode(arcs_df, ids_df, "v")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan
    with Adjacency(arcs_df, "v") as adjacency:
        assert "InMemoryTableScan" in get_executed_plan(
            adjacency.follow(ids_df.withColumnRenamed("id", "v"))
        )
