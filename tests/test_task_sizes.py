"""Tests that graph deduplication tasks stay small regardless of session configuration and input file layout."""

import pytest

from tests.helpers import get_executed_plan
from tests.test_volume import make_mixed_predicate_graph
from tripleloom import session
from tripleloom.operators import relational
from tripleloom.queries import ingest


@pytest.fixture(scope="module")
def stated_twice(spark, tmp_path_factory) -> str:
    """Return a data directory whose table contains two copies of each of 20,000 triples."""
    data_dir = tmp_path_factory.mktemp("twice")
    links_df = make_mixed_predicate_graph(spark).rows
    links_df.union(links_df).write.parquet(str(data_dir / "triples.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("given", "used"), [("128m", "8m"), ("134217728", "8m"), ("1m", "1m")]
)
def test_caps_user_configured_max_partition_bytes(spark, stated_twice, given, used):
    new_session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    new_session.conf.set(conf_key, given)
    assert ingest.classify_triples(new_session, stated_twice).count() == 20_000
    assert new_session.conf.get(conf_key) == used


@pytest.mark.parametrize(("given", "used"), [("256MB", "16m"), ("64k", "64k")])
def test_caps_user_configured_advisory_partition_size(spark, stated_twice, given, used):
    new_session = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    new_session.conf.set(conf_key, given)
    assert ingest.hash_term_ids(new_session, stated_twice).count() == 20_000
    assert new_session.conf.get(conf_key) == used


@pytest.mark.parametrize(
    "switch",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
def test_shuffle_partitions_scale_with_table_size_without_aqe_coalescing(
    spark, stated_twice, monkeypatch, switch
):
    n_bytes = relational.estimated_bytes(
        spark.read.parquet(f"{stated_twice}/triples.parquet")
    )
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", n_bytes // 30)
    new_session = spark.newSession()
    new_session.conf.set(switch, "false")
    assert ", 30), ENSURE_REQUIREMENTS" in get_executed_plan(
        ingest.strip_brackets(new_session, stated_twice)
    )


def test_large_file_scan_skips_map_side_aggregation(spark, stated_twice, monkeypatch):
    monkeypatch.setattr(relational, "_LARGE_FILE_BYTES", 1_000, raising=False)
    keys_df = ingest.predicate_keys(spark.newSession(), stated_twice)
    assert "Aggregate" not in get_executed_plan(keys_df).rpartition("Exchange")[2]
    assert (keys_df.count(), sum(row.n_triples for row in keys_df.collect())) == (
        100,
        20_000,
    )
