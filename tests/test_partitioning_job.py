"""Tests for the partitioning job, which builds a stored layout from raw files."""

import re
from pathlib import Path

import pytest

from tests import brute
from tests.helpers import assert_rows_equal, read_rows
from tests.made_up import write_tables
from tripleloom.jobs.partitioning import Stage, partition_dataset
from tripleloom.queries import ingest
from tripleloom.queries.inputs import TYPE, K

# Synthetic test data; the last line is intentionally malformed.
INSTANCES = f"""
http://x/ann {TYPE} http://x/Person .
http://x/ann http://x/livesIn http://x/oslo .
http://x/ann http://x/name "Ann" .
http://x/oslo {TYPE} http://x/City .
http://x/oslo http://x/in http://x/norway .
http://x/norway {TYPE} http://x/Country .
http://x/alone http://x/name "Alone" .
http://x/cut http://x/name "off
"""
SCHEMA = "http://x/Person http://x/livesIn http://x/City\r\nhttp://x/City http://x/in http://x/Country\r\n"


def expected_layout(instance_lines, schema_lines, k):
    graph = set(brute.statements(instance_lines))
    schema = set(brute.statements(schema_lines))
    return brute.place(graph, brute.ReferenceClustering(graph, schema, k).index, k)


def expected_clean_layout(instance_lines, schema_lines, k, changes=()):
    def is_domain_class(node):
        return "http" in node and not re.search(
            "(Object|Transitive|Datatype)Property|Class|Restriction", node
        )

    graph = {
        triple
        for triple in brute.statements(instance_lines)
        if "wikiPageWikiLink" not in triple[1]
    }
    schema = {
        (src, p, dst)
        for src, p, dst in brute.statements(schema_lines)
        if is_domain_class(src)
        and is_domain_class(dst)
        and not re.search("inverseOf|subPropertyOf", p)
    }
    partitioned_rows = brute.place(
        brute.edited(graph, changes),
        brute.ReferenceClustering(graph, schema, k).index,
        k,
    )
    return [row for row in partitioned_rows if len(row[1]) < 150]


def expected_layout_from_tables(data_dir):
    instances, schema = (
        [row[-1] for row in read_rows(data_dir, name)]
        for name in ("dump_lines", "schema_lines")
    )
    return expected_layout(instances, schema, K)


@pytest.fixture
def arguments(tmp_path):
    (tmp_path / "instances.nt").write_text(INSTANCES)
    (tmp_path / "schema.txt").write_text(SCHEMA)
    return {
        "name": "places",
        "k": 2,
        "base_folder": str(tmp_path / "base"),
        "instance_path": str(tmp_path / "instances.nt"),
        "schema_path": str(tmp_path / "schema.txt"),
        "type_predicate": TYPE,
    }


def test_embedded_newline_does_not_split_row(spark, tmp_path):
    lines = [
        (1, "a.nt", '<a> <says> "two\nlines" .'),
        (2, "a.nt", "# a comment\n<b> <p> <c> ."),
    ]
    triples_df = ingest.load_triples(
        spark, write_tables(tmp_path, {"dump_lines": lines})
    )
    assert_rows_equal(triples_df.select("s", "o"), [("<a>", '"two\nlines"')])


@pytest.mark.parametrize(
    "wrong",
    [
        {"k": 0},
        {"k": "4"},
        {"name": "../up"},
        {"name": ""},
        {"base_folder": ""},
        {"schema_path": "/no/such/file"},
    ],
    ids=str,
)
def test_rejects_invalid_arguments_before_writing(spark, arguments, wrong):
    with pytest.raises((ValueError, FileNotFoundError)):
        partition_dataset(spark, **arguments | wrong)
    assert not Path(arguments["base_folder"]).exists()


def test_rejects_dataset_name_reuse_with_different_input(spark, arguments):
    partition_dataset(spark, **arguments, until=Stage.STATEMENTS)
    with pytest.raises(ValueError, match="choose another name"):
        partition_dataset(
            spark, **arguments | {"instance_path": arguments["schema_path"]}
        )
