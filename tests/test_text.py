"""Tests for tokenizing raw text into terms. All input is synthetic and most of it is randomly generated."""

import random

import pytest
from pyspark.sql.functions import col

from tests import brute, made_up
from tests.helpers import assert_rows_equal, make_graph, read_graph, to_tuples
from tripleloom.functions.terms import local_predicate_key, predicate_key
from tripleloom.jobs import loading
from tripleloom.operators import cleaning
from tripleloom.operators.relational import create_local_df
from tripleloom.queries.inputs import PREFIXES, TYPE, Inputs
from tripleloom.sources import csv, ntriples
from tripleloom.sources.query_files import parse_queries

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\t",
    '"',
    '"',
    "\\",
    ".",
    "#",
    "a",
    "<x>",
    "http:",
    "\u00e9",
    "\n",
    "\r",
    "\x0b",
    "\x85",
]


def random_texts(seed: int, fragments: list[str]) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(5000)]


def test_parse_lines_matches_reference_parser(spark):
    lines = random_texts(1, TEXT_FRAGMENTS) + made_up.EDGE_CASE_LINES
    parsed_df = ntriples.parse_lines(
        create_local_df(spark, [(line,) for line in lines], "line string")
    )
    assert len(brute.statements(lines)) > 200
    assert_rows_equal(
        ntriples.select_accepted_triples(parsed_df), brute.statements(lines)
    )


def test_parse_queries_matches_reference_parser(spark):
    fragments = [
        *TEXT_FRAGMENTS,
        "{",
        "}",
        *[" ?x a <y> . ", " ?x rdf:type http:c", ' ?x ?p "a . b', " . "] * 3,
    ]
    texts = [f"{{{text}}}" for text in random_texts(2, fragments)]
    queries_df = parse_queries(
        create_local_df(spark, enumerate(texts), "file_name int, query_text string"),
        TYPE,
    )
    assert sum(brute.query_patterns(text) is not None for text in texts) > 200
    assert_rows_equal(queries_df, enumerate(map(brute.query_patterns, texts)))


def test_ntriples_round_trip(spark, sample_tables, tmp_path):
    ntriples.write_triples(
        Inputs(spark, sample_tables).graph().triples(), str(tmp_path / "dump"), "gzip"
    )
    assert_rows_equal(
        ntriples.read_triples(spark, str(tmp_path / "dump")), read_graph(sample_tables)
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = (
        random_texts(3, [*TEXT_FRAGMENTS, ",", "\x00", "\ufeff"])
        + made_up.EDGE_CASE_TERMS
    )
    rows = [*zip(texts, reversed(texts)), ("", ""), ("x", "y")]
    csv.write_solutions(
        create_local_df(spark, rows, "x string, y string"), str(tmp_path / "answers")
    )
    assert_rows_equal(
        csv.read_solutions(spark, str(tmp_path / "answers"), ["x", "y"]), rows
    )


def test_read_schema_accepts_missing_brackets_and_dots(spark, tmp_path):
    (tmp_path / "schema.txt").write_text(
        "http://x/A http://x/p http://x/B\r\n<http://x/A> <http://x/p> <http://x/B>."
    )
    schema_df = ntriples.read_schema(spark, str(tmp_path / "schema.txt"))
    assert to_tuples(schema_df.select("src", "p", "dst")) == [
        ("<http://x/A>", "<http://x/p>", "<http://x/B>")
    ]


def test_predicate_keys_match_between_spark_and_python(spark):
    keys_df = make_graph(
        spark, [("s", p, "o") for p in made_up.EDGE_CASE_PREDICATES]
    ).rows.select("p", predicate_key(col("p")))
    assert_rows_equal(
        keys_df, [(p, local_predicate_key(p)) for p in made_up.EDGE_CASE_PREDICATES]
    )
    assert len({local_predicate_key(p) for p in made_up.EDGE_CASE_PREDICATES}) == len(
        made_up.EDGE_CASE_PREDICATES
    )


@pytest.mark.parametrize(
    "tidy",
    [cleaning.normalize_terms, lambda df: cleaning.expand_prefixes(df, PREFIXES)],
)
def test_cleaning_is_idempotent(spark, odd_tables, tidy):
    cleaned_df = tidy(Inputs(spark, odd_tables).table("staged_triples"))
    assert_rows_equal(tidy(cleaned_df), cleaned_df)


def test_existing_instance_graph_is_not_rebuilt(spark, folder):
    lines_df = create_local_df(
        spark, [("a.nt", "<a> <p> <b> .")], "file_name string, line string"
    )
    loading.build_instance_graph(folder, lambda: lines_df)
    _, edges_df = loading.build_instance_graph(
        folder, lambda: pytest.fail("the lines were read again")
    )
    assert to_tuples(edges_df) == [(0, "<p>", 1)]
