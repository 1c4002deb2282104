"""Tests that the fast path for lines without quotes or tabs yields the same terms as the general parser."""

import itertools

from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal
from tripleloom.functions import statements
from tripleloom.operators.relational import create_local_df
from tripleloom.sources import ntriples


def test_plain_lines_are_parsed_without_term_regex(spark, monkeypatch):
    monkeypatch.setattr(statements, "_term", lambda whitespace: "(?!)")
    lines_df = create_local_df(
        spark, [("<a> <b> <c> .",), (" http://d  <e> <f>. ",)], "line string"
    )
    triples_df = ntriples.select_accepted_triples(ntriples.parse_lines(lines_df))
    assert_rows_equal(triples_df, [("<a>", "<b>", "<c>"), ("<http://d>", "<e>", "<f>")])


def test_fast_path_matches_general_parser(spark):
    # Synthetic data: every string of up to five of these characters. Most are malformed statements.
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product('é \t"\\\n.', repeat=n)
    ]
    lines_df = create_local_df(
        spark, [(text,) for text in [None, *texts]], "line string"
    )
    line_col = col("line")
    is_match = statements.parse_line_terms(line_col).eqNullSafe(
        statements.parse_leading_terms(line_col, statements.LINE_SPACE)
    )
    assert lines_df.where(~is_match).isEmpty()
