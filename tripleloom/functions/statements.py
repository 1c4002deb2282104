"""Column expressions for tokenizing N-Triples lines and query text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tripleloom.functions.terms import bracket_bare_iri

# Delimiters between terms outside double quotes, written as the contents of a regex character class.
LINE_SPACE = r" \t"
QUERY_SPACE = r"\s"

# Shorthands for the type predicate in a query.
TYPE_SHORTHANDS = ("a", "rdf:type")


def _term(delimiters: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long literals.
    return rf'(?:[^{delimiters}"]++|"(?:[^"\\]++|\\.)*+")++'


def parse_leading_terms(text: Column, delimiters: str) -> Column:
    """Split ``text`` into terms, stopping before the first term with an unclosed quote."""
    return regexp_extract_all(
        text, lit(rf"(?s)\G[{delimiters}]*+({_term(delimiters)})(?=[{delimiters}]|\z)")
    )


def parse_line_terms(line: Column) -> Column:
    """Apply ``parse_leading_terms`` to a line. Most lines have no quotes or tabs and are simply split on spaces."""
    is_plain = ~line.contains('"') & ~line.contains("\t")
    return when(is_plain, array_remove(split(line, " "), "")).otherwise(
        parse_leading_terms(line, LINE_SPACE)
    )


def has_balanced_quotes(text: Column, delimiters: str) -> Column:
    return text.rlike(rf"(?s)\A(?:[{delimiters}]++|{_term(delimiters)})*+\z")


def strip_trailing_dot(line: Column) -> Column:
    return when(line.endswith("."), left(line, length(line) - 1)).otherwise(line)


def tokenize_query(query_text: Column | str) -> Column:
    """Return the terms and dots between the first ``{`` and the last ``}``.

    The array is empty if a brace is missing or the quotes are unbalanced.
    """
    body = regexp_extract(query_text, r"(?s)\A[^{]*+\{(.*)\}", 1)
    return when(
        has_balanced_quotes(body, QUERY_SPACE), parse_leading_terms(body, QUERY_SPACE)
    ).otherwise(array())


def parse_triple_patterns(tokens: Column, type_predicate: str) -> Column:
    """Parse tokens into an array of (s, p, o), or null if they are not dot-separated groups of three terms."""
    n_tokens = size(tokens)
    position_checks = transform(tokens, lambda token, i: (token == ".") == (i % 4 == 3))
    is_well_formed = (
        (n_tokens >= 3)
        & (n_tokens % 4).isin(0, 3)
        & ~array_contains(position_checks, False)
    )

    def build_pattern(start: Column) -> Column:
        s, p, o = (bracket_bare_iri(tokens[start + offset]) for offset in range(3))
        p = when(p.isin(*TYPE_SHORTHANDS), type_predicate).otherwise(p)
        return struct(s.alias("s"), p.alias("p"), o.alias("o"))

    return when(
        is_well_formed, transform(sequence(lit(0), n_tokens - 3, lit(4)), build_pattern)
    )
