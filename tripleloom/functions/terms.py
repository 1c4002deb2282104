"""Expressions over single terms.

A term is a string in N-Triples spelling: ``<iri>``, ``_:blank`` or ``"literal"`` with its language tag or
datatype. Terms are never decoded, so they compare exactly and sort by code point.
"""

import hashlib
import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    regexp_replace,
    replace,
    startswith,
    substr,
    substring,
    translate,
    when,
)

RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"

_UNSAFE_FOLDER_CHARS = "[^A-Za-z0-9]"
_SLUG_LENGTH = 100
_DIGEST_LENGTH = 8


def is_literal(term: Column | str) -> Column:
    return startswith(term, lit('"'))


def is_variable(term: Column | str) -> Column:
    return startswith(term, lit("?"))


def is_resource(term: Column | str) -> Column:
    """Whether a pattern's term is an IRI or blank node, as opposed to a variable or literal."""
    return ~is_variable(term) & ~is_literal(term)


def constant_or_null(term: Column) -> Column:
    return when(~is_variable(term), term)


def trim_blanks(text: Column | str) -> Column:
    """Remove spaces and tabs, and no other white space, from both ends."""
    return btrim(text, lit(" \t"))


def bracket_bare_iri(term: Column) -> Column:
    return when(term.startswith("http"), concat(lit("<"), term, lit(">"))).otherwise(
        term
    )


def complete_brackets(term: Column) -> Column:
    """Give anything that looks like an IRI whichever of its two brackets it lacks."""
    opened = term.startswith("<")
    closed = term.endswith(">")
    is_iri = (
        (term.startswith("http") | opened | closed)
        & ~is_literal(term)
        & ~term.startswith("_:")
    )
    completed = concat(
        when(opened, "").otherwise("<"), term, when(closed, "").otherwise(">")
    )
    return when(is_iri, completed).otherwise(term)


def without_brackets(term: Column) -> Column:
    return when(
        term.startswith("<"), replace(replace(term, lit("<")), lit(">"))
    ).otherwise(term)


def expand_prefix(term: Column, prefixes: Mapping[str, str]) -> Column:
    """Turn ``prefix:name`` into ``<namespace name>`` for the prefixes given; other terms stay."""
    expansions = [
        when(
            term.startswith(f"{prefix}:"),
            concat(lit(f"<{namespace}"), substr(term, lit(len(prefix) + 2)), lit(">")),
        )
        for prefix, namespace in prefixes.items()
    ]
    return coalesce(*expansions, term)


def term_hash(term: Column | str) -> Column:
    """A non-negative 60-bit id that is the same in every run and data set."""
    return conv(substring(md5(term), 1, 15), 16, 10).cast("long")


def predicate_slug(predicate: Column | str) -> Column:
    """The predicate in lower-case ASCII letters, digits and underscores."""
    ascii_only = regexp_replace(predicate, _UNSAFE_FOLDER_CHARS, "_")
    return translate(ascii_only, string.ascii_uppercase, string.ascii_lowercase)


def predicate_key(predicate: Column | str) -> Column:
    """A short, folder-safe name. Its digest keeps apart predicates that share a slug."""
    return concat_ws(
        "_",
        substring(predicate_slug(predicate), 1, _SLUG_LENGTH),
        substring(md5(predicate), 1, _DIGEST_LENGTH),
    )


def local_predicate_key(predicate: str) -> str:
    """``predicate_key`` of one known predicate, to name its folders without running a job."""
    slug = re.sub(_UNSAFE_FOLDER_CHARS, "_", predicate).lower()
    digest = hashlib.md5(predicate.encode(), usedforsecurity=False).hexdigest()
    return f"{slug[:_SLUG_LENGTH]}_{digest[:_DIGEST_LENGTH]}"
