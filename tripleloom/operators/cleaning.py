"""Row-level transformations and filters for triple tables. None of them requires a shuffle."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when

from tripleloom.functions import terms
from tripleloom.graph import SPO

# Predicates are not worth storing if they reach this length or contain a denylisted substring.
PREDICATE_LENGTH_LIMIT = 150
DENIED_PREDICATES = ("wikiPageWikiLink",)

# OWL and RDFS vocabulary that marks a schema statement as an axiom rather than an edge between classes.
AXIOM_PREDICATES = ("inverseOf", "subPropertyOf")
AXIOM_NODES = (
    "ObjectProperty",
    "TransitiveProperty",
    "DatatypeProperty",
    "Class",
    "Restriction",
)


def _map_terms(triples: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    return triples.withColumns({col_name: transform(col(col_name)) for col_name in SPO})


def _contains_any(col_name: str, substrings: Iterable[str]) -> Column:
    return reduce(
        or_, (col(col_name).contains(substring) for substring in substrings), lit(False)
    )


def normalize_terms(triples: DataFrame) -> DataFrame:
    """Trim terms and add missing angle brackets to IRIs. Literals, blank nodes and nulls are otherwise unchanged."""
    return _map_terms(_map_terms(triples, terms.trim_blanks), terms.complete_brackets)


def expand_prefixes(
    triples: DataFrame,
    prefixes: Mapping[str, str],
    type_predicate: str = terms.RDF_TYPE,
) -> DataFrame:
    """Trim terms and expand prefixed names and the predicate ``a`` to full IRIs."""
    expanded = _map_terms(
        _map_terms(triples, terms.trim_blanks),
        lambda t: terms.expand_prefix(t, prefixes),
    )
    return expanded.withColumn(
        "p", when(col("p") == "a", type_predicate).otherwise(col("p"))
    )


def strip_brackets(triples: DataFrame) -> DataFrame:
    """Remove angle brackets from IRIs, leaving literals unchanged."""
    return _map_terms(triples, terms.without_brackets)


def classify_triples(
    triples: DataFrame, type_predicate: str = terms.RDF_TYPE
) -> DataFrame:
    """Add a ``kind`` column with the value ``type``, ``literal`` or ``link``."""
    kind = when(col("p") == type_predicate, "type").when(
        terms.is_literal("o"), "literal"
    )
    return triples.withColumn("kind", kind.otherwise("link"))


def hash_term_ids(triples: DataFrame) -> DataFrame:
    """Add ``s_id`` and ``o_id``, deterministic hash ids that need no dictionary lookup."""
    return triples.withColumns(
        {"s_id": terms.term_hash("s"), "o_id": terms.term_hash("o")}
    )


def filter_predicates(
    triples: DataFrame,
    length_limit: int = PREDICATE_LENGTH_LIMIT,
    denylist: Iterable[str] = DENIED_PREDICATES,
) -> DataFrame:
    """Drop triples whose predicate has at least ``length_limit`` characters or contains a denylisted substring."""
    return triples.where((length("p") < length_limit) & ~_contains_any("p", denylist))


def drop_ontology_axioms(schema: DataFrame) -> DataFrame:
    """Keep only the (src, p, dst) schema statements that connect two named domain classes."""

    def is_domain_class(col_name: str) -> Column:
        return col(col_name).contains("http") & ~_contains_any(col_name, AXIOM_NODES)

    return schema.where(
        ~_contains_any("p", AXIOM_PREDICATES)
        & is_domain_class("src")
        & is_domain_class("dst")
    )


@dataclass(frozen=True)
class CleaningConfig:
    """Filters applied during a partitioning run. All are disabled by default.

    ``axioms`` drops ontology axioms from the schema. ``predicates`` drops denylisted predicates from the graph, and
    overlong ones only from the stored output, so the latter still count toward metrics and placement.
    """

    axioms: bool = False
    predicates: bool = False

    @property
    def label(self) -> str:
        return (
            "-".join(name for name, enabled in vars(self).items() if enabled) or "whole"
        )

    def of_schema(self, schema: DataFrame) -> DataFrame:
        return drop_ontology_axioms(schema) if self.axioms else schema

    @property
    def is_counted(self) -> Column:
        """Filter condition for triples included in the graph."""
        return ~_contains_any("p", DENIED_PREDICATES) if self.predicates else lit(True)

    @property
    def is_stored(self) -> Column:
        """Filter condition for triples written to the layout."""
        return (
            self.is_counted & (length("p") < PREDICATE_LENGTH_LIMIT)
            if self.predicates
            else lit(True)
        )
