"""Queries that ingest raw files and normalize terms."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.jobs.loading import load_lines
from tripleloom.operators import cleaning, statistics
from tripleloom.queries.inputs import PREFIXES, TYPE, Inputs
from tripleloom.sources import ntriples


def load_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump's text files into a table of deduplicated triples with their source line counts."""
    inputs = Inputs(spark, data_dir)
    return load_lines(inputs.output(), lambda: inputs.text_lines("dump_lines"))


def dump_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a dump before loading by reporting skipped, rejected, accepted and duplicate lines per file."""
    return ntriples.build_line_report(Inputs(spark, data_dir).table("dump_lines"))


def drop_ontology_axioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the edges between domain classes from the raw schema file, dropping axioms and blank nodes."""
    triples = ntriples.select_accepted_triples(
        ntriples.parse_lines(Inputs(spark, data_dir).table("schema_lines"))
    )
    return cleaning.drop_ontology_axioms(
        triples.toDF(*statistics.CLASS_EDGE_COLUMNS)
    ).distinct()


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the terms of the staged triples and add missing IRI brackets."""
    return cleaning.normalize_terms(Inputs(spark, data_dir).table("staged_triples"))


def expand_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand prefixed names and the predicate ``a`` in the staged triples to full IRIs."""
    return cleaning.expand_prefixes(
        Inputs(spark, data_dir).table("staged_triples"), PREFIXES, TYPE
    )


def classify_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each triple as type, literal or link."""
    return cleaning.classify_triples(Inputs(spark, data_dir).graph().triples(), TYPE)


def predicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate with its storage key (directory name) and triple count."""
    return statistics.predicate_catalog(Inputs(spark, data_dir).graph())


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop triples whose predicate is too long or on the denylist."""
    return cleaning.filter_predicates(Inputs(spark, data_dir).graph().triples())


def strip_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip angle brackets from the graph's IRIs, for tools that expect bare IRIs."""
    return cleaning.strip_brackets(Inputs(spark, data_dir).graph().triples())


def hash_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hashed integer IDs for the subject and object of each triple."""
    return cleaning.hash_term_ids(Inputs(spark, data_dir).graph().triples())
