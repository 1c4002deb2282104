"""Input tables for the predefined queries and the RDF vocabulary their data uses."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.graph import Graph
from tripleloom.jobs.partitioning import Dataset
from tripleloom.layout import Layout
from tripleloom.operators.importance import clean_schema
from tripleloom.operators.matching import Pattern
from tripleloom.operators.relational import estimated_bytes, union_all
from tripleloom.session import configure_task_sizes, apply_default_settings
from tripleloom.sources import files, ntriples
from tripleloom.sources.feeds import CHANGE_SCHEMA, LINE_SCHEMA
from tripleloom.sources.scratch import new_scratch_path
from tripleloom.sources.tables import TableFolder

NAMESPACE = "http://kg.example/"
TYPE = "<http://rdf.example/type>"
PREFIXES = {
    "kg": NAMESPACE,
    "rdf": "http://rdf.example/",
    "ext": "http://other.example/ref/",
}

DATASET = "kg"
K = 4

SCHEMAS = {
    "triples": "s string, p string, o string",
    "dump_lines": LINE_SCHEMA,
    "staged_triples": "row_id bigint, s string, p string, o string",
    "triple_changes": CHANGE_SCHEMA,
    "query_patterns": "query_id bigint, pattern_no int, s string, p string, o string, asked_at timestamp",
    "run_logs": "run_id bigint, dataset string, k int, query_name string, n_patterns int, cold boolean, "
    "time_ms bigint, load_ms bigint, load_rows bigint, logged_at timestamp",
    "schema_edges": "src string, p string, dst string",
    "schema_lines": "line_id bigint, line string",
    "class_layout": "cls string, partition_no int",
    "landmarks": "uri string",
    "query_files": "file_name string, query_text string",
}


def term(short: str) -> str:
    """Expand ``:name`` to an IRI in the dataset's namespace, and ``a`` to the type predicate."""
    if short == "a":
        return TYPE
    return f"<{NAMESPACE}{short[1:]}>" if short.startswith(":") else short


def patterns(*texts: str) -> list[Pattern]:
    """Parse strings of three abbreviated terms, such as ``"?x a :Film"``, into triple patterns."""
    return [tuple(map(term, text.split())) for text in texts]


class Inputs:
    """Reader for the input tables in a data directory, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_default_settings(spark)
        self.data_dir = str(data_dir)

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            files.join(self.data_dir, f"{name}.parquet")
        )
        configure_task_sizes(self.spark, estimated_bytes(df))
        return df

    def graph(self) -> Graph:
        return Graph.of(self.table("triples"), TYPE)

    def schema(self) -> DataFrame:
        return clean_schema(self.table("schema_edges"))

    def output(self) -> TableFolder:
        """Return a new scratch directory for query output."""
        return TableFolder.in_scratch(self.spark, "output")

    def line_separator(self, *names: str) -> str:
        """Return a line separator that does not occur in any raw line of the given tables."""
        return ntriples.find_unused_separator(
            union_all(self.table(name).select("line") for name in names)
        )

    def as_text_files(self, name: str, line_separator: str) -> str:
        """Recreate the source text files from a table of raw lines and return their directory."""
        path = new_scratch_path(self.spark, name)
        ntriples.write_lines(self.table(name), path, line_separator)
        return path

    def text_lines(self, name: str) -> DataFrame:
        separator = self.line_separator(name)
        return ntriples.read_lines(
            self.spark, self.as_text_files(name, separator), separator
        )

    def stored_layout(self, base_folder: str | None = None) -> Layout:
        """Partition the graph according to ``class_layout`` and write it as the ``DATASET`` layout for ``K``."""
        dataset = Dataset.at(self.spark, DATASET, base_folder or self.output().root)
        return Layout.write(
            dataset.layout_folder(K), self.graph(), self.table("class_layout")
        )
