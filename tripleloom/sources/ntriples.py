"""Readers and writers for N-Triples text.

Parsing is lenient to handle real-world dumps: the trailing dot and the angle brackets around ``http`` IRIs are
optional, and anything after the third term is ignored.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from tripleloom.functions.statements import (
    LINE_SPACE,
    parse_line_terms,
    has_balanced_quotes,
    strip_trailing_dot,
)
from tripleloom.functions.terms import bracket_bare_iri, trim_blanks
from tripleloom.graph import SPO

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read (file_name, line) rows from a file or recursively from a folder, accepting any line ending by default."""
    text = spark.read.text(path, lineSep=line_separator, recursiveFileLookup=True)
    return text.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def find_unused_separator(lines: DataFrame) -> str:
    """Return a separator not found in any ``line``: a newline, with a random prefix if necessary."""
    separator = "\n"
    while not lines.where(col("line").contains(separator)).isEmpty():
        separator = f"{uuid.uuid4().hex}\n"
    return separator


def write_lines(lines: DataFrame, path: str, line_separator: str = "\n") -> None:
    """Write lines as text files to a new folder, partitioned by ``file_name`` if that column exists."""
    partition_columns = [name for name in lines.columns if name == "file_name"]
    lines.select(*partition_columns, "line").write.partitionBy(partition_columns).text(
        path, lineSep=line_separator
    )


def write_triples(
    triples: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write (s, p, o) rows as N-Triples files to a new folder."""
    triples.select(concat_ws(" ", *SPO, lit("."))).write.text(
        path, compression=compression
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column and add ``status``, plus s, p, o if accepted or a ``reason`` if rejected.

    Null, blank and comment lines are marked as skipped.
    """
    # Use intermediate columns so these expressions are evaluated once per line rather than at every reference.
    trimmed = col("_trimmed")
    statement = col("_statement")
    cleaned = lines.withColumn("_trimmed", trim_blanks("line")).withColumn(
        "_statement",
        when((trimmed != "") & ~trimmed.startswith("#"), strip_trailing_dot(trimmed)),
    )
    # The generator blocks filter pushdown, so the expensive tokenization runs only once per line.
    tokenized = cleaned.select(
        "*", explode(array(parse_line_terms(statement))).alias("terms")
    )

    terms = col("terms")
    status = (
        when(terms.isNull(), SKIPPED)
        .when(size(terms) >= 3, ACCEPTED)
        .otherwise(REJECTED)
    )
    reason = when(
        has_balanced_quotes(statement, LINE_SPACE), "fewer than three terms"
    ).otherwise("unclosed quote")
    return tokenized.select(
        *lines.columns,
        status.alias("status"),
        when(status == REJECTED, reason).alias("reason"),
        *(
            when(size(terms) >= 3, bracket_bare_iri(terms[i])).alias(name)
            for i, name in enumerate(SPO)
        ),
    )


def select_accepted_triples(parsed: DataFrame) -> DataFrame:
    """Select (s, p, o) from the lines accepted by ``parse_lines``, without deduplicating."""
    return parsed.where(col("status") == ACCEPTED).select(SPO)


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read valid lines as (s, p, o) without deduplicating. Use ``jobs.loading`` to also keep malformed lines."""
    return select_accepted_triples(parse_lines(read_lines(spark, path)))


def read_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct (src, p, dst) edges from files of ``class predicate class`` lines."""
    return read_triples(spark, path).toDF("src", "p", "dst").distinct()


def build_line_report(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by status, distinct triple count and first rejected line ID.

    ``lines`` must have the columns (line_id, file_name, line).
    """
    status = col("status")
    n_lines = col("n_lines")
    statement_counts = (
        parse_lines(lines)
        .groupBy("file_name", "status", *SPO)
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
    )
    return statement_counts.groupBy("file_name").agg(
        F.sum(n_lines).alias("n_lines"),
        *(
            F.sum(when(status == status_value, n_lines).otherwise(0)).alias(
                f"n_{status_value}"
            )
            for status_value in (SKIPPED, REJECTED, ACCEPTED)
        ),
        count_if(status == ACCEPTED).alias("n_triples"),
        F.min(when(status == REJECTED, col("first_id"))).alias("first_rejected_id"),
    )
