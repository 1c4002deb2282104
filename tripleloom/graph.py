"""Graph abstraction over a triple table, shared by all operators."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from tripleloom.functions.terms import RDF_TYPE, is_literal
from tripleloom.operators.relational import has_large_files
from tripleloom.sources.scratch import materialize

SPO = ["s", "p", "o"]


@dataclass(frozen=True)
class Graph:
    """A set of triples backed by ``rows`` (s, p, o), which has no nulls but may contain duplicates.

    A *type triple* assigns a class to its subject. Any other triple is a *literal triple* if its object is a
    literal, and a *link* otherwise. To minimize shuffled data, deduplication runs after filtering and only for
    operators that are sensitive to duplicates. If ``in_large_files`` is set, rows are repartitioned before
    deduplication, because a map-side aggregation would not fit in the scan task's memory.
    """

    rows: DataFrame
    type_predicate: str = RDF_TYPE
    has_repeats: bool = True
    in_large_files: bool = False

    @classmethod
    def of(cls, df: DataFrame, type_predicate: str = RDF_TYPE) -> "Graph":
        """Create a graph from an unvalidated DataFrame, dropping rows with a null term."""
        is_complete = col("s").isNotNull() & col("p").isNotNull() & col("o").isNotNull()
        return cls(
            df.where(is_complete).select(SPO),
            type_predicate,
            in_large_files=has_large_files(df),
        )

    @property
    def is_type(self) -> Column:
        return col("p") == self.type_predicate

    @property
    def is_link(self) -> Column:
        return ~self.is_type & ~is_literal("o")

    def where(self, condition: Column) -> "Graph":
        return replace(self, rows=self.rows.where(condition))

    def ignoring_repeats(self) -> "Graph":
        """Return the graph with deduplication disabled, for steps that are unaffected by duplicates."""
        return replace(self, has_repeats=False)

    def stored(self) -> "Graph":
        """Deduplicate the graph and materialize it in scratch storage, to avoid deduplicating it repeatedly.

        Rows are sorted by predicate and subject, which greatly improves compression, including in later shuffles.
        """
        return replace(
            self,
            rows=materialize(self.triples().sortWithinPartitions("p", "s")),
            has_repeats=False,
        )

    def triples(self) -> DataFrame:
        if not self.has_repeats:
            return self.rows
        return (
            self.rows.repartition(*SPO) if self.in_large_files else self.rows
        ).distinct()

    def links(self) -> DataFrame:
        return self.where(self.is_link).triples()

    def literals(self) -> DataFrame:
        return self.where(~self.is_type & is_literal("o")).triples()

    def types(self) -> DataFrame:
        """Return (uri, cls) for every type triple, without type inference."""
        return (
            self.where(self.is_type)
            .triples()
            .select(col("s").alias("uri"), col("o").alias("cls"))
        )

    def edges(self) -> DataFrame:
        """Return the links as (src, p, dst), the schema expected by the graph algorithms."""
        return self.links().toDF("src", "p", "dst")

    def link_ends(self) -> DataFrame:
        """Return one ``uri`` row for each endpoint of each link."""
        return self.links().select(explode(array("s", "o")).alias("uri"))

    def resources(self) -> DataFrame:
        """Return the distinct ``uri`` values of all subjects and link objects."""
        uris = when(self.is_link, array("s", "o")).otherwise(array("s"))
        return self.rows.select(explode(uris).alias("uri")).distinct()
