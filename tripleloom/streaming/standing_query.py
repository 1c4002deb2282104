"""Continuous pattern queries that emit each result once, as soon as all of its triples have arrived."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tripleloom.functions.terms import RDF_TYPE
from tripleloom.graph import Graph
from tripleloom.operators import matching
from tripleloom.operators.changes import ADD
from tripleloom.operators.matching import Pattern
from tripleloom.operators.relational import union_all
from tripleloom.sources.tables import Table, TableFolder
from tripleloom.streaming.batches import BatchTable, start_stream

SEEN_TRIPLES = Table("seen", "s string, p string, o string")


class ContinuousQuery:
    """Incrementally evaluates any basic graph pattern over a stream of added triples. Deletes are ignored.

    Only triples that match a pattern are stored. Each micro-batch joins only its new triples against them using
    batch joins, which, unlike stream-stream joins, can split a skewed join key across multiple tasks.
    """

    def __init__(
        self,
        folder: TableFolder,
        patterns: Sequence[Pattern],
        type_predicate: str = RDF_TYPE,
    ):
        self.folder = folder
        self.patterns = patterns
        self.type_predicate = type_predicate
        self.variables = matching.get_variables(patterns)
        if not self.variables:
            raise ValueError("a standing query needs at least one variable")
        self.seen = BatchTable(folder, SEEN_TRIPLES)
        self.answers = BatchTable(
            folder,
            Table("answers", ", ".join(f"`{v[1:]}` string" for v in self.variables)),
        )

    def process(self, added_df: DataFrame, batch_id: int) -> None:
        old_df = self.seen.read(before=batch_id)
        new_df = self.seen.write_unseen(batch_id, added_df)

        def bind_all(triples: DataFrame) -> list[matching.Bindings]:
            graph = Graph(triples, self.type_predicate, has_repeats=False)
            return [matching.bind_pattern(graph, pattern) for pattern in self.patterns]

        # The deltas are disjoint: each result belongs to the delta of its first pattern matched by a new triple.
        old_bindings = bind_all(old_df)
        new_bindings = bind_all(new_df)
        all_bindings = bind_all(old_df.union(new_df))
        deltas = [
            [first_new, *old_bindings[:i], *all_bindings[i + 1 :]]
            for i, first_new in enumerate(new_bindings)
        ]
        self.answers.write(
            batch_id,
            union_all(
                matching.join_bindings(delta, self.variables) for delta in deltas
            ),
        )

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        added_graph = Graph.of(changes.where(col("op") == ADD), self.type_predicate)
        matches_any = reduce(
            or_,
            (
                matching.pattern_filter(pattern, self.type_predicate)
                for pattern in self.patterns
            ),
        )
        return start_stream(
            added_graph.rows.where(matches_any), self.folder, self.process, interval
        )
