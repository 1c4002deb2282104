"""Evaluate basic graph patterns as Spark joins.

A pattern is an (s, p, o) tuple of terms in which ``?name`` is a variable and the predicate ``a`` stands for
the type predicate. A solution binds every variable to a term so that all patterns are triples of the
graph; different variables may bind to the same term.

Catalyst plans each join. This module only chooses the join order, so that hubs do not inflate intermediate results
with rows that a later pattern would discard. For acyclic queries, semi-joins ensure that every joined row is part of
a solution (Yannakakis, 1981). For cyclic queries, each row is joined next to the pattern with its lowest fan-out.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, expr, least, lit

from tripleloom.graph import SPO, Graph
from tripleloom.operators.relational import aggregate_by, combinations, union_all
from tripleloom.sources.scratch import materialize

Pattern = tuple[str, str, str]

_DEFAULT_ROW_ESTIMATE = 10**9


@dataclass(frozen=True, eq=False)
class Bindings:
    """A table of variable bindings, with one column per variable.

    Within a query, tables with a lower ``size_rank`` are expected to have fewer rows. If ``weighted``, a
    ``weight`` column holds each row's number of bindings for the variables that were aggregated out.
    """

    rows: DataFrame
    variables: frozenset[str]
    size_rank: float
    has_repeats: bool = False
    weighted: bool = False

    def distinct(self) -> "Bindings":
        if not self.has_repeats:
            return self
        return replace(
            self,
            rows=aggregate_by(self.rows, sorted(self.variables)),
            has_repeats=False,
        )


def get_variables(patterns: Sequence[Pattern]) -> list[str]:
    """Return the distinct variables of the patterns, in order of first appearance."""
    return list(
        dict.fromkeys(
            term for pattern in patterns for term in pattern if term.startswith("?")
        )
    )


def _variable_to_column(variable: str) -> str:
    """Escape a variable as a column name, since columns are case-insensitive and restrict punctuation."""
    return "v_" + re.sub("[^a-z0-9]", lambda other: f"_{ord(other[0])}_", variable[1:])


def pattern_filter(pattern: Pattern, type_predicate: str) -> Column:
    """Build a filter for (s, p, o) rows matching a pattern, in a form that supports predicate pushdown."""
    s, p, o = pattern
    terms = [s, type_predicate if p == "a" else p, o]
    conditions = []
    for position, term in zip(SPO, terms):
        if not term.startswith("?"):
            conditions.append(col(position) == term)
        elif (first_position := SPO[terms.index(term)]) != position:
            conditions.append(col(position) == col(first_position))
    return reduce(and_, conditions) if conditions else lit(True)


def bind_pattern(
    graph: Graph, pattern: Pattern, n_rows: int = _DEFAULT_ROW_ESTIMATE
) -> Bindings:
    """Return the bindings that match a pattern.

    The size estimate starts at ``n_rows`` triples and takes the square root once per constant resource.
    """
    s, p, o = pattern
    resources = (s,) if p in ("a", graph.type_predicate) else (s, o)
    size_rank = n_rows ** (0.5 ** sum(not term.startswith("?") for term in resources))
    positions = {
        _variable_to_column(variable): SPO[pattern.index(variable)]
        for variable in get_variables([pattern])
    }
    matches = graph.rows.where(pattern_filter(pattern, graph.type_predicate))
    rows = matches.selectExpr(
        *(f"{position} AS {name}" for name, position in positions.items())
    )
    if not positions:
        return Bindings(rows.limit(1), frozenset(), size_rank)
    return Bindings(rows, frozenset(positions), size_rank, graph.has_repeats)


def bind_patterns(graph: Graph, patterns: Sequence[Pattern]) -> list[Bindings]:
    """Return the bindings of each pattern, using one scan per pattern with its constants pushed down."""
    if not patterns:
        raise ValueError("a query needs at least one pattern")
    return [bind_pattern(graph, pattern) for pattern in patterns]


def _exclude_tables(tables: Sequence[Bindings], *excluded: Bindings) -> list[Bindings]:
    return [table for table in tables if table not in excluded]


def _shared_variables(table: Bindings, tables: Sequence[Bindings]) -> frozenset[str]:
    """Return the variables of ``table`` that also appear in at least one other table."""
    return table.variables & {
        name for other in _exclude_tables(tables, table) for name in other.variables
    }


def _semi_join(table: Bindings, other: Bindings) -> Bindings:
    """Return the rows of ``table`` that match a row of ``other`` on their shared variables."""
    join_keys = sorted(table.variables & other.variables)
    return replace(
        table,
        rows=table.rows.join(
            aggregate_by(other.rows, join_keys), join_keys, "left_semi"
        ),
    )


def _join(left: Bindings, right: Bindings) -> Bindings:
    join_keys = sorted(left.variables & right.variables)
    size_rank = min(left.size_rank, right.size_rank)
    if right.variables <= left.variables and not right.weighted:
        return replace(
            left,
            rows=left.rows.join(right.distinct().rows, join_keys, "left_semi"),
            size_rank=size_rank,
        )

    if left.weighted and right.weighted:
        rows = left.rows.join(
            right.rows.withColumnRenamed("weight", "factor"), join_keys
        )
        rows = rows.withColumn("weight", expr("weight * factor")).drop("factor")
    else:
        rows = left.distinct().rows.join(right.distinct().rows, join_keys)
    return Bindings(
        rows,
        left.variables | right.variables,
        size_rank,
        weighted=left.weighted or right.weighted,
    )


def _split_by_min_fanout(
    source: Bindings, candidates: Sequence[Bindings]
) -> list[Bindings]:
    """Split ``source`` into one subset per candidate table, assigning each row to the one with the fewest matches."""
    if len(candidates) == 1:
        return [source]
    fanout_cols, df = [f"fanout_{i}" for i in range(len(candidates))], source.rows
    for candidate, fanout_col in zip(candidates, fanout_cols):
        join_keys = sorted(candidate.variables & source.variables)
        df = df.join(
            aggregate_by(candidate.rows, join_keys, F.count("*").alias(fanout_col)),
            join_keys,
        )
    min_fanout_index = array_position(array(fanout_cols), least(*fanout_cols)) - 1
    return [
        replace(source, rows=df.where(min_fanout_index == i).drop(*fanout_cols))
        for i in range(len(candidates))
    ]


def _join_cycles(tables: Sequence[Bindings]) -> Bindings:
    """Join connected tables that form cycles, choosing the join order per row.

    A fixed order would produce the cross product of a hub's incoming and outgoing links. Branches that bind the same
    variables are unioned before the next step. Queries larger than a triangle take several such steps, so the tables
    are first semi-joined with their neighbours, and each step is materialized.
    """

    def materialize_bindings(table: Bindings) -> Bindings:
        return replace(table, rows=materialize(table.rows))

    def get_neighbours(table: Bindings) -> list[Bindings]:
        return [
            other
            for other in tables
            if frozenset() < other.variables & table.variables < other.variables
        ]

    tables = [table.distinct() for table in tables]
    if len(tables) > 3:
        tables = [
            materialize_bindings(reduce(_semi_join, get_neighbours(table), table))
            for table in tables
        ]

    partial, pending = tables[0], {}
    while candidates := get_neighbours(partial):
        partial = partial if partial is tables[0] else materialize_bindings(partial)
        for subset, target in zip(
            _split_by_min_fanout(partial, candidates), candidates
        ):
            bound_vars = partial.variables | target.variables
            covered = [
                t
                for t in tables
                if t.variables <= bound_vars and not t.variables <= partial.variables
            ]
            pending.setdefault(bound_vars, []).append(
                reduce(_join, [target, *_exclude_tables(covered, target)], subset)
            )
        branches = pending.pop(min(pending, key=len))
        partial = replace(
            branches[0], rows=union_all(branch.rows for branch in branches)
        )
    return partial


def _join_connected(tables: Sequence[Bindings]) -> Bindings:
    """Join connected tables, given in ascending size order.

    A leaf is a table whose shared variables all occur in one other table, its parent. It filters the parent with a
    semi-join and is joined last.
    """
    if len(tables) <= 2:
        return reduce(_join, tables)
    for leaf in reversed(tables):
        rest = _exclude_tables(tables, leaf)
        if parent := next(
            (
                table
                for table in rest
                if _shared_variables(leaf, tables) <= table.variables
            ),
            None,
        ):
            return _join(
                _join_connected(
                    [
                        _semi_join(table, leaf) if table is parent else table
                        for table in rest
                    ]
                ),
                leaf,
            )
    return _join_cycles(tables)


def _join_step(tables: Sequence[Bindings]) -> list[Bindings] | None:
    """Join one group of tables, preferring joins that cannot add rows. Return None if no tables share a variable."""
    tables = sorted(tables, key=lambda table: table.size_rank)
    for base in sorted(tables, key=lambda table: -len(table.variables)):
        filters = [
            table
            for table in _exclude_tables(tables, base)
            if frozenset() < table.variables <= base.variables
        ]
        if filters:
            return [
                reduce(_join, filters, base),
                *_exclude_tables(tables, base, *filters),
            ]

    connected = [table for table in tables if _shared_variables(table, tables)][:1]
    while adjacent := [
        table
        for table in _exclude_tables(tables, *connected)
        if _shared_variables(table, connected)
    ]:
        connected += adjacent
    if not connected:
        return None
    return [
        _join_connected([table for table in tables if table in connected]),
        *_exclude_tables(tables, *connected),
    ]


def _aggregate_unshared_variables(
    table: Bindings, tables: Sequence[Bindings]
) -> Bindings:
    """Aggregate out the variables that no other table uses, counting their bindings in ``weight``."""
    join_keys = _shared_variables(table, tables)
    if join_keys == table.variables and (join_keys or table.weighted):
        return table
    weight = expr("coalesce(sum(weight), 0)" if table.weighted else "count(*)").alias(
        "weight"
    )
    rows = table.distinct().rows
    rows = (
        aggregate_by(rows, sorted(join_keys), weight) if join_keys else rows.agg(weight)
    )
    return Bindings(rows, join_keys, table.size_rank, weighted=True)


def join_bindings(tables: Sequence[Bindings], select: Sequence[str]) -> DataFrame:
    """Join bindings into solutions, with one column per selected variable. The projection is not deduplicated."""
    if len({variable.lower() for variable in select}) < len(select):
        raise ValueError(
            f"column names ignore case, so these variables cannot all be selected: {select}"
        )
    if unknown := [
        v
        for v in select
        if not any(_variable_to_column(v) in table.variables for table in tables)
    ]:
        raise ValueError(f"no pattern has the selected variables {unknown}")

    while (next_tables := _join_step(tables)) is not None:
        tables = next_tables
    independent = [table.distinct().rows for table in tables if table.variables]
    solutions = reduce(combinations, independent) if independent else tables[0].rows
    for table in tables:
        if not table.variables:
            solutions = solutions.where(table.rows.exists())
    return solutions.select(
        [_variable_to_column(variable) for variable in select]
    ).toDF(*(v[1:] for v in select))


def count(tables: Sequence[Bindings]) -> DataFrame:
    """Return a single row with ``n_answers``, the number of solutions of the bound patterns.

    Variables are aggregated out as soon as no other pattern needs them, so solutions are never enumerated and the
    cost of an acyclic query stays linear in the number of pattern matches.
    """
    remaining = tables
    while remaining is not None:
        tables = [
            _aggregate_unshared_variables(table, remaining) for table in remaining
        ]
        remaining = _join_step(tables)
    first, *others = (table.rows for table in tables)
    product = reduce(mul, (other.scalar() for other in others), col("weight"))
    return first.select(product.alias("n_answers"))


def match(
    graph: Graph, patterns: Sequence[Pattern], select: Sequence[str] | None = None
) -> DataFrame:
    """Return all solutions, with a column named after each variable in ``select`` (all variables by default)."""
    return join_bindings(
        bind_patterns(graph, patterns), select or get_variables(patterns)
    )


def count_matches(graph: Graph, patterns: Sequence[Pattern]) -> DataFrame:
    """Return a single row with ``n_answers``, the number of rows that ``match`` would return."""
    return count(bind_patterns(graph, patterns))


def join_solutions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two solution sets on their shared variables, or cross join them if they share none."""
    join_keys = [name for name in left.columns if name in right.columns]
    return left.join(right, join_keys) if join_keys else combinations(left, right)
