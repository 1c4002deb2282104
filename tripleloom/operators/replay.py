"""Batch computation of result counts for a log of triple pattern queries.

The queries stay in a DataFrame throughout, and the graph is scanned at most twice regardless of their number:

1. Equivalent patterns are deduplicated into one *template*. A template's matches are counted per binding of its
   *shared* variables, those that also appear in another pattern of the query.
2. A *task* is a partially evaluated query: its remaining patterns and their current variable bindings. All tasks
   advance together, each by its most selective pattern. Identical tasks are deduplicated, including across
   queries, so a hub is expanded once no matter how many queries reach it.
3. The counts are then aggregated bottom-up, from the last tasks to the first.

The number of Spark jobs depends on the length of the longest query, not on the number of queries or query shapes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_and,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    try_multiply,
    when,
    xxhash64,
)

from tripleloom.functions.terms import constant_or_null, is_variable
from tripleloom.graph import SPO, Graph
from tripleloom.operators.relational import aggregate_by
from tripleloom.operators.sieve import Sieve
from tripleloom.sources.scratch import MaterializedTable, materialize, save

TOO_MANY = "more answers than 64 bits can count"

_BROADCAST_TEMPLATES = 10_000
_NOTHING_BOUND = "CAST(array() AS array<struct<slot: int, term: string>>)"


def _apply_mask(values: str, mask: str) -> Column:
    """Set each element of a three-element array to null wherever the mask is not true."""
    return expr(
        f"array({', '.join(f'IF({mask}[{i}], {values}[{i}], NULL)' for i in range(3))})"
    )


def _canonicalize_queries(patterns: DataFrame) -> DataFrame:
    """Return (query_id, body) in a canonical form that is independent of variable names.

    A body has a template and three *slots* per pattern. A slot is the id of a shared variable, or null otherwise.
    """
    queries = (
        patterns.select("query_id", "pattern_no", array(SPO).alias("terms"))
        .distinct()
        .groupBy("query_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(pattern_no, terms))).terms AS patterns"
            )
        )
    )

    def get_slot(term: Column) -> Column:
        n_patterns = size(
            F.filter("patterns", lambda pattern: array_contains(pattern, term))
        )
        return when(
            is_variable(term) & (n_patterns > 1),
            array_position(flatten("patterns"), term).cast("int"),
        )

    def canonicalize_pattern(terms: Column) -> Column:
        slots = transform(terms, get_slot)
        template = struct(
            transform(terms, constant_or_null).alias("constants"),
            transform(
                terms, lambda term: array_position(terms, term).cast("int") - 1
            ).alias("equal_to"),
            transform(slots, lambda slot: slot.isNotNull()).alias("shared"),
        )
        return struct(template.alias("template"), slots.alias("slots"))

    return queries.select(
        "query_id", transform("patterns", canonicalize_pattern).alias("body")
    )


def _assign_ids(rows: DataFrame, name: str) -> DataFrame:
    """Assign a unique id to each distinct value of a column, materializing the result to keep the ids stable."""
    return materialize(
        rows.select(name)
        .distinct()
        .withColumn(f"{name}_id", monotonically_increasing_id())
    )


def _find_candidate_matches(graph: Graph, templates: DataFrame) -> DataFrame:
    """Join triples to templates on a hash of the terms at the template's constant positions.

    Each triple is looked up once per distinct set of constant positions, or *mask*, in the log (at most eight).
    Masks with few templates use a broadcast join, as those templates tend to be unselective and match most triples.
    For the other masks, a Bloom filter limits the shuffle to lookups that may match a template.
    """
    hash_args = ", ".join(
        f"constants[{i}], IF(constants[{i}] IS NULL, {i}, NULL)" for i in range(3)
    )
    mask_expr = " + ".join(f"IF(constants[{i}] IS NULL, 0, {1 << i})" for i in range(3))
    hashed = templates.selectExpr(
        "*", f"xxhash64({hash_args}) AS lookup", f"{mask_expr} AS mask"
    )
    mask_counts = dict(hashed.groupBy("mask").count().collect())

    def hash_triples(masks: list[int]) -> DataFrame:
        lookups = [
            xxhash64(*(name if m & 1 << i else lit(i) for i, name in enumerate(SPO)))
            for m in masks
        ]
        return graph.rows.withColumn(
            "lookup", explode(array(lookups).cast("array<bigint>"))
        )

    broadcast_masks = [
        mask for mask, count in mask_counts.items() if count <= _BROADCAST_TEMPLATES
    ]
    pairs = hash_triples(broadcast_masks).join(
        broadcast(hashed.where(col("mask").isin(broadcast_masks))), "lookup"
    )
    if shuffle_masks := sorted(mask_counts.keys() - broadcast_masks):
        rest = hashed.where(col("mask").isin(shuffle_masks))
        pairs = pairs.unionByName(
            Sieve.of(rest.select("lookup"))
            .narrow(hash_triples(shuffle_masks))
            .join(rest, "lookup")
        )
    return pairs


def _count_template_matches(graph: Graph, templates: DataFrame) -> DataFrame:
    """Return (template_id, terms, n): the number of matching triples per template and shared-variable binding."""
    # The join key is a hash to keep rows narrow, so also compare the terms to rule out collisions.
    match_condition = " AND ".join(
        f"{name} = coalesce(constants[{i}], {name}) AND {name} = array(s, p, o)[equal_to[{i}]]"
        for i, name in enumerate(SPO)
    )
    return (
        _find_candidate_matches(graph, templates.select("template_id", "template.*"))
        .where(match_condition)
        .select("template_id", "shared", *SPO)
        .distinct()
        .groupBy("template_id", _apply_mask("array(s, p, o)", "shared").alias("terms"))
        .agg(F.count("*").alias("n"))
    )


def _child_task_columns(steps: str, bindings: str) -> list[str]:
    """Build the SQL expressions for a row's child task. Its id is a content hash, or null if no patterns remain."""
    return [
        f"{steps} AS steps",
        f"{bindings} AS bound",
        f"IF(size({steps}) > 0, unhex(sha2(to_json(struct({steps} AS s, {bindings} AS b)), 256)), NULL) AS follower_id",
    ]


def _build_initial_tasks(body_patterns: DataFrame, matches: DataFrame) -> DataFrame:
    """Return (body_id, n, steps, bound, follower_id) for the bodies whose patterns all have matches.

    Patterns without a shared variable need no join and are excluded from the task. ``n`` is the product of their
    match counts.
    """
    match_counts = matches.groupBy("template_id").agg(F.sum("n").alias("n"))
    needs_join = exists("slots", lambda slot: slot.isNotNull())
    bodies = (
        body_patterns.join(materialize(match_counts), "template_id", "left")
        .groupBy("body_id")
        .agg(
            bool_and(isnotnull("n")).alias("possible"),
            collect_list(when(~needs_join, col("n"))).alias("counts"),
            sort_array(
                collect_list(when(needs_join, struct("template_id", "slots")))
            ).alias("joined"),
        )
        .where("possible")
    )
    product_expr = (
        "aggregate(counts, 1L, (product, n) -> try_multiply(product, n)) AS n"
    )
    return bodies.selectExpr(
        "body_id", product_expr, *_child_task_columns("joined", _NOTHING_BOUND)
    )


def _get_candidate_patterns(level: DataFrame) -> DataFrame:
    """Return the patterns that a level's child tasks can evaluate next, each with a join ``key`` of its bound terms.

    Patterns without a bound term are candidates only if the task has no bindings.
    """
    tasks = (
        level.where("follower_id IS NOT NULL")
        .selectExpr("follower_id AS task_id", "steps", "bound")
        .distinct()
    )
    key_terms = ", ".join(
        f"try_element_at(map_from_entries(bound), step.slots[{i}])" for i in range(3)
    )
    return (
        tasks.selectExpr("*", "posexplode(steps) AS (step_no, step)")
        .selectExpr(
            "task_id",
            "steps",
            "bound",
            "step_no",
            "step.*",
            f"array({key_terms}) AS key",
        )
        .where("size(bound) = 0 OR size(array_compact(key)) > 0")
    )


def _expand_level(level: DataFrame, matches: DataFrame) -> MaterializedTable:
    """Expand each of a level's child tasks by its most selective pattern.

    Returns one (task_id, n, steps, bound, follower_id) row per match.
    """
    candidates = save(_get_candidate_patterns(level))
    masks = candidates.rows.selectExpr(
        "template_id", "transform(key, term -> term IS NOT NULL) AS is_key"
    ).distinct()
    keyed = matches.join(masks, "template_id").withColumn(
        "key", _apply_mask("terms", "is_key")
    )
    fanouts = aggregate_by(keyed, ["template_id", "key"], F.count("*").alias("fanout"))

    candidate = "struct(template_id, key, slots, bound AS before, filter(steps, (step, no) -> no != step_no) AS rest)"
    selected = (
        candidates.rows.join(fanouts, ["template_id", "key"], "left")
        .groupBy("task_id")
        .agg(
            expr(
                f"min_by({candidate}, struct(coalesce(fanout, 0), step_no)) AS narrowest"
            )
        )
        .select("task_id", "narrowest.*")
    )
    new_bindings = ", ".join(
        f"struct(slots[{i}] AS slot, terms[{i}] AS term)" for i in range(3)
    )
    bindings = f"filter(array_union(before, array({new_bindings})), b -> array_contains(flatten(rest.slots), b.slot))"
    expanded = selected.join(keyed, ["template_id", "key"]).withColumn(
        "kept", expr(f"sort_array({bindings})")
    )
    return save(
        expanded.selectExpr("task_id", "n", *_child_task_columns("rest", "kept")),
        spent=[candidates],
    )


def _multiply_by_child_totals(rows: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Multiply ``n`` by the child task's total from (follower_id, total), dropping rows whose child has no results."""
    rows = rows.drop("steps", "bound")
    leaf_rows = rows.where("follower_id IS NULL")
    if totals is None:
        return leaf_rows
    parent_rows = rows.join(totals, "follower_id").withColumn(
        "n", try_multiply("n", "total")
    )
    return leaf_rows.union(parent_rows.select(rows.columns))


def count_log_answers(graph: Graph, patterns: DataFrame) -> DataFrame:
    """Return (query_id, result_count, problem) for queries of any shape, given as (query_id, pattern_no, s, p, o).

    A count that overflows 64 bits is null, with ``problem`` set to ``TOO_MANY``. Other queries are unaffected.
    """
    queries = materialize(_canonicalize_queries(patterns))
    bodies = _assign_ids(queries, "body")
    body_patterns = bodies.selectExpr("body_id", "inline(body)")
    templates = _assign_ids(body_patterns, "template")
    matches = save(_count_template_matches(graph, templates))
    initial_tasks = _build_initial_tasks(
        body_patterns.join(templates, "template"), matches.rows
    )

    levels = [save(initial_tasks, longest=F.max(size("steps")))]
    for _ in range(levels[0].metrics["longest"] or 0):
        levels.append(_expand_level(levels[-1].rows, matches.rows))
    matches.discard()

    totals = None
    for level in reversed(levels[1:]):
        total = expr("IF(count(n) = count(*), try_sum(n), NULL)")
        totals = aggregate_by(
            _multiply_by_child_totals(level.rows, totals), ["task_id"], total
        ).toDF("follower_id", "total")
    counts = _multiply_by_child_totals(levels[0].rows, totals).selectExpr(
        "body_id", "n", "true AS answered"
    )
    return queries.join(bodies.join(counts, "body_id", "left"), "body").selectExpr(
        "query_id",
        "IF(answered, n, 0) AS result_count",
        f"IF(answered AND n IS NULL, '{TOO_MANY}', NULL) AS problem",
    )
