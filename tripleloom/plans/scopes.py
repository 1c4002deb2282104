"""Compute the partitions each triple pattern must scan for its query to return complete results.

Scanning only the home partition is not enough: triples of unlinked resources are in the residual partition, and type
triples are partitioned by class rather than by subject. Each pattern therefore gets two lists (null means all):

* ``data_partitions``, for links and literal triples: the residual partition plus the cheapest partition across the
  known classes of the subject and object, taken from the query's type patterns or the node index.
* ``type_partitions``, for type triples: the residual partition plus the cheapest partition for a constant object
  or, failing that, for each class of a constant subject.

A variable predicate would scan those partitions in full. When the predicate index can prune their fragments,
``listed_fragments`` holds the ones to scan instead. ``scope_rows`` is the total number of rows the pattern scans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from tripleloom.functions.terms import constant_or_null, is_literal, is_variable
from tripleloom.graph import SPO, Graph
from tripleloom.layout import Layout
from tripleloom.operators import matching
from tripleloom.operators.matching import Bindings, Pattern
from tripleloom.operators.relational import (
    aggregate_by,
    filter_by_keys,
    create_local_df,
)
from tripleloom.plans.footprint import explode_selectors, selector, with_fragment_rows
from tripleloom.plans.pruning import LOOKUP_KEYS, listed_fragments, with_lookup_terms
from tripleloom.plans.routing import PATTERN_COLUMNS
from tripleloom.sources.scratch import materialize

FOLDER_LIST_TYPE = "array<struct<partition_no: int, pkey: string>>"

_PATTERN_KEYS = ["query_id", "pattern_no"]


def _endpoint_classes(patterns: DataFrame, layout: Layout) -> DataFrame:
    """Return the known subject and object classes of each pattern: (query_id, pattern_no, p, term, is_subject, cls)."""
    types = layout.node_index()
    endpoints = patterns.selectExpr(
        *_PATTERN_KEYS, "p", "stack(2, s, true, o, false) AS (term, is_subject)"
    )
    type_patterns = patterns.where(
        (col("p") == layout.type_predicate) & is_variable("s") & ~is_variable("o")
    )
    var_classes = endpoints.join(
        type_patterns.selectExpr("query_id", "s AS term", "o AS cls"),
        ["query_id", "term"],
    )
    const_classes = filter_by_keys(
        types, endpoints.where(~is_variable("term")).selectExpr("term AS uri")
    )
    known_classes = var_classes.unionByName(
        endpoints.join(const_classes.toDF("term", "cls"), "term")
    )

    # Dirty data can assign a class to a literal. Triples with a literal object are partitioned by subject only.
    literal_classes = (
        types.where(is_literal("uri"))
        .selectExpr("cls", "false AS is_subject")
        .distinct()
    )
    return known_classes.join(literal_classes, ["cls", "is_subject"], "left_anti")


def _select_cheapest_partitions(
    class_predicates: DataFrame, layout: Layout, keys: Sequence[str]
) -> DataFrame:
    """Return (keys, home): for each group of (cls, p) rows, the partition with the fewest rows to scan for p."""
    candidates = with_fragment_rows(
        class_predicates.join(layout.class_index(), "cls"), layout.fragment_sizes()
    )
    return aggregate_by(
        candidates,
        keys,
        expr("min(struct(fragment_rows, partition_no)).partition_no AS home"),
    )


def _select_type_partitions(
    patterns: DataFrame, endpoint_classes: DataFrame, layout: Layout
) -> DataFrame:
    """Return (query_id, pattern_no, type_homes), with one partition per class a pattern's type triples can assert."""
    object_classes = patterns.where(~is_variable("o")).select(
        *_PATTERN_KEYS, col("o").alias("cls")
    )
    subject_classes = endpoint_classes.where(
        col("is_subject") & ~is_variable("term")
    ).join(object_classes, _PATTERN_KEYS, "left_anti")
    class_predicates = object_classes.union(
        subject_classes.select(*_PATTERN_KEYS, "cls")
    ).withColumn("p", lit(layout.type_predicate))
    home_partitions = _select_cheapest_partitions(
        class_predicates, layout, [*_PATTERN_KEYS, "cls"]
    )
    return home_partitions.groupBy(_PATTERN_KEYS).agg(
        sort_array(collect_set("home")).alias("type_homes")
    )


def _with_partitions(patterns: DataFrame, layout: Layout) -> DataFrame:
    endpoint_classes = materialize(
        _endpoint_classes(patterns.select(PATTERN_COLUMNS), layout)
    )
    residual = array(lit(layout.residual))
    empty_array = array()
    is_type = col("p") == layout.type_predicate
    data_partitions = when(is_type, empty_array).when(
        isnotnull("home"), concat(array("home"), residual)
    )
    type_partitions = when(~is_type & ~is_variable("p"), empty_array).when(
        ~is_variable("s") | ~is_variable("o"),
        concat(coalesce("type_homes", empty_array), residual),
    )
    return (
        patterns.join(
            _select_cheapest_partitions(endpoint_classes, layout, _PATTERN_KEYS),
            _PATTERN_KEYS,
            "left",
        )
        .join(
            _select_type_partitions(patterns, endpoint_classes, layout),
            _PATTERN_KEYS,
            "left",
        )
        .select(
            *patterns.columns,
            data_partitions.alias("data_partitions"),
            type_partitions.alias("type_partitions")
        )
    )


def _with_listed_fragments(patterns: DataFrame, layout: Layout) -> DataFrame:
    if patterns.where(
        is_variable("p") & ~(is_variable("s") & is_variable("o"))
    ).isEmpty():
        return patterns.withColumn("listed_fragments", lit(None).cast(FOLDER_LIST_TYPE))
    lookups = with_lookup_terms(patterns, layout)
    folders = sort_array(collect_list(struct("partition_no", "pkey"))).alias("folders")
    fragments_col = when(isnotnull("lookup_term"), coalesce("folders", array())).alias(
        "listed_fragments"
    )
    folders_by_lookup = aggregate_by(
        listed_fragments(lookups, layout), LOOKUP_KEYS, folders
    )
    return lookups.join(folders_by_lookup, LOOKUP_KEYS, "left").select(
        *patterns.columns, fragments_col
    )


def _fragments_by_pattern(scoped: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct fragments each pattern scans: (query_id, pattern_no, partition_no, pkey, n_triples)."""
    sizes = layout.fragment_sizes()
    columns = [*_PATTERN_KEYS, "partition_no", "pkey", "n_triples"]
    listed = scoped.select(*_PATTERN_KEYS, inline("listed_fragments")).join(
        sizes, ["partition_no", "pkey"]
    )
    partition_scans = (
        scoped.where("listed_fragments IS NULL")
        .selectExpr(
            *_PATTERN_KEYS,
            "p",
            "posexplode(array(data_partitions, type_partitions)) AS (kind, partitions)"
        )
        .selectExpr(
            *_PATTERN_KEYS,
            "p",
            "kind = 1 AS of_types",
            "explode(coalesce(partitions, array(NULL))) AS no"
        )
    )
    selectors = partition_scans.withColumn(
        "selector", selector(col("no"), constant_or_null(col("p")))
    ).drop("p")
    fragments = explode_selectors(sizes).withColumn(
        "of_types", col("p") == layout.type_predicate
    )
    return (
        selectors.join(fragments, ["selector", "of_types"])
        .select(columns)
        .union(listed.select(columns))
        .distinct()
    )


def scope_patterns(patterns: DataFrame, layout: Layout) -> DataFrame:
    """Add both partition lists, ``listed_fragments`` and ``scope_rows`` to distinct ``PATTERN_COLUMNS`` rows."""
    scoped = materialize(
        _with_partitions(_with_listed_fragments(patterns, layout), layout)
    )
    sizes = aggregate_by(
        _fragments_by_pattern(scoped, layout),
        _PATTERN_KEYS,
        F.sum("n_triples").alias("scope_rows"),
    )
    return scoped.join(sizes, _PATTERN_KEYS, "left").fillna(0, ["scope_rows"])


def get_scoped_fragments(scoped: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct fragments each scoped query scans: (query_id, partition_no, pkey, n_triples)."""
    return _fragments_by_pattern(scoped, layout).drop("pattern_no").distinct()


def bind_scoped(layout: Layout, pattern: Row) -> Bindings:
    """Return the bindings of a ``scope_patterns`` row, scanning only in-scope fragments and ranking by their size."""
    if pattern.listed_fragments is not None:
        graph = Graph(
            layout.scan_folders(map(tuple, pattern.listed_fragments)).select(SPO),
            layout.type_predicate,
        )
    elif pattern.p == layout.type_predicate:
        graph = layout.graph(pattern.type_partitions, pattern.p)
    elif not pattern.p.startswith("?"):
        graph = layout.graph(pattern.data_partitions, pattern.p)
    else:
        data_graph = layout.graph(pattern.data_partitions)
        type_graph = layout.graph(pattern.type_partitions, layout.type_predicate)
        rows = data_graph.rows.where(~data_graph.is_type).union(type_graph.rows)
        graph = Graph(
            rows,
            layout.type_predicate,
            data_graph.has_repeats or type_graph.has_repeats,
        )
    return matching.bind_pattern(
        graph, (pattern.s, pattern.p, pattern.o), pattern.scope_rows
    )


def scope_query(layout: Layout, patterns: Sequence[Pattern]) -> DataFrame:
    """Run ``scope_patterns`` for a single query."""
    if not patterns:
        raise ValueError("a query needs at least one pattern")
    rows = [
        (0, i, s, layout.type_predicate if p == "a" else p, o)
        for i, (s, p, o) in enumerate(patterns)
    ]
    patterns_df = create_local_df(
        layout.spark, rows, "query_id int, pattern_no int, s string, p string, o string"
    )
    layout.ensure_lookups()
    return scope_patterns(patterns_df, layout)


def match_partitioned(
    layout: Layout, patterns: Sequence[Pattern], select: Sequence[str] | None = None
) -> DataFrame:
    """Return the same results as ``matching.match`` on the full graph, scanning only in-scope fragments."""
    bindings = [
        bind_scoped(layout, pattern)
        for pattern in sorted(scope_query(layout, patterns).collect())
    ]
    return matching.join_bindings(bindings, select or matching.get_variables(patterns))
