"""Translate query files into persisted plans that record which data each pattern reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    collect_list,
    count,
    format_string,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from tripleloom.jobs.partitioning import Dataset
from tripleloom.layout import Layout
from tripleloom.plans.footprint import with_fragment_rows
from tripleloom.plans.routing import route_patterns
from tripleloom.plans.scopes import (
    FOLDER_LIST_TYPE,
    scope_patterns,
    get_scoped_fragments,
)
from tripleloom.session import run_concurrently
from tripleloom.sources.query_files import (
    parse_queries,
    explode_patterns,
    read_query_files,
)
from tripleloom.sources.scratch import materialize
from tripleloom.sources.tables import Table, TableFolder

_PATTERN_FIELDS = {
    "pattern_no": "int",
    "s": "string",
    "p": "string",
    "o": "string",
    "anchor": "string",
    "partition_no": "int",
    "data_partitions": "array<int>",
    "type_partitions": "array<int>",
    "listed_fragments": FOLDER_LIST_TYPE,
    "scope_rows": "bigint",
    "fragment_rows": "bigint",
}

# One JSON line per valid query. ``indexed`` is true if every pattern is routed to a partition, and
# ``load_rows`` is the total row count of the query's fragments.
PLANS = Table(
    "plans",
    "file_name string, layout_revision string, n_patterns int, indexed boolean, fragments array<string>, "
    "load_rows bigint, "
    f"patterns array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in _PATTERN_FIELDS.items())}>>",
    format="json",
)
PROBLEMS = Table("problems", "file_name string, problem string", format="json")

INVALID = "invalid"
NOT_INDEXED = "not indexed"


def collect_fragment_names() -> Column:
    """Aggregate (partition_no, pkey) rows into a sorted list of relative fragment paths."""
    return sort_array(
        collect_list(format_string("partition_no=%d/pkey=%s", "partition_no", "pkey"))
    )


def _collect_sorted_patterns(*sort_columns: str) -> Column:
    return sort_array(
        collect_list(struct(*sort_columns, struct(*_PATTERN_FIELDS).alias("pattern")))
    )["pattern"]


def read_plan_patterns(plan_folder: TableFolder) -> DataFrame:
    """Read stored plans as one row per pattern, including the pattern's ``join_position`` in its plan."""
    plans = plan_folder.read(PLANS).selectExpr(
        "*", "posexplode(patterns) AS (join_position, pattern)"
    )
    return plans.select("file_name", "indexed", "join_position", "pattern.*")


def write_plans(layout: Layout, query_files: DataFrame) -> TableFolder:
    """Plan (file_name, query_text) rows and return the folder containing their ``PLANS`` and ``PROBLEMS`` tables."""
    spark = layout.spark
    folder = layout.folder.subfolder("translated")
    queries, _ = run_concurrently(
        spark,
        lambda: materialize(parse_queries(query_files, layout.type_predicate)),
        layout.ensure_lookups,
    )
    patterns = explode_patterns(queries)
    lookups = layout.node_index(), layout.class_index(), layout.partition_sizes()
    routes, scoped_patterns = run_concurrently(
        spark,
        lambda: route_patterns(patterns, *lookups, layout.type_predicate),
        lambda: materialize(scope_patterns(patterns, layout)),
    )

    fragments_by_query = get_scoped_fragments(scoped_patterns, layout).groupBy(
        "query_id"
    )
    fragments = fragments_by_query.agg(
        collect_fragment_names().alias("fragments"),
        F.sum("n_triples").alias("load_rows"),
    )
    query_plans = (
        routes.join(scoped_patterns, patterns.columns)
        .withColumn("fragment_rows", lit(None).cast("long"))
        .groupBy("query_id")
        .agg(
            count("*").cast("int").alias("n_patterns"),
            bool_and(isnotnull("partition_no")).alias("indexed"),
            _collect_sorted_patterns("pattern_no").alias("patterns"),
        )
        .join(fragments, "query_id", "left")
        .fillna(0, ["load_rows"])
        .withColumnRenamed("query_id", "file_name")
        .withColumns(
            {
                "layout_revision": lit(layout.revision),
                "fragments": coalesce("fragments", array()),
            }
        )
    )
    plans = folder.write(PLANS, query_plans)
    invalid_queries = queries.where("patterns IS NULL").select(
        "file_name", lit(INVALID).alias("problem")
    )
    folder.write(
        PROBLEMS,
        invalid_queries.union(
            plans.where("NOT indexed").select("file_name", lit(NOT_INDEXED))
        ),
    )
    return folder


def write_reordered_plans(layout: Layout, plan_folder: TableFolder) -> TableFolder:
    """Copy plans to a subfolder, sorting each plan's patterns by ascending ``fragment_rows``."""
    folder = plan_folder.subfolder("reordered")
    patterns = with_fragment_rows(
        read_plan_patterns(plan_folder).drop("fragment_rows"), layout.fragment_sizes()
    )
    ordered = patterns.groupBy("file_name").agg(
        _collect_sorted_patterns("fragment_rows", "pattern_no").alias("patterns")
    )
    folder.write(
        PLANS, plan_folder.read(PLANS).drop("patterns").join(ordered, "file_name")
    )
    folder.write(PROBLEMS, plan_folder.read(PROBLEMS))
    return folder


def translate_workload(
    spark: SparkSession, name: str, k: int, base_folder: str, queries: str | DataFrame
) -> TableFolder:
    """Plan queries for a dataset layout, from a folder of query files or a (file_name, query_text) DataFrame."""
    layout = Dataset.at(spark, name, base_folder).layout(k)
    return write_plans(
        layout,
        read_query_files(spark, queries) if isinstance(queries, str) else queries,
    )


def reorder_workload(
    spark: SparkSession, name: str, k: int, base_folder: str, plan_folder: str
) -> TableFolder:
    """Reorder the patterns of each plan in a folder using the fragment sizes of a dataset layout."""
    return write_reordered_plans(
        Dataset.at(spark, name, base_folder).layout(k), TableFolder(spark, plan_folder)
    )
