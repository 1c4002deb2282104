"""Planning, cost estimation and execution for query files and query logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripleloom.jobs import execution, lookups, planning
from tripleloom.operators import replay, statistics
from tripleloom.plans import footprint, routing
from tripleloom.queries.inputs import DATASET, TYPE, Inputs, K, patterns
from tripleloom.queries.layouts import InputPlacement
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import materialize, save
from tripleloom.sources.tables import Table, TableFolder

logger = logging.getLogger(__name__)

UNCOUNTED_QUERIES = Table("uncounted", "query_id bigint, problem string")
FILM_CASTS = patterns(
    "?film a :Film",
    "?film :title ?title",
    "?film :summary ?summary",
    "?film :features ?actor",
)


def _build_routes_and_fragments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    placement = InputPlacement(spark, data_dir)
    query_log = placement.inputs.table("query_patterns")
    types = placement.graph.ignoring_repeats().types()
    (fragments, partitions), anchored_patterns = run_concurrently(
        spark,
        placement.sizes,
        lambda: materialize(routing.anchor_patterns(query_log, TYPE)),
    )
    return (
        routing.route_anchored(
            anchored_patterns, types, placement.class_index, partitions
        ),
        fragments,
    )


def _write_layout_and_plans(
    spark: SparkSession, data_dir: str
) -> tuple[str, TableFolder]:
    """Write the layout and the query file plans, and return the base folder and the plans folder."""
    inputs = Inputs(spark, data_dir)
    base_folder = inputs.output().root
    inputs.stored_layout(base_folder)
    return base_folder, planning.translate_workload(
        spark, DATASET, K, base_folder, inputs.table("query_files")
    )


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor and home partition of each pattern in the query log."""
    return _build_routes_and_fragments(spark, data_dir)[0].select(
        "query_id", "pattern_no", "anchor", "partition_no"
    )


def workload_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fragments and rows that each logged query would scan."""
    return footprint.workload_footprint(*_build_routes_and_fragments(spark, data_dir))


def fragment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged queries that would scan each fragment."""
    return footprint.fragment_demand(*_build_routes_and_fragments(spark, data_dir))


def execute_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results of every logged query in a single batch.

    Counts that overflow 64 bits are null. The affected queries are written to ``UNCOUNTED_QUERIES`` with the
    reason, and a warning is logged.
    """
    inputs = Inputs(spark, data_dir)
    counts = save(
        replay.count_log_answers(inputs.graph(), inputs.table("query_patterns")),
        failed=count("problem"),
    )
    if counts.metrics["failed"]:
        folder = inputs.output()
        folder.write(UNCOUNTED_QUERIES, counts.rows.where("problem IS NOT NULL"))
        logger.warning(
            "%d queries have no count; see %s",
            counts.metrics["failed"],
            folder.path(UNCOUNTED_QUERIES),
        )
    return counts.rows.drop("problem")


def prune_variable_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each logged variable-predicate pattern, pruning fragments with the predicate index."""
    inputs = Inputs(spark, data_dir)
    return lookups.answer_variable_predicates(
        inputs.stored_layout(), inputs.table("query_patterns")
    )


def translate_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a plan for each valid query file and return its patterns with their anchors and home partitions."""
    _, plans = _write_layout_and_plans(spark, data_dir)
    columns = [
        "file_name",
        "pattern_no",
        "s",
        "p",
        "o",
        "anchor",
        "partition_no",
        "indexed",
    ]
    return planning.read_plan_patterns(plans).select(columns)


def reorder_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the plans with their patterns ordered by ascending fragment size."""
    base_folder, plans = _write_layout_and_plans(spark, data_dir)
    reordered = planning.reorder_workload(spark, DATASET, K, base_folder, plans.root)
    return planning.read_plan_patterns(reordered).select(
        "file_name", "pattern_no", "fragment_rows", "join_position"
    )


def execute_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and run the query files against the stored layout, log each run and return the result counts."""
    base_folder, plans = _write_layout_and_plans(spark, data_dir)
    return execution.execute_workload(spark, DATASET, K, base_folder, plans.root)


def export_query_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the films with their titles, summaries and actors from the stored layout as CSV, and read them back."""
    inputs = Inputs(spark, data_dir)
    base_folder = inputs.output().root
    inputs.stored_layout(base_folder)
    return execution.export_answers(
        spark, "film_casts", FILM_CASTS, DATASET, K, base_folder
    )


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate query and load times of past runs by dataset, layout, cache state and query."""
    return statistics.summarize_runs(Inputs(spark, data_dir).table("run_logs"))
