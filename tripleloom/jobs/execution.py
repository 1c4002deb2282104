"""Execute queries against a stored layout as separately timed Spark jobs, and log each run.

To count the answers of thousands of queries without timing them, use ``operators.replay``, which is far cheaper.
"""

import itertools
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count, lit

from tripleloom.jobs.partitioning import Dataset
from tripleloom.jobs.planning import INVALID, PLANS, PROBLEMS, collect_fragment_names
from tripleloom.layout import Layout
from tripleloom.operators import matching
from tripleloom.operators.matching import Pattern
from tripleloom.operators.relational import create_local_df, union_all
from tripleloom.operators.replay import TOO_MANY
from tripleloom.plans.scopes import bind_scoped, scope_query, get_scoped_fragments
from tripleloom.session import run_concurrently
from tripleloom.sources import csv, files
from tripleloom.sources.scratch import materialize
from tripleloom.sources.tables import Table, TableFolder

logger = logging.getLogger(__name__)

# ``statistics.summarize_runs`` and ``learning.query_time`` consume this table directly.
RUN_LOG = Table(
    "run_log",
    "workload_id string, dataset string, k int, cold boolean, query_name string, n_patterns int, "
    "fragments array<string>, load_ms bigint, load_rows bigint, time_ms bigint, result_count bigint, "
    "problem string, run_id bigint, logged_at timestamp",
)

_LOG_BATCH_SIZE = 256


@dataclass
class _RunRecord:
    """A row of ``RUN_LOG``."""

    workload_id: str | None
    dataset: str
    k: int
    cold: bool
    query_name: str
    n_patterns: int
    fragments: list[str]
    load_ms: int | None = None
    load_rows: int | None = None
    time_ms: int | None = None
    result_count: int | None = None
    problem: str | None = None
    run_id: int = field(default_factory=lambda: uuid.uuid4().int >> 65)
    logged_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def _elapsed_ms(start: float) -> int:
    return int((time.perf_counter() - start) * 1000)


def _log_runs(dataset: Dataset, runs: Sequence[_RunRecord]) -> None:
    dataset.folder.append(
        RUN_LOG,
        create_local_df(
            dataset.folder.spark, map(astuple, runs), RUN_LOG.schema
        ).coalesce(1),
    )


def _count_answers(layout: Layout, plan: Row, run: _RunRecord) -> _RunRecord:
    """Count a plan's answers and record the metrics on ``run``. A warm run first caches each pattern's matches."""
    tables = [bind_scoped(layout, pattern) for pattern in plan.patterns]
    # Tag rows with the run ID so that concurrent queries do not share or evict each other's cache entries.
    cached_dfs = (
        []
        if run.cold
        else [
            table.rows.withColumn("run", lit(str(run.run_id))).persist()
            for table in tables
        ]
    )
    try:
        if cached_dfs:
            start = time.perf_counter()
            union_all(df.select("run") for df in cached_dfs).count()
            run.load_ms, run.load_rows = _elapsed_ms(start), plan.load_rows
            tables = [
                replace(table, rows=df.drop("run"))
                for table, df in zip(tables, cached_dfs)
            ]
        start = time.perf_counter()
        try:
            run.result_count = matching.count(tables).first().n_answers
        except ArithmeticException:
            run.problem = TOO_MANY
            logger.warning("query %s has %s", run.query_name, TOO_MANY)
        run.time_ms = _elapsed_ms(start)
    finally:
        for df in cached_dfs:
            df.unpersist()
    return run


def execute_workload(
    spark: SparkSession,
    dataset_name: str,
    k: int,
    base_folder: str,
    plan_folder: str,
    cold: bool = False,
    max_workers: int = 4,
) -> DataFrame:
    """Count the answers of every stored plan, up to ``max_workers`` concurrently, and append to the run log.

    Returns (file_name, is_valid, n_patterns, result_count), with null counts for files that have no plan. A count
    that overflows 64 bits is also null; its run is logged with the elapsed time and ``problem`` set to ``TOO_MANY``.
    """
    dataset = Dataset.at(spark, dataset_name, base_folder)
    folder = TableFolder(spark, plan_folder)
    layout = dataset.layout(k)
    plans = folder.read(PLANS)
    if not plans.where(col("layout_revision") != layout.revision).isEmpty():
        raise ValueError(
            f"the plans in {plan_folder} were made for another state of the layout; translate again"
        )

    workload_id = uuid.uuid4().hex

    def execute_plan(plan: Row) -> _RunRecord:
        run = _RunRecord(
            workload_id,
            dataset_name,
            k,
            cold,
            plan.file_name,
            plan.n_patterns,
            plan.fragments,
        )
        return _count_answers(layout, plan, run)

    for batch in itertools.batched(plans.toLocalIterator(), _LOG_BATCH_SIZE):
        _log_runs(
            dataset,
            run_concurrently(
                spark,
                *(partial(execute_plan, plan) for plan in batch),
                max_workers=max_workers,
            ),
        )
    if not dataset.folder.has(RUN_LOG):
        _log_runs(dataset, [])

    workload_runs = dataset.folder.read(RUN_LOG).where(
        col("workload_id") == workload_id
    )
    invalid_queries = folder.read(PROBLEMS).where(col("problem") == INVALID)
    return union_all(
        [
            workload_runs.selectExpr(
                "query_name AS file_name",
                "true AS is_valid",
                "n_patterns",
                "result_count",
            ),
            invalid_queries.selectExpr("file_name", "false AS is_valid"),
        ]
    )


def answer_folder(layout: Layout, query_name: str) -> str:
    return files.join(
        layout.folder.root, "answers", files.validate_folder_name(query_name)
    )


def export_answers(
    spark: SparkSession,
    query_name: str,
    patterns: Sequence[Pattern],
    dataset_name: str,
    k: int,
    base_folder: str,
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Run one query without cache warm-up, overwrite its CSV export with the answers, and read them back."""
    dataset = Dataset.at(spark, dataset_name, base_folder)
    layout = dataset.layout(k)
    path = answer_folder(layout, query_name)
    scoped_patterns = materialize(scope_query(layout, patterns))
    fragments = (
        get_scoped_fragments(scoped_patterns, layout)
        .agg(collect_fragment_names())
        .first()[0]
    )
    run = _RunRecord(None, dataset_name, k, True, query_name, len(patterns), fragments)

    start = time.perf_counter()
    observation = Observation()
    tables = [
        bind_scoped(layout, pattern) for pattern in sorted(scoped_patterns.collect())
    ]
    answers = matching.join_bindings(tables, select or matching.get_variables(patterns))
    csv.write_solutions(
        answers.observe(observation, count("*").alias("count")), path, mode="overwrite"
    )
    run.time_ms, run.result_count = _elapsed_ms(start), observation.get["count"]
    _log_runs(dataset, [run])
    return csv.read_solutions(spark, path, answers.columns)
