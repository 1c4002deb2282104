"""Command-line interface: ``python -m tripleloom <command> DATASET K BASE_FOLDER ...``."""

import argparse
import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripleloom.functions.terms import RDF_TYPE
from tripleloom.jobs import execution, maintenance, partitioning, planning
from tripleloom.jobs.partitioning import Dataset, Stage
from tripleloom.operators.cleaning import CleaningConfig
from tripleloom.operators.statistics import summarize_runs
from tripleloom.session import start_session
from tripleloom.sources.query_files import parse_queries, read_query_files


def _partition(spark: SparkSession, args: argparse.Namespace) -> None:
    dataset = partitioning.partition_dataset(
        spark,
        *args.layout,
        args.instance_path,
        args.schema_path,
        args.type_predicate,
        until=Stage[args.until.upper()],
        cleaning=CleaningConfig(args.drop_axioms, args.filter_predicates),
    )
    for table, status in dataset.stage_report().items():
        print(f"{status}\t{table}")


def _translate(spark: SparkSession, args: argparse.Namespace) -> None:
    plans = planning.translate_workload(spark, *args.layout, args.query_folder)
    for file_name, problem in plans.read(planning.PROBLEMS).toLocalIterator():
        print(f"{problem}\t{file_name}")
    print(plans.root)


def _reorder(spark: SparkSession, args: argparse.Namespace) -> None:
    print(planning.reorder_workload(spark, *args.layout, args.plan_folder).root)


def _execute(spark: SparkSession, args: argparse.Namespace) -> None:
    results = execution.execute_workload(
        spark, *args.layout, args.plan_folder, args.cold, args.at_once
    )
    for result in results.orderBy("file_name").toLocalIterator():
        print(
            f"{result.file_name}\t{result.result_count if result.is_valid else planning.INVALID}"
        )


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = Dataset.at(spark, args.dataset, args.base_folder).layout(args.k)
    queries = parse_queries(
        read_query_files(spark, args.query_file), layout.type_predicate
    ).take(2)
    if len(queries) != 1 or queries[0].patterns is None:
        raise ValueError(f"{args.query_file} is not one valid query")
    name = posixpath.splitext(queries[0].file_name)[0]
    patterns = [tuple(pattern) for pattern in queries[0].patterns]
    execution.export_answers(spark, name, patterns, *args.layout, select=args.select)
    print(execution.answer_folder(layout, name))


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = Dataset.at(spark, args.dataset, args.base_folder).layout_folder(args.k)
    applied_changes = maintenance.update_layout(
        folder, spark.read.parquet(args.changes_path), args.name
    )
    for action, count in sorted(applied_changes.groupBy("action").count().collect()):
        print(f"{action}\t{count}")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        maintenance.export_partitions(
            Dataset.at(spark, args.dataset, args.base_folder).layout(args.k)
        )
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    dataset = Dataset.at(spark, args.dataset, args.base_folder)
    audit_results = maintenance.audit_layout(dataset.layout(args.k), dataset.graph())
    for status, count in sorted(audit_results.groupBy("status").count().collect()):
        print(f"{status}\t{count}")


def _timings(spark: SparkSession, args: argparse.Namespace) -> None:
    runs = Dataset.at(spark, args.dataset, args.base_folder).folder.read(
        execution.RUN_LOG
    )
    summary = summarize_runs(runs.where(runs["k"] == args.k)).drop("dataset", "k")
    print(*summary.columns, sep="\t")
    for row in summary.orderBy("query_name", "cold").toLocalIterator():
        print(*row, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripleloom", description="Partition and query RDF data sets on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, help_text: str, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument("dataset", help="name of the data set")
        subparser.add_argument("k", type=int, help="number of partitions in the layout")
        subparser.add_argument("base_folder", help="folder that holds the data sets")
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    partition = add_command(
        "partition",
        _partition,
        "build or resume a layout",
        "instance_path",
        "schema_path",
    )
    partition.add_argument(
        "--type-predicate", default=RDF_TYPE, help="the data's spelling of rdf:type"
    )
    partition.add_argument(
        "--until", choices=[stage.name.lower() for stage in Stage], default="indexes"
    )
    partition.add_argument(
        "--drop-axioms",
        action="store_true",
        help="keep ontology axioms out of the schema",
    )
    partition.add_argument(
        "--filter-predicates",
        action="store_true",
        help="store no denied or overlong predicate",
    )
    add_command(
        "translate", _translate, "store a plan for each query file", "query_folder"
    )
    add_command(
        "reorder",
        _reorder,
        "order the patterns of plans by fragment size",
        "plan_folder",
    )
    execute = add_command(
        "execute", _execute, "count and time the answers of plans", "plan_folder"
    )
    execute.add_argument(
        "--cold",
        action="store_true",
        help="do not load a query's rows before timing it",
    )
    execute.add_argument(
        "--at-once", type=int, default=1, help="queries to run side by side"
    )
    answer = add_command(
        "answer", _answer, "write the answers of one query as CSV", "query_file"
    )
    answer.add_argument(
        "--select",
        nargs="+",
        metavar="?VARIABLE",
        help="variables to show, by default all",
    )
    add_command(
        "update",
        _update,
        "apply a Parquet feed of edits to the data set and its layouts",
        "changes_path",
        "name",
    )
    add_command("export", _export, "write each partition as sorted CSV")
    add_command("audit", _audit, "compare a layout with the data set's current triples")
    add_command("timings", _timings, "summarize the run log")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    args.layout = args.dataset, args.k, args.base_folder
    logging.basicConfig(level=logging.WARNING)
    try:
        args.run(start_session(f"tripleloom {args.command} {args.dataset}"), args)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
