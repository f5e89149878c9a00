"""Command-line interface. See `python -m yearbook --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from yearbook.jobs import all_jobs
from yearbook.operators.catalog import DEFAULT_CATALOG
from yearbook.operators.growth import preview_ranking
from yearbook.operators.peers import build_standings
from yearbook.plans.deliveries import DeliveryLoader, rank_folder
from yearbook.plans.extracts import read_ranking, run_pipeline
from yearbook.plans.policy_report import report_on
from yearbook.session import build_session
from yearbook.sources import storage
from yearbook.sources.scratch import write_table
from yearbook.sources.tables import Tables
from yearbook.streaming.extracts import ExtractIngest, ExtractRanking
from yearbook.streaming.requests import ReportRequestJob
from yearbook.streaming.revisions import (
    GrowthMonitor,
    RevisionActivity,
    RevisionAlerts,
    RevisionUpsert,
)

STREAMS = {
    "extract_ingest": lambda tables, store: ExtractIngest(tables.spark, store),
    "extract_ranking": lambda tables, store: ExtractRanking(
        tables.spark, store, tables.catalog
    ),
    "revision_upsert": lambda tables, store: RevisionUpsert(tables.spark, store),
    "growth_monitor": lambda tables, store: GrowthMonitor(
        tables.spark, store, tables.panel
    ),
    "revision_activity": lambda tables, store: RevisionActivity(tables.spark, store),
    "revision_alerts": lambda tables, store: RevisionAlerts(
        tables.spark, store, tables.panel, tables.specs
    ),
    "report_requests": lambda tables, store: ReportRequestJob(
        tables.spark, store, build_standings(tables.panel, tables.catalog)
    ),
}


def _get_ranking_arguments(options: argparse.Namespace) -> tuple:
    catalog = dict(options.indicator) if options.indicator else DEFAULT_CATALOG
    return (
        options.input,
        options.output,
        catalog,
        options.single_file,
        options.nameless_as,
    )


def _rank(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank countries by growth from one wide or long CSV, and write the ranking as CSV."""
    ranking = run_pipeline(spark, *_get_ranking_arguments(options))
    preview_ranking(ranking).show(truncate=False)


def _rank_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank countries by growth from a folder of CSV files with different layouts."""
    ranking = rank_folder(spark, *_get_ranking_arguments(options))
    preview_ranking(ranking).show(truncate=False)


def _print_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a Markdown report on one country against its peers, from a published ranking."""
    print(
        report_on(
            read_ranking(spark, options.ranking),
            options.focus,
            options.peers,
            options.lower_is_better,
        )
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the new files of an inbox into a keyed observation table."""
    DeliveryLoader(spark, options.store).run(options.inbox)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a folder of stored tables."""
    job_fn = all_jobs()[options.job]
    if options.output is None:
        job_fn(spark, options.tables).show(truncate=60)
        return
    storage.require_disjoint_paths(spark, options.tables, options.output)
    writes_files = "output_dir" in inspect.signature(job_fn).parameters
    job_kwargs = {"output_dir": f"{options.output}/files"} if writes_files else {}
    write_table(job_fn(spark, options.tables, **job_kwargs), f"{options.output}/result")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep tables current from a folder of arriving Parquet files."""
    stream = STREAMS[options.stream](Tables(spark, options.tables), options.store)
    stream.start(
        options.feed, options.files_per_batch, options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yearbook", description="Jobs on country x indicator x year panels."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that `run` offers.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    for rank_parser in (
        add_command("rank", _rank),
        add_command("rank-folder", _rank_folder),
    ):
        rank_parser.add_argument("input")
        rank_parser.add_argument(
            "output", help="folder for the result; a rerun replaces it"
        )
        rank_parser.add_argument(
            "--indicator",
            nargs=2,
            action="append",
            metavar=("CODE", "LABEL"),
            help="may be repeated",
        )
        rank_parser.add_argument(
            "--single-file",
            action="store_true",
            help="write one part instead of several",
        )
        rank_parser.add_argument(
            "--nameless-as",
            metavar="NAME",
            help="keep rows without a country under this name",
        )

    report_parser = add_command("report", _print_report)
    report_parser.add_argument("ranking", help="the CSV that `rank` wrote")
    report_parser.add_argument("focus", help="the country to report on")
    report_parser.add_argument(
        "peers", nargs="+", help="the countries to compare it with"
    )
    report_parser.add_argument(
        "--lower-is-better",
        action="append",
        default=[],
        metavar="CODE",
        help="may be repeated",
    )

    load_parser = add_command("load", _load)
    load_parser.add_argument("inbox")
    load_parser.add_argument(
        "store", help="folder for the table and the record of loaded files"
    )

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("tables", help="folder of stored tables")
    run_parser.add_argument(
        "--output", help="folder for the result; without it, the first rows are shown"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("feed", help="folder in which Parquet files arrive")
    stream_parser.add_argument("store", help="folder for the checkpoint and the tables")
    stream_parser.add_argument(
        "--tables",
        default=".",
        help="folder of stored tables, for streams that consult them",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", help="keep running and poll at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job_fn in all_jobs().items():
            print(f"{name}: {job_fn.__doc__}")
    else:
        options.action(build_session(), options)
