"""Command-line interface: one subcommand per job, plus `query` to run any report, analysis or model by name."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from weeklymart.catalog import all_queries
from weeklymart.feeds import ARRIVAL_TIMEOUT
from weeklymart.plans import (
    build,
    compact,
    export,
    full_run,
    gate,
    increment,
    redrive,
    screened,
    staging,
    upsert,
)
from weeklymart.plans.reclaim import reclaim
from weeklymart.plans.transform import transform
from weeklymart.schemas import (
    COMPANY_INFO,
    DAILY_QUOTES,
    DIM_COMPANY,
    MART_TABLES,
    SYMBOL_UNIVERSE,
)
from weeklymart.session import build_session
from weeklymart.sources.store import TableStore
from weeklymart.sources.tables import attach_tables, read_tables
from weeklymart.streaming.mart import start_stage_to_mart

logger = logging.getLogger(__name__)

_LOCATION_HELP = {
    "feeds": "folder with the tables daily_quotes, company_info and symbol_universe",
    "raw": "folder of the landed JSON documents",
    "stage": "folder of the CSV stage",
    "mart": "folder of the mart and its staging tables",
    "data": "a mart, or a folder of <table>.parquet datasets",
    "target": "folder of the export",
}
_LOAD_MODES = {
    "batch": increment.load_staged,
    "by-run": increment.load_staged_runs,
    "screened": screened.load_screened,
    "upsert": upsert.upsert_staged,
}
_FEED_TABLES = (DAILY_QUOTES, COMPANY_INFO, SYMBOL_UNIVERSE)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark itself is configured as usual, through `spark-submit` or its defaults file."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weeklymart").setLevel(logging.INFO)
    options.job(build_session(f"weeklymart {options.command}"), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="weeklymart",
        description="Load, maintain and query the weekly share-price mart.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], None], *locations: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        subparser.set_defaults(job=job)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    add_command("extract", _extract, "feeds", "raw")
    add_command("transform", _transform, "raw", "stage").add_argument(
        "--strict",
        action="store_true",
        help="stop at an unusable document instead of quarantining it",
    )
    add_command("copy", _copy, "stage", "mart")
    add_command("load", _load, "mart").add_argument(
        "--mode",
        choices=list(_LOAD_MODES),
        default="batch",
        help="insert as one batch, run by run, or only what passes all checks; or also update stored rows",
    )
    run = add_command("run", _run, "raw", "stage", "mart")
    run.add_argument(
        "--feeds", help=f"{_LOCATION_HELP['feeds']}, to extract from first"
    )
    run.add_argument(
        "--wait",
        type=float,
        default=ARRIVAL_TIMEOUT.total_seconds(),
        help="seconds to wait for documents",
    )
    run.add_argument(
        "--reclaim",
        action="store_true",
        help="remove the staging rows that this run wrote and merged",
    )
    add_command("stream", _stream, "stage", "mart").add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    add_command("create", _create, "stage", "mart")
    add_command("adopt", _adopt, "data", "mart")
    add_command("redrive", _redrive, "mart")
    add_command("compact", _compact, "mart")
    add_command("retired", _retired, "mart")
    add_command("export", _export, "data", "target").add_argument(
        "--years", type=int, nargs="+", help="only these years"
    )
    query = add_command("query", _query, "data")
    query.add_argument(
        "name",
        choices=list(all_queries()),
        metavar="name",
        help="one of the names that `list` shows",
    )
    query.add_argument(
        "--out",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    query.add_argument(
        "--reports",
        help="where a model keeps its predictions and the report of their quality",
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Write raw price and company documents for every watch list symbol."""
    logger.info(
        "landed %s",
        full_run.extract_delivery(
            *read_tables(spark, options.feeds, *_FEED_TABLES), options.raw
        ),
    )


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Convert the new raw documents into CSV stage files."""
    transform(spark, options.raw, options.stage, strict=options.strict)


def _copy(spark: SparkSession, options: Namespace) -> None:
    """Load the new CSV stage files into the staging tables."""
    staging.copy_stage(spark, options.stage, options.mart)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Merge the staging tables into the mart, then truncate them."""
    _LOAD_MODES[options.mode](spark, options.mart, options.mart)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run transform, copy and load; fail unless documents from both feeds arrive before the timeout."""
    if options.feeds:
        _extract(spark, options)
    try:
        result = gate.gated_load(
            spark,
            options.raw,
            options.stage,
            options.mart,
            timedelta(seconds=options.wait),
        )
    except gate.GateTimeout as exc:
        raise SystemExit(str(exc)) from exc
    logger.info("%s", result)
    if options.reclaim:
        logger.info("freed bytes: %s", dict(reclaim(spark, options.mart).bytes_freed))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream both CSV stages into the mart, buffering prices until their company record arrives."""
    checkpoint_dir = f"{options.mart}/_progress"
    start_stage_to_mart(
        spark, options.stage, options.mart, checkpoint_dir, options.every
    ).awaitTermination()


def _create(spark: SparkSession, options: Namespace) -> None:
    """Create or replace the mart from all CSV stage files."""
    build.create_mart(spark, options.stage, options.mart)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Create a mart from existing dimension and fact tables, which are read in place."""
    mart = TableStore(spark, options.mart)
    if mart.parts(*MART_TABLES):
        raise SystemExit(f"{mart.location} already holds a mart")
    attach_tables(mart, options.data, *MART_TABLES)


def _redrive(spark: SparkSession, options: Namespace) -> None:
    """Before a load, defer staged prices with no matching company and requeue those that now have one."""
    mart = TableStore(spark, options.mart)
    redrive.redrive(mart, mart.read(DIM_COMPANY))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the mart to one company row per symbol and one bar per company and week."""
    compact.compact(TableStore(spark, options.mart))


def _retired(spark: SparkSession, options: Namespace) -> None:
    """Print the directories no longer referenced by any table, for a retention job to delete."""
    for folder in TableStore(spark, options.mart).retired_folders():
        print(folder)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the mart as one denormalized table, partitioned by year."""
    export.export_years(
        options.target, *read_tables(spark, options.data, *MART_TABLES), options.years
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, an analysis, a model or a dry run of a job."""
    query = all_queries()[options.name]
    if options.reports and "reports" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} writes no report")
    result = (
        query(spark, options.data, reports=options.reports)
        if options.reports
        else query(spark, options.data)
    )
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=40)
