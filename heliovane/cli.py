"""Fetch hourly weather, keep it in a store, and report on solar and wind resource."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from heliovane import schemas
from heliovane.analytics.reports import ReportSuite
from heliovane.loading import migration, planning
from heliovane.loading.ingest import LoadReport, ingest
from heliovane.loading.sync import sync
from heliovane.plans.catalog import PLANS
from heliovane.session import build_session
from heliovane.sources.archive import ARCHIVE_URL, CALLS_PER_SECOND, remote_archive
from heliovane.sources.inputs import read_site_list
from heliovane.sources.sqlite import read_sqlite
from heliovane.sources.store import WeatherStore

# Exit code for a load that completed but skipped some of its input.
EXIT_PARTIAL_LOAD = 3


def _report_load_result(report: LoadReport) -> int:
    """Print the load counts. Return `EXIT_PARTIAL_LOAD` if there were new failed requests or rejected sites, else 0."""
    counts = report.counts()
    print(json.dumps(counts))
    return (
        EXIT_PARTIAL_LOAD
        if counts["failed_responses"] or counts["refused_sites"]
        else 0
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> int:
    store = WeatherStore(spark, args.store)
    sites = read_site_list(spark, args.sites)
    archive = remote_archive(args.url, calls_per_second=args.rate)
    return _report_load_result(
        sync(
            store, sites, archive, args.start, args.end, args.max_days, tasks=args.tasks
        )
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    responses = (
        spark.read.schema(schemas.RESPONSES)
        .parquet(args.responses)
        .selectExpr(*schemas.RESPONSES.names)
    )
    return _report_load_result(
        ingest(
            WeatherStore(spark, args.store),
            read_site_list(spark, args.sites),
            responses,
        )
    )


def _import_sqlite(spark: SparkSession, args: argparse.Namespace) -> None:
    locations = read_sqlite(spark, args.file, "locations", schemas.LOCATIONS)
    readings = read_sqlite(spark, args.file, "weather_hourly", schemas.READINGS)
    store = migration.import_tables(
        WeatherStore(spark, args.store), locations, readings
    )
    migration.summarize_months(store).orderBy("obs_month").show(args.rows)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    store = WeatherStore.open(spark, args.store)
    for name, report_df in (
        ReportSuite(store.locations.read(), store.readings.read())
        .publish(args.out)
        .items()
    ):
        print(f"{args.out}/{name}: {report_df.count()} rows")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    WeatherStore.open(spark, args.store).register_views()
    spark.sql(args.statement).show(args.rows, truncate=40)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in WeatherStore.open(spark, args.store).tables():
        table.compact(spare_files=2)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = PLANS[args.plan](
        spark, args.data, **({"out_dir": args.out} if args.out else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heliovane", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default as spark-submit has it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print of a result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_store_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("--store", required=True, help="the store's folder")
        command.set_defaults(handler=handler)
        return command

    command = add_store_command(
        "sync",
        _sync,
        "call the archive for what has no good answer yet, and load the answers",
    )
    command.add_argument(
        "--sites", required=True, help="site list as CSV, JSON lines or Parquet"
    )
    command.add_argument(
        "--start", type=date.fromisoformat, default=planning.DEFAULT_START_DATE
    )
    command.add_argument(
        "--end",
        type=date.fromisoformat,
        default=planning.DEFAULT_END_DATE,
        help="included",
    )
    command.add_argument(
        "--max-days",
        type=int,
        help="cut the range into calls of at most this many days",
    )
    command.add_argument(
        "--tasks", type=int, help="tasks that call the archive at the same time"
    )
    command.add_argument(
        "--rate",
        type=float,
        default=CALLS_PER_SECOND,
        help="calls per second, over all tasks",
    )
    command.add_argument("--url", default=ARCHIVE_URL)

    command = add_store_command("ingest", _ingest, "load a log of saved answers")
    command.add_argument(
        "--sites", required=True, help="site list as CSV, JSON lines or Parquet"
    )
    command.add_argument("--responses", required=True, help="call log as Parquet")

    add_store_command(
        "import-sqlite", _import_sqlite, "move a SQLite file's tables into a store"
    ).add_argument("file")
    add_store_command(
        "report", _report, "publish the eight standard reports"
    ).add_argument("--out", required=True)
    add_store_command(
        "sql", _sql, "run Spark SQL on the views locations and weather_hourly"
    ).add_argument("statement")
    add_store_command(
        "compact", _compact, "merge the small files that many small loads have left"
    )

    command = subparsers.add_parser("run", help="run one of the plans")
    command.add_argument("plan", choices=PLANS, metavar="PLAN")
    command.add_argument(
        "--data", required=True, help="a folder of input tables, or a store"
    )
    command.add_argument("--out", help="folder for the tables that the plan writes")
    command.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    command.set_defaults(handler=_run)

    subparsers.add_parser("plans", help="list the plans")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(plan)}" for name, plan in PLANS.items()
            )
        )
        return 0
    if (
        args.command == "run"
        and args.out
        and "out_dir" not in inspect.signature(PLANS[args.plan]).parameters
    ):
        parser.error(f"{args.plan} writes no tables; use --save to keep its result")
    return args.handler(build_session(args.master), args) or 0
