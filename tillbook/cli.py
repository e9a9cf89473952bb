"""Command-line interface. Commands exit with status 1 if a day is not loaded or a data quality check fails."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import DataQualityError
from tillbook.functions.dates import list_days
from tillbook.functions.encodings import build_decoding_table
from tillbook.jobs import discover_jobs
from tillbook.operators.generate import LINES_PER_DAY
from tillbook.plans import (
    compaction,
    daily,
    importing,
    publishing,
    repairs,
    reports,
    rollup_repair,
    rollups,
    salvage,
    seeding,
)
from tillbook.plans.outcomes import OK, DayLoadResult, get_latest_load_results, utc_now
from tillbook.session import build_session
from tillbook.sources.database import Database
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Database credentials are read from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {"user": "TILLBOOK_DB_USER", "password": "TILLBOOK_DB_PASSWORD"}
_JOB_OPTIONS = (
    "location",
    "url",
    "files_per_batch",
    "day",
    "start",
    "end",
    "date_patterns",
    "infer_dates",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    if args.command is _cmd_list_jobs:
        return _cmd_list_jobs()
    try:
        return args.command(spark or build_session(args.master), args) or 0
    except DataQualityError as error:
        log.error("%s", error)
        return 1


def _cmd_seed(spark: SparkSession, args: argparse.Namespace) -> None:
    seeding.generate_range(
        spark,
        args.folder,
        args.start,
        args.end or args.start,
        args.rows,
        seed=args.seed,
    )


def _open_warehouse_with_landing(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    quiet_period = timedelta(seconds=args.quiet_seconds)
    options = {
        "fallback_encoding": args.fallback_encoding,
        "audit_first": args.audit_first,
    }
    return Warehouse(
        spark,
        args.warehouse,
        args.multi_line,
        args.landing,
        args.markers,
        quiet_period,
        **options,
    )


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _open_warehouse_with_landing(spark, args)
    end = args.end or args.start
    if args.generate:
        seeding.generate_range(
            spark, warehouse.landing.path, args.start, end, args.generate
        )
    return _print_outcomes(
        daily.run_days(warehouse, list_days(args.start, end), args.infer_dates)
    )


def _cmd_catch_up(spark: SparkSession, args: argparse.Namespace) -> int:
    return _print_outcomes(
        daily.load_new_days(_open_warehouse_with_landing(spark, args), args.infer_dates)
    )


def _cmd_salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(
        spark,
        args.warehouse,
        landing=args.landing,
        fallback_encoding=args.fallback_encoding,
    )
    report = salvage.salvage_landed_files(warehouse, args.days or None)
    _write_or_show(report.orderBy("ds", "file"), args)


def _print_outcomes(load_results: Sequence[DayLoadResult]) -> int:
    for result in load_results:
        print(result.ds, result.status, result.rows, sep="\t")
    return int(any(result.status != OK for result in load_results))


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse).open_for_writing()
    facts = warehouse.facts.read()
    days = (
        {*args.days, *rollups.get_days_loaded_since(facts, args.since)}
        if args.since
        else args.days or None
    )
    result = rollups.refresh_rollups(warehouse, days)
    rollups.refresh_monthly_rollup(warehouse, facts, days)
    return int(bool(result.failed))


def _cmd_repair_rollups(spark: SparkSession, args: argparse.Namespace) -> int:
    results = rollup_repair.repair_rollups(Warehouse(spark, args.warehouse))
    for name, result in results.items():
        _print_days(result, name)
    return int(any(result.failed for result in results.values()))


def _cmd_import(spark: SparkSession, args: argparse.Namespace) -> int:
    result = importing.import_warehouse(
        Database(spark, args.url, _read_credentials()), Warehouse(spark, args.warehouse)
    )
    _print_days(result)
    return int(bool(result.failed or result.postponed))


def _print_days(result: object, *labels: str) -> None:
    """Print one line per day, with its field name, from a dataclass whose fields are lists of days."""
    for outcome, days in asdict(result).items():
        for day in days:
            print(*labels, day, outcome, sep="\t")


def _cmd_clear(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).clear_day(args.day)


def _cmd_add_flag(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        len(repairs.add_high_value_flag(Warehouse(spark, args.warehouse))),
        "days rewritten",
    )


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for result in compaction.compact_facts(
        Warehouse(spark, args.warehouse), args.target_mb * 2**20
    ):
        print(result.order_date, *result.before, *result.after, sep="\t")


def _cmd_publish(spark: SparkSession, args: argparse.Namespace) -> int:
    facts = Warehouse(spark, args.warehouse).read_fact()
    result = publishing.publish_warehouse(
        Database(spark, args.url, _read_credentials()), facts
    )
    print(len(result.replaced), "days replaced")
    return int(any(result.kept_out.values()))


def _read_credentials() -> dict[str, str]:
    return {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    reports.refresh_standard_report(warehouse, every_day=True)
    print(warehouse.reports.path)


def _cmd_adhoc(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.warehouse.startswith("jdbc:"):
        sections = publishing.adhoc_report_from(
            Database(spark, args.warehouse, _read_credentials())
        )
    else:
        sections = reports.adhoc_report(
            spark, Warehouse(spark, args.warehouse).create_tables().location
        )
    if sections.isEmpty():
        print("The warehouse is empty; run a day first.")
    else:
        _write_or_show(sections.orderBy("section", "position"), args)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.text, args.database), args)


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - job_params.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    if args.url:
        options["properties"] = _read_credentials()
    warehouse = Warehouse(spark, args.location)
    started_at = utc_now()
    # A dry run gets its scratch warehouse here so that its load results can be read afterwards.
    if "location" in job_params:
        options["location"] = warehouse.location
    _write_or_show(job(spark, args.data, **options), args)
    for result in get_latest_load_results(warehouse, since=started_at):
        result.raise_for_status()


def _cmd_list_jobs() -> int:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=40)


def _validate_single_byte_encoding(name: str) -> str:
    try:
        build_decoding_table(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="A daily sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    def add_date_range_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "start", type=date.fromisoformat, help="the day, or the first of a range"
        )
        subparser.add_argument(
            "end", type=date.fromisoformat, nargs="?", help="the last day of the range"
        )

    def add_output_args(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="otherwise, print this many rows"
        )

    seed_parser = add_command(
        "seed", _cmd_seed, "write made-up, messy day files into a folder", "folder"
    )
    add_date_range_args(seed_parser)
    seed_parser.add_argument(
        "--rows", type=int, default=LINES_PER_DAY, help="lines per day, before copies"
    )
    seed_parser.add_argument("--seed", type=int, default=0)

    run_parser = add_command(
        "run",
        _cmd_run,
        "clean, load, roll up, check and report the landed files of some days",
        "warehouse",
    )
    add_date_range_args(run_parser)
    run_parser.add_argument(
        "--generate",
        type=int,
        metavar="ROWS",
        help="first land made-up files of this many lines",
    )

    catch_up_parser = add_command(
        "catch-up",
        _cmd_catch_up,
        "run the days whose files have landed since the last call",
        "warehouse",
    )
    salvage_parser = add_command(
        "salvage",
        _cmd_salvage,
        "keep the sound records of all landed files, and list the rest",
        "warehouse",
    )
    salvage_parser.add_argument("days", type=date.fromisoformat, nargs="*")
    add_output_args(salvage_parser)
    for subparser in (run_parser, catch_up_parser, salvage_parser):
        subparser.add_argument(
            "--landing",
            help="the folder that day files arrive in; by default <warehouse>/landing",
        )
        subparser.add_argument(
            "--fallback-encoding",
            type=_validate_single_byte_encoding,
            help="read files that are not UTF-8 in this, e.g. cp1252",
        )
    for subparser in (run_parser, catch_up_parser):
        subparser.add_argument(
            "--no-line-breaks",
            "--split-files",
            dest="multi_line",
            action="store_false",
            help="refuse a file with line breaks inside values",
        )
        subparser.add_argument(
            "--no-markers",
            dest="markers",
            action="store_false",
            help="load folders without waiting for _SUCCESS",
        )
        subparser.add_argument(
            "--quiet-seconds",
            type=int,
            default=0,
            help="wait until a delivery without a marker is unchanged this long",
        )
        subparser.add_argument(
            "--infer-dates",
            action="store_true",
            help="work out each delivery's date format",
        )
        subparser.add_argument(
            "--audit-first",
            action="store_true",
            help="count a load in a copy before it replaces any stored day",
        )

    refresh_parser = add_command(
        "refresh",
        _cmd_refresh,
        "recompute the daily and monthly rollups of some days, or all",
        "warehouse",
    )
    refresh_parser.add_argument("days", type=date.fromisoformat, nargs="*")
    refresh_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="the days that got rows from this UTC time on",
    )

    add_command(
        "repair-rollups",
        _cmd_repair_rollups,
        "rewrite the rollup dates that differ from the facts",
        "warehouse",
    )

    clear_parser = add_command(
        "clear",
        _cmd_clear,
        "take a day out of the facts and both daily rollups",
        "warehouse",
    )
    clear_parser.add_argument("day", type=date.fromisoformat)

    add_command(
        "add-flag",
        _cmd_add_flag,
        "fill is_high_value on the days stored without it",
        "warehouse",
    )
    compact_parser = add_command(
        "compact",
        _cmd_compact,
        "merge small fact files, and print each day's before and after",
        "warehouse",
    )
    compact_parser.add_argument(
        "--target-mb",
        type=int,
        default=compaction.TARGET_BYTES // 2**20,
        help="the file size",
    )
    add_command(
        "publish",
        _cmd_publish,
        "bring a SQL database up to date with the facts and rollups",
        "warehouse",
        "url",
    )
    add_command(
        "import",
        _cmd_import,
        "copy the days that changed in a SQL database's fact table",
        "url",
        "warehouse",
    )
    add_command("report", _cmd_report, "rewrite the four chart datasets", "warehouse")
    add_output_args(
        add_command(
            "adhoc",
            _cmd_adhoc,
            "show top products, revenue and trend; also takes a JDBC address",
            "warehouse",
        )
    )

    sql_parser = add_command(
        "sql", _cmd_sql, "run SQL against the warehouse's tables", "warehouse", "text"
    )
    sql_parser.add_argument(
        "--database", help="the catalog database to name the tables in"
    )
    add_output_args(sql_parser)

    add_command("jobs", _cmd_list_jobs, "list the jobs that the job command can run")
    job_parser = add_command(
        "job", _cmd_job, "run a job on a data folder or a warehouse"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data")
    job_parser.add_argument(
        "--warehouse",
        dest="location",
        help="where the job keeps its tables; without it, nothing is kept",
    )
    job_parser.add_argument("--url", help="JDBC address, for the database jobs")
    job_parser.add_argument(
        "--files-per-batch", type=int, help="for the streaming jobs"
    )
    job_parser.add_argument(
        "--date-patterns",
        nargs="+",
        help="further date formats, for repairing refused days",
    )
    job_parser.add_argument(
        "--infer-dates", action="store_true", default=None, help="for a backfill"
    )
    for option in ("--day", "--start", "--end"):
        job_parser.add_argument(
            option,
            type=date.fromisoformat,
            help="for the jobs that run one day or a range",
        )
    add_output_args(job_parser)
    return parser
