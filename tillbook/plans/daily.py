"""Daily pipeline: stage cleaned lines from landed CSV files, load facts, refresh rollups, check quality and report."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin
from tillbook.operators.date_formats import DateFormats, infer_formats
from tillbook.operators.quality import FileCheck, count_defects, file_checks
from tillbook.operators.rollups import sales_measures
from tillbook.plans.intake import stage_lines
from tillbook.plans.loading import (
    load_and_refresh,
    open_with_history,
    fill_missing_days,
)
from tillbook.plans.outcomes import (
    OK,
    DayLoadResult,
    get_latest_load_results,
    record_outcomes,
)
from tillbook.plans.reports import refresh_standard_report
from tillbook.plans.rollups import run_pending_refreshes
from tillbook.schemas import DAILY_ROLLUP
from tillbook.sources.deliveries import Delivery
from tillbook.sources.landing import LandedDays
from tillbook.sources.tables import read_raw_lines
from tillbook.sources.warehouse import Warehouse


def run_days(
    warehouse: Warehouse, days: Sequence[date], infer_dates: bool = False
) -> list[DayLoadResult]:
    """Run the full pipeline on the given days' landed files, batching all days into the same Spark jobs.

    Days succeed or fail independently. The report is rewritten only if at least one day passes every check. A day
    that loads no rows is still cleared from all three tables; one with a malformed or refused file is left unchanged.
    With ``infer_dates``, dates are also parsed using each delivery's inferred format, unless it is ambiguous.
    """
    return _run_pipeline(
        warehouse, days, warehouse.landing.deliveries(days), infer_dates
    )


def load_new_days(
    warehouse: Warehouse, infer_dates: bool = False
) -> list[DayLoadResult]:
    """Incrementally load the days whose latest complete delivery is unprocessed, and return their results.

    The checkpoint is committed last, so interrupted days are retried. Overwriting a file or adding a part file
    counts as a new delivery.
    """
    checkpoint = warehouse.handled_deliveries
    processed_signatures = checkpoint.signatures()
    deliveries = warehouse.landing.deliveries(handled=processed_signatures)
    # A day missing from the checkpoint may still have a recorded load result; reprocessing it would undo corrections.
    recorded_loads = {
        (result.ds, result.landed_at, result.files)
        for result in get_latest_load_results(warehouse, landed_only=True)
    }
    processed_days = {
        day
        for day, delivery in deliveries.items()
        if (day, delivery.landed_at, len(delivery.names)) in recorded_loads
    }
    checkpoint.commit(
        [deliveries.pop(day) for day in processed_days - processed_signatures.keys()]
    )
    return _run_pipeline(warehouse, list(deliveries), deliveries, infer_dates)


def run_day(
    warehouse: Warehouse, day: date, infer_dates: bool = False
) -> DayLoadResult:
    """Run the full pipeline on one day's landed file."""
    return run_days(warehouse, [day], infer_dates)[0]


def _run_pipeline(
    warehouse: Warehouse,
    days: Sequence[date],
    deliveries: dict[date, Delivery],
    infer_dates: bool,
) -> list[DayLoadResult]:
    results = []
    if deliveries:
        landed = warehouse.landing.read_deliveries(deliveries)
        deliveries, results = landed.deliveries, _load_landed_files(
            warehouse, landed, infer_dates
        )
    run_pending_refreshes(warehouse)
    if any(result.status == OK for result in results):
        refresh_standard_report(warehouse)
    results = [
        replace(
            result,
            landed_at=deliveries[result.ds].landed_at,
            files=len(deliveries[result.ds].names),
        )
        for result in results
    ]
    outcomes = record_outcomes(warehouse, fill_missing_days(results, days))
    warehouse.handled_deliveries.commit(deliveries.values())
    return outcomes


def _load_landed_files(
    warehouse: Warehouse, landed: LandedDays, infer_dates: bool
) -> list[DayLoadResult]:
    formats = infer_formats(landed.lines) if infer_dates else DateFormats()
    staged_df = stage_lines(warehouse, landed.lines, landed.readable, formats)
    checks_by_day = {check.ds: check for check in file_checks(count_defects(staged_df))}
    checks = [
        replace(
            checks_by_day.get(day, FileCheck(day)), ambiguous=day in formats.ambiguous
        )
        for day in landed.readable
    ]
    checks += [FileCheck(day, broken=reason) for day, reason in landed.broken.items()]
    return load_and_refresh(
        warehouse, staged_df.withColumn("copies", F.lit(1)), checks, staged=True
    )


def daily_sales_run(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the full pipeline, from CSV file to report, on one day's raw lines. Defaults to the earliest day.

    Returns orders, units and revenue for every stored date, plus the processed day's rows from both rollups.
    The day's load result is stored in ``day_outcomes``.
    """
    warehouse = open_with_history(spark, data_dir, location)
    raw_df = read_raw_lines(spark, data_dir)
    day = day or raw_df.agg(F.min("ds")).first()[0]
    days = [day] if day else []
    if day:
        warehouse.landing.write(raw_df.where(date_isin("ds", days)), grouped=True)
        run_day(warehouse, day)
    fact_totals_df = warehouse.facts.read().groupBy("order_date").agg(*sales_measures())
    return (
        warehouse.daily.read(days)
        .withColumn("source", F.lit("daily"))
        .unionByName(
            warehouse.totals.read(days).withColumn("source", F.lit("total")),
            allowMissingColumns=True,
        )
        .unionByName(
            fact_totals_df.withColumn("source", F.lit("fact")), allowMissingColumns=True
        )
        .select("source", *DAILY_ROLLUP.names)
    )
