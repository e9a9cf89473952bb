"""Backfill date ranges and resume interrupted backfills."""

from collections.abc import Collection
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin, date_literal, list_days
from tillbook.operators import cleaning
from tillbook.operators.date_formats import DateFormats, infer_formats
from tillbook.operators.quality import Checksum, FileCheck, day_checksums
from tillbook.operators.rollups import sales_measures
from tillbook.plans import loading
from tillbook.plans.outcomes import REFUSED, DayLoadResult, record_outcomes
from tillbook.plans.rollups import refresh_rollups
from tillbook.schemas import DATE, LONG, MEASURES, TEXT, build_schema
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.tables import read_raw_lines
from tillbook.sources.warehouse import Warehouse

COMPLETE = "complete"
MISSING = "missing"
STALE = "stale"


@dataclass(frozen=True)
class ResumedDay:
    """A day's initial state and its stored row counts before and after resuming a backfill."""

    ds: date
    state: str
    rows_before: int
    rows_after: int


def backfill(
    warehouse: Warehouse,
    raw_df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    infer_dates: bool = False,
) -> list[DayLoadResult]:
    """Reload every day from ``start`` to ``end``, which default to the earliest and latest file dates.

    All days share one scan and one write per table, but each has its own load result. A reversed range is a no-op.
    With ``infer_dates``, dates are also parsed using the format inferred for each file.
    """
    if start:
        raw_df = raw_df.where(F.col("ds") >= date_literal(start))
    if end:
        raw_df = raw_df.where(F.col("ds") <= date_literal(end))
    formats = infer_formats(raw_df) if infer_dates else DateFormats()
    checks = loading.check_raw_files(raw_df, formats)
    if checks:
        start = start or checks[0].ds
        end = end or checks[-1].ds
    if not (start and end) or start > end:
        return []
    results = loading.load_and_refresh(
        warehouse, cleaning.clean_sales_with_counts(raw_df, formats), checks
    )
    return record_outcomes(
        warehouse, loading.fill_missing_days(results, list_days(start, end))
    )


def resume_backfill(warehouse: Warehouse, raw_df: DataFrame) -> list[ResumedDay]:
    """Load only the days whose stored rows differ from their source file, then refresh the rollups for all days.

    Progress is derived from the table contents, so it does not matter where the previous run was interrupted.
    """
    checks = loading.check_raw_files(raw_df)
    days = [check.ds for check in checks]
    stored_checksums = day_checksums(warehouse.open_for_writing().facts.read(days))
    days_to_compare = [
        check.ds
        for check in checks
        if check.ds in stored_checksums and not check.refused
    ]
    expected_checksums = day_checksums(
        cleaning.select_loadable_lines(
            cleaning.clean_sales(raw_df.where(date_isin("ds", days_to_compare)))
        )
    )
    states = {
        check.ds: _get_day_state(
            check, stored_checksums.get(check.ds), expected_checksums.get(check.ds)
        )
        for check in checks
    }
    reload_checks = [check for check in checks if states[check.ds] in (MISSING, STALE)]
    loading.replace_fact_days(
        warehouse, cleaning.clean_sales_with_counts(raw_df), reload_checks
    )
    row_counts = refresh_rollups(warehouse, days, together=True).rows
    return [
        ResumedDay(
            day,
            states[day],
            stored_checksums[day].rows if day in stored_checksums else 0,
            row_counts.get(day, 0),
        )
        for day in days
    ]


def read_stored_measures(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Return the current orders, units and revenue per ``ds`` from the fact table."""
    return (
        warehouse.facts.read(days)
        .groupBy(F.col("order_date").alias("ds"))
        .agg(*sales_measures())
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    location: str | None = None,
    infer_dates: bool = False,
) -> DataFrame:
    """Reload a date range from raw lines, defaulting to all days. A failed day does not block the others.

    Returns each calendar day's status and its orders, units and revenue after the load.
    """
    warehouse = loading.open_with_history(spark, data_dir, location)
    results = backfill(
        warehouse, read_raw_lines(spark, data_dir), start, end, infer_dates
    )
    statuses = {result.ds: result.status for result in results}
    return (
        create_local_dataframe(
            spark, statuses.items(), build_schema(ds=DATE, status=TEXT)
        )
        .join(read_stored_measures(warehouse, statuses), "ds", "left")
        .fillna(0, MEASURES.names)
    )


def resume_interrupted_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Resume an interrupted backfill, loading only the days that are missing or differ from their source file.

    Returns each day's initial state (complete, missing, stale or refused) and its row counts before and after.
    """
    resumed_days = resume_backfill(
        loading.open_with_history(spark, data_dir, location),
        read_raw_lines(spark, data_dir),
    )
    return create_local_dataframe(
        spark,
        map(astuple, resumed_days),
        build_schema(ds=DATE, state=TEXT, rows_before=LONG, rows_after=LONG),
    )


def _get_day_state(
    check: FileCheck, stored: Checksum | None, expected: Checksum | None
) -> str:
    if check.refused:
        return REFUSED
    if stored is None:
        return MISSING if check.loadable else COMPLETE
    return COMPLETE if stored == expected else STALE
