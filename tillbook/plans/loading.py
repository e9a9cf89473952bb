"""Load daily files into the fact table. Each file overwrites its date partition, so reruns are idempotent."""

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import LoadCountError
from tillbook.functions.dates import date_isin
from tillbook.functions.money import total
from tillbook.operators import cleaning
from tillbook.operators.date_formats import DateFormats
from tillbook.operators.quality import FileCheck, count_defects, file_checks
from tillbook.plans.outcomes import (
    BROKEN,
    EMPTY,
    NO_FILE,
    OK,
    REFUSED,
    ROLLUP_FAILED,
    DayLoadResult,
    record_outcomes,
)
from tillbook.plans.rollups import refresh_rollups
from tillbook.schemas import SALE_COLUMNS
from tillbook.sources.files import EPOCH
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.tables import read_facts, read_raw_lines
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_raw_files(
    raw_df: DataFrame, date_formats: DateFormats = DateFormats()
) -> list[FileCheck]:
    """Run data quality checks on the file for each ``ds`` before anything is written."""
    repaired_df = cleaning.repair_lines(cleaning.parse_lines(raw_df), date_formats)
    return file_checks(count_defects(repaired_df), date_formats.ambiguous)


def replace_fact_days(
    warehouse: Warehouse,
    clean_df: DataFrame,
    checks: Sequence[FileCheck],
    staged: bool = False,
) -> dict[date, int]:
    """Overwrite each accepted day with its loadable lines, even if there are none, and return row counts by day.

    The days are marked as pending a rollup refresh. ``staged`` input is already partitioned by day, so it is written
    without a shuffle. Raises ``LoadCountError`` if the counts observed during the write don't reconcile with the checks.
    """
    accepted_counts = {
        check.ds: check.loadable for check in checks if not check.refused
    }
    expected, written = {
        day: line_count for day, line_count in accepted_counts.items() if line_count
    }, {}
    warehouse.open_for_writing().owed_refreshes.add(accepted_counts)
    if expected:
        lines_df = cleaning.select_loadable_lines(
            clean_df.where(date_isin("ds", expected))
        )
        with warehouse.load_target() as table:
            written = _write_with_count_check(
                table,
                cleaning.with_load_metadata(lines_df),
                expected,
                staged or len(expected) == 1,
            )
    warehouse.facts.clear(accepted_counts.keys() - expected.keys())
    return {day: written.get(day, 0) for day in accepted_counts}


def _write_with_count_check(
    table: PartitionedTable,
    facts_df: DataFrame,
    expected: Mapping[date, int],
    grouped: bool,
) -> Counter:
    """Write the facts, then check that each day got 1 to ``expected`` rows and any ``copies`` sum to the expected total."""
    # With one bin per day, the histogram gives exact daily counts at the cost of one lookup per row.
    day_histogram = F.histogram_numeric(
        F.unix_date("order_date").cast("double"), F.lit(len(expected) + 1)
    ).alias("per_day")
    line_metrics = (
        [total("copies").alias("lines")] if "copies" in facts_df.columns else []
    )
    observed = table.write_observed(facts_df, [day_histogram, *line_metrics], grouped)
    written = Counter()
    for epoch_day, row_count in observed["per_day"] or ():
        written[EPOCH.date() + timedelta(days=round(epoch_day))] += round(row_count)
    if bad_days := [day for day in expected if not 0 < written[day] <= expected[day]]:
        raise LoadCountError(
            f"{written[bad_days[0]]} rows were written for {bad_days[0]}, of {expected[bad_days[0]]} checked lines."
        )
    if line_metrics and observed["lines"] != sum(expected.values()):
        raise LoadCountError(
            f"{observed['lines']} lines were written, but {sum(expected.values())} were checked."
        )
    return written


def load_fact(
    warehouse: Warehouse, clean_df: DataFrame, checks: Sequence[FileCheck]
) -> list[DayLoadResult]:
    """Load the checked days into the fact table only. The next rollup refresh, for any days, picks them up."""
    return _build_outcomes(
        checks, replace_fact_days(warehouse, clean_df, checks), failed_rollups=()
    )


def load_and_refresh(
    warehouse: Warehouse,
    clean_df: DataFrame,
    checks: Sequence[FileCheck],
    *,
    staged: bool = False,
    together: bool = True,
) -> list[DayLoadResult]:
    """Load the checked days with ``replace_fact_days``, then refresh their rollups with ``refresh_rollups``."""
    row_counts = replace_fact_days(warehouse, clean_df, checks, staged)
    return _build_outcomes(
        checks, row_counts, refresh_rollups(warehouse, row_counts, together).failed
    )


def fill_missing_days(
    results: Sequence[DayLoadResult], days: Sequence[date]
) -> list[DayLoadResult]:
    """Return one result for each of ``days``, in order, defaulting to ``NO_FILE``."""
    results_by_day = {result.ds: result for result in results}
    return [results_by_day.get(day, DayLoadResult(day, NO_FILE)) for day in days]


def open_with_history(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    """Open the warehouse at ``location`` and import any missing days from the facts in ``data_dir``."""
    return (
        Warehouse(spark, location)
        .open_for_writing()
        .import_history(read_facts(spark, data_dir))
    )


def load_fact_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each raw day into the fact table, overwriting its partition, and return the full table."""
    warehouse = open_with_history(spark, data_dir, location)
    raw_df = read_raw_lines(spark, data_dir)
    record_outcomes(
        warehouse,
        load_fact(
            warehouse, cleaning.clean_sales_with_counts(raw_df), check_raw_files(raw_df)
        ),
    )
    return warehouse.facts.read().select(*SALE_COLUMNS)


def _build_outcomes(
    checks: Sequence[FileCheck],
    row_counts: Mapping[date, int],
    failed_rollups: Collection[date],
) -> list[DayLoadResult]:
    results = []
    for check in checks:
        if check.refused:
            status = BROKEN if check.broken else REFUSED
        elif not row_counts[check.ds]:
            status = EMPTY
        else:
            status = ROLLUP_FAILED if check.ds in failed_rollups else OK
        result = DayLoadResult(check.ds, status, row_counts.get(check.ds, 0), check)
        log.log(
            logging.INFO if status == OK else logging.WARNING,
            "%s: %s, %d rows loaded; left out: %d dated another day, %d undated, %d too large",
            *(
                check.ds,
                status,
                result.rows,
                check.other_day,
                check.undated,
                check.too_large,
            ),
        )
        if check.ambiguous:
            log.warning(
                "%s: some dates fit day-first and month-first equally well, and were not read",
                check.ds,
            )
        results.append(result)
    return results
