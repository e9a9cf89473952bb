"""Reprocess rejected days, quarantining the lines that still can't be loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin
from tillbook.functions.parsing import parse_iso_date
from tillbook.operators import cleaning
from tillbook.operators.quality import count_defects, file_checks
from tillbook.plans.backfill import read_stored_measures
from tillbook.plans.loading import check_raw_files, load_and_refresh, open_with_history
from tillbook.plans.outcomes import record_outcomes
from tillbook.schemas import CLEAN_LINES, MEASURES, TEXT, build_schema
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_raw_lines
from tillbook.sources.warehouse import Warehouse

FALLBACK_DATE_PATTERNS = ("MM/dd/yyyy", "dd.MM.yyyy")
UNREPAIRED_LINES = build_schema(CLEAN_LINES, date_as_sent=TEXT, reason=TEXT)


def repair_rejected_days(
    warehouse: Warehouse,
    raw_df: DataFrame,
    date_patterns: Sequence[str] = FALLBACK_DATE_PATTERNS,
) -> DataFrame:
    """Reparse each rejected file with fallback date patterns and load its loadable lines.

    Days with no loadable lines are unchanged. Valid but unloadable lines overwrite the day's ``unrepaired_lines``.
    Returns line counts by outcome for each rejected day, including how many loaded lines the patterns ``recovered``.
    """
    rejected_days = [check.ds for check in check_raw_files(raw_df) if check.refused]
    deduped_df = cleaning.drop_exact_duplicates(
        cleaning.filter_valid_lines(raw_df.where(date_isin("ds", rejected_days)))
    )
    repaired_df = cleaning.repair_lines(
        deduped_df.withColumn("date_as_sent", F.col("order_date")), date_patterns
    )
    classified_df = materialize(
        repaired_df.withColumn("reason", cleaning.rejection_reason()).select(
            *UNREPAIRED_LINES.names
        )
    )
    reason = F.col("reason")
    is_loadable = F.isnull("reason")
    warehouse.table("unrepaired_lines", UNREPAIRED_LINES, "ds").replace(
        classified_df.where(~is_loadable), rejected_days
    )
    loadable_df = classified_df.where(is_loadable).withColumn("copies", F.lit(1))
    record_outcomes(
        warehouse,
        load_and_refresh(
            warehouse, loadable_df, file_checks(count_defects(loadable_df))
        ),
    )
    rejection_reasons = (cleaning.UNDATED, cleaning.TOO_LARGE, cleaning.OTHER_DAY)
    return classified_df.groupBy("ds").agg(
        *[F.count_if(reason == name).alias(name) for name in rejection_reasons],
        F.count_if(is_loadable).alias("loaded"),
        F.count_if(is_loadable & parse_iso_date(F.col("date_as_sent")).isNull()).alias(
            "recovered"
        ),
    )


def repair_refused_days(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    date_patterns: Sequence[str] = FALLBACK_DATE_PATTERNS,
) -> DataFrame:
    """Reprocess rejected days with fallback date patterns and quarantine the lines that still can't be loaded.

    Returns each rejected day's line counts by outcome, and its stored orders, units and revenue after the repair.
    """
    warehouse = open_with_history(spark, data_dir, location)
    counts_df = materialize(
        repair_rejected_days(warehouse, read_raw_lines(spark, data_dir), date_patterns)
    )
    measures_df = read_stored_measures(warehouse, distinct_values(counts_df, "ds"))
    return counts_df.join(measures_df, "ds", "left").fillna(0, MEASURES.names)
