"""Handle data that arrives after its day was loaded: re-sent files and individual late-arriving lines."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin
from tillbook.functions.hashing import fingerprint, row_hash
from tillbook.functions.money import money_total
from tillbook.operators import cleaning
from tillbook.operators.joins import join_back
from tillbook.operators.quality import FileCheck, count_defects, file_checks
from tillbook.operators.ranking import with_row_number, top_per_group
from tillbook.operators.rollups import total_daily_sales
from tillbook.plans.loading import load_and_refresh, open_with_history
from tillbook.plans.outcomes import DayLoadResult, record_outcomes
from tillbook.plans.rollups import refresh_rollups
from tillbook.schemas import NUMERIC_FIELDS, REJECTED_LINES, SALE_COLUMNS
from tillbook.session import cached
from tillbook.sources.partitioned import distinct_values, task_bytes
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_raw_lines, read_table
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_KEY = ("ds", "delivered_at")

# Approximate in-memory size of a parsed line.
_BYTES_PER_LINE = 256
_NUM_BUCKETS = 16


def apply_deliveries(
    warehouse: Warehouse, raw_df: DataFrame, resent_df: DataFrame
) -> list[DayLoadResult]:
    """Load each day from its latest accepted file: the original in ``raw_df`` or a correction in ``resent_df``.

    Only the selected file is cleaned and written, which gives the same result as loading every version in order.
    """
    versions_df = resent_df.unionByName(raw_df, allowMissingColumns=True)
    defects_df = materialize(_check_deliveries(versions_df))
    is_refused = F.col(cleaning.UNDATED) + F.col(cleaning.TOO_LARGE) > 0
    if refused_days := distinct_values(
        defects_df.where(is_refused & F.col("delivered_at").isNotNull()), "ds"
    ):
        log.warning(
            "A re-sent file was refused for %s", ", ".join(map(str, refused_days))
        )
    selected_df = top_per_group(
        defects_df, [is_refused, F.desc_nulls_last("delivered_at")], ["ds"], 1
    )
    # Small enough to broadcast: one selected delivery per calendar day.
    lines = join_back(
        versions_df,
        F.broadcast(selected_df.select(*DELIVERY_KEY)),
        DELIVERY_KEY,
        "left_semi",
    )
    checks = file_checks(selected_df)
    results = load_and_refresh(
        warehouse,
        _partition_sales_by_day(lines, selected_df, checks),
        checks,
        staged=True,
        together=False,
    )
    return record_outcomes(warehouse, results)


def merge_lines(warehouse: Warehouse, raw_df: DataFrame) -> list[date]:
    """Deduplicate valid lines across files and upsert them into their order date partitions. Return the affected days.

    Merged rows store a hash of the raw line and its earliest file date, so merging is idempotent and
    order-independent. Previously merged lines keep their stored values, restated or not. Each new line replaces
    at most one row that a regular load stored with the same values, and inherits that row's restatement.
    Valid lines that have no date or overflow the fact schema are quarantined in ``unmergeable_lines``.
    """
    warehouse.open_for_writing()
    _quarantine_unloadable_lines(warehouse, raw_df)
    clean_df = cleaning.repair_lines(
        cleaning.with_line_key(cleaning.filter_valid_lines(raw_df))
    )
    loadable_df = cleaning.conform_fact(
        clean_df.where(F.col("order_date").isNotNull() & cleaning.fits_fact_table())
    )
    with cached(
        loadable_df.groupBy("line_key", *SALE_COLUMNS).agg(
            F.min("ds").alias("first_ds")
        )
    ) as lines:
        days = distinct_values(lines, "order_date")
        incoming_df = cleaning.stamp_loaded_at(lines)
        warehouse.owed_refreshes.add(days)
        if warehouse.facts.partitions().intersection(days):
            warehouse.fact_rewrites.rewrite(
                cleaning.flag_high_value(
                    _merge_with_stored(warehouse.facts.read(days), incoming_df)
                )
            )
        else:
            warehouse.facts.write(cleaning.flag_high_value(incoming_df))
    refresh_rollups(warehouse, days)
    return days


def reload_corrected_days(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite each day from its latest usable file, either the original or a later correction.

    Returns orders, units and revenue per date and region for the entire fact table after the reload.
    """
    warehouse = open_with_history(spark, data_dir, location)
    apply_deliveries(
        warehouse,
        read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "resent_order_lines"),
    )
    return total_daily_sales(warehouse.facts.read())


def merge_late_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate lines and merge them into their order date partitions, regardless of which files they arrived in.

    Returns on-time, late and early line counts per order date, along with total and late revenue.
    """
    warehouse = Warehouse(spark, location)
    merge_lines(warehouse, read_raw_lines(spark, data_dir))
    delay_days = F.datediff("first_ds", "order_date")
    return (
        warehouse.facts.read()
        .groupBy("order_date")
        .agg(
            F.count_if(F.coalesce(delay_days, F.lit(0)) == 0).alias("on_time"),
            F.count_if(delay_days > 0).alias("late"),
            F.count_if(delay_days < 0).alias("early"),
            money_total().alias("revenue"),
            money_total(F.when(delay_days > 0, F.col("revenue"))).alias("late_revenue"),
        )
    )


def _check_deliveries(versions_df: DataFrame) -> DataFrame:
    """Run ``count_defects`` per file and estimate ``most_copies``, the highest duplicate count of any valid line.

    Lines are counted in hash buckets. Duplicates share a bucket, so a heavily duplicated line shows up as skew.
    """
    clean_df = cleaning.repair_lines(cleaning.parse_lines(versions_df))
    bucket = F.pmod(row_hash("order_id", *NUMERIC_FIELDS), F.lit(_NUM_BUCKETS))
    buckets_df = count_defects(
        clean_df.withColumn("bucket", bucket), (*DELIVERY_KEY, "bucket")
    )
    count_exprs = [
        F.sum(name).alias(name)
        for name in buckets_df.drop(*DELIVERY_KEY, "bucket").columns
    ]
    valid_count = F.col("loadable") + F.col(cleaning.OTHER_DAY)
    return buckets_df.groupBy(*DELIVERY_KEY).agg(
        *count_exprs,
        (F.max(valid_count) - F.sum(valid_count) / _NUM_BUCKETS).alias("most_copies"),
    )


def _partition_sales_by_day(
    lines: DataFrame, deliveries_df: DataFrame, checks: Sequence[FileCheck]
) -> DataFrame:
    """Run ``clean_sales_with_counts`` on the selected files, reusing the deduplication shuffle to partition by day.

    Duplicates of a single line can overload a task, so skewed days are deduplicated first and then rebalanced.
    """
    valid_counts = {
        check.ds: check.loadable + check.other_day
        for check in checks
        if check.loadable and not check.refused
    }
    if len(valid_counts) <= 1:
        return cleaning.clean_sales_with_counts(lines)
    rows_per_task = task_bytes(lines.sparkSession) // _BYTES_PER_LINE
    skewed_days = valid_counts.keys() & distinct_values(
        deliveries_df.where(F.col("most_copies") > rows_per_task), "ds"
    )
    task_counts = {
        day: -(-count // rows_per_task)
        for day, count in valid_counts.items()
        if day not in skewed_days
    }
    sales_df = cleaning.clean_sales_with_counts(
        lines.where(date_isin("ds", task_counts)), tasks_per_day=task_counts
    )
    if skewed_days:
        return sales_df.union(
            cleaning.clean_sales_with_counts(
                lines.where(date_isin("ds", skewed_days))
            ).hint("rebalance", "ds")
        )
    return sales_df


def _merge_with_stored(stored_df: DataFrame, lines: DataFrame) -> DataFrame:
    has_key = F.col("line_key").isNotNull()
    keyed_df = stored_df.where(has_key).join(
        lines.select("line_key", F.col("first_ds").alias("ds")), "line_key", "left"
    )
    updated_df = keyed_df.withColumn("first_ds", F.least("first_ds", "ds"))
    new_lines_df = lines.join(stored_df.select("line_key"), "line_key", "left_anti")
    unmatched_df = _drop_matched_rows(stored_df.where(~has_key), new_lines_df)
    dfs = (updated_df, _apply_restatements(stored_df, new_lines_df), unmatched_df)
    return reduce(
        DataFrame.union, [df.select(*lines.columns, "loaded_as") for df in dfs]
    )


def _apply_restatements(stored_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Copy the restated region and category to each line that matches a restated row's original values."""
    restated_df = stored_df.where(F.col("loaded_as").isNotNull())
    labels_df = restated_df.groupBy("loaded_as").agg(
        F.min(F.struct("region", "category")).alias("labels")
    )
    joined_df = lines.withColumn("loaded_as", fingerprint(*SALE_COLUMNS)).join(
        labels_df, "loaded_as", "left"
    )
    label_exprs = {
        name: F.coalesce(f"labels.{name}", name) for name in ("region", "category")
    }
    return joined_df.withColumns(
        {
            **label_exprs,
            "loaded_as": F.when(F.col("labels").isNotNull(), F.col("loaded_as")),
        }
    )


def _drop_matched_rows(stored_df: DataFrame, lines: DataFrame) -> DataFrame:
    """For each incoming line, drop one stored row originally loaded with the same values, earliest loaded first."""
    sale_fingerprint = fingerprint(*SALE_COLUMNS).alias("sale")
    incoming_counts_df = materialize(
        lines.groupBy(sale_fingerprint).agg(F.count("*").alias("claims"))
    )
    joined_df = join_back(
        stored_df.withColumn("sale", F.coalesce("loaded_as", sale_fingerprint)),
        incoming_counts_df,
        ["sale"],
        "left",
    )
    matched_df = with_row_number(
        joined_df.where(F.col("claims").isNotNull()), ["loaded_at"], within=["sale"]
    )
    surplus_df = matched_df.where(F.col("position") > F.col("claims")).drop("position")
    return joined_df.where(F.isnull("claims")).unionByName(surplus_df)


def _quarantine_unloadable_lines(warehouse: Warehouse, raw_df: DataFrame) -> None:
    table = warehouse.table("unmergeable_lines", REJECTED_LINES, "ds")
    unloadable_df = cleaning.with_rejection_reason(raw_df).where(
        F.col("reason").isin(cleaning.UNDATED, cleaning.TOO_LARGE)
    )
    table.replace(unloadable_df, distinct_values(raw_df, "ds"))
    if count := table.read().count():
        log.warning(
            "%s holds %d valid lines that are undated or don't fit", table.path, count
        )
