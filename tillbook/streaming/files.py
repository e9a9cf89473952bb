"""Streaming ingestion of whole files: CSV uploads and re-sent daily files.

Results depend only on the data received, and each micro-batch processes only the dates it affects.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_total
from tillbook.operators import cleaning
from tillbook.operators.uploads import is_readable, parse_uploads, extract_upload_lines
from tillbook.plans.backfill import read_stored_measures
from tillbook.plans.rollups import Refresh, refresh_rollups
from tillbook.schemas import (
    BINARY,
    BOOLEAN,
    BROKEN_UPLOADS,
    DATE,
    LONG,
    MEASURES,
    MONEY_TOTAL,
    REJECTED_LINES,
    REVENUE,
    SALE,
    TIMESTAMP,
    build_schema,
)
from tillbook.session import cached
from tillbook.sources.partitioned import PartitionedTable, distinct_values
from tillbook.sources.tables import read_table_stream
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.lines import prepare_loadable_lines
from tillbook.streaming.runner import Journal, process_available_batches

log = logging.getLogger(__name__)

# Each day's cutoff is 06:00 on the following day.
DAY_CLOSE_DELAY = timedelta(days=1, hours=6)

_KEYED_SALES = build_schema(SALE, line_key=BINARY)
_DELIVERIES = build_schema(ds=DATE, delivered_at=TIMESTAMP)
_DELIVERED_SALES = build_schema(_KEYED_SALES, delivered_at=TIMESTAMP)
_CLOSING_FILES = build_schema(ds=DATE, file_id=LONG, late=BOOLEAN)
_CLOSING_LINES = build_schema(ds=DATE, line_key=BINARY, revenue=REVENUE, late=BOOLEAN)
_CLOSED_DAYS = build_schema(
    ds=DATE,
    late_files=LONG,
    closed_orders=LONG,
    closed_revenue=MONEY_TOTAL,
    late_orders=LONG,
    late_revenue=MONEY_TOTAL,
)


def load_upload_batch(warehouse: Warehouse, uploads: DataFrame, batch_id: int) -> None:
    """Load a batch of uploads into the fact table and both rollups.

    Malformed files go to ``skipped_uploads``, and valid lines that can't be loaded go to ``skipped_lines``. Only lines
    with new keys are appended, so existing fact files are not rewritten and replaying a batch is idempotent.
    """
    warehouse.open_for_writing()
    skipped_uploads = Journal.of(warehouse, "skipped_uploads", BROKEN_UPLOADS).begin(
        batch_id
    )
    skipped_lines = Journal.of(warehouse, "skipped_lines", REJECTED_LINES).begin(
        batch_id
    )
    is_unloadable = F.col("reason").isin(
        cleaning.UNDATED, cleaning.TOO_LARGE, cleaning.OTHER_DAY
    )
    with cached(parse_uploads(uploads)) as parsed_df:
        raw_df = extract_upload_lines(parsed_df, keep=["ds"])
        days = distinct_values(parsed_df.where(is_readable()), "ds")
        skipped_uploads.append(parsed_df.where(~is_readable()), batch_id)
        skipped_lines.append(
            cleaning.with_rejection_reason(raw_df).where(is_unloadable), batch_id
        )
        lines_df = prepare_loadable_lines(raw_df).select(*_KEYED_SALES.names).distinct()
        new_lines_df = lines_df.join(
            warehouse.facts.read(days), ["order_date", "line_key"], "left_anti"
        )
        warehouse.owed_refreshes.add(days)
        warehouse.facts.append(cleaning.with_load_metadata(new_lines_df))
    _refresh_rollups(warehouse, days)


def close_upload_batch(warehouse: Warehouse, uploads: DataFrame, batch_id: int) -> None:
    """Update ``closed_days`` from a batch of uploads. A line is on time if any file containing it arrived on time."""
    files_journal = Journal.of(warehouse, "closing_files", _CLOSING_FILES).begin(
        batch_id
    )
    lines_journal = Journal.of(warehouse, "closing_lines", _CLOSING_LINES).begin(
        batch_id
    )
    is_late = F.col("late")
    flagged_df = uploads.withColumn(
        "late",
        F.col("arrived_at") > F.col("ds").cast(TIMESTAMP) + F.lit(DAY_CLOSE_DELAY),
    )
    with cached(
        parse_uploads(flagged_df).where(is_readable()).drop("content")
    ) as parsed_df:
        days = distinct_values(parsed_df, "ds")
        files_journal.append(parsed_df, batch_id)
        loadable_df = prepare_loadable_lines(
            extract_upload_lines(parsed_df, keep=["ds", "late"])
        )
        lines_journal.append(
            loadable_df.select(*_CLOSING_LINES.names).distinct(), batch_id
        )
    daily_totals_df = (
        lines_journal.read(days)
        .groupBy("ds", "line_key", "revenue")
        .agg(F.bool_and(is_late).alias("late"))
        .groupBy("ds")
        .agg(
            F.count_if(~is_late).alias("closed_orders"),
            money_total(F.when(~is_late, F.col("revenue"))).alias("closed_revenue"),
            F.count_if(is_late).alias("late_orders"),
            money_total(F.when(is_late, F.col("revenue"))).alias("late_revenue"),
        )
    )
    late_file_counts_df = (
        files_journal.read(days)
        .groupBy("ds")
        .agg(F.count_if(is_late).alias("late_files"))
    )
    _get_closed_days_table(warehouse).write(
        late_file_counts_df.join(daily_totals_df, "ds", "left").fillna(0)
    )


def apply_delivery_batch(
    warehouse: Warehouse, resent: DataFrame, batch_id: int
) -> None:
    """Rebuild the date partitions whose latest delivery has lines in this batch, ignoring lines from older ones."""
    deliveries_journal = Journal.of(warehouse, "deliveries", _DELIVERIES).begin(
        batch_id
    )
    sales_journal = Journal.of(
        warehouse, "delivered_sales", _DELIVERED_SALES, "order_date"
    ).begin(batch_id)
    with cached(resent.select(*_DELIVERIES.names).distinct()) as batch_deliveries_df:
        deliveries_journal.append(batch_deliveries_df, batch_id)
        latest_df = _get_latest_deliveries(
            deliveries_journal.read(distinct_values(batch_deliveries_df, "ds"))
        )
        with cached(
            latest_df.join(batch_deliveries_df, _DELIVERIES.names, "left_semi").drop(
                "deliveries"
            )
        ) as latest_in_batch_df:
            days = distinct_values(latest_in_batch_df, "ds")
            # Small enough to broadcast: there is only one latest delivery per calendar day.
            latest_keys_df = F.broadcast(
                latest_in_batch_df.withColumnRenamed("ds", "order_date")
            )
            lines_df = prepare_loadable_lines(resent).join(
                latest_keys_df, latest_keys_df.columns, "left_semi"
            )
            sales_journal.append(
                lines_df.select(*_DELIVERED_SALES.names).distinct(), batch_id
            )
            facts_df = (
                sales_journal.read(days)
                .join(latest_keys_df, latest_keys_df.columns, "left_semi")
                .distinct()
            )
            warehouse.open_for_writing().owed_refreshes.add(days)
            warehouse.facts.replace(cleaning.with_load_metadata(facts_df), days)
    if empty_days := set(days) - _refresh_rollups(warehouse, days).rows.keys():
        log.warning(
            "The newest delivery loads nothing, so far, for %s",
            ", ".join(map(str, sorted(empty_days))),
        )


def stream_new_day_files(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load CSV uploads as they arrive, including late files and multiple files per day. Return the region totals."""
    warehouse = Warehouse(spark, location)
    uploads = read_table_stream(spark, data_dir, "raw_csv_files", files_per_batch)
    process_available_batches(warehouse, "new_day_files", uploads, load_upload_batch)
    return warehouse.totals.read()


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each day's totals as of its cutoff separately from late adjustments, and return both."""
    warehouse = Warehouse(spark, location)
    uploads = read_table_stream(spark, data_dir, "raw_csv_files", files_per_batch)
    process_available_batches(warehouse, "day_close", uploads, close_upload_batch)
    return _get_closed_days_table(warehouse).read()


def stream_corrected_days(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply re-sent files as they arrive, in any order. Return each day's latest delivery and its loaded measures."""
    warehouse = Warehouse(spark, location)
    resent = read_table_stream(spark, data_dir, "resent_order_lines", files_per_batch)
    process_available_batches(warehouse, "corrected_days", resent, apply_delivery_batch)
    deliveries_journal = Journal.of(warehouse, "deliveries", _DELIVERIES)
    measures_df = read_stored_measures(warehouse, deliveries_journal.table.partitions())
    return (
        _get_latest_deliveries(deliveries_journal.read())
        .join(measures_df, "ds", "left")
        .fillna(0, MEASURES.names)
    )


def _refresh_rollups(warehouse: Warehouse, days: list[date]) -> Refresh:
    """Refresh the rollups, clearing failed dates from the daily rollup so no order-dependent partial totals remain."""
    result = refresh_rollups(warehouse, days)
    warehouse.daily.clear(result.failed)
    return result


def _get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy("ds").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count_distinct("delivered_at").alias("deliveries"),
    )


def _get_closed_days_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.table("closed_days", _CLOSED_DAYS, "ds")
