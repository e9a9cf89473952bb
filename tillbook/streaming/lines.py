"""Structured Streaming jobs for raw order lines."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin, date_literal, month_start
from tillbook.functions.parsing import parse_iso_date
from tillbook.operators import cleaning
from tillbook.operators.rollups import agg_daily_sales, rollup_measures
from tillbook.schemas import (
    BINARY,
    BOOLEAN,
    DAILY_KEY,
    DAILY_ROLLUP,
    DATE,
    DOUBLE,
    FIELDS,
    LONG,
    NUMERIC_FIELDS,
    TEXT,
    build_schema,
)
from tillbook.session import cached
from tillbook.sources.partitioned import PartitionedTable, distinct_values
from tillbook.sources.tables import read_table_stream
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Journal, process_available_batches

log = logging.getLogger(__name__)

# Alert threshold per defect type, as a percentage of a day's lines. Set to twice the typical rate.
DEFECT_THRESHOLDS = {"region": 10, "quantity": 20, "unit_price": 6, "order_date": 0}

# Lines with an unparseable date are hashed into this many placeholder date partitions, starting at date.min.
_UNDATED_DAYS = 64

_COUNTED_KEYS = build_schema(order_date=DATE, line_key=BINARY)
_COUNTED_COLUMNS = ("line_key", *DAILY_KEY, "quantity", "revenue")
_DISTINCT_LINES = build_schema(
    **{name: DOUBLE if name in NUMERIC_FIELDS else TEXT for name in FIELDS},
    line_key=BINARY,
    day=DATE,
)
_DEFECTS = build_schema(
    ds=DATE, defect=TEXT, lines=LONG, defective=LONG, alert=BOOLEAN, month=DATE
)


def prepare_loadable_lines(raw: DataFrame) -> DataFrame:
    """Return the loadable lines in the storage schema, with their ``line_key``. Duplicates are retained."""
    return cleaning.select_loadable_lines(
        cleaning.repair_lines(cleaning.with_line_key(cleaning.filter_valid_lines(raw)))
    )


def roll_up_batch(warehouse: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Add a batch's new lines to the daily rollup. Those without a category are counted in ``uncategorized_sales``."""
    keys_journal = Journal.of(
        warehouse, "counted_lines", _COUNTED_KEYS, "order_date"
    ).begin(batch_id)
    sums_journal = Journal.of(
        warehouse, "counted_sums", build_schema(DAILY_ROLLUP, month=DATE), "month"
    ).begin(batch_id)
    with cached(
        prepare_loadable_lines(raw).select(*_COUNTED_COLUMNS).distinct()
    ) as lines:
        days = distinct_values(lines, "order_date")
        with cached(keys_journal.unseen(lines, days, batch_id)) as new_lines:
            sums_journal.append(
                agg_daily_sales(new_lines).withColumn("month", month_start()), batch_id
            )
            keys_journal.append(new_lines, batch_id)
    partial_sums = sums_journal.read({day.replace(day=1) for day in days}).where(
        date_isin("order_date", days)
    )
    with cached(
        partial_sums.groupBy(*DAILY_KEY).agg(*rollup_measures())
    ) as daily_totals:
        warehouse.daily.write(daily_totals.where(F.col("category").isNotNull()))
        uncategorized = daily_totals.where(F.isnull("category"))
        if uncategorized_count := uncategorized.agg(F.sum("orders")).first()[0]:
            table = warehouse.table("uncategorized_sales", DAILY_ROLLUP, "order_date")
            table.write(uncategorized)
            log.warning(
                "%d lines on the days of batch %d have no category; see %s",
                uncategorized_count,
                batch_id,
                table.path,
            )


def pass_on_new_lines(warehouse: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Deduplicate valid lines within and across batches, and append the new ones to ``distinct_lines``."""
    lines = cleaning.with_line_key(
        cleaning.drop_exact_duplicates(cleaning.filter_valid_lines(raw), within=())
    )
    # Duplicates share an order date, so each lookup needs only one partition: that date, or its hash bucket if invalid.
    placeholder_date = F.date_add(
        date_literal(date.min), F.pmod(F.hash("order_date"), _UNDATED_DAYS)
    )
    partition_date = F.coalesce(parse_iso_date(F.col("order_date")), placeholder_date)
    with cached(
        lines.withColumn("day", partition_date).select(*_DISTINCT_LINES.names)
    ) as batch_lines:
        journal = _get_distinct_lines_journal(warehouse).begin(batch_id)
        journal.append(
            journal.unseen(batch_lines, distinct_values(batch_lines, "day"), batch_id),
            batch_id,
        )


def count_line_defects(raw: DataFrame) -> DataFrame:
    """Count total and defective lines per day and defect type, and flag rates above the threshold."""
    defect_conditions = {
        "region": F.isnull("region"),
        "quantity": F.coalesce("quantity", F.lit(0)) <= 0,
        "unit_price": F.isnull("unit_price"),
        "order_date": parse_iso_date(F.col("order_date")).isNull(),
    }
    counts = (
        cleaning.parse_lines(raw)
        .groupBy("ds")
        .agg(
            F.count("*").alias("lines"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ],
        )
    )
    defect_metrics = [
        F.struct(
            F.lit(name).alias("defect"),
            "lines",
            F.col(name).alias("defective"),
            (F.col(name) * 100 > F.col("lines") * threshold).alias("alert"),
        )
        for name, threshold in DEFECT_THRESHOLDS.items()
    ]
    return counts.select("ds", F.inline(F.array(*defect_metrics)))


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update and return the daily rollup, deduplicating raw lines within each day."""
    warehouse = Warehouse(spark, location)
    raw = read_table_stream(spark, data_dir, "raw_order_lines", files_per_batch)
    process_available_batches(warehouse, "daily_rollup", raw, roll_up_batch)
    return warehouse.daily.read()


def stream_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate valid lines across input files without repairing them, and return all lines written so far."""
    warehouse = Warehouse(spark, location)
    raw = read_table_stream(spark, data_dir, "raw_order_lines", files_per_batch)
    process_available_batches(warehouse, "distinct_lines", raw, pass_on_new_lines)
    return _get_distinct_lines_journal(warehouse).read().select(*FIELDS)


def stream_defect_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the daily defect rates and alerts in ``defect_monitor``, and return that table."""

    def write_batch(warehouse: Warehouse, defect_counts: DataFrame, _: int) -> None:
        _get_defect_monitor_table(warehouse).write(
            defect_counts.withColumn("month", month_start("ds"))
        )

    warehouse = Warehouse(spark, location)
    raw = read_table_stream(spark, data_dir, "raw_order_lines", files_per_batch)
    # The state is only a few counts per calendar day, so complete output mode is cheap.
    process_available_batches(
        warehouse,
        "defect_alerts",
        count_line_defects(raw),
        write_batch,
        mode="complete",
    )
    return _get_defect_monitor_table(warehouse).read().drop("month")


def _get_distinct_lines_journal(warehouse: Warehouse) -> Journal:
    return Journal.of(warehouse, "distinct_lines", _DISTINCT_LINES, "day")


def _get_defect_monitor_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.table("defect_monitor", _DEFECTS, "month")
