"""Streaming aggregations over fact rows.

Running totals are kept in Spark's state store, with partial aggregation in each task before the shuffle. Each
micro-batch emits new totals for the keys it updated, and only those rows are written.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.customers import filter_with_customer_id
from tillbook.functions.dates import date_isin, month_start
from tillbook.functions.money import is_high_value, money_total, total
from tillbook.operators.ranking import top_per_group
from tillbook.operators.reports import TOP_PRODUCTS
from tillbook.operators.rollups import sales_measures
from tillbook.schemas import DATE, INT, LONG, MEASURES, MONEY_TOTAL, TEXT, build_schema
from tillbook.session import cached
from tillbook.sources.partitioned import PartitionedTable, distinct_values
from tillbook.sources.tables import read_table_stream
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import ChangeLog, process_available_batches, upsert

WINDOW_DAYS = 7

_CUSTOMER_TOTALS = build_schema(
    build_schema(customer_id=LONG, first_date=DATE, last_date=DATE, active_days=LONG),
    MEASURES,
)
_HIGH_VALUE_ORDERS = build_schema(
    order_id=TEXT, order_date=DATE, lines=LONG, revenue=MONEY_TOTAL
)
_DAILY_UNITS = build_schema(order_date=DATE, product=TEXT, units=LONG, month=DATE)
_TOP_LISTS = build_schema(
    window_end=DATE, position=INT, product=TEXT, units=LONG, month=DATE
)


def store_customer_totals(
    warehouse: Warehouse, changed: DataFrame, batch_id: int
) -> None:
    """Upsert the changed customers into ``customer_totals``."""
    with cached(changed) as changes_df:
        _get_customer_totals_changelog(warehouse).record(changes_df, batch_id)


def store_high_value_orders(
    warehouse: Warehouse, changed: DataFrame, batch_id: int
) -> None:
    """Insert, update or delete the changed orders in ``high_value_orders``."""
    with cached(changed) as changes_df:
        _get_high_value_orders_changelog(warehouse).record(changes_df, batch_id)


def store_top_products(warehouse: Warehouse, changed: DataFrame, batch_id: int) -> None:
    """Upsert the changed daily units, then recompute the rankings for every month with an affected window."""
    daily_units_table = warehouse.table("daily_product_units", _DAILY_UNITS, "month")
    with cached(changed.withColumn("month", month_start())) as changes_df:
        days = distinct_values(changes_df, "order_date")
        upsert(
            daily_units_table,
            changes_df,
            ["order_date", "product"],
            {_get_shifted_month(day) for day in days},
            batch_id,
        )
    affected_months = {
        _get_shifted_month(day, offset_days)
        for day in days
        for offset_days in (0, WINDOW_DAYS - 1)
    }
    daily_units_df = daily_units_table.read(
        affected_months | {_get_shifted_month(month, -1) for month in affected_months}
    )
    rankings_df = compute_sliding_top_products(daily_units_df).withColumn(
        "month", month_start("window_end")
    )
    _get_top_lists_table(warehouse).write(
        rankings_df.where(date_isin("month", affected_months))
    )


def compute_sliding_top_products(daily_units_df: DataFrame) -> DataFrame:
    """Return the top products by units sold in each seven-day sliding window, keyed by the window's end date."""
    window_end = F.explode(
        F.sequence("order_date", F.date_add("order_date", WINDOW_DAYS - 1))
    )
    window_units_df = (
        daily_units_df.select(window_end.alias("window_end"), "product", "units")
        .groupBy("window_end", "product")
        .agg(total("units").alias("units"))
    )
    return top_per_group(
        window_units_df, [F.desc("units"), "product"], ["window_end"], TOP_PRODUCTS
    )


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update and return each customer's totals."""
    warehouse = Warehouse(spark, location)
    totals_df = (
        filter_with_customer_id(
            read_table_stream(spark, data_dir, "fact_sales", files_per_batch)
        )
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            # collect_set stays bounded: each customer has at most one entry per calendar day.
            F.size(F.collect_set("order_date")).cast("bigint").alias("active_days"),
            *sales_measures(),
        )
    )
    process_available_batches(
        warehouse, "customer_totals", totals_df, store_customer_totals, mode="update"
    )
    return _get_customer_totals_changelog(warehouse).read()


def stream_high_value_orders(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update and return the orders worth over 1,000, regardless of how far apart their lines arrive."""
    warehouse = Warehouse(spark, location)
    orders_df = (
        read_table_stream(spark, data_dir, "fact_sales", files_per_batch)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("lines"),
            money_total().alias("revenue"),
        )
    )
    process_available_batches(
        warehouse,
        "high_value_orders",
        orders_df,
        store_high_value_orders,
        mode="update",
    )
    return _get_high_value_orders_changelog(warehouse).read()


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update and return the top ten products by units sold in each seven-day sliding window."""
    warehouse = Warehouse(spark, location)
    daily_units_df = (
        read_table_stream(spark, data_dir, "fact_sales", files_per_batch)
        .where(F.col("product").isNotNull())
        .groupBy("order_date", "product")
        .agg(total("quantity").alias("units"))
    )
    process_available_batches(
        warehouse, "top_products", daily_units_df, store_top_products, mode="update"
    )
    return _get_top_lists_table(warehouse).read().drop("month")


def _get_shifted_month(day: date, offset_days: int = 0) -> date:
    """Return the start of the month containing ``day`` plus ``offset_days``, clamped to the supported date range."""
    ordinal = min(
        max(day.toordinal() + offset_days, date.min.toordinal()), date.max.toordinal()
    )
    return date.fromordinal(ordinal).replace(day=1)


def _get_customer_totals_changelog(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog.of(warehouse, "customer_totals", _CUSTOMER_TOTALS, "customer_id")


def _get_high_value_orders_changelog(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog.of(
        warehouse,
        "high_value_orders",
        _HIGH_VALUE_ORDERS,
        "order_id",
        is_high_value(F.col("revenue")),
    )


def _get_top_lists_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.table("top_product_lists", _TOP_LISTS, "month")
