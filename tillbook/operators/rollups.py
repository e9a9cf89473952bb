"""Fact table aggregations. ``orders`` counts order lines, not distinct order IDs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import date_literal, month_start
from tillbook.functions.money import money_total, total
from tillbook.schemas import DAILY_KEY, TOTALS_KEY


def sales_measures() -> list[Column]:
    """Return aggregate expressions for orders, units and revenue over sales lines."""
    return [
        F.count("*").alias("orders"),
        total("quantity").alias("units"),
        money_total().alias("revenue"),
    ]


def rollup_measures() -> list[Column]:
    """Return aggregate expressions for orders, units and revenue over rollup rows."""
    return [
        total("orders").alias("orders"),
        total("units").alias("units"),
        money_total().alias("revenue"),
    ]


def select_day(df: DataFrame, day: date) -> DataFrame:
    """Filter to one order date. On a stored table, all other partitions are pruned."""
    return df.where(F.col("order_date") == date_literal(day))


def agg_daily_sales(facts_df: DataFrame) -> DataFrame:
    """Aggregate sales by date, region and category. Null keys form their own groups."""
    return facts_df.groupBy(*DAILY_KEY).agg(*sales_measures())


def total_daily_sales(facts_df: DataFrame) -> DataFrame:
    """Aggregate sales by date and region. Null keys form their own groups."""
    return facts_df.groupBy(*TOTALS_KEY).agg(*sales_measures())


def totals_from_daily(daily_df: DataFrame) -> DataFrame:
    """Derive ``total_daily_sales`` from the output of ``agg_daily_sales`` to avoid rescanning the fact table."""
    return daily_df.groupBy(*TOTALS_KEY).agg(*rollup_measures())


def agg_monthly_sales(daily_df: DataFrame) -> DataFrame:
    """Aggregate the daily rollup by month, region and category, including the number of days with sales."""
    return daily_df.groupBy(month_start().alias("month"), "region", "category").agg(
        *rollup_measures(), F.count("*").alias("days")
    )


def has_null(*keys: str) -> Column:
    """Return a predicate that is true when any key column is null."""
    return F.array_contains(F.array(*[F.isnull(name) for name in keys]), True)


def drop_days_with_null_keys(
    rollup_df: DataFrame, keys: Sequence[str] = DAILY_KEY
) -> DataFrame:
    """Drop all rows for any date that has a null key, matching what a stored rollup would contain."""
    day_has_null_key = F.bool_or(has_null(*keys)).over(Window.partitionBy("order_date"))
    return (
        rollup_df.withColumn("blocked", day_has_null_key)
        .where(~F.col("blocked"))
        .drop("blocked")
    )
