"""Approximate aggregations that use mergeable sketches to avoid shuffling the fact table.

Distinct customers are counted with theta sketches. A union retains the smallest few thousand hashes, so its estimate
does not depend on row order, partitioning or duplicates. It is exact up to 8,192 customers, with about 1% error above.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin, explode_date_range, month_start
from tillbook.schemas import BINARY, DATE, TEXT, build_schema
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts
from tillbook.sources.warehouse import Warehouse

CUSTOMER_SKETCHES_SCHEMA = build_schema(order_date=DATE, region=TEXT, sketch=BINARY)
ROLLING_WINDOWS = (7, 30, 90)
_LOG_SKETCH_SIZE = 13
_REVENUE_PERCENTILES = (25, 50, 75, 99)
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def build_customer_sketches(facts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's customer IDs into a theta ``sketch`` column."""
    return facts.groupBy(*group_keys).agg(
        F.theta_sketch_agg("customer_id", _LOG_SKETCH_SIZE).alias("sketch")
    )


def refresh_customer_sketches(
    warehouse: Warehouse, facts: DataFrame, dates: Collection[date] | None = None
) -> PartitionedTable:
    """Overwrite the sketches per date and region for ``dates`` (all dates if None) and return the table."""
    table = warehouse.table("customer_sketches", CUSTOMER_SKETCHES_SCHEMA, "order_date")
    lines = facts.dropna(subset=["customer_id", "region"])
    lines = lines if dates is None else lines.where(date_isin("order_date", dates))
    table.replace(build_customer_sketches(lines, ["order_date", "region"]), dates)
    return table


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region at daily, monthly and all-time grain by merging daily sketches."""
    periods = F.create_map(
        *(F.lit("day"), F.col("order_date")),
        *(F.lit("month"), month_start()),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select(F.explode(periods).alias("grain", "period"), "region", "sketch")
        .groupBy("grain", "period", "region")
        .agg(_estimate_distinct_customers(F.col("sketch")).alias("customers"))
    )


def estimate_rolling_customers(
    sketches: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Estimate distinct customers over trailing N-day windows for every day in the sketches' date range."""
    order_date = F.col("order_date")
    date_bounds = sketches.agg(
        F.min(order_date).alias("first"), F.max(order_date).alias("last")
    )
    date_spine = date_bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("order_date")
    )
    exploded = sketches.select(
        "sketch",
        order_date,
        F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))).alias("age"),
    )
    rolling_counts = exploded.groupBy(
        F.date_add(order_date, F.col("age")).alias("order_date")
    ).agg(
        *[
            _estimate_distinct_customers(
                F.when(F.col("age") < days, F.col("sketch"))
            ).alias(str(days))
            for days in windows
        ]
    )
    return (
        date_spine.join(rolling_counts, "order_date", "left")
        .unpivot(
            "order_date", [str(days) for days in windows], "window_days", "customers"
        )
        .withColumn("window_days", F.col("window_days").cast("int"))
        .fillna(0, ["customers"])
    )


def estimate_revenue_quantiles(facts: DataFrame) -> DataFrame:
    """Return line counts and approximate revenue quantiles per month and category, ignoring null revenue.

    Each quantile is an observed value, never an interpolated one.
    """
    quantiles = F.percentile_approx(
        "revenue",
        [percent / 100 for percent in _REVENUE_PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    return (
        facts.where(F.col("revenue").isNotNull())
        .groupBy(month_start().alias("month"), "category")
        .agg(
            F.count("*").alias("orders"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(_REVENUE_PERCENTILES)
            ],
        )
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Persist daily customer sketches alongside the rollups, then estimate daily, monthly and all-time counts."""
    table = refresh_customer_sketches(
        Warehouse(spark, location), read_facts(spark, data_dir)
    )
    return estimate_customers_per_period(table.read())


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-, 30- and 90-day distinct customer counts for every day."""
    return estimate_rolling_customers(
        materialize(
            build_customer_sketches(read_facts(spark, data_dir), ["order_date"])
        )
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of line revenue, e.g. to choose the high-value threshold."""
    return estimate_revenue_quantiles(read_facts(spark, data_dir))


def _estimate_distinct_customers(sketch: Column) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _LOG_SKETCH_SIZE))
