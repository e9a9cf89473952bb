"""Fact table audits: key constraints, revenue accuracy, load latency and daily revenue drops."""

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import money_total, ratio
from tillbook.operators.quality import check_constraints, null_key_groups, revenue_gate
from tillbook.operators.ranking import top_per_group
from tillbook.operators.rollups import (
    agg_daily_sales,
    drop_days_with_null_keys,
    sales_measures,
    totals_from_daily,
)
from tillbook.schemas import DAILY_KEY, MEASURES, MONEY_TOTAL, TOTALS_KEY
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import has_table, is_stored, read_facts, read_table

# Revenue rounded to cents stays within this tolerance of the exact value under either rounding mode.
_ROUNDING_TOLERANCE = Decimal("0.01")
_TOP_LOSSES_PER_DAY = 5


def find_revenue_errors(facts: DataFrame) -> DataFrame:
    """Return the lines whose revenue can't be recomputed (``incomplete``) or is off by over a cent (``mismatch``)."""
    expected = (F.col("quantity") * F.col("unit_price") * (1 - F.col("discount"))).cast(
        "decimal(28,4)"
    )
    error = F.abs(F.col("expected") - F.col("revenue"))
    return (
        facts.select(
            "order_id",
            "order_date",
            "product",
            "quantity",
            "unit_price",
            "discount",
            "revenue",
        )
        .withColumn("expected", expected)
        .withColumn(
            "problem",
            F.when(error.isNull(), "incomplete").when(
                error > _ROUNDING_TOLERANCE, "mismatch"
            ),
        )
        .where(F.col("problem").isNotNull())
    )


def profile_load_delays(facts: DataFrame) -> DataFrame:
    """Return line count, revenue and cumulative share of lines loaded, by month and days from order to load."""
    delay = F.datediff(F.col("loaded_at").cast("date"), "order_date")
    delays = (
        facts.where(F.col("loaded_at").isNotNull())
        .groupBy(month_start().alias("month"), delay.alias("delay_days"))
        .agg(F.count("*").alias("orders"), money_total().alias("revenue"))
    )
    month_window = Window.partitionBy("month")
    cumulative_orders = F.sum("orders").over(month_window.orderBy("delay_days"))
    return delays.withColumn(
        "share_loaded", ratio(cumulative_orders, F.sum("orders").over(month_window))
    )


def explain_revenue_drops(daily_sales: DataFrame) -> DataFrame:
    """Return the region and category pairs with the largest day-over-day loss on each day the gate flags a drop."""
    drop_dates = (
        revenue_gate(daily_sales)
        .where(F.col("status") == "dropped")
        .select("order_date")
    )
    previous_sales = daily_sales.select(
        F.date_add("order_date", 1).alias("order_date"),
        "region",
        "category",
        F.col("revenue").alias("previous"),
    )
    losses = (
        daily_sales.unionByName(previous_sales, allowMissingColumns=True)
        .join(drop_dates, "order_date", "left_semi")
        .groupBy(*DAILY_KEY)
        .agg(
            money_total().alias("revenue"),
            money_total("previous").alias("previous_revenue"),
        )
        .withColumn(
            "change", (F.col("revenue") - F.col("previous_revenue")).cast(MONEY_TOTAL)
        )
        .where(F.col("change") < 0)
    )
    sort_order = ["change", F.asc_nulls_last("region"), F.asc_nulls_last("category")]
    return top_per_group(
        losses, sort_order, ["order_date"], _TOP_LOSSES_PER_DAY
    ).select(
        "order_date",
        "position",
        "region",
        "category",
        "revenue",
        "previous_revenue",
        "change",
    )


def compare_rollup(
    expected: DataFrame, rollup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the dates on which a rollup differs from the ``expected`` fact aggregates, and by how much."""
    signed = expected.withColumn("sign", F.lit(1)).unionByName(
        rollup.withColumn("sign", F.lit(-1))
    )
    diffs = signed.groupBy(*keys).agg(
        *[F.sum(F.col(name) * F.col("sign")).alias(name) for name in MEASURES.names]
    )
    return (
        diffs.where(
            (F.col("orders") != 0) | (F.col("units") != 0) | (F.col("revenue") != 0)
        )
        .groupBy("order_date")
        .agg(
            F.count("*").alias("wrong_groups"),
            F.sum("orders").alias("missing_orders"),
            money_total().alias("missing_revenue"),
        )
    )


def check_rollup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups whose null key would fail a rollup refresh.

    First validates the constraints that every load must satisfy, raising on a violation: fact dates are not null, and
    the keys of both rollups are unique and not null. If ``data_dir`` is a warehouse, its stored rollups are checked.
    """
    daily_sales = materialize(agg_daily_sales(read_facts(spark, data_dir)))
    check_constraints(daily_sales, "fact_sales", ["order_date"], unique=False)
    for name, keys, _, rollup in _iter_rollups(spark, data_dir, daily_sales, is_stored):
        check_constraints(rollup, name, keys)
    return null_key_groups(daily_sales)


def reconcile_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a rollup is out of sync with the fact table because its refresh failed or never ran."""
    daily_sales = materialize(agg_daily_sales(read_facts(spark, data_dir)))
    daily_diffs, totals_diffs = (
        compare_rollup(expected, rollup, keys).select(
            F.lit(name).alias("rollup_table"), "*"
        )
        for name, keys, expected, rollup in _iter_rollups(
            spark, data_dir, daily_sales, has_table
        )
    )
    return daily_diffs.union(totals_diffs)


def revenue_drop_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each calendar day that has no rows or less than half of the previous day's revenue."""
    return revenue_gate(
        materialize(
            read_facts(spark, data_dir).groupBy("order_date").agg(*sales_measures())
        )
    )


def revenue_drop_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the largest contributors to the revenue drop on days that fail the quality gate."""
    return explain_revenue_drops(
        materialize(agg_daily_sales(read_facts(spark, data_dir)))
    )


def audit_stored_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows whose revenue is inconsistent with their quantity, price and discount."""
    return find_revenue_errors(read_facts(spark, data_dir))


def late_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving lines, to choose the lookback window that each run should reprocess."""
    return profile_load_delays(read_facts(spark, data_dir))


def _iter_rollups(
    spark: SparkSession,
    data_dir: str,
    daily_sales: DataFrame,
    table_exists: Callable[[SparkSession, str, str], bool],
) -> Iterator[tuple[str, Sequence[str], DataFrame, DataFrame]]:
    """Yield each rollup's name, key columns, expected aggregates from the facts, and actual rows.

    The actual rows are read from the table if it exists. Otherwise they are the rows that a refresh would write.
    """
    for name, keys, expected in (
        ("agg_daily_sales", DAILY_KEY, daily_sales),
        ("total_daily_sales", TOTALS_KEY, totals_from_daily(daily_sales)),
    ):
        exists = table_exists(spark, data_dir, name)
        yield name, keys, expected, (
            read_table(spark, data_dir, name)
            if exists
            else drop_days_with_null_keys(expected, keys)
        )
