"""Report metrics, computed from the daily rollup rather than the fact table where possible."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import format_money, money_total, total
from tillbook.operators.rollups import sales_measures
from tillbook.schemas import CHART_POINTS, MONEY_TOTAL

CHARTS = ("trend", "region", "category", "top_products")
TOP_PRODUCTS = 10


def order_by_date(df: DataFrame) -> DataFrame:
    """Sort by order date, ascending."""
    return df.orderBy("order_date")


def order_by_revenue(df: DataFrame, label_col: str) -> DataFrame:
    """Sort by revenue, ascending, breaking ties by ``label_col``."""
    return df.orderBy("revenue", label_col)


def revenue_trend(daily_df: DataFrame) -> DataFrame:
    """Return revenue per date in chronological order. Dates without sales are not filled in."""
    return order_by_date(_revenue_by(daily_df, "order_date"))


def revenue_by_region(daily_df: DataFrame) -> DataFrame:
    """Return all-time revenue per region, lowest first."""
    return order_by_revenue(_revenue_by(daily_df, "region"), "region")


def revenue_by_category(daily_df: DataFrame) -> DataFrame:
    """Return all-time revenue per category, lowest first."""
    return order_by_revenue(_revenue_by(daily_df, "category"), "category")


def sales_by_product(facts_df: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue per product. Null products form a single group."""
    return facts_df.groupBy("product").agg(*sales_measures())


def quantity_by_product(facts_df: DataFrame) -> DataFrame:
    """Sum units per product, excluding null products."""
    return (
        facts_df.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(total("quantity").alias("units"))
    )


def top_products_by_quantity(
    facts_df: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top non-null products by units sold, breaking ties by name."""
    return (
        quantity_by_product(facts_df).orderBy(F.desc("units"), "product").limit(limit)
    )


def top_products_by_revenue(
    facts_df: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue, breaking ties by name. Null products are ranked as a single group."""
    ranked_df = sales_by_product(facts_df).orderBy(
        F.desc("revenue"), F.asc_nulls_last("product")
    )
    return ranked_df.select("product", "revenue", "units").limit(limit)


def summary_metrics(daily_df: DataFrame) -> DataFrame:
    """Return a single row with ``total_revenue`` and ``days_loaded``."""
    return _revenue_by(daily_df, "order_date").agg(
        money_total().alias("total_revenue"), F.count("*").alias("days_loaded")
    )


def chart_points(daily_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the data points for the four standard charts, numbered in plotting order."""

    def select_points(
        chart: str, df: DataFrame, label_col: str, value_col: str, sort_key: Column
    ) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast(MONEY_TOTAL).alias("value"),
            sort_key.cast(MONEY_TOTAL).alias("rank"),
        )

    chart_dfs = [
        select_points(
            "trend",
            _revenue_by(daily_df, "order_date"),
            "order_date",
            "revenue",
            F.unix_date("order_date"),
        ),
        select_points(
            "region",
            _revenue_by(daily_df, "region"),
            "region",
            "revenue",
            F.col("revenue"),
        ),
        select_points(
            "category",
            _revenue_by(daily_df, "category"),
            "category",
            "revenue",
            F.col("revenue"),
        ),
        select_points(
            "top_products",
            top_products_by_quantity(facts_df),
            "product",
            "units",
            -F.col("units"),
        ),
    ]
    # Window partitions stay small: a chart has one point per calendar day, region or category.
    position = F.row_number().over(Window.partitionBy("chart").orderBy("rank", "label"))
    return (
        reduce(DataFrame.union, chart_dfs)
        .withColumn("position", position)
        .select(*CHART_POINTS.names)
    )


def analyst_sections(daily_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return top products by revenue, the daily trend and the grand total as sections of one DataFrame."""
    top_products_df = top_products_by_revenue(facts_df).select(
        F.lit("top_products").alias("section"),
        F.col("product").alias("label"),
        "revenue",
        "units",
        (-F.col("revenue")).alias("rank"),
    )
    trend_df = _revenue_by(daily_df, "order_date").select(
        F.lit("trend").alias("section"),
        F.col("order_date").cast("string").alias("label"),
        "revenue",
        F.unix_date("order_date").alias("rank"),
    )
    total_df = summary_metrics(daily_df).select(
        F.lit("total").alias("section"),
        format_money(F.col("total_revenue")).alias("label"),
        F.col("total_revenue").alias("revenue"),
        F.col("days_loaded").alias("days"),
    )
    sections_df = top_products_df.unionByName(trend_df, True).unionByName(
        total_df, True
    )
    # Window partitions stay small: a section has at most one row per calendar day.
    position = F.row_number().over(
        Window.partitionBy("section").orderBy("rank", F.asc_nulls_last("label"))
    )
    return sections_df.select(
        "section", position.alias("position"), "label", "revenue", "units", "days"
    )


def _revenue_by(daily_df: DataFrame, group_col: str) -> DataFrame:
    return daily_df.groupBy(group_col).agg(money_total().alias("revenue"))
