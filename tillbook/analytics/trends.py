"""Revenue trends. Facts are pre-aggregated by day or month, so window partitions are bounded by the date range."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_date_range, month_index, month_start
from tillbook.functions.money import money_total, ratio
from tillbook.operators.rollups import (
    rollup_measures,
    sales_measures,
    total_daily_sales,
)
from tillbook.schemas import DOUBLE, MONEY_TOTAL
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts

_DASHBOARD_DIMENSIONS = {"m": "month", "r": "region", "c": "category"}
# Each day's weight in the baseline, and the factor above or below the baseline at which its revenue is clamped.
_SMOOTHING_FACTOR = 0.2
_CLAMP_FACTOR = 2


def build_gap_filled_region_trend(daily_totals: DataFrame) -> DataFrame:
    """Gap-fill daily region revenue over the full date range, adding a 7-day moving average and month-to-date total."""
    min_date, max_date = (
        daily_totals.agg(agg_fn("order_date")).scalar() for agg_fn in (F.min, F.max)
    )
    regions = (
        daily_totals.where(F.col("region").isNotNull()).select("region").distinct()
    )
    date_spine = regions.withColumns({"first": min_date, "last": max_date}).select(
        "region", explode_date_range(F.col("first"), F.col("last")).alias("order_date")
    )
    rolling_window = (
        Window.partitionBy("region").orderBy("order_date").rowsBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("region", month_start()).orderBy("order_date")
    return (
        date_spine.unionByName(
            daily_totals.where(F.col("region").isNotNull()), allowMissingColumns=True
        )
        .groupBy("region", "order_date")
        .agg(money_total().alias("revenue"))
        .withColumn(
            "average_7d",
            ratio(
                F.sum("revenue").over(rolling_window), F.count("*").over(rolling_window)
            ),
        )
        .withColumn(
            "month_to_date", F.sum("revenue").over(mtd_window).cast(MONEY_TOTAL)
        )
    )


def compute_category_growth(facts: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue growth against exactly one and twelve calendar months earlier."""
    monthly = (
        facts.where(F.col("category").isNotNull())
        .groupBy("category", month_start().alias("month"))
        .agg(money_total().alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy(month_index("month"))

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(category_window.rangeBetween(-months, -months))

    def growth_rate(base_col: str) -> Column:
        return ratio(F.col("revenue") - F.col(base_col), F.col(base_col))

    lagged = monthly.withColumns(
        {"previous_month": lag_revenue(1), "previous_year": lag_revenue(12)}
    )
    return lagged.withColumns(
        {
            "month_growth": growth_rate("previous_month"),
            "year_growth": growth_rate("previous_year"),
        }
    )


def decompose_monthly_revenue_change(facts: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into six components that sum to it exactly.

    For a product sold in both months, the ``volume`` effect is the change in units at last month's price and
    discount. The remainder is attributed to ``price`` and ``discount``. Products sold in only one of the months are
    ``new_products`` or ``lost_products``. Lines without a product, a price or a positive quantity can't be decomposed,
    so their change is ``unattributed``. The first month is excluded because it has no prior period.
    """
    lines = facts.dropna(subset=["category", "revenue"])
    product = F.when(
        F.col("unit_price").isNotNull() & (F.col("quantity") > 0), F.col("product")
    ).alias("product")
    monthly_sales = materialize(
        lines.groupBy("category", product, month_start().alias("month")).agg(
            F.sum("quantity").alias("units"),
            money_total(F.col("quantity") * F.col("unit_price")).alias("gross"),
            money_total().alias("revenue"),
        )
    )
    previous_sales = monthly_sales.withColumn(
        "month", F.add_months("month", 1)
    ).withColumnsRenamed(
        {name: f"previous_{name}" for name in ("units", "gross", "revenue")}
    )
    min_month, max_month = (
        monthly_sales.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )

    def scale_to_current_units(amount_col: str) -> Column:
        cents = (F.col(amount_col) * 100).cast("decimal(24,0)") * F.col("units").cast(
            "decimal(13,0)"
        )
        # Truncate to whole cents using decimal arithmetic, because ``div`` would silently overflow at 64 bits.
        return (
            (cents - cents % F.col("previous_units")) / F.col("previous_units") / 100
        ).cast(MONEY_TOTAL)

    revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    # Null join keys never match, so each null-product row holds revenue for only one of the two months.
    has_product = F.col("product").isNotNull()
    price_effect = F.col("gross") - scale_to_current_units("previous_gross")
    amounts = {
        "previous_revenue": previous_revenue,
        "volume": scale_to_current_units("previous_revenue") - previous_revenue,
        "price": price_effect,
        "discount": revenue - scale_to_current_units("previous_revenue") - price_effect,
        "new_products": F.when(has_product & previous_revenue.isNull(), revenue),
        "lost_products": F.when(has_product & revenue.isNull(), -previous_revenue),
        "unattributed": F.when(~has_product, F.coalesce(revenue, -previous_revenue)),
        "revenue": revenue,
    }
    return (
        monthly_sales.join(previous_sales, ["category", "product", "month"], "full")
        .where((F.col("month") > min_month) & (F.col("month") <= max_month))
        .groupBy("category", "month")
        .agg(*[money_total(amount).alias(name) for name, amount in amounts.items()])
    )


def compute_smoothed_baseline(daily_totals: DataFrame) -> DataFrame:
    """Compute an outlier-resistant exponential moving average per region, over days with positive revenue.

    Each level depends on the previous one through a clamp, which a window function can't express, so each region's
    days are collected into a sorted array and folded with ``F.aggregate``.
    """
    series = (
        daily_totals.where(F.col("region").isNotNull() & (F.col("revenue") > 0))
        .groupBy("region")
        .agg(
            F.array_sort(F.collect_list(F.struct("order_date", "revenue"))).alias(
                "days"
            )
        )
    )

    def append_next_level(acc: Column, day: Column) -> Column:
        level = F.element_at(acc, -1)
        revenue = day["revenue"].cast(DOUBLE)
        clamped = F.least(
            F.greatest(revenue, level / _CLAMP_FACTOR), level * _CLAMP_FACTOR
        )
        return F.array_append(
            acc,
            F.coalesce(
                (1 - _SMOOTHING_FACTOR) * level + _SMOOTHING_FACTOR * clamped, revenue
            ),
        )

    levels = F.aggregate("days", F.array(F.lit(None).cast(DOUBLE)), append_next_level)
    return (
        series.withColumn("baseline", F.slice(levels, 1, F.size("days")))
        .select("region", F.inline(F.arrays_zip("days", "baseline")))
        .select("region", "days.order_date", "days.revenue", "baseline")
        .withColumn("ratio", ratio(F.col("revenue"), F.col("baseline")))
    )


def build_dashboard_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of sales measures and exact distinct customer counts over month, region and category.

    Facts are pre-aggregated by customer and all three dimensions, because the cube expands its input eightfold.
    """
    customer_sales = facts.groupBy(
        month_start().alias("month"), "region", "category", "customer_id"
    ).agg(*sales_measures())
    grouping_code = F.concat_ws(
        "",
        *[
            F.when(F.grouping(name) == 0, code)
            for code, name in _DASHBOARD_DIMENSIONS.items()
        ],
    )
    cube = customer_sales.cube(*_DASHBOARD_DIMENSIONS.values()).agg(
        *rollup_measures(),
        F.count_distinct("customer_id").alias("customers"),
        grouping_code.alias("letters"),
    )
    level = F.when(F.col("letters") == "", "all").otherwise(F.col("letters"))
    return cube.select(level.alias("level"), "*").drop("letters")


def revenue_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series for each region."""
    return build_gap_filled_region_trend(
        materialize(total_daily_sales(read_facts(spark, data_dir)))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each category."""
    return compute_category_growth(read_facts(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's monthly revenue change to volume, price, discount and product assortment."""
    return decompose_monthly_revenue_change(read_facts(spark, data_dir))


def smoothed_revenue_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline for the revenue quality gate that is more stable than the previous day's revenue."""
    return compute_smoothed_baseline(total_daily_sales(read_facts(spark, data_dir)))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard metrics for every combination of filters."""
    return build_dashboard_cube(read_facts(spark, data_dir))
