"""Product analytics: sales rankings, price history and discount performance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import money_total, ratio, total
from tillbook.operators.ranking import with_row_number, top_per_group
from tillbook.operators.reports import TOP_PRODUCTS, sales_by_product
from tillbook.operators.rollups import sales_measures
from tillbook.schemas import DOUBLE, MEASURES, MONEY_TOTAL
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts

_GROSS_TYPE = "decimal(32,2)"


def rank_products(facts: DataFrame) -> DataFrame:
    """Return each product's measures and its ranks by revenue and by units. The null product has no units rank."""
    scores = F.create_map(
        F.lit("revenue"),
        F.col("revenue"),
        F.lit("units"),
        F.col("units").cast(MONEY_TOTAL),
    )
    product_scores = (
        sales_by_product(facts)
        .select("*", F.explode(scores).alias("ranking", "score"))
        .where((F.col("ranking") == "revenue") | F.col("product").isNotNull())
    )
    ranked = with_row_number(
        product_scores,
        [F.desc("score"), F.asc_nulls_last("product")],
        within=["ranking"],
    )

    def rank_by(metric: str) -> Column:
        return (
            F.max(F.when(F.col("ranking") == metric, F.col("position")))
            .cast("int")
            .alias(f"{metric}_rank")
        )

    return ranked.groupBy("product", *MEASURES.names).agg(
        rank_by("revenue"), rank_by("units")
    )


def find_regional_best_sellers(
    facts: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue for each month and region, with their share of that group's revenue."""
    group_keys = ["month", "region"]
    sales = materialize(
        facts.dropna(subset=["region", "product"])
        .groupBy(month_start().alias("month"), "region", "product")
        .agg(total("quantity").alias("units"), money_total().alias("revenue"))
    )
    return (
        top_per_group(sales, [F.desc("revenue"), "product"], group_keys, top_n)
        .join(
            sales.groupBy(*group_keys).agg(F.sum("revenue").alias("market_revenue")),
            group_keys,
        )
        .withColumn("share", ratio(F.col("revenue"), F.col("market_revenue")))
        .select(*group_keys, "position", "product", "units", "revenue", "share")
    )


def build_price_periods(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, starting a new period when a product's most frequent daily price changes."""
    daily_prices = (
        facts.where(F.col("product").isNotNull() & (F.col("unit_price") > 0))
        .groupBy("product", "order_date", "unit_price")
        .count()
        .groupBy("product", "order_date")
        .agg(
            F.min(F.struct(-F.col("count"), "unit_price"))["unit_price"].alias(
                "unit_price"
            ),
            F.sum("count").alias("orders"),
        )
    )
    product_window = Window.partitionBy("product").orderBy("order_date")
    periods = (
        daily_prices.withColumn(
            "changed",
            ~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(product_window)),
        )
        .withColumn("period", F.count_if("changed").over(product_window))
        .groupBy("product", "period", "unit_price")
        .agg(F.min("order_date").alias("valid_from"), F.sum("orders").alias("orders"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("product").orderBy("period")
    )
    return periods.select(
        "product", "valid_from", valid_to.alias("valid_to"), "unit_price", "orders"
    )


def summarize_discounts(facts: DataFrame) -> DataFrame:
    """Aggregate sales measures, gross revenue and total discount amount by category and discount rate."""
    return (
        facts.dropna(subset=["quantity", "unit_price", "revenue"])
        .groupBy("category", "discount")
        .agg(
            *sales_measures(),
            total(F.col("quantity") * F.col("unit_price"), _GROSS_TYPE).alias("gross"),
        )
        .select("category", "discount", "orders", "units", "gross", "revenue")
        .withColumn("given_away", (F.col("gross") - F.col("revenue")).cast(_GROSS_TYPE))
        .withColumn("units_per_order", ratio(F.col("units"), F.col("orders")))
    )


def fit_discount_response(facts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category. Undefined statistics are null."""
    quantity = F.col("quantity").cast(DOUBLE)
    discount = F.col("discount").cast(DOUBLE)

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    return (
        facts.where(
            F.col("category").isNotNull()
            & (F.col("quantity") > 0)
            & F.col("discount").between(0, 1)
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.when(has_variance(discount), F.regr_intercept(quantity, discount)).alias(
                "intercept"
            ),
            F.when(has_variance(discount), F.regr_slope(quantity, discount)).alias(
                "slope"
            ),
            F.when(
                has_variance(discount) & has_variance(quantity),
                F.regr_r2(quantity, discount),
            ).alias("r_squared"),
        )
    )


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products, not only the top ten."""
    return rank_products(read_facts(spark, data_dir))


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue for each region and month."""
    return find_regional_best_sellers(read_facts(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history from its sales."""
    return build_price_periods(read_facts(spark, data_dir))


def discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and discount cost at each discount rate."""
    return summarize_discounts(read_facts(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how order line quantity changes with the discount rate."""
    return fit_discount_response(read_facts(spark, data_dir))
