"""Order-level analytics, which the rollups cannot provide because they count order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import is_high_value, money_total
from tillbook.operators.joins import join_back
from tillbook.operators.ranking import exact_percentiles
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts

# Orders with more products than this are split into blocks of about this size to spread the work across tasks.
PRODUCTS_PER_BLOCK = 200


def compute_order_totals(facts: DataFrame) -> DataFrame:
    """Return one row per order id with its earliest date, line count and total revenue."""
    return (
        facts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("lines"),
            money_total().alias("revenue"),
        )
    )


def summarize_monthly_order_sizes(facts: DataFrame) -> DataFrame:
    """Return each month's order count, line count, exact order value percentiles and high-value order count."""
    value_histogram = materialize(
        compute_order_totals(facts)
        .groupBy(month_start().alias("month"), "revenue")
        .agg(F.count("*").alias("orders"), F.sum("lines").alias("lines"))
    )
    monthly_counts = value_histogram.groupBy("month").agg(
        F.sum("orders").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum(F.col("orders") * is_high_value(F.col("revenue")).cast("int")).alias(
            "high_value"
        ),
    )
    percentiles = exact_percentiles(
        value_histogram, "revenue", [50, 90, 99], ["month"], weight=F.col("orders")
    )
    return monthly_counts.join(percentiles, "month").select(
        "month", "orders", "lines", "p50", "p90", "p99", "high_value"
    )


def find_frequent_product_pairs(
    facts: DataFrame, products_per_block: int = PRODUCTS_PER_BLOCK
) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift.

    To avoid enumerating every pair in every order, this applies prefix filtering, as in set similarity joins:
    each product is first pruned from its own largest order. A pair that shares two orders still shares at least
    one after pruning, while a single oversized order is eliminated entirely. Pruning can remove at most one
    shared order per pair, which is looked up for each candidate and added back afterwards.
    """
    items = materialize(facts.select("order_id", "product").dropna().distinct())
    order_sizes = materialize(items.groupBy("order_id").agg(F.count("*").alias("size")))
    items_with_size = join_back(
        items, order_sizes.where(F.col("size") > 1), ["order_id"], "left"
    )
    product_stats = materialize(
        items_with_size.groupBy("product").agg(
            F.count("*").alias("orders"),
            F.max(F.struct("size", "order_id")).alias("largest"),
        )
    )
    items_with_largest = join_back(
        items_with_size.where(F.col("size") > 1),
        product_stats.drop("orders"),
        ["product"],
    )
    candidates = _count_pairs(
        items_with_largest.where(F.col("order_id") != F.col("largest.order_id")),
        products_per_block,
    )
    lift = (
        F.col("together").cast("double")
        * order_sizes.count()
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return (
        _count_pruned_orders(candidates, product_stats, items)
        .where(F.col("together") >= 2)
        .select(
            "product_a",
            "product_b",
            "together",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order counts and order value percentiles."""
    return summarize_monthly_order_sizes(read_facts(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought together and compute their lift."""
    return find_frequent_product_pairs(read_facts(spark, data_dir))


def _count_pairs(items: DataFrame, products_per_block: int) -> DataFrame:
    """Count the orders in which each product pair co-occurs, grouping by order and block pair to bound group size."""
    num_blocks = F.ceil(F.col("size") / products_per_block)
    low_block = F.least("block", "partner")
    high_block = F.greatest("block", "partner")
    block_pairs = (
        items.withColumn("block", F.pmod(F.xxhash64("product"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy("order_id", low_block.alias("low"), high_block.alias("high"))
        .agg(
            F.collect_list(F.when(F.col("block") == low_block, F.col("product"))).alias(
                "low_products"
            ),
            F.collect_list(
                F.when(F.col("block") == high_block, F.col("product"))
            ).alias("high_products"),
        )
    )
    return (
        block_pairs.withColumn("one", F.explode("low_products"))
        .withColumn("other", F.explode("high_products"))
        .where((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("product_a"),
            F.greatest("one", "other").alias("product_b"),
        )
        .agg(F.count("*").alias("together"))
    )


def _count_pruned_orders(
    pairs: DataFrame, product_stats: DataFrame, items: DataFrame
) -> DataFrame:
    """Join both products' statistics to each pair and add back the shared order removed by pruning, if any.

    That order can only be the smaller of the two products' largest orders, so it is enough to check whether
    it contains the other product.
    """
    for side in "ab":
        side_stats = product_stats.withColumnsRenamed(
            {name: f"{name}_{side}" for name in product_stats.columns}
        )
        pairs = join_back(pairs, side_stats, [f"product_{side}"])
    other_product = F.when(
        F.col("largest_a") <= F.col("largest_b"), F.col("product_b")
    ).otherwise(F.col("product_a"))
    keyed_pairs = pairs.withColumns(
        {
            "order_id": F.least("largest_a", "largest_b")["order_id"],
            "product": other_product,
        }
    )
    largest_orders = product_stats.select(F.col("largest.order_id").alias("order_id"))
    largest_order_items = join_back(
        items, largest_orders, ["order_id"], "left_semi"
    ).withColumn("hidden", F.lit(1))
    joined = join_back(
        keyed_pairs, largest_order_items, ["order_id", "product"], "left"
    )
    return joined.withColumn(
        "together", F.col("together") + F.coalesce("hidden", F.lit(0))
    )
