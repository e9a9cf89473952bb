"""Product recommendations based on each customer's category affinity.

A product's score is the customer's share of purchases in its category, smoothed towards the global share, times the
product's share of that category's buyers. The ranking within a category is the same for all customers, and categories
new to a customer follow the global ranking. A customer's top ten are therefore near the top of a few popularity
lists, and only those candidates are scored.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.analytics.customers import filter_with_customer_id
from tillbook.models.holdout import days_before, last_order_date
from tillbook.operators.joins import join_back
from tillbook.operators.ranking import with_running_totals, top_per_group
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_catalog, read_facts

HOLDOUT_DAYS = 60
RECOMMENDATIONS = 10
# The global prior has the same weight as this many products bought by the customer.
_PRIOR_PSEUDO_COUNT = 2
_ROWS_PER_TASK = 2_000_000


def recommend_new_products(
    facts: DataFrame, catalog: DataFrame, top_n: int = RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top catalog products not bought before the 60-day holdout, flagging holdout hits."""
    is_training = F.col("order_date") <= days_before(
        last_order_date(facts), HOLDOUT_DAYS
    )
    purchases = materialize(
        filter_with_customer_id(facts)
        .groupBy("customer_id", "product")
        .agg(F.bool_or(is_training).alias("owned"))
        .join(catalog, "product")
    )
    popularity_lists = materialize(
        _rank_by_popularity(purchases.where("owned"), catalog)
    )
    num_partitions = _estimate_scoring_tasks(purchases, top_n)
    partitioned = purchases.repartition(num_partitions, "customer_id")
    # Take enough ranks from each list to leave top_n after excluding owned products. Null denotes the global list.
    candidate_ranks = (
        partitioned.where("owned")
        .select(
            "customer_id", F.explode(F.array("category", F.lit(None))).alias("list")
        )
        .groupBy("customer_id", "list")
        .agg(F.count("*").alias("owned_in_list"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("owned_in_list") + top_n))
        )
    )
    affinity_score = F.when(
        F.col("list").isNotNull(), F.col("owned_in_list") * F.col("share")
    ).otherwise(0)
    candidates = join_back(candidate_ranks, popularity_lists, ["list", "place"]).select(
        "customer_id",
        "product",
        (affinity_score + _PRIOR_PSEUDO_COUNT * F.col("overall_share")).alias("score"),
    )
    scored = (
        candidates.unionByName(partitioned.drop("category"), allowMissingColumns=True)
        # A customer has at most three rows per catalog product. Rows only move if the list join required a shuffle.
        .repartition(num_partitions, "customer_id")
        .groupBy("customer_id", "product")
        .agg(F.max("score").alias("score"), F.bool_or("owned").alias("owned"))
        .where(F.col("score").isNotNull() & ~F.col("owned").eqNullSafe(True))
    )
    top_products = top_per_group(
        scored, [F.desc("score"), "product"], ["customer_id"], top_n
    )
    return top_products.select(
        "customer_id", "position", "product", F.col("owned").isNotNull().alias("hit")
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer, evaluated on the latest 60 days."""
    return recommend_new_products(
        read_facts(spark, data_dir), read_catalog(spark, data_dir)
    )


def _estimate_scoring_tasks(purchases: DataFrame, top_n: int) -> int:
    """Return a task count that bounds the rows scored per task, regardless of the number of customers.

    Each purchase yields its own row, one candidate in each of two lists, and up to ``top_n`` more per list.
    """
    max_rows = purchases.count() * (3 + 2 * top_n)
    return max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        ceil(max_rows / _ROWS_PER_TASK),
    )


def _rank_by_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank catalog products by buyer count, with one ``list`` per category and one global list."""
    buyer_counts = catalog.join(
        purchases.groupBy("product").count(), "product", "left"
    ).fillna(0, ["count"])
    entries = buyer_counts.select(
        "product", "count", F.explode(F.array("category", F.lit(None))).alias("list")
    )
    ranked = with_running_totals(
        entries,
        [F.desc("count"), "product"],
        {"products": F.lit(1), "buyers": F.col("count")},
        ["list"],
    )
    share = F.coalesce(F.try_divide("count", "buyers_total"), F.lit(0.0))
    overall_share = F.max(F.when(F.isnull("list"), share)).over(
        Window.partitionBy("product")
    )
    return ranked.select(
        "list",
        F.col("products_so_far").alias("place"),
        "product",
        share.alias("share"),
        overall_share.alias("overall_share"),
    )
