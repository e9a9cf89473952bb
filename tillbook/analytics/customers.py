"""Customer analytics derived from the denormalized fact table. Lines with a null customer id are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_index, month_start
from tillbook.functions.hashing import hash_bucket
from tillbook.functions.money import money_total, ratio
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_back
from tillbook.operators.ranking import (
    exact_percentiles,
    most_frequent,
    with_running_totals,
)
from tillbook.operators.rollups import rollup_measures, sales_measures
from tillbook.schemas import (
    DATE,
    INT,
    LONG,
    MEASURES,
    MONEY_TOTAL,
    TEXT,
    UNKNOWN_REGION,
    build_schema,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts
from tillbook.sources.warehouse import Warehouse

CUSTOMERS_SCHEMA = build_schema(
    build_schema(
        customer_id=LONG,
        customer_name=TEXT,
        region=TEXT,
        first_date=DATE,
        last_date=DATE,
        active_days=LONG,
        longest_gap=INT,
    ),
    MEASURES,
)
# Cumulative revenue percentage at which each tier ends; the remainder is tier C.
_TIER_THRESHOLDS = {"A": 80, "B": 95}
_QUINTILE_PERCENTILES = (20, 40, 60, 80)


def filter_with_customer_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null customer id."""
    return df.where(F.col("customer_id").isNotNull())


def is_known_region() -> Column:
    """Return a predicate that is true when the region is neither null nor ``UNKNOWN_REGION``."""
    return F.coalesce(F.col("region") != UNKNOWN_REGION, F.lit(False))


def summarize_customers(facts: DataFrame) -> DataFrame:
    """Return one row per customer with their latest name, most frequent region, activity and sales measures."""
    lines = filter_with_customer_id(facts)
    # min() on a string column forces a sort aggregate, so pre-aggregate by name with a hash aggregate first.
    daily_by_name = lines.groupBy("customer_id", "order_date", "customer_name").agg(
        *sales_measures()
    )
    daily = daily_by_name.groupBy("customer_id", "order_date").agg(
        F.min("customer_name").alias("name"), *rollup_measures()
    )
    gap_days = F.datediff(
        "order_date",
        F.lag("order_date").over(
            Window.partitionBy("customer_id").orderBy("order_date")
        ),
    )
    activity = (
        daily.withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            F.max_by(
                "name", F.when(F.col("name").isNotNull(), F.col("order_date"))
            ).alias("customer_name"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count("*").alias("active_days"),
            F.max("gap").alias("longest_gap"),
            *rollup_measures(),
        )
    )
    regions = most_frequent(lines.where(is_known_region()), "region", ["customer_id"])
    return activity.join(regions, "customer_id", "left").select(*CUSTOMERS_SCHEMA.names)


def classify_by_revenue(facts: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, highest first, and add their cumulative share and ABC tier."""
    customers = (
        filter_with_customer_id(facts)
        .groupBy("customer_id")
        .agg(money_total().alias("revenue"))
    )
    ranked = with_running_totals(
        customers.where(F.col("revenue") > 0),
        [F.desc("revenue"), "customer_id"],
        {"customers": F.lit(1), "money": F.col("revenue")},
    )
    cumulative_revenue, total_revenue = (
        F.col(name).cast("decimal(30,2)") for name in ("money_so_far", "money_total")
    )
    preceding_revenue = cumulative_revenue - F.col("revenue")
    tier = F.coalesce(
        *[
            F.when(preceding_revenue * 100 < total_revenue * threshold, name)
            for name, threshold in _TIER_THRESHOLDS.items()
        ],
        F.lit("C"),
    )
    return ranked.select(
        "customer_id",
        "revenue",
        F.col("customers_so_far").alias("position"),
        ratio(cumulative_revenue, total_revenue).alias("cumulative_share"),
        tier.alias("tier"),
    )


def summarize_customer_activity(facts: DataFrame) -> DataFrame:
    """Return each customer's recency, active days, line count and revenue.

    Recency is the number of days from the customer's last order to the latest date in ``facts``.
    """
    daily = facts.groupBy("customer_id", "order_date").agg(*sales_measures())
    customers = materialize(
        daily.groupBy("customer_id").agg(
            F.max("order_date").alias("last_date"),
            F.count("*").alias("frequency"),
            *rollup_measures(),
        )
    )
    recency = F.datediff(customers.agg(F.max("last_date")).scalar(), "last_date").alias(
        "recency_days"
    )
    return filter_with_customer_id(customers).select(
        "customer_id", recency, "frequency", "orders", "revenue"
    )


def score_customers(facts: DataFrame) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) quintile scores from 1 (worst) to 5 (best).

    A score is one plus the number of quintile boundaries strictly below the value, so ties get the same score
    and only twelve boundaries are collected to the driver.
    """
    customers = summarize_customer_activity(facts).drop("orders")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("revenue"),
    }
    metric_values = customers.select(
        *[metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items()]
    )
    quintiles = exact_percentiles(
        metric_values.unpivot([], list(metrics), "score", "merit"),
        "merit",
        _QUINTILE_PERCENTILES,
        ["score"],
    )
    boundaries = {name: cutoffs for name, *cutoffs in quintiles.collect()}
    return customers.withColumns(
        {
            name: sum(
                ((metric > cutoff).cast("int") for cutoff in boundaries.get(name, ())),
                F.lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Return active customers, revenue and retention by first-purchase month and months since.

    Months without activity are zero-filled.
    """
    customer_months = (
        filter_with_customer_id(facts)
        .groupBy("customer_id", month_start().alias("month"))
        .agg(money_total().alias("revenue"))
    )
    cohort_months = materialize(
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), money_total().alias("revenue"))
        .withColumn("months_since", month_index("month") - month_index("cohort"))
    )
    cohorts = cohort_months.where(F.col("months_since") == 0).select(
        "cohort",
        F.col("active").alias("cohort_size"),
        (
            cohort_months.agg(F.max(month_index("month"))).scalar()
            - month_index("cohort")
        ).alias("age"),
    )
    return (
        cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
        .join(cohort_months, ["cohort", "months_since"], "left")
        .select("cohort", "months_since", "cohort_size", "active", "revenue")
        .fillna(0, ["active", "revenue"])
        .withColumn("retention", ratio(F.col("active"), F.col("cohort_size")))
    )


def group_linked_accounts(facts: DataFrame) -> DataFrame:
    """Assign each account to the connected component of accounts linked to it through shared orders.

    Each account on an order is linked only to that order's minimum customer id, which keeps the number of
    edges linear in the number of accounts on the order.
    """
    lines = filter_with_customer_id(facts)
    order_accounts = lines.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id"
    )
    shared_orders = materialize(
        order_accounts.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .where(F.col("least") < F.col("greatest"))
    )
    components = connected_components(
        join_back(order_accounts, shared_orders, ["order_id"]).select(
            "customer_id", "least"
        )
    )
    accounts = materialize(
        lines.groupBy("customer_id")
        .agg(money_total().alias("revenue"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("group_id"),
            "revenue",
        )
    )
    group_totals = accounts.groupBy("group_id").agg(
        F.count("*").alias("accounts"), money_total().alias("group_revenue")
    )
    return join_back(accounts.drop("revenue"), group_totals, ["group_id"])


def customer_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the ``customers`` table from the facts, and return it."""
    table = Warehouse(spark, location).table(
        "customers", build_schema(CUSTOMERS_SCHEMA, bucket=INT), "bucket"
    )
    table.replace(
        summarize_customers(read_facts(spark, data_dir)).withColumn(
            "bucket", hash_bucket("customer_id")
        )
    )
    return table.read().drop("bucket")


def customer_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers into ABC tiers: the top 80% of revenue, the next 15% and the remainder."""
    return classify_by_revenue(read_facts(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return score_customers(read_facts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return compute_cohort_retention(read_facts(spark, data_dir))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share orders and compute each group's total revenue."""
    return group_linked_accounts(read_facts(spark, data_dir))
