"""Region imputation for order lines, based on the customer's purchase history.

Each distinct (customer, date, region) counts as one vote, regardless of line count. Votes are weighted by recency.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.customers import is_known_region, filter_with_customer_id
from tillbook.models.holdout import days_before, last_order_date
from tillbook.operators.joins import join_back
from tillbook.operators.ranking import most_frequent
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts

HOLDOUT_DAYS = 28
_HALF_LIFE_DAYS = 120


def predict_regions(facts: DataFrame) -> DataFrame:
    """Predict the region for all lines without a known one, and for labeled lines in the four-week holdout.

    Lines with a new or missing customer fall back to the region with the highest overall vote weight.
    """
    cutoff = days_before(last_order_date(facts), HOLDOUT_DAYS)
    is_training = is_known_region() & (F.col("order_date") <= cutoff)
    # Integer sums don't depend on aggregation order, which keeps ties and reruns deterministic.
    weight = F.ceil(
        1000 * F.pow(0.5, F.datediff(cutoff, "order_date") / _HALF_LIFE_DAYS)
    )
    votes = materialize(
        facts.where(is_training)
        .select("customer_id", "order_date", "region")
        .distinct()
        .groupBy("customer_id", F.col("region").alias("predicted_region"))
        .agg(F.sum(F.greatest(weight, F.lit(1))).alias("weight"))
    )
    customer_regions = materialize(
        most_frequent(
            filter_with_customer_id(votes),
            "predicted_region",
            ["customer_id"],
            F.col("weight"),
        )
    )
    fallback_region = most_frequent(
        votes, "predicted_region", [], F.col("weight")
    ).scalar()
    target_lines = facts.where(~is_training).select(
        "order_id",
        "order_date",
        "customer_id",
        "region",
        is_known_region().alias("held_out"),
    )
    return join_back(
        target_lines, customer_regions, ["customer_id"], "left"
    ).withColumn("predicted_region", F.coalesce("predicted_region", fallback_region))


def predict_unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the region of lines stored without one, so that their revenue can be attributed."""
    return predict_regions(read_facts(spark, data_dir))
