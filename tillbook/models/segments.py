"""Customer segmentation: k-means on log-transformed, standardized recency, order line count and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.customers import summarize_customer_activity
from tillbook.sources.tables import read_facts

NUM_SEGMENTS = 5


def assign_segments(facts: DataFrame, seed: int = 1) -> DataFrame:
    """Assign each customer to the nearest of five clusters, numbered in ascending order of revenue."""
    customers = summarize_customer_activity(facts).drop("frequency")
    features = [
        F.log1p("recency_days"),
        F.log("orders"),
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))),
    ]
    customer_count, *stats = customers.agg(
        F.count("*"),
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    if customer_count == 0:
        return customers.withColumn("segment", F.lit(0))
    scaled = [
        (col - mean) / std if has_variance else F.lit(0.0)
        for col, (mean, std, has_variance) in zip(features, stats)
    ]
    training = customers.select(array_to_vector(F.array(*scaled)).alias("features"))
    centers = (
        KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=60, tol=0.005)
        .fit(training)
        .clusterCenters()
    )
    distances = F.array(
        *[
            _squared_distance(scaled, center)
            for center in sorted(centers, key=lambda c: c[-1])
        ]
    )
    return customers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customers into five segments of similar recency, frequency and spending."""
    return assign_segments(read_facts(spark, data_dir))


def _squared_distance(features: list[Column], center: list[float]) -> Column:
    return sum(
        (
            (feature - float(coordinate)) ** 2
            for feature, coordinate in zip(features, center)
        ),
        F.lit(0.0),
    )
