"""Unsupervised anomaly detection that ranks stored order lines for manual review.

Each line has a few features, each conditioned on a context. A feature's surprisal is ``-log2`` of its value's
relative frequency in that context. The anomaly score is their sum, in bits, and the largest term gives the reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.customers import is_known_region
from tillbook.operators.joins import join_back
from tillbook.operators.ranking import with_row_number
from tillbook.schemas import DOUBLE, SALE_COLUMNS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts

_OBSERVATION_KEY = ("context", "value")


def score_lines(facts: DataFrame) -> DataFrame:
    """Return every line with its anomaly ``score`` and the top contributing feature as ``reason``."""
    median_prices = materialize(
        facts.where(F.col("product").isNotNull() & (F.col("unit_price") > 0))
        .groupBy("product")
        .agg(
            F.percentile_approx(F.col("unit_price").cast(DOUBLE), 0.5, 100).alias(
                "usual_price"
            )
        )
    )
    lines = join_back(facts.select(*SALE_COLUMNS), median_prices, ["product"], "left")
    features = _feature_definitions()
    surprisals = _compute_surprisal(lines, features)
    for name, columns in features.items():
        lookup = surprisals.where(F.col("trait") == name).select(
            *_OBSERVATION_KEY, F.col("bits").alias(f"{name}_bits")
        )
        lines = join_back(
            lines.select("*", *columns), lookup, _OBSERVATION_KEY, "left"
        ).drop(*_OBSERVATION_KEY)
    bits = {name: F.coalesce(f"{name}_bits", F.lit(0.0)) for name in features}
    top_feature = F.greatest(
        *[
            F.struct(term.alias("bits"), F.lit(name).alias("trait"))
            for name, term in bits.items()
        ]
    )
    return lines.select(
        *SALE_COLUMNS,
        sum(bits.values()).alias("score"),
        top_feature["trait"].alias("reason"),
    )


def rank_unusual_lines(facts: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank lines by descending score with a 1-based ``position``, optionally limited to the first ``top_n``."""
    scored = score_lines(facts)
    order_by = [F.desc("score"), *SALE_COLUMNS]
    return with_row_number(
        materialize(
            scored if top_n is None else scored.orderBy(*order_by).limit(top_n)
        ),
        order_by,
    )


def detect_unusual_lines(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Rank stored lines by anomaly score for manual review, optionally limited to the first ``top_n``."""
    return rank_unusual_lines(read_facts(spark, data_dir), top_n)


def _compute_surprisal(
    lines: DataFrame, features: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute the surprisal in ``bits`` of each feature value per context, using a single scan for all features."""
    observations = F.array(
        *[
            F.struct(F.lit(name).alias("trait"), *columns)
            for name, columns in features.items()
        ]
    )
    value_counts = materialize(
        lines.select(F.inline(observations))
        .where(F.col("value").isNotNull())
        .groupBy("trait", *_OBSERVATION_KEY)
        .count()
    )
    context_counts = value_counts.groupBy("trait", "context").agg(
        F.sum("count").alias("context_lines")
    )
    bits = F.log2(F.col("context_lines") / F.col("count"))
    return materialize(
        join_back(value_counts, context_counts, ["trait", "context"]).withColumn(
            "bits", bits
        )
    )


def _feature_definitions() -> dict[str, tuple[Column, Column]]:
    """Return each feature's context and value expressions. A null value means the feature doesn't apply to the line."""

    def make_feature(
        value: Column, context: Column | None = None
    ) -> tuple[Column, Column]:
        return F.lit(context).cast("string").alias("context"), value.cast(
            "string"
        ).alias("value")

    def bucketize(amount: Column) -> Column:
        """Bucket by powers of two. Null and non-positive values share one bucket."""
        return F.coalesce(F.round(F.log2(amount)).cast("string"), F.lit("none"))

    has_region_and_customer = is_known_region() & F.col("customer_id").isNotNull()
    return {
        "price": make_feature(
            F.when(
                F.col("product").isNotNull(),
                bucketize(F.col("unit_price") / F.col("usual_price")),
            )
        ),
        "quantity": make_feature(bucketize(F.col("quantity"))),
        "discount": make_feature(
            F.coalesce(F.col("discount").cast("string"), F.lit("none"))
        ),
        "region": make_feature(
            F.when(has_region_and_customer, F.col("region")), F.col("customer_id")
        ),
        "category": make_feature(
            F.when(F.col("product").isNotNull(), F.col("category")), F.col("product")
        ),
    }
