"""Estimate each product's plausible price range, which the cleaning step does not validate.

Uses iterative sigma clipping: prices more than three standard deviations from the mean are removed until none remain.
The computation runs on a per-product histogram of prices in whole cents, with exact integer arithmetic.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import join_back
from tillbook.schemas import PRICE
from tillbook.sources.scratch import (
    IterationCheckpoint,
    materialize,
    create_scratch_folder,
)
from tillbook.sources.tables import read_facts

_MAX_STDDEVS = 3
_EXACT_INT_TYPE = "decimal(38,0)"


def compute_trimmed_price_ranges(facts: DataFrame) -> DataFrame:
    """Return each product's kept and removed line counts, trimming rounds, and the range and mean of kept prices.

    Histograms stay distributed, and each iteration carries forward only the bins of products that have not converged.
    """
    spark = facts.sparkSession
    priced_lines = facts.where(F.col("product").isNotNull() & (F.col("unit_price") > 0))
    cents = (F.col("unit_price") * 100).cast("bigint").alias("cents")
    checkpoint = IterationCheckpoint()
    moments_dir = create_scratch_folder(spark, "price-ranges")
    bins = checkpoint.advance(
        priced_lines.groupBy("product", cents).agg(F.count("*").alias("lines"))
    )
    line_counts = materialize(
        bins.groupBy("product").agg(F.sum("lines").alias("all_lines"))
    )
    has_outlier = _is_outlier(F.col("low"), F.col("moments")) | _is_outlier(
        F.col("high"), F.col("moments")
    )
    is_inlier = ~_is_outlier(F.col("cents"), F.col("moments"))
    for iteration in count():
        moments = _aggregate_moments(bins).withColumn("goes_on", has_outlier)
        moments.write.parquet(f"{moments_dir}/rounds={iteration}")
        unconverged = (
            spark.read.schema(moments.schema)
            .parquet(f"{moments_dir}/rounds={iteration}")
            .where("goes_on")
        )
        if unconverged.isEmpty():
            break
        inlier_bins = join_back(
            bins, unconverged.select("product", "moments"), ["product"]
        ).where(is_inlier)
        bins = checkpoint.advance(inlier_bins.drop("moments"))

    inlier_count = F.col("moments.n").cast("bigint")
    return (
        spark.read.parquet(moments_dir)
        .where(~F.col("goes_on"))
        .join(line_counts, "product")
        .select(
            "product",
            inlier_count.alias("kept"),
            (F.col("all_lines") - inlier_count).alias("removed"),
            "rounds",
            (F.col("low").cast("decimal(12,0)") / 100).cast(PRICE).alias("low"),
            (F.col("high").cast("decimal(12,0)") / 100).cast(PRICE).alias("high"),
            (F.col("moments.sum").cast("double") / inlier_count / 100).alias(
                "mean_price"
            ),
        )
    )


def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price range after removing outliers."""
    return compute_trimmed_price_ranges(read_facts(spark, data_dir))


def _moment_terms(cents: Column, line_count: Column) -> dict[str, Column]:
    """Return one histogram bin's contribution to the count, sum and sum of squares."""
    frequency = line_count.cast(_EXACT_INT_TYPE)
    return {
        "n": frequency,
        "sum": frequency * cents,
        "squares": frequency * cents * cents,
    }


def _aggregate_moments(bins: DataFrame) -> DataFrame:
    sums = [
        F.sum(term).alias(name)
        for name, term in _moment_terms(F.col("cents"), F.col("lines")).items()
    ]
    return bins.groupBy("product").agg(
        F.struct(*sums).alias("moments"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )


def _is_outlier(cents: Column, moments: Column) -> Column:
    """Check ``(n*x - sum)^2 > 9 * (n*squares - sum^2)``, divided through by ``n`` to stay within 38 digits.

    With ``sum = mean*n + remainder`` in integers, the only fractional term is ``10 * remainder^2 / n``. All other
    terms are integers, so rounding it up doesn't change the comparison.
    """
    n = moments["n"]
    total = moments["sum"]
    squares = moments["squares"]
    max_z_sq = _MAX_STDDEVS**2
    remainder = total % n
    mean = F.call_function("div", total, n)
    fraction_ceil = F.call_function(
        "div", remainder * remainder * (max_z_sq + 1) + n - 1, n
    )
    return (n * cents - total * 2) * cents - squares * max_z_sq + (
        total + remainder
    ) * mean * (max_z_sq + 1) + fraction_ceil > 0
