"""Four-week forecast of daily revenue per region: the region's recent level times a global weekday factor.

Both are medians, which minimize absolute error and are robust to sales spikes and failed loads. Weekday seasonality
is shared across regions, because a single region has too few order lines per day to estimate its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_date_range, date_literal
from tillbook.functions.money import money_total
from tillbook.models.holdout import days_before
from tillbook.operators.rollups import total_daily_sales
from tillbook.schemas import DOUBLE
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts

HORIZON_DAYS = 28
MIN_TRAINING_LINES = 100


def backtest_forecast(
    daily_totals: DataFrame, level_days: int = 56, seasonality_days: int = 364
) -> DataFrame:
    """Forecast the last four weeks of regional revenue from earlier data and return forecasts alongside actuals.

    Regional levels use the last ``level_days`` of training data, and weekday factors the last ``seasonality_days``.
    """
    first_date, last_date = daily_totals.agg(
        F.min("order_date"), F.max("order_date")
    ).first()
    cutoff = days_before(last_date, HORIZON_DAYS)
    order_date = F.col("order_date")
    training = daily_totals.where(order_date <= cutoff)
    weekday_factor = _weekday_factor(
        training.where(order_date > F.date_sub(cutoff, seasonality_days))
    )
    eligible_regions = (
        training.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum("orders").alias("lines"))
        .where(F.col("lines") >= MIN_TRAINING_LINES)
    )
    start_date = F.greatest(
        F.date_sub(cutoff, level_days - 1), date_literal(first_date)
    )
    series = (
        eligible_regions.select(
            "region",
            explode_date_range(start_date, date_literal(last_date)).alias("order_date"),
        )
        .join(daily_totals, ["region", "order_date"], "left")
        .fillna(0, ["revenue"])
    )
    levels = series.groupBy("region").agg(
        F.median(
            F.when(
                order_date <= cutoff,
                F.try_divide(F.col("revenue").cast(DOUBLE), weekday_factor),
            )
        ).alias("level")
    )
    return (
        series.where(order_date > cutoff)
        .join(levels, "region")
        .withColumn("forecast", F.greatest(F.col("level") * weekday_factor, F.lit(0.0)))
        .select("region", "order_date", F.col("revenue").alias("actual"), "forecast")
    )


def forecast_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's daily revenue four weeks ahead, backtested on the latest four weeks."""
    return backtest_forecast(
        materialize(total_daily_sales(read_facts(spark, data_dir)))
    )


def _weekday_factor(daily_totals: DataFrame) -> Column:
    """Return the median daily revenue for a row's weekday as an unnormalized factor, or 0 if it has no sales."""
    daily_revenue = daily_totals.groupBy("order_date").agg(
        money_total().cast(DOUBLE).alias("revenue")
    )
    medians = dict(
        daily_revenue.groupBy(F.weekday("order_date"))
        .agg(F.median("revenue"))
        .collect()
    )
    return F.get(
        F.lit([max(medians.get(weekday, 0.0), 0.0) for weekday in range(7)]),
        F.weekday("order_date"),
    )
