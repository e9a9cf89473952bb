"""Seed a test warehouse with synthetic daily data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import explode_date_range
from tillbook.functions.money import money_total
from tillbook.operators import generate
from tillbook.plans.backfill import read_stored_measures
from tillbook.plans.daily import run_days
from tillbook.schemas import FIELDS
from tillbook.sources.landing import LandingZone
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_catalog, read_raw_lines
from tillbook.sources.warehouse import Warehouse


def land_generated_days(
    landing: LandingZone,
    volumes_df: DataFrame,
    catalog_df: DataFrame | None,
    seed: int = 0,
) -> list[date]:
    """Write or overwrite a file of synthetic dirty data for each ``ds`` in ``volumes_df`` and return the days."""
    return landing.write(
        generate.generate_messy_lines(volumes_df, catalog_df, seed), grouped=True
    )


def generate_range(
    spark: SparkSession,
    landing_dir: str,
    start: date,
    end: date,
    lines: int = generate.LINES_PER_DAY,
    catalog_df: DataFrame | None = None,
    seed: int = 0,
) -> None:
    """Write ``lines`` synthetic lines per day, plus duplicates, to ``landing_dir``. No-op if ``start`` is after ``end``."""
    if start <= end:
        land_generated_days(
            LandingZone(spark, landing_dir),
            generate.daily_volumes(spark, start, end, lines),
            catalog_df,
            seed,
        )


def derive_daily_volumes(raw_df: DataFrame) -> DataFrame:
    """Count the raw ``lines`` per day, with a lower bound of ``generate.LINES_PER_DAY``."""
    return raw_df.groupBy("ds").agg(
        F.greatest(F.count("*"), F.lit(generate.LINES_PER_DAY)).alias("lines")
    )


def seed_date_range(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land synthetic files matching the real feed's date range, volume and products, and return their lines."""
    source_volumes_df = materialize(
        derive_daily_volumes(read_raw_lines(spark, data_dir))
    )
    bounds_df = source_volumes_df.agg(
        F.min("ds").alias("first"), F.max("ds").alias("last")
    )
    calendar_df = bounds_df.select(
        explode_date_range(F.col("first"), F.col("last")).alias("ds")
    )
    volumes_df = calendar_df.join(source_volumes_df, "ds", "left").fillna(
        generate.LINES_PER_DAY, ["lines"]
    )
    landing = Warehouse(spark, location).landing
    return landing.read_back(
        land_generated_days(landing, volumes_df, read_catalog(spark, data_dir))
    ).select("ds", *FIELDS)


def seed_and_load_days(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the daily pipeline end to end in a test warehouse, using synthetic data at the real feed's volume.

    Returns, per day, the landed line counts, the loaded row count and the revenue in each of the three tables.
    """
    warehouse = Warehouse(spark, location)
    volumes_df = materialize(derive_daily_volumes(read_raw_lines(spark, data_dir)))
    days = land_generated_days(
        warehouse.landing, volumes_df, read_catalog(spark, data_dir)
    )
    run_days(warehouse, days)

    def sum_revenue_by_day(rollup_df: DataFrame, revenue_col: str) -> DataFrame:
        return rollup_df.groupBy(F.col("order_date").alias("ds")).agg(
            money_total().alias(revenue_col)
        )

    line_counts_df = warehouse.landing.read_back(days).groupBy("ds", *FIELDS).count()
    return (
        line_counts_df.groupBy("ds")
        .agg(F.sum("count").alias("raw_lines"), F.count("*").alias("distinct_lines"))
        .join(read_stored_measures(warehouse, days).drop("units"), "ds", "left")
        .join(
            sum_revenue_by_day(warehouse.daily.read(days), "rollup_revenue"),
            "ds",
            "left",
        )
        .join(
            sum_revenue_by_day(warehouse.totals.read(days), "totals_revenue"),
            "ds",
            "left",
        )
        .fillna(0)
    )
