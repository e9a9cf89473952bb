"""Report datasets covering all loaded days, for use with any charting tool."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import EmptyRollupError
from tillbook.operators import reports
from tillbook.operators.quality import check_not_empty
from tillbook.operators.rollups import agg_daily_sales, drop_days_with_null_keys
from tillbook.plans.rollups import refresh_product_units
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import is_stored, read_facts, read_table, get_table_path
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REVENUE_BY_REGION_SQL = (
    "SELECT region, SUM(revenue) AS revenue FROM fact_sales GROUP BY region"
)


def write_standard_report(
    warehouse: Warehouse, daily_df: DataFrame, facts_df: DataFrame
) -> None:
    """Overwrite the four chart datasets in the warehouse's report directory. Raises if the rollup is empty."""
    check_not_empty(daily_df)
    warehouse.reports.replace(reports.chart_points(daily_df, facts_df), reports.CHARTS)


def refresh_standard_report(warehouse: Warehouse, every_day: bool = False) -> None:
    """Write the report from the warehouse's rollups, reading only the facts that changed since the last report."""
    write_standard_report(
        warehouse, warehouse.daily.read(), refresh_product_units(warehouse, every_day)
    )


def standard_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the chart data: revenue by date, region and category, and the top products by units.

    If the rollup is empty, log an error, return an empty DataFrame and leave any existing report in place.
    """
    warehouse = Warehouse(spark, location)
    try:
        write_standard_report(
            warehouse,
            _read_or_compute_daily_rollup(spark, data_dir),
            read_facts(spark, data_dir),
        )
    except EmptyRollupError as error:
        log.error("No report was written. %s", error)
        return warehouse.reports.read([])
    return warehouse.reports.read()


def adhoc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exploratory summary of the warehouse at ``data_dir``, or no rows if it is empty.

    The sections are the top products by revenue, the daily trend, and the total with the number of days loaded.
    """
    daily_df = _read_or_compute_daily_rollup(spark, data_dir)
    sections_df = reports.analyst_sections(daily_df, read_facts(spark, data_dir))
    return sections_df.where(F.lit(not daily_df.isEmpty()))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per loaded day, oldest first."""
    return reports.revenue_trend(_read_or_compute_daily_rollup(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue per region in ascending order."""
    return reports.revenue_by_region(_read_or_compute_daily_rollup(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue per category in ascending order."""
    return reports.revenue_by_category(_read_or_compute_daily_rollup(spark, data_dir))


def top_products_by_quantity(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``count`` products by units sold."""
    return reports.top_products_by_quantity(read_facts(spark, data_dir), count)


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, count: int = reports.TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    return reports.top_products_by_revenue(read_facts(spark, data_dir), count)


def sql_region_revenue(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Expose the warehouse tables to Spark SQL by name and query revenue per region.

    The facts are queried in place. Missing days are imported only if ``location`` already contains facts.
    """
    warehouse = Warehouse(spark, location)
    if warehouse.facts.partitions():
        return warehouse.import_history(read_facts(spark, data_dir)).sql(
            REVENUE_BY_REGION_SQL
        )
    if is_stored(spark, data_dir, "fact_sales"):
        return Warehouse(spark, data_dir).sql(REVENUE_BY_REGION_SQL)
    return warehouse.sql(
        REVENUE_BY_REGION_SQL, facts=get_table_path(spark, data_dir, "fact_sales")
    )


def _read_or_compute_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily rollup, or compute it from the facts if there is none."""
    if is_stored(spark, data_dir, "agg_daily_sales"):
        return read_table(spark, data_dir, "agg_daily_sales")
    return materialize(
        drop_days_with_null_keys(agg_daily_sales(read_facts(spark, data_dir)))
    )
