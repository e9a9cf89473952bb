"""Load the warehouse from a normalized order system instead of daily files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.parsing import finite_or_null
from tillbook.operators import cleaning
from tillbook.operators.rollups import agg_daily_sales
from tillbook.plans.rollups import run_pending_refreshes
from tillbook.schemas import SALE_COLUMNS
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse

TABLES = ("lineitem", "orders", "customer", "nation", "region", "part")


def build_order_system_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join valid, deduplicated line items to their order, customer, region and part, and conform to the fact schema.

    There are no broadcast hints: Spark broadcasts the tables it measures as small, and otherwise splits
    partitions with a skewed part, order or customer key across several tasks.
    """
    items_df = (
        tables["lineitem"].where(finite_or_null(F.col("l_quantity")) > 0).distinct()
    )
    parts_df = tables["part"].where(
        F.col("p_type").isNotNull() & finite_or_null(F.col("p_retailprice")).isNotNull()
    )
    customers_df = (
        tables["customer"]
        .join(tables["nation"], F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(tables["region"], F.col("n_regionkey") == F.col("r_regionkey"), "left")
    )
    orders_df = (
        tables["orders"]
        .where(F.col("o_orderdate").isNotNull())
        .join(customers_df, F.col("o_custkey") == F.col("c_custkey"), "left")
    )
    lines_df = (
        items_df.join(parts_df, F.col("l_partkey") == F.col("p_partkey"))
        .join(orders_df, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(
            F.col("l_orderkey").cast("string").alias("order_id"),
            F.col("o_orderdate").cast("date").alias("order_date"),
            F.col("o_custkey").cast("bigint").alias("customer_id"),
            F.col("c_name").alias("customer_name"),
            F.col("r_name").alias("region"),
            F.col("p_type").alias("category"),
            F.col("p_name").alias("product"),
            F.col("l_quantity").alias("quantity"),
            F.col("p_retailprice").alias("unit_price"),
            finite_or_null(F.col("l_discount")).alias("discount"),
        )
    )
    clean_df = (
        lines_df.transform(cleaning.fill_region)
        .transform(cleaning.default_discount)
        .transform(cleaning.net_revenue)
    )
    return cleaning.conform_fact(clean_df.where(cleaning.fits_fact_table())).select(
        *SALE_COLUMNS
    )


def load_from_order_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the entire fact table with the order system's sales and return their daily rollup.

    If the warehouse has stored rollups, they are refreshed for every existing fact partition and every order date.
    """
    warehouse = Warehouse(spark, location).open_for_writing()
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    if warehouse.daily.partitions() or warehouse.totals.partitions():
        order_dates = distinct_values(
            tables["orders"].dropna(subset="o_orderdate"),
            F.col("o_orderdate").cast("date"),
        )
        warehouse.owed_refreshes.add([*warehouse.facts.partitions(), *order_dates])
    warehouse.facts.replace(
        cleaning.with_load_metadata(build_order_system_sales(tables))
    )
    run_pending_refreshes(warehouse)
    return agg_daily_sales(warehouse.facts.read())
