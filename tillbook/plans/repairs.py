"""Repairs to stored facts. Each rewrites only the affected partitions and is safe to interrupt or rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.hashing import fingerprint
from tillbook.operators.cleaning import flag_high_value, stamp_loaded_at
from tillbook.operators.joins import join_back
from tillbook.operators.rollups import sales_measures
from tillbook.plans.loading import open_with_history
from tillbook.plans.rollups import run_pending_refreshes
from tillbook.schemas import (
    DAILY_KEY,
    SALE,
    SALE_COLUMNS,
    TEXT,
    TIMESTAMP,
    UNKNOWN_CATEGORY,
    UNKNOWN_REGION,
    build_schema,
)
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_catalog
from tillbook.sources.warehouse import Warehouse

RESTATED_LINES = build_schema(
    SALE, old_region=TEXT, old_category=TEXT, restated_at=TIMESTAMP
)

_SALE_KEY = ("order_date", "sale")


def find_reloaded_lines(facts_df: DataFrame) -> DataFrame:
    """Return the hash and ``first_load`` of each line inserted by multiple loads. A null ``loaded_at`` sorts last."""
    load_times_df = (
        _with_sale_hash(facts_df)
        .groupBy(*_SALE_KEY)
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
            F.bool_or(F.isnull("loaded_at")).alias("untimed"),
        )
    )
    is_reloaded = (F.col("last_load") > F.col("first_load")) | (
        F.col("untimed") & F.col("first_load").isNotNull()
    )
    return load_times_df.where(is_reloaded).select(*_SALE_KEY, "first_load")


def drop_later_loads(warehouse: Warehouse) -> list[date]:
    """Keep only the first load of each line, including duplicates within that load. Returns the rewritten days."""
    reloaded_df = materialize(
        find_reloaded_lines(warehouse.open_for_writing().facts.read())
    )
    days = distinct_values(reloaded_df, "order_date")
    if days:
        warehouse.owed_refreshes.add(days)
        joined_df = join_back(
            _with_sale_hash(warehouse.facts.read(days)), reloaded_df, _SALE_KEY, "left"
        )
        is_first_load = F.isnull("first_load") | (
            F.col("loaded_at") == F.col("first_load")
        )
        warehouse.fact_rewrites.rewrite(joined_df.where(is_first_load))
    run_pending_refreshes(warehouse)
    return days


def add_high_value_flag(warehouse: Warehouse) -> list[date]:
    """Backfill ``is_high_value``, which new loads already set, on days that lack it. Returns the rewritten days."""
    days = distinct_values(
        warehouse.open_for_writing().facts.read().where(F.isnull("is_high_value")),
        "order_date",
    )
    if days:
        warehouse.fact_rewrites.rewrite(
            flag_high_value(warehouse.facts.read(days)), grouped=True
        )
    return days


def restate_categories(warehouse: Warehouse, catalog_df: DataFrame) -> DataFrame:
    """Update product categories from the catalog and fill null keys. Returns the changed rows with old and new values.

    Changes are appended to ``restated_lines`` before the facts are rewritten, so a retry may record a row twice.
    """
    category_lookup_df = materialize(
        catalog_df.groupBy("product")
        .agg(F.min("category").alias("listed_category"))
        .dropna()
    )

    def restate(facts_df: DataFrame) -> DataFrame:
        return facts_df.join(category_lookup_df, "product", "left").withColumns(
            {
                "old_sale": fingerprint(*SALE_COLUMNS),
                "old_region": F.col("region"),
                "old_category": F.col("category"),
                "region": F.coalesce("region", F.lit(UNKNOWN_REGION)),
                "category": F.coalesce(
                    "listed_category", "category", F.lit(UNKNOWN_CATEGORY)
                ),
            }
        )

    is_changed = F.isnull("old_region") | ~F.col("category").eqNullSafe(
        F.col("old_category")
    )
    timestamped_df = stamp_loaded_at(
        restate(warehouse.open_for_writing().facts.read()).where(is_changed)
    )
    changed_df = materialize(
        timestamped_df.withColumnRenamed("loaded_at", "restated_at").select(
            *RESTATED_LINES.names
        )
    )
    if days := distinct_values(changed_df, "order_date"):
        changed_df.write.parquet(warehouse.path("restated_lines"), mode="append")
        warehouse.owed_refreshes.add(days)
        original_hash = F.coalesce("loaded_as", F.when(is_changed, F.col("old_sale")))
        warehouse.fact_rewrites.rewrite(
            restate(warehouse.facts.read(days)).withColumn("loaded_as", original_hash)
        )
    run_pending_refreshes(warehouse)
    return changed_df


def restate_fact_categories(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Correct stored categories from the catalog and fill null keys, so days with failed rollups appear in reports.

    Returns orders, units, revenue and the ``restated`` row count by date, region and category.
    """
    warehouse = open_with_history(spark, data_dir, location)
    changed_df = restate_categories(warehouse, read_catalog(spark, data_dir))
    restated_counts_df = changed_df.groupBy(*DAILY_KEY).agg(
        F.count("*").alias("restated")
    )
    daily_df = warehouse.facts.read().groupBy(*DAILY_KEY).agg(*sales_measures())
    return daily_df.join(restated_counts_df, list(DAILY_KEY), "left").fillna(
        0, ["restated"]
    )


def remove_double_loads(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Remove duplicate rows inserted by reruns and return the full fact table."""
    warehouse = open_with_history(spark, data_dir, location)
    drop_later_loads(warehouse)
    return warehouse.read_fact()


def _with_sale_hash(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn("sale", fingerprint(*SALE_COLUMNS))
