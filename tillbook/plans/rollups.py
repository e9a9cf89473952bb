"""Keep the rollups in sync with the fact table by recomputing whole days.

Parquet has no primary keys, so keys are validated before each write. A date with a null key fails its refresh and is
reported without blocking other dates. It keeps its existing rollup rows, unless the whole table is rebuilt.

Writes are not atomic across tables, so a job adds its days to the warehouse's ``owed_refreshes`` before changing their
facts. Every refresh of both rollups includes these pending days and clears them only afterwards, so the next job
completes an interrupted refresh even if it has no changes of its own.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin, month_start
from tillbook.functions.money import total
from tillbook.operators import rollups
from tillbook.schemas import (
    DAILY_KEY,
    DATE,
    MONTHLY_ROLLUP,
    PRODUCT_UNITS,
    TEXT,
    TOTALS_KEY,
    build_schema,
)
from tillbook.session import cached
from tillbook.sources.partitioned import PartitionedTable, distinct_values
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.tables import read_facts
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """Result of a refresh: fact row counts by date, and the dates that failed."""

    rows: dict[date, int]
    failed: list[date]

    @property
    def refreshed(self) -> list[date]:
        """The dates that were written."""
        return sorted(self.rows.keys() - set(self.failed))

    def of(self, days: Collection[date] | None) -> "Refresh":
        """Return the result filtered to ``days``, or for all days if ``None``."""
        selected_days = self.rows.keys() if days is None else self.rows.keys() & days
        return Refresh(
            {day: self.rows[day] for day in selected_days},
            [day for day in self.failed if day in selected_days],
        )


def refresh_daily_aggregate(
    warehouse: Warehouse, facts_df: DataFrame, days: Collection[date] | None = None
) -> Refresh:
    """Recompute the daily rollup from ``facts_df`` for ``days`` (default: all)."""
    with cached(rollups.agg_daily_sales(_filter_by_days(facts_df, days))) as daily_df:
        return _write_rollup(warehouse.daily, daily_df, DAILY_KEY, days)


def refresh_region_totals(
    warehouse: Warehouse, facts_df: DataFrame, days: Collection[date] | None = None
) -> Refresh:
    """Recompute the region totals from ``facts_df`` for ``days`` (default: all)."""
    with cached(
        rollups.total_daily_sales(_filter_by_days(facts_df, days))
    ) as totals_df:
        return _write_rollup(warehouse.totals, totals_df, TOTALS_KEY, days)


def refresh_rollups(
    warehouse: Warehouse, days: Collection[date] | None = None, together: bool = False
) -> Refresh:
    """Recompute both rollups in one scan of ``days`` and any pending days; return the daily result for ``days``.

    With ``together``, a date that fails the daily rollup also keeps its old totals, so the two stay consistent.
    """
    warehouse.fact_rewrites.recover()
    pending_days = warehouse.owed_refreshes.days()
    target_days = None if days is None else pending_days.union(days)
    if target_days is not None and not target_days:
        return Refresh({}, [])
    with cached(rollups.agg_daily_sales(warehouse.facts.read(target_days))) as daily_df:
        result = _write_rollup(warehouse.daily, daily_df, DAILY_KEY, target_days).of(
            days
        )
        _write_rollup(
            warehouse.totals,
            rollups.totals_from_daily(daily_df),
            TOTALS_KEY,
            target_days,
            result.failed if together else (),
        )
    warehouse.owed_refreshes.discard(pending_days)
    return result


def run_pending_refreshes(warehouse: Warehouse) -> Refresh:
    """Refresh both rollups for any pending days."""
    return refresh_rollups(warehouse, warehouse.owed_refreshes.days())


def get_days_loaded_since(facts_df: DataFrame, since: datetime) -> list[date]:
    """Return the order dates with rows loaded at or after ``since``, a naive UTC datetime."""
    new_rows_df = facts_df.where(
        F.col("loaded_at") >= F.lit(since.isoformat()).cast("timestamp_ntz")
    )
    return distinct_values(new_rows_df, "order_date")


def refresh_days_loaded_since(
    warehouse: Warehouse, facts_df: DataFrame, since: datetime
) -> Refresh:
    """Incrementally refresh the daily rollup by fully recomputing only the days with new rows."""
    return refresh_daily_aggregate(
        warehouse, facts_df, get_days_loaded_since(facts_df, since)
    )


def refresh_monthly_rollup(
    warehouse: Warehouse, facts_df: DataFrame, days: Collection[date] | None = None
) -> PartitionedTable:
    """Recompute the full months containing ``days`` (default: all) and return the monthly table."""
    table = warehouse.table("agg_monthly_sales", MONTHLY_ROLLUP, "month")
    months = None if days is None else {day.replace(day=1) for day in days}
    if months is not None:
        facts_df = facts_df.withColumn("month", month_start()).where(
            date_isin("month", months)
        )
    with cached(
        rollups.agg_monthly_sales(rollups.agg_daily_sales(facts_df))
    ) as monthly_df:
        table.replace(monthly_df, months)
    return table


def refresh_product_units(warehouse: Warehouse, every_day: bool = False) -> DataFrame:
    """Recompute the days whose fact files have changed and return ``quantity`` by date and product.

    Each row stores the version of its source partition. To compare versions, files are listed only for new days and
    days that jobs have since changed. ``every_day`` lists all partitions, so it also detects manual edits.
    """
    table = warehouse.table("daily_product_sales", PRODUCT_UNITS, "month")
    unreported_days = warehouse.unreported_days.days()
    fact_days = warehouse.facts.partitions()
    stored_versions = dict(
        table.read().select("order_date", "version").distinct().collect()
    )
    candidate_days = (
        fact_days | stored_versions.keys()
        if every_day
        else unreported_days | (fact_days ^ stored_versions.keys())
    )
    current_versions = warehouse.facts.versions(candidate_days)
    if changed_days := {
        day
        for day in candidate_days
        if current_versions.get(day) != stored_versions.get(day)
    }:
        months = {day.replace(day=1) for day in changed_days}
        versions_df = create_local_dataframe(
            warehouse.spark,
            current_versions.items(),
            build_schema(order_date=DATE, version=TEXT),
        )
        units_df = (
            warehouse.facts.read(changed_days)
            .groupBy("order_date", "product")
            .agg(total("quantity").alias("quantity"))
        )
        # Small enough to broadcast: there is one version per calendar day.
        updates_df = units_df.join(F.broadcast(versions_df), "order_date").withColumn(
            "month", month_start()
        )
        table.replace(
            table.read(months)
            .where(~date_isin("order_date", changed_days))
            .unionByName(updates_df),
            months,
        )
    # Keep days with a pending refresh, as they may belong to a job that hasn't committed its facts yet.
    warehouse.unreported_days.discard(unreported_days - warehouse.owed_refreshes.days())
    return table.read()


def rebuild_daily_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild and return the rollup by date, region and category from the full fact table."""
    warehouse = Warehouse(spark, location)
    refresh_daily_aggregate(warehouse, read_facts(spark, data_dir))
    return warehouse.daily.read()


def rebuild_region_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild and return the rollup by date and region from the full fact table."""
    warehouse = Warehouse(spark, location)
    refresh_region_totals(warehouse, read_facts(spark, data_dir))
    return warehouse.totals.read()


def monthly_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and return the rollup by month, region and category. Null keys are allowed."""
    return refresh_monthly_rollup(
        Warehouse(spark, location), read_facts(spark, data_dir)
    ).read()


def _filter_by_days(facts_df: DataFrame, days: Collection[date] | None) -> DataFrame:
    return facts_df if days is None else facts_df.where(date_isin("order_date", days))


def _write_rollup(
    table: PartitionedTable,
    rollup_df: DataFrame,
    keys: Sequence[str],
    days: Collection[date] | None,
    skip_days: Collection[date] = (),
) -> Refresh:
    day_stats = (
        rollup_df.groupBy("order_date")
        .agg(F.sum("orders"), F.bool_or(rollups.has_null(*keys)))
        .collect()
    )
    row_counts = {day: orders for day, orders, _ in day_stats}
    failed_days = sorted(day for day, _, has_null_key in day_stats if has_null_key)
    if failed_days:
        log.warning(
            "%s was not refreshed for dates with a null key: %s",
            table.name,
            ", ".join(map(str, failed_days)),
        )
    table.write(rollup_df.where(~date_isin("order_date", {*failed_days, *skip_days})))
    table.clear(
        table.partitions() - (row_counts.keys() - failed_days)
        if days is None
        else set(days) - row_counts.keys()
    )
    return Refresh(row_counts, failed_days)
