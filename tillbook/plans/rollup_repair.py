"""Reconcile stored rollups with the fact table, regardless of what caused the mismatch.

Jobs that change facts track the days pending a refresh. This repair doesn't rely on that list, so it also detects
manual edits and imported history, at the cost of one full scan of five fact table columns.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin
from tillbook.operators import rollups
from tillbook.plans.loading import open_with_history
from tillbook.schemas import DAILY_KEY, DAILY_ROLLUP, MEASURES, TOTALS_KEY
from tillbook.session import cached
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RollupRepairResult:
    """The dates that were ``replaced``, ``cleared`` (no facts) or ``failed`` (null key in the facts)."""

    replaced: list[date]
    cleared: list[date]
    failed: list[date]


def repair_rollups(warehouse: Warehouse) -> dict[str, RollupRepairResult]:
    """Rewrite only the dates on which the ``daily`` rollup or the ``totals`` differ from the facts.

    Each rollup is reconciled independently. Null measures count as 0, duplicate keys count as mismatches, and
    failed dates keep their rows. The repair is stateless, so the next run completes an interrupted one.
    """
    warehouse.open_for_writing()
    with cached(rollups.agg_daily_sales(warehouse.facts.read())) as daily_df:
        results = {
            "daily": _repair_rollup(warehouse.daily, daily_df, DAILY_KEY),
            "totals": _repair_rollup(
                warehouse.totals, rollups.totals_from_daily(daily_df), TOTALS_KEY
            ),
        }
    warehouse.owed_refreshes.discard(warehouse.owed_refreshes.days())
    return results


def repair_stored_rollups(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reconcile both stored rollups with the facts, rewriting only the dates that differ.

    Returns both repaired rollups, with a flag showing whether each row's date was ``rewritten``.
    """
    warehouse = open_with_history(spark, data_dir, location)
    for table, keys in ((warehouse.daily, DAILY_KEY), (warehouse.totals, TOTALS_KEY)):
        missing_days_df = read_table(spark, data_dir, table.name).where(
            ~date_isin("order_date", table.partitions())
        )
        table.write(missing_days_df.groupBy(*keys).agg(*rollups.rollup_measures()))
    results = repair_rollups(warehouse)

    def read_with_status(name: str, table: PartitionedTable) -> DataFrame:
        is_rewritten = date_isin("order_date", results[name].replaced)
        return table.read().withColumns(
            {"rollup_name": F.lit(name), "rewritten": is_rewritten}
        )

    combined_df = read_with_status("daily", warehouse.daily).unionByName(
        read_with_status("totals", warehouse.totals), True
    )
    return combined_df.fillna(0, MEASURES.names).select(
        "rollup_name", *DAILY_ROLLUP.names, "rewritten"
    )


def _repair_rollup(
    table: PartitionedTable, expected_df: DataFrame, keys: Sequence[str]
) -> RollupRepairResult:
    stored_df = table.read().fillna(0, MEASURES.names)
    combined_df = expected_df.withColumn("side", F.lit(1)).unionByName(
        stored_df.withColumn("side", F.lit(-1))
    )
    diff_df = combined_df.groupBy(*table.schema.names).agg(
        F.sum("side").alias("balance"), (F.max("side") > 0).alias("is_right")
    )
    outcome = (
        F.when(F.bool_or(F.col("is_right") & rollups.has_null(*keys)), "failed")
        .when(~F.bool_or("is_right"), "cleared")
        .when(F.bool_or(F.col("balance") != 0), "replaced")
    )
    day_outcomes = sorted(
        diff_df.groupBy("order_date").agg(outcome.alias("outcome")).dropna().collect()
    )
    result = RollupRepairResult(
        *(
            [day for day, status in day_outcomes if status == name]
            for name in ("replaced", "cleared", "failed")
        )
    )
    if result.replaced:
        table.write(expected_df.where(date_isin("order_date", result.replaced)))
    table.clear(result.cleared)
    log.info(
        "%s: %d dates replaced, %d cleared",
        table.name,
        len(result.replaced),
        len(result.cleared),
    )
    if result.failed:
        log.warning(
            "%s keeps its rows for dates with a null key: %s",
            table.name,
            ", ".join(map(str, result.failed)),
        )
    return result
