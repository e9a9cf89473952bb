"""Ranks, running totals and exact percentiles that avoid shuffling an entire group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

Ordering = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order_by: Ordering,
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_total`` for each amount.

    Rows are range-partitioned by the ordering. Each partition computes a local running total, offset by the
    totals of the preceding partitions. The ordering must be unique within a group, as ties cannot be split.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(
            {
                "_group": F.struct(*within) if within else F.lit(0),
                "_range": F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            "_group",
            "_range",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )
    partition_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumns(running_totals)
        .drop("_group", "_range")
    )


def with_row_number(
    df: DataFrame, order_by: Ordering, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group. Scales to groups of any size."""
    numbered_df = with_running_totals(df, order_by, {"rows": F.lit(1)}, within)
    return numbered_df.withColumnRenamed("rows_so_far", "position").drop("rows_total")


def top_per_group(
    df: DataFrame, order_by: Ordering, within: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only a few rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    within: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles per group: ``p<percent>`` has ascending rank ``ceil(n * percent / 100)``.

    Each row counts as ``weight`` occurrences of its value, or as one if no weight is given.
    """
    histogram_df = df.groupBy(*within, value_col).agg(
        _weight_sum(weight).alias("occurrences")
    )
    cumulative_df = with_running_totals(
        histogram_df, [value_col], {"seen": F.col("occurrences")}, within
    )

    def reaches_percentile(percent: int) -> Column:
        return F.col("seen_so_far") * 100 >= F.col("seen_total") * percent

    return cumulative_df.groupBy(*within).agg(
        *[
            F.min(F.when(reaches_percentile(percent), F.col(value_col))).alias(
                f"p{percent}"
            )
            for percent in percents
        ]
    )


def most_frequent(
    df: DataFrame, value_col: str, within: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return the non-null mode of each group, optionally weighted. Ties resolve to the smallest value."""
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*within, value_col)
        .agg(_weight_sum(weight).alias("votes"))
    )
    return counts_df.groupBy(*within).agg(
        F.min(F.struct(-F.col("votes"), value_col))[value_col].alias(value_col)
    )


def _weight_sum(weight: Column | None) -> Column:
    return F.count("*") if weight is None else F.sum(weight)
