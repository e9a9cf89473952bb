"""Data quality audits of the raw order lines before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import parsing
from tillbook.functions.dates import month_start
from tillbook.functions.money import total
from tillbook.operators import cleaning
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.operators.ranking import exact_percentiles
from tillbook.schemas import FIELDS, NUMERIC_FIELDS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_raw_lines

HEAVY_KEY_FIELDS = ("customer_id", "product", "order_id")
# Midpoint between 1% of lines, at which a key must be reported as a heavy hitter, and 0.5%, below which it must not.
_HEAVY_KEY_MIN_SHARE = 0.0075
_SKETCH_ITEMS = 2048
_SKETCH_MERGE_PARTITIONS = 256


def count_funnel(raw: DataFrame) -> DataFrame:
    """Count each file's lines by cleaning outcome: duplicate, rejected (one count per reason) or loadable."""
    null_flags = {"no_region": F.isnull("region"), "no_discount": F.isnull("discount")}
    deduplicated = (
        cleaning.repair_lines(
            cleaning.with_line_key(cleaning.parse_lines(raw)).withColumns(null_flags)
        )
        .groupBy(
            "ds", "line_key", cleaning.rejection_reason().alias("reason"), *null_flags
        )
        .agg(F.count("*").alias("copies"))
    )
    is_loadable = F.isnull("reason")
    return deduplicated.groupBy("ds").agg(
        F.sum("copies").alias("raw_lines"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        *[
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in cleaning.REJECTION_REASONS
        ],
        F.count_if(is_loadable).alias("loadable"),
        F.count_if(is_loadable & F.col("no_region")).alias("region_filled"),
        F.count_if(is_loadable & F.col("no_discount")).alias("discount_filled"),
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile each field per file: line count, missing and unparseable counts, exact distinct count and max length."""
    unpivoted = raw.unpivot("ds", list(FIELDS), "field", "text")
    value_counts = unpivoted.groupBy("ds", "field", "text").agg(
        F.count("*").alias("lines")
    )
    field, value = F.col("field"), F.col("value")
    is_unparseable = (
        F.when(field == "order_date", parsing.parse_iso_date(value).isNull())
        .when(field == "customer_id", parsing.parse_id(value).isNull())
        .when(field.isin(*NUMERIC_FIELDS), parsing.parse_number(value).isNull())
    )
    return (
        value_counts.withColumn("value", parsing.null_if_missing("text"))
        .groupBy("ds", "field")
        .agg(
            F.sum("lines").alias("lines"),
            total(F.when(value.isNull(), F.col("lines"))).alias("missing"),
            total(F.when(value.isNotNull() & is_unparseable, F.col("lines"))).alias(
                "unreadable"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_order_id_conflicts(raw: DataFrame) -> DataFrame:
    """Find the order IDs that appear with more than one file, customer or order date."""
    lines = raw.select(
        parsing.null_if_missing("order_id").alias("order_id"),
        "ds",
        parsing.parse_id(F.col("customer_id")).alias("customer_id"),
        parsing.parse_iso_date(F.col("order_date")).alias("order_date"),
    ).where(F.col("order_id").isNotNull())
    conflict_flags = [
        F.min(name) != F.max(name) for name in ("ds", "customer_id", "order_date")
    ]
    conflicting_ids = (
        lines.groupBy("order_id")
        .agg(F.greatest(*conflict_flags).alias("conflict"))
        .where("conflict")
    )
    conflicting_lines = lines.join(
        broadcast_if_small(materialize(conflicting_ids.select("order_id"))),
        "order_id",
        "left_semi",
    )
    # Dates have low cardinality, so collect_set is safe. Customers are unbounded, so count_distinct shuffles on them.
    return conflicting_lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.size(F.collect_set("ds")).cast("bigint").alias("files"),
        F.count_distinct("customer_id").alias("customers"),
        F.size(F.collect_set("order_date")).cast("bigint").alias("dates"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def classify_order_dates(raw: DataFrame) -> DataFrame:
    """Count lines by file, detected date format and parsed order date."""
    text = F.col("text")
    parsed_dates = {
        "iso": parsing.parse_iso_date(text),
        "month_first": parsing.parse_month_first_date(text),
        "day_first": parsing.parse_day_first_date(text),
    }
    date_format = F.when(parsing.null_if_missing("text").isNull(), "missing")
    for name in parsed_dates:
        date_format = date_format.when(F.col(name).isNotNull(), name)
    value_counts = raw.groupBy("ds", F.col("order_date").alias("text")).agg(
        F.count("*").alias("lines")
    )
    return (
        value_counts.withColumns(parsed_dates)
        .groupBy(
            "ds",
            date_format.otherwise("unreadable").alias("form"),
            F.coalesce(*parsed_dates).alias("order_date"),
        )
        .agg(F.sum("lines").alias("lines"))
    )


def impute_median_prices(raw: DataFrame) -> DataFrame:
    """Return the lines rejected only for a missing price, imputed with the product's lower median price that month."""
    lines = cleaning.require_positive_quantity(cleaning.parse_lines(raw)).withColumn(
        "month", month_start("ds")
    )
    priced = cleaning.with_line_key(
        lines.where((F.col("unit_price") > 0) & F.col("product").isNotNull())
    )
    prices = priced.select(
        "ds", "line_key", "product", "month", "unit_price"
    ).distinct()
    medians = exact_percentiles(prices, "unit_price", [50], ["product", "month"])
    unpriced = cleaning.drop_exact_duplicates(
        lines.where(F.isnull("unit_price")), ["ds", "month"]
    )
    imputed = join_back(unpriced, medians, ["product", "month"], "left")
    with_revenue = cleaning.net_revenue(
        cleaning.default_discount(imputed.withColumn("unit_price", F.col("p50")))
    )
    return with_revenue.select(
        "ds",
        "order_id",
        "product",
        "quantity",
        F.col("p50").alias("imputed_price"),
        "revenue",
    )


def find_heavy_keys(raw: DataFrame) -> DataFrame:
    """Find heavy hitters (customers, products and orders on at least 1% of all lines) without shuffling the keys.

    Each task builds a frequent-items sketch per field, which overestimates counts by less than 0.1% of all lines. The
    sketches are merged in two stages, so that no single task has to merge a sketch from every other task.
    """

    def merge_sketches(field: str) -> Column:
        return F.expr(f"approx_top_k_combine({field}, {_SKETCH_ITEMS})").alias(field)

    sketches = (
        raw.groupBy(
            F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_PARTITIONS)).alias(
                "merger"
            )
        )
        .agg(
            F.count("*").alias("all_lines"),
            *[
                F.expr(f"approx_top_k_accumulate({name}, {_SKETCH_ITEMS})").alias(name)
                for name in HEAVY_KEY_FIELDS
            ],
        )
        # Combining zero sketches raises an error. Grouping by a constant yields no groups for empty input instead.
        .groupBy(F.lit("all").alias("merger"))
        .agg(
            F.sum("all_lines").alias("all_lines"),
            *map(merge_sketches, HEAVY_KEY_FIELDS),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(sketch, {int(1 / _HEAVY_KEY_MIN_SHARE) + 1})"
    )
    candidates = sketches.unpivot(
        "all_lines", list(HEAVY_KEY_FIELDS), "field", "sketch"
    ).select("all_lines", "field", F.inline(top_items).alias("value", "lines"))
    is_heavy_hitter = parsing.null_if_missing("value").isNotNull() & (
        F.col("lines") >= F.col("all_lines") * _HEAVY_KEY_MIN_SHARE
    )
    return candidates.where(is_heavy_hitter).select("field", "value", "lines")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's raw line count by cleaning outcome."""
    return count_funnel(read_raw_lines(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field per day to detect upstream changes."""
    return profile_fields(read_raw_lines(spark, data_dir))


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order IDs that pass cleaning despite having inconsistent lines."""
    return find_order_id_conflicts(read_raw_lines(spark, data_dir))


def recover_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates that arrived in non-ISO formats, as a first step toward repairing rejected days."""
    return classify_order_dates(read_raw_lines(spark, data_dir))


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue lost to lines with a missing price."""
    return impute_median_prices(read_raw_lines(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in the feed, such as resellers, test accounts or malfunctioning producers."""
    return find_heavy_keys(read_raw_lines(spark, data_dir))
