"""File-level audits of uploads and redelivered daily files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin
from tillbook.functions.money import money_total
from tillbook.operators import cleaning
from tillbook.operators.date_formats import score_date_orders
from tillbook.operators.joins import join_back
from tillbook.operators.uploads import is_readable, parse_uploads
from tillbook.schemas import FIELDS, REVENUE
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_raw_lines, read_table

_VERSION_KEY = ("ds", "version")


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Report each upload's status, record counts, header drift and the upload it duplicates, if any.

    Files are compared by SHA-256 digest, so their content is never shuffled.
    """
    short_records = F.filter(
        "records", lambda record: F.size(record) < F.size("header")
    )
    upload_stats = materialize(
        parse_uploads(uploads).select(
            "file_id",
            "ds",
            "status",
            F.when(is_readable(), F.size("records")).cast("bigint").alias("records"),
            F.when(is_readable(), F.size(short_records))
            .cast("bigint")
            .alias("short_records"),
            F.when(is_readable(), F.col("header") != F.lit(list(FIELDS))).alias(
                "header_drift"
            ),
            F.sha2("content", 256).alias("digest"),
        )
    )
    duplicate_groups = (
        upload_stats.where(F.col("digest").isNotNull())
        .groupBy("ds", "digest")
        .agg(F.min("file_id").alias("copy_of"), F.count("*").alias("uploads"))
        .where(F.col("uploads") > 1)
    )
    return (
        join_back(upload_stats, duplicate_groups, ["ds", "digest"], "left")
        .withColumn("copy_of", F.nullif("copy_of", "file_id"))
        .drop("digest", "uploads")
    )


def compare_deliveries(raw: DataFrame, resent: DataFrame) -> DataFrame:
    """Diff each delivery against the previous version: lines added, removed and unchanged, and revenue of both.

    Each version is compared as a set of distinct lines. A day's first version is its file in ``raw``, if there is one.
    """
    deliveries = resent.select("ds", "delivered_at").distinct()
    previous_version = F.lag("delivered_at").over(
        Window.partitionBy("ds").orderBy("delivered_at")
    )
    version_pair = F.array(
        F.struct(F.col("delivered_at").alias("version"), F.lit(True).alias("is_new")),
        F.struct(F.col("previous").alias("version"), F.lit(False).alias("is_new")),
    )
    # Each version appears in at most two comparisons: its own and the next delivery's.
    comparisons = materialize(
        deliveries.withColumn("previous", previous_version).select(
            "ds", "delivered_at", F.inline(version_pair)
        )
    )
    original_lines = raw.where(date_isin("ds", distinct_values(comparisons, "ds")))
    versions = resent.unionByName(
        original_lines, allowMissingColumns=True
    ).withColumnRenamed("delivered_at", "version")
    cleaned = cleaning.repair_lines(
        cleaning.with_line_key(
            cleaning.parse_lines(join_back(versions, comparisons, _VERSION_KEY))
        )
    )
    loadable_revenue = F.when(
        cleaning.rejection_reason().isNull(), F.col("revenue").try_cast(REVENUE)
    )
    line_diff = cleaned.groupBy(
        "ds", "delivered_at", "line_key", loadable_revenue.alias("revenue")
    ).agg(
        F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old")
    )
    in_new, in_old = F.col("in_new"), F.col("in_old")
    return line_diff.groupBy("ds", "delivered_at").agg(
        F.count_if(~in_old).alias("added"),
        F.count_if(~in_new).alias("removed"),
        F.count_if(in_new & in_old).alias("unchanged"),
        money_total(F.when(in_old, F.col("revenue"))).alias("revenue_before"),
        money_total(F.when(in_new, F.col("revenue"))).alias("revenue_after"),
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload before it is loaded."""
    return audit_uploads(read_table(spark, data_dir, "raw_csv_files"))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that each redelivered file would make."""
    return compare_deliveries(
        read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "resent_order_lines"),
    )


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the order date format of each original and redelivered file, and report whether it is unambiguous."""
    resent = read_table(spark, data_dir, "resent_order_lines")
    return score_date_orders(
        resent.unionByName(read_raw_lines(spark, data_dir), True),
        ["ds", "delivered_at"],
    )
