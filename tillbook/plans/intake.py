"""Ingestion steps before a load: parse uploads, land CSV files, stage cleaned lines and quarantine rejected ones."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import cleaning
from tillbook.operators.date_formats import DateFormats
from tillbook.operators.uploads import is_readable, parse_uploads, extract_upload_lines
from tillbook.schemas import (
    BROKEN_UPLOADS,
    DATE,
    LONG,
    RAW_FIELDS,
    REJECTED_LINES,
    build_schema,
)
from tillbook.session import cached
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.tables import read_raw_lines, read_table
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPLOADED_LINES_SCHEMA = build_schema(build_schema(file_id=LONG, ds=DATE), RAW_FIELDS)


def stage_lines(
    warehouse: Warehouse,
    raw_df: DataFrame,
    days: Collection[date],
    date_formats: DateFormats = DateFormats(),
) -> DataFrame:
    """Clean the raw lines, overwrite the staging partitions for ``days``, and return the staged rows."""
    warehouse.staged.replace(
        cleaning.clean_sales(raw_df, date_formats), days, grouped=len(days) == 1
    )
    return warehouse.staged.read(days)


def clean_order_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage and return each day's deduplicated valid lines, with typed columns and net revenue."""
    raw_df = read_raw_lines(spark, data_dir)
    return stage_lines(
        Warehouse(spark, location), raw_df, distinct_values(raw_df, "ds")
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine and return unloadable lines with their raw values and rejection reason, for the sender to fix."""
    raw_df = read_raw_lines(spark, data_dir)
    days = distinct_values(raw_df, "ds")
    quarantine_table = Warehouse(spark, location).table(
        "rejected_lines", REJECTED_LINES, "ds"
    )
    quarantine_table.replace(
        cleaning.with_rejection_reason(raw_df).where(F.col("reason").isNotNull()), days
    )
    return quarantine_table.read(days)


def export_raw_day_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the raw lines to the landing directory as daily CSV files, then read them back and return them."""
    landing = Warehouse(spark, location).landing
    return landing.read(landing.write(read_raw_lines(spark, data_dir))).lines


def ingest_csv_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse uploads and return their raw order lines. Malformed files are quarantined in full in ``broken_uploads``."""
    warehouse = Warehouse(spark, location)
    lines_table = warehouse.table("uploaded_lines", UPLOADED_LINES_SCHEMA, "ds")
    quarantine_table = warehouse.table("broken_uploads", BROKEN_UPLOADS, "ds")
    with cached(
        parse_uploads(read_table(spark, data_dir, "raw_csv_files"))
    ) as parsed_df:
        malformed_counts = (
            parsed_df.groupBy("ds").agg(F.count_if(~is_readable())).collect()
        )
        days = [day for day, _ in malformed_counts]
        quarantine_table.replace(parsed_df.where(~is_readable()), days)
        lines_table.replace(extract_upload_lines(parsed_df), days)
    if total_malformed := sum(count for _, count in malformed_counts):
        log.warning(
            "%d broken uploads were set aside in %s",
            total_malformed,
            quarantine_table.path,
        )
    return lines_table.read(days)
