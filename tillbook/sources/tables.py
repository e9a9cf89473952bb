"""Readers for the input tables in a data directory.

A table is either ``<name>.parquet`` (a file or directory) or a directory ``<name>``. Warehouses use the second
layout, so a warehouse location can serve as the data directory for any job that reads facts.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import (
    CATALOG,
    DAILY_ROLLUP,
    FACTS,
    RAW_LINES,
    REGION_TOTALS,
    RESENT_LINES,
    UPLOADS,
)
from tillbook.sources import files
from tillbook.sources.partitioned import read_parquet

_SCHEMAS = {
    "raw_order_lines": RAW_LINES,
    "resent_order_lines": RESENT_LINES,
    "raw_csv_files": UPLOADS,
    "product_catalog": CATALOG,
    "fact_sales": FACTS,
    "agg_daily_sales": DAILY_ROLLUP,
    "total_daily_sales": REGION_TOTALS,
}

# By default a file stream ignores files a week older than the newest, which could skip late files that are copied in.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def is_stored(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table is stored in the warehouse layout."""
    return files.is_folder(spark, f"{data_dir}/{name}")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory, in either layout."""
    return files.exists(spark, get_table_path(spark, data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, using a fixed schema for known tables and inferring it for others."""
    path = get_table_path(spark, data_dir, name)
    return (
        read_parquet(spark, _SCHEMAS[name], path)
        if name in _SCHEMAS
        else spark.read.parquet(path)
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. New files may be added, but existing files must not change."""
    path = get_table_path(spark, data_dir, name)
    if not files.is_folder(spark, path):
        # A file stream requires a directory or glob, so pass a single file as a glob that matches it.
        path = f"{data_dir}/{{{name}.parquet}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    schema = _SCHEMAS[name]
    return (
        spark.readStream.schema(schema)
        .options(**ALL_FILES_OPTIONS, **options)
        .parquet(path)
        .select(*schema.names)
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table."""
    return read_table(spark, data_dir, "fact_sales")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines. ``ds`` identifies the daily file that each line came from."""
    return read_table(spark, data_dir, "raw_order_lines")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, which maps each product to its category."""
    return read_table(spark, data_dir, "product_catalog")


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return (
        f"{data_dir}/{name}"
        if is_stored(spark, data_dir, name)
        else f"{data_dir}/{name}.parquet"
    )
