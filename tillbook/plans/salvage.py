"""Recover well-formed records from landed files and report the malformed ones for the sender.

Regular loads reject a malformed file entirely. This job reads every file in the landing zone, including malformed,
incomplete and superseded ones, and never modifies the fact table.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import null_missing
from tillbook.schemas import DATE, LONG, RAW_FIELDS, TEXT, build_schema
from tillbook.sources.deliveries import list_deliveries
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.warehouse import Warehouse

_FILES = build_schema(ds=DATE, file=TEXT)


def salvaged_lines(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of well-formed raw order lines, with ``file`` and ``line_number``. Missing values are null."""
    return warehouse.table(
        "salvaged_lines",
        build_schema(build_schema(_FILES, line_number=LONG), RAW_FIELDS),
        "ds",
    )


def faulty_records(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of malformed records, each with its ``problem`` and original ``text``."""
    return warehouse.table(
        "faulty_records",
        build_schema(_FILES, line_number=LONG, problem=TEXT, text=TEXT),
        "ds",
    )


def salvage_landed_files(
    warehouse: Warehouse, days: Iterable[date] | None = None
) -> DataFrame:
    """Split the records landed for ``days`` (default: all) into ``salvaged_lines`` and ``faulty_records``.

    Existing rows from the same file are replaced; rows from files that no longer exist are kept. Returns each
    ``file`` with its ``ds`` and its ``sound`` and ``faulty`` record counts, which are also saved to ``salvage_report``.
    """
    deliveries = list_deliveries(warehouse.spark, warehouse.landing.path, days)
    day_by_filename = {
        name: delivery.ds for delivery in deliveries for name in delivery.names
    }
    days = set(day_by_filename.values())
    files_df = create_local_dataframe(
        warehouse.spark, [(day, name) for name, day in day_by_filename.items()], _FILES
    )

    def replace_by_file(table: PartitionedTable, df: DataFrame) -> DataFrame:
        unchanged_df = table.read(days).join(files_df, _FILES.names, "left_anti")
        table.replace(unchanged_df.unionByName(df.select(*table.schema.names)), days)
        return table.read(days)

    def count_by_file(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("file").agg(F.count("*").alias(count_col))

    records_df = warehouse.landing.read_files(list(day_by_filename)).records
    valid_df = replace_by_file(
        salvaged_lines(warehouse), null_missing(records_df.where(F.isnull("problem")))
    )
    malformed_df = replace_by_file(
        faulty_records(warehouse), records_df.where(F.col("problem").isNotNull())
    )
    counts_df = files_df.join(count_by_file(valid_df, "sound"), "file", "left").join(
        count_by_file(malformed_df, "faulty"), "file", "left"
    )
    report_table = warehouse.table(
        "salvage_report", build_schema(_FILES, sound=LONG, faulty=LONG), "ds"
    )
    return replace_by_file(report_table, counts_df.fillna(0)).join(
        files_df, _FILES.names, "left_semi"
    )
