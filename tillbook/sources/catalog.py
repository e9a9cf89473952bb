"""Register warehouse tables in the Spark catalog and keep their partitions and statistics in sync.

Partitions are written directly by path, so they must be registered separately. A single listing of the table directory
finds those that are new or were modified after the watermark in the table properties. Only those are registered and
analyzed.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.functions.literals import sql_text
from tillbook.session import overridden
from tillbook.sources import files
from tillbook.sources.partitioned import (
    Partition,
    PartitionedTable,
    get_listing_settings,
)

_SYNC_WATERMARK_PROPERTY = "tillbook.seen_up_to"
_PARTITIONS_PER_STATEMENT = 500

# Above this threshold, one ANALYZE over all partitions is faster than one per partition.
_MAX_PARTITIONS_ANALYZED_INDIVIDUALLY = 16


def create_table(table: PartitionedTable, name: str) -> None:
    """Create an external table at the table's path if it does not exist. No data is moved."""
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(_get_column_definitions(table).values())}) USING parquet "
        f"PARTITIONED BY ({table.key}) LOCATION {sql_text(table.path)} TBLPROPERTIES ('{_SYNC_WATERMARK_PROPERTY}' = '0')"
    )


def register_table(table: PartitionedTable, name: str) -> list[Partition]:
    """Sync the table's columns, partitions and size statistics to the catalog, and return the added partitions."""
    spark = table.spark
    create_table(table, name)
    columns = spark.table(name).columns
    if missing := [
        definition
        for column, definition in _get_column_definitions(table).items()
        if column not in columns
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(missing)})")
    registered = {
        spec.partition("=")[2]
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    watermark = int(
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _SYNC_WATERMARK_PROPERTY, 0
        )
    )
    mtimes = table.changed_at()
    added = sorted(value for value in mtimes if str(value) not in registered)
    rewritten = [
        value
        for value, mtime in mtimes.items()
        if str(value) in registered and mtime > watermark
    ]
    if added or rewritten:
        with overridden(spark, get_listing_settings(spark)):
            _add_partitions_and_update_stats(table, name, added, rewritten)
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{_SYNC_WATERMARK_PROPERTY}' = '{max(mtimes.values())}')"
        )
    spark.catalog.refreshTable(name)
    return added


def register_export(spark: SparkSession, path: str, name: str) -> None:
    """Register existing Parquet files as an external table, whatever their partition layout."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {sql_text(files.qualify_path(spark, path))}"
    )
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _add_partitions_and_update_stats(
    table: PartitionedTable,
    name: str,
    added: Sequence[Partition],
    rewritten: Sequence[Partition],
) -> None:
    """Add partitions and update statistics. Table size is updated incrementally, and recomputed only on a rewrite."""
    spark = table.spark
    specs = {
        value: f"PARTITION ({table.key} = '{value}')" for value in (*added, *rewritten)
    }
    add_clauses = [
        f"{specs[value]} LOCATION {sql_text(table.folder(value))}" for value in added
    ]
    with overridden(spark, {"spark.sql.statistics.size.autoUpdate.enabled": "true"}):
        for start in range(0, len(added), _PARTITIONS_PER_STATEMENT):
            batch = " ".join(add_clauses[start : start + _PARTITIONS_PER_STATEMENT])
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {batch}")
    for spec in (
        specs.values()
        if len(specs) <= _MAX_PARTITIONS_ANALYZED_INDIVIDUALLY
        else [f"PARTITION ({table.key})"]
    ):
        spark.sql(f"ANALYZE TABLE {name} {spec} COMPUTE STATISTICS NOSCAN")
    if rewritten:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")


def _get_column_definitions(table: PartitionedTable) -> dict[str, str]:
    return {
        field.name: f"{field.name} {field.dataType.simpleString()}"
        for field in table.schema
    }
