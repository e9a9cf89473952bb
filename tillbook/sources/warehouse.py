"""A warehouse: the fact table, its rollups and their input directories, all under one location."""

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext
from datetime import date, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.dates import date_isin
from tillbook.functions.literals import sql_text
from tillbook.sources import catalog, files
from tillbook.sources.deliveries import DeliveryCheckpoint
from tillbook.sources.landing import LandingZone
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.redo import RedoLog
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.state import DayList, StateFile


class Warehouse:
    """The tables under ``location``. If it is omitted, a scratch directory is used, which makes any job a dry run.

    Daily files arrive in ``landing``, which defaults to a warehouse subdirectory. See ``load_target`` for
    ``audit_first`` and ``LandingZone`` for the other options.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        multi_line: bool = True,
        landing: str | None = None,
        markers: bool = True,
        quiet: timedelta = timedelta(),
        fallback_encoding: str | None = None,
        audit_first: bool = False,
    ) -> None:
        self.spark = spark
        self.audit_first = audit_first
        self.location = files.qualify_path(
            spark, location or create_scratch_folder(spark, "warehouse")
        )
        self.landing = LandingZone(
            spark,
            landing or self.path("landing"),
            multi_line,
            markers,
            quiet,
            fallback_encoding,
        )
        self.handled_deliveries = DeliveryCheckpoint(
            StateFile(spark, self.path("progress/handled_deliveries"))
        )
        self.unreported_days = DayList(
            StateFile(spark, self.path("progress/unreported_days"))
        )
        self.owed_refreshes = DayList(
            StateFile(spark, self.path("progress/owed_refreshes")), self.unreported_days
        )
        self.staged = self.table("staged_lines", schemas.CLEAN_LINES, "ds")
        self.facts = self.table("fact_sales", schemas.STORED_FACTS, "order_date")
        self.fact_rewrites = RedoLog.of(self.facts)
        self.daily = self.table("agg_daily_sales", schemas.DAILY_ROLLUP, "order_date")
        self.totals = self.table(
            "total_daily_sales", schemas.REGION_TOTALS, "order_date"
        )
        self.reports = self.table("reports", schemas.CHART_POINTS, "chart")

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this warehouse."""
        return f"{self.location}/{name}"

    def table(
        self, name: str, schema: StructType, partition_key: str
    ) -> PartitionedTable:
        """Return a table in this warehouse, partitioned by ``partition_key``."""
        return PartitionedTable(self.spark, self.path(name), schema, partition_key)

    def create_tables(self) -> "Warehouse":
        """Create the fact table and both rollups if they do not exist."""
        for table in self._sales_tables():
            table.create()
        return self

    def open_for_writing(self) -> "Warehouse":
        """Recover any interrupted fact table rewrite and create missing tables. Every writer must call this first."""
        self.fact_rewrites.recover()
        return self.create_tables()

    def load_target(self) -> AbstractContextManager[PartitionedTable]:
        """Return a context manager that yields the table in which a load writes and validates its partitions.

        With ``audit_first``, this is a staging table that is published only after the block (write-audit-publish).
        A load that fails validation then leaves the facts unchanged, at the cost of writing every partition twice.
        """
        return (
            self.fact_rewrites.draft() if self.audit_first else nullcontext(self.facts)
        )

    def import_history(self, facts: DataFrame) -> "Warehouse":
        """Import an exported fact table, skipping any date partition that has ever been written to this warehouse."""
        self.open_for_writing()
        self.facts.write(facts.where(~date_isin("order_date", self.facts.partitions())))
        return self

    def read_fact(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the sales facts for the given dates (default: all)."""
        return self.facts.read(days).select(*schemas.FACTS.names)

    def read_aggregate(self) -> DataFrame:
        """Read the daily rollup in date order."""
        return self.daily.read().orderBy(*schemas.DAILY_KEY)

    def clear_day(self, day: date) -> None:
        """Truncate one date partition in the fact table and both rollups."""
        self.open_for_writing().owed_refreshes.add([day])
        for table in self._sales_tables():
            table.clear([day])
        self.owed_refreshes.discard([day])

    def register(
        self,
        database: str | None = None,
        query: str | None = None,
        facts: str | None = None,
    ) -> str:
        """Register the fact table and both rollups in the catalog, preserving their data, and return the database name.

        Repeated calls pick up new partitions and columns for all tables, or only for those referenced in ``query``.
        If ``facts`` is the path of an export, those files are registered in place as the fact table.
        """
        database = (
            database
            or f"tillbook_{sha256(f'{self.location} {facts}'.encode()).hexdigest()[:12]}"
        )
        self.create_tables()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_text(self.location)}"
        )
        for table in self._sales_tables():
            qualified_name = f"`{database}`.`{table.name}`"
            if facts and table is self.facts:
                catalog.register_export(self.spark, facts, qualified_name)
            elif query is None or re.search(table.name, query, re.IGNORECASE):
                catalog.register_table(table, qualified_name)
            else:
                catalog.create_table(table, qualified_name)
        return database

    def sql(
        self, query: str, database: str | None = None, facts: str | None = None
    ) -> DataFrame:
        """Run SQL against ``fact_sales``, ``agg_daily_sales`` and ``total_daily_sales``; see ``register``."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.register(database, query, facts))
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _sales_tables(self) -> tuple[PartitionedTable, ...]:
        return self.facts, self.daily, self.totals
