"""A redo log for crash-safe rewrites of date partitions that are recomputed from their own data.

Spark commits a partition by deleting the old directory and then moving the new one into place. A load that crashes
between those steps can be rerun from its input file, but a repair's only source is the deleted partition. The new rows
are therefore staged outside the table first, and their dates are marked as pending until they are published. The next
job that writes to the table finds the pending dates and completes the rewrite from the staging table.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tillbook.errors import DataQualityError
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.state import DayList, StateFile

log = logging.getLogger(__name__)

PublishCallback = Callable[[PartitionedTable, PartitionedTable, Collection[date]], None]


def copy_days(
    saved: PartitionedTable, table: PartitionedTable, days: Collection[date]
) -> None:
    """Overwrite the given date partitions of ``table`` with those of ``saved``, without a shuffle."""
    table.write(saved.read(days), grouped=True)


@dataclass(frozen=True)
class RedoLog:
    """Stages rows in ``saved`` to replace a table's ``pending`` date partitions. ``publish`` must be idempotent."""

    table: PartitionedTable
    saved: PartitionedTable
    pending: DayList
    publish: PublishCallback

    @classmethod
    def of(
        cls, table: PartitionedTable, publish: PublishCallback = copy_days
    ) -> "RedoLog":
        """Return the redo log for a warehouse table, stored in the warehouse's ``progress`` directory."""
        log_dir = f"{table.path.removesuffix(table.name)}progress/rewrite_{table.name}"
        pending = DayList(StateFile(table.spark, f"{log_dir}/pending"))
        return cls(table, replace(table, path=f"{log_dir}/rows"), pending, publish)

    def rewrite(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the partitions present in ``df``. If staging fails, none change; otherwise all eventually do."""
        with self.draft() as staging_table:
            staging_table.write(df, grouped)

    @contextmanager
    def draft(self) -> Iterator[PartitionedTable]:
        """Yield an empty staging table to write and validate, then publish its partitions unless the block raises."""
        self._start_afresh()
        yield self.saved
        self.pending.add(self.saved.partitions())
        self.commit()

    def save(self, df: DataFrame, grouped: bool = False) -> None:
        """Replace the staged rows with ``df`` without publishing, so they can be validated against the target table."""
        self._start_afresh()
        self.saved.write(df, grouped)

    def commit(self) -> None:
        """Publish the pending partitions and truncate the staging table."""
        pending_days = self.pending.days()
        if missing_days := pending_days - self.saved.partitions():
            raise DataQualityError(
                f"The saved rows of {min(missing_days)} are missing from {self.saved.path}."
            )
        if pending_days:
            self.publish(self.saved, self.table, pending_days)
        self.pending.discard(pending_days)
        self.forget()

    def recover(self) -> None:
        """Complete an interrupted rewrite, if there is one."""
        if pending_days := self.pending.days():
            log.warning(
                "Finishing an interrupted rewrite of %d days of %s",
                len(pending_days),
                self.table.name,
            )
            self.commit()

    def forget(self) -> None:
        """Truncate the staging table."""
        if self.saved.partitions():
            writer = self.saved.read([]).write.options(partitionOverwriteMode="static")
            writer.partitionBy(self.saved.key).parquet(
                self.saved.path, mode="overwrite"
            )

    def _start_afresh(self) -> None:
        if self.pending.days():
            raise RuntimeError(
                f"An earlier rewrite of {self.table.path} must be finished first."
            )
        self.forget()
