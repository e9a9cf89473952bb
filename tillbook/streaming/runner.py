"""Micro-batch stream runner and idempotent sinks."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.joins import join_back
from tillbook.operators.ranking import top_per_group
from tillbook.schemas import LONG, build_schema
from tillbook.session import overridden
from tillbook.sources import files
from tillbook.sources.partitioned import (
    Partition,
    PartitionedTable,
    overwrite_partitions,
    read_parquet,
)
from tillbook.sources.redo import RedoLog
from tillbook.sources.warehouse import Warehouse

# Use RocksDB to keep state that grows with orders or customers on disk, off the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[Warehouse, DataFrame, int], None]


def process_available_batches(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    mode: str = "append",
) -> None:
    """Process all available micro-batches with ``handler``, resuming from the named checkpoint.

    After an interruption, the last batch is replayed with the same batch ID and rows.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but the batch jobs in the handler need it to handle skew.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(
                Warehouse(
                    batch_df.sparkSession,
                    warehouse.location,
                    warehouse.landing.multi_line,
                ),
                batch_df,
                batch_id,
            )

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    with overridden(warehouse.spark, _STATE_STORE_CONF):
        query = writer.option(
            "checkpointLocation", warehouse.path(f"progress/{checkpoint_name}")
        ).start()
    query.awaitTermination()


@dataclass(frozen=True)
class Journal:
    """An append-only table partitioned by day and batch, so a replayed batch overwrites its own output.

    Every ``merge_every`` batches, days with at least that many batch partitions are compacted into one partition each,
    so no day reaches twice that number.
    """

    table: PartitionedTable
    merge_every: int = 16

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_key: str = "ds",
    ) -> "Journal":
        """Return the journal backed by the named warehouse table."""
        return cls(
            warehouse.table(name, build_schema(schema, batch=LONG), partition_key)
        )

    def begin(self, batch_id: int) -> "Journal":
        """Compact earlier, already committed batches when due. Call this before the batch reads the journal."""
        if batch_id and batch_id % self.merge_every == 0:
            # An interruption here replays this same batch, so other batches never need to run recovery.
            redo_log = RedoLog.of(self.table, _overwrite_day_partitions)
            batch_col = F.col("batch")
            redo_log.recover()
            if days_to_compact := [
                day
                for day in self.table.partitions()
                if self._folders(day) >= self.merge_every
            ]:
                compacted = self.table.read(days_to_compact).withColumn(
                    "batch", F.greatest(batch_col, F.lit(batch_id - 1))
                )
                redo_log.rewrite(compacted)
        return self

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the journal entries, optionally limited to ``days``."""
        return self.table.read(days).drop("batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows to the journal."""
        entries = df.withColumn("batch", F.lit(batch_id)).select(
            *self.table.schema.names
        )
        overwrite_partitions(entries, self.table.path, [self.table.key, "batch"])

    def unseen(
        self, lines: DataFrame, days: Collection[date], batch_id: int
    ) -> DataFrame:
        """Return the lines whose ``line_key`` is not in an earlier batch, reading only the partitions for ``days``.

        Unlike streaming ``dropDuplicates``, this avoids unbounded state and lets the caller deduplicate rows
        before the shuffle.
        """
        seen = self.table.read(days).where(F.col("batch") < batch_id)
        return lines.join(seen, [self.table.key, "line_key"], "left_anti")

    def _folders(self, day: date) -> int:
        return len(files.list_child_names(self.table.spark, self.table.folder(day)))


def _overwrite_day_partitions(
    saved: PartitionedTable, table: PartitionedTable, days: Collection[date]
) -> None:
    """Overwrite each day's directory directly, since a dynamic overwrite would leave stale batch partitions."""
    for day in sorted(days):
        writer = (
            saved.read([day])
            .drop(table.key)
            .write.options(partitionOverwriteMode="static")
        )
        writer.partitionBy("batch").parquet(table.folder(day), mode="overwrite")


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table with one current row per ``key``, where each batch writes only its changed rows.

    Every ``snapshot_every`` batches, a full snapshot is written. Reads start from the latest snapshot.
    A row that fails the ``keep`` predicate is a tombstone for its key.
    """

    table: PartitionedTable
    key: str
    keep: Column | None = None
    snapshot_every: int = 32

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: str,
        keep: Column | None = None,
    ) -> "ChangeLog":
        """Return the change log backed by the named warehouse table."""
        return cls(
            warehouse.table(name, build_schema(schema, batch=LONG), "batch"), key, keep
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(self._since_snapshot(self.table.partitions()))

    def record(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows, one per key. A replayed batch overwrites its own output."""
        df = changes.select(
            *[name for name in self.table.schema.names if name != "batch"]
        )
        if batch_id % self.snapshot_every == 0:
            prior_batch_ids = self._since_snapshot(
                {batch for batch in self.table.partitions() if batch < batch_id}
            )
            df = df.unionByName(
                self._current(prior_batch_ids).join(changes, self.key, "left_anti")
            )
            if prior_batch_ids:
                self.table.clear(
                    range(
                        min(prior_batch_ids) - self.snapshot_every, min(prior_batch_ids)
                    )
                )
        self.table.write(df.withColumn("batch", F.lit(batch_id)))

    def _since_snapshot(self, batch_ids: set[int]) -> set[int]:
        snapshot_id = max(
            (batch for batch in batch_ids if batch % self.snapshot_every == 0),
            default=0,
        )
        return {batch for batch in batch_ids if batch >= snapshot_id}

    def _current(self, batch_ids: set[int]) -> DataFrame:
        df = self.table.read(batch_ids)
        if len(batch_ids) > 1:
            df = top_per_group(df, [F.desc("batch")], [self.key], 1).drop("position")
        return (df if self.keep is None else df.where(self.keep)).drop("batch")


def upsert(
    table: PartitionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    partitions: Collection[Partition],
    batch_id: int,
) -> None:
    """Upsert ``changes`` into a small summary table, matching on ``keys``.

    ``partitions`` must include both the old and new partitions of the changed rows; no others are rewritten.
    The merged result is first staged next to the table. A replayed batch republishes the staged copy, so unchanged
    rows are preserved even if the commit is interrupted.
    """
    spark = table.spark
    staging_path = f"{table.path}_last_batch"
    staged_batch_path = f"{staging_path}/batch={batch_id}"
    if not (
        files.exists(spark, f"{staging_path}/_SUCCESS")
        and files.exists(spark, staged_batch_path)
    ):
        unchanged = join_back(
            table.read(partitions), changes.select(*keys), keys, "left_anti"
        )
        merged = unchanged.unionByName(changes.select(*table.schema.names)).withColumn(
            "batch", F.lit(batch_id)
        )
        merged.write.options(partitionOverwriteMode="static").partitionBy(
            "batch"
        ).parquet(staging_path, mode="overwrite")
    if files.exists(spark, staged_batch_path):
        table.replace(read_parquet(spark, table.schema, staged_batch_path), partitions)
    else:
        table.clear(partitions)
