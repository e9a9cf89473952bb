"""Compact the small files that daily and late-arriving loads create in the fact table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.errors import DataQualityError
from tillbook.functions.hashing import row_hash
from tillbook.operators.quality import day_checksums, observe_checksum
from tillbook.schemas import DATE, INT, STORED_FACTS, build_schema
from tillbook.session import overridden, get_task_count
from tillbook.sources.partitioned import PartitionedTable, get_listing_settings
from tillbook.sources.redo import RedoLog
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20

# Each task reports a checksum. With Spark's default 4 MB file open cost, small files produce many nearly empty tasks.
_MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": 2**19}


class FileStats(NamedTuple):
    files: int
    bytes: int


@dataclass(frozen=True)
class CompactedDay:
    order_date: date
    before: FileStats
    after: FileStats


def compact_facts(
    warehouse: Warehouse, target_bytes: int = TARGET_BYTES
) -> list[CompactedDay]:
    """Compact each date partition that would fit in fewer files of ``target_bytes``, and return stats for all days.

    New files are staged alongside the table and validated against the originals. They stay staged until the
    replacement completes, so the next job that writes can recover a partition whose rewrite was interrupted.
    """
    redo_log = warehouse.open_for_writing().fact_rewrites
    staging = redo_log.saved
    initial_stats = get_file_stats(warehouse.facts)
    current_stats, candidates = dict(initial_stats), initial_stats
    # Compacted files compress better, so another pass may reduce a partition's file count further.
    while target_counts := {
        day: count
        for day, stats in candidates.items()
        if (count := -(-stats.bytes // target_bytes)) < stats.files
    }:
        nonempty_days = _write_compacted_files(redo_log, target_counts)
        # A limit on records per file can prevent the file count from dropping; keep the original files in that case.
        redo_log.pending.add(
            day
            for day, stats in get_file_stats(staging).items()
            if stats.files < current_stats[day].files
        )
        _copy_file_by_file(redo_log, target_bytes)
        warehouse.facts.clear(target_counts.keys() - nonempty_days)
        candidates = {
            day: stats
            for day, stats in get_file_stats(warehouse.facts).items()
            if stats.files < current_stats[day].files
        }
        current_stats.update(candidates)
    return [
        CompactedDay(day, initial_stats[day], current_stats[day])
        for day in sorted(initial_stats)
    ]


def get_file_stats(table: PartitionedTable) -> dict[date, FileStats]:
    """Return the file count and total bytes per date partition, using only the file listing."""
    if not table.partitions():
        return {}
    with overridden(table.spark, get_listing_settings(table.spark)):
        listing_df = table.spark.read.format("binaryFile").load(table.path)
    stats_df = listing_df.groupBy(F.col(table.key).cast(DATE)).agg(
        F.count("*"), F.sum("length")
    )
    return {day: FileStats(count, size) for day, count, size in stats_df.collect()}


def _write_compacted_files(
    redo_log: RedoLog, files_per_day: Mapping[date, int]
) -> set[date]:
    """Stage each day with its target file count, validate against the source, and return the non-empty days.

    The source checksum is computed during the read. Row hashes include the date, so one checksum covers all days.
    """
    source_df = redo_log.table.read(files_per_day)
    observation = Observation()
    with overridden(source_df.sparkSession, _MANY_FILES_PER_TASK):
        redo_log.save(
            _dealt_out(
                observe_checksum(source_df, observation, STORED_FACTS.names),
                files_per_day,
            ),
            grouped=True,
        )
    staged_checksums = day_checksums(
        redo_log.saved.read(files_per_day), STORED_FACTS.names
    )
    staged_totals = {
        "rows": sum(checksum.rows for checksum in staged_checksums.values()),
        "hash_sum": sum(checksum.hash_sum for checksum in staged_checksums.values()),
    }
    # Spark may omit metrics for an empty job or double-count a retried task. Fall back to rereading the source files.
    checksums_match = bool(staged_checksums) and observation.get == staged_totals
    if (
        not checksums_match
        and day_checksums(source_df, STORED_FACTS.names) != staged_checksums
    ):
        raise DataQualityError(
            "The merged files don't hold the same rows; the fact table was left as it is."
        )
    return set(staged_checksums)


def _dealt_out(rows: DataFrame, files_per_day: Mapping[date, int]) -> DataFrame:
    """Repartition each day across one task per target file, assigning file IDs to tasks round-robin."""
    spark = rows.sparkSession
    file_counts = list(files_per_day.values())
    file_ranges = zip(files_per_day, file_counts, accumulate(file_counts, initial=0))
    # Small enough to broadcast: one row per calendar day.
    file_ranges_df = F.broadcast(
        create_local_dataframe(
            spark, file_ranges, build_schema(order_date=DATE, files=INT, first_file=INT)
        )
    )
    file_id = F.col("first_file") + F.pmod(
        row_hash(*STORED_FACTS.names), F.col("files")
    )
    partitioned_df = rows.join(file_ranges_df, "order_date").repartitionById(
        max(get_task_count(spark), *file_counts), file_id.cast(INT)
    )
    return partitioned_df.select(*STORED_FACTS.names)


def _copy_file_by_file(redo_log: RedoLog, target_bytes: int) -> None:
    """Commit the staged files with settings that make each task read and write exactly one whole file."""
    spark = redo_log.table.spark
    split_bytes = max(8 * target_bytes, 2**30)
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": split_bytes,
        },
    ):
        redo_log.commit()
