"""Parquet tables that are updated one whole partition at a time, usually partitioned by date."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillbook.schemas import DATE, INT, LONG, TEXT
from tillbook.session import get_java_class, overridden
from tillbook.sources import files
from tillbook.sources.scratch import create_local_dataframe

Partition = date | int | str

_PARTITION_VALUE_PARSERS = {DATE: date.fromisoformat, INT: int, LONG: int, TEXT: str}
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MIN_SPLIT_BYTES = 2**21


def read_parquet(
    spark: SparkSession,
    schema: StructType,
    base_path: str,
    partition_paths: Sequence[str] = (),
) -> DataFrame:
    """Read ``base_path``, or only the given partition paths, with columns in ``schema`` order."""
    reader = spark.read.schema(schema)
    with overridden(spark, get_listing_settings(spark)):
        df = (
            reader.option("basePath", base_path).parquet(*partition_paths)
            if partition_paths
            else reader.parquet(base_path)
        )
    return df.select(*schema.names)


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that run partition discovery with one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def task_bytes(spark: SparkSession) -> int:
    """Return the target input size of a write task, in bytes."""
    advisory_bytes = get_java_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
    return max(advisory_bytes, _MIN_SPLIT_BYTES)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    grouped: bool = False,
    file_format: str = "parquet",
    last_step: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **options: object,
) -> None:
    """Overwrite only the partitions present in ``rows``. If the job fails, the existing files are preserved.

    Rows are first rebalanced by partition to reduce the file count and split skewed partitions across tasks.
    Set ``grouped`` to skip that shuffle when the rows were read partition by partition or all belong to one partition.
    ``last_step`` is a final transformation that runs in the write tasks.
    """
    output_df = last_step(
        rows if grouped else rows.hint("rebalance", partition_columns[0])
    )
    writer = output_df.write.format(file_format).options(
        partitionOverwriteMode="dynamic", **options
    )
    with overridden(
        rows.sparkSession, {} if grouped else _get_write_parallelism_settings(rows)
    ):
        writer.mode("overwrite").partitionBy(*partition_columns).save(path)


def _get_write_parallelism_settings(rows: DataFrame) -> dict[str, int]:
    """Return AQE partition sizes that spread a small write across the cluster. Large writes are unaffected.

    The minimum coalesced size is also disabled, because opening a file per partition costs more than writing its data.
    """
    spark = rows.sparkSession
    advisory_bytes = get_java_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    bytes_per_core = estimated_bytes // spark.sparkContext.defaultParallelism
    return {
        _ADVISORY_PARTITION_SIZE_KEY: min(
            advisory_bytes, max(bytes_per_core, _MIN_SPLIT_BYTES)
        ),
        _MIN_PARTITION_SIZE_KEY: 1,
    }


def distinct_values(rows: DataFrame, column: Column | str) -> list[Partition]:
    """Collect the sorted distinct values of a date, month or bucket column."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``key``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    @property
    def name(self) -> str:
        """The name of the table's directory."""
        return self.path.rpartition("/")[2]

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        files.make_folder(self.spark, self.path)

    def partitions(self) -> set[Partition]:
        """Return the values of all partitions ever written, including cleared ones."""
        names = files.list_child_names(self.spark, self.path)
        return {
            self._value_of(name) for name in names if name.startswith(f"{self.key}=")
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of any others."""
        existing = self.partitions()
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return create_local_dataframe(self.spark, [], self.schema)
        partition_paths = (
            []
            if selected == existing
            else [self.folder(value) for value in sorted(selected)]
        )
        return read_parquet(self.spark, self.schema, self.path, partition_paths)

    def write(self, rows: DataFrame, grouped: bool = False) -> None:
        """Overwrite the partitions present in ``rows``. Missing columns are read back as null."""
        input_columns = set(rows.columns)
        columns = [name for name in self.schema.names if name in input_columns]
        overwrite_partitions(rows.select(*columns), self.path, [self.key], grouped)

    def write_observed(
        self, rows: DataFrame, metrics: Sequence[Column], grouped: bool = False
    ) -> dict[str, object]:
        """Like ``write``, but also return the named aggregate ``metrics`` observed during the write.

        Metrics are collected after the last shuffle, where a retried task is counted only once.
        """
        observation = Observation()
        columns = [name for name in self.schema.names if name in rows.columns]

        def observe_metrics(df: DataFrame) -> DataFrame:
            return df.observe(observation, *metrics).select(*columns)

        overwrite_partitions(
            rows, self.path, [self.key], grouped, last_step=observe_metrics
        )
        return observation.get

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        columns = [name for name in self.schema.names if name in rows.columns]
        rows.select(*columns).hint("rebalance", self.key).write.partitionBy(
            self.key
        ).parquet(self.path, mode="append")

    def clear(self, partitions: Iterable[Partition]) -> None:
        """Truncate the given partitions. A dynamic partition overwrite with no rows would leave them unchanged."""
        for value in sorted(self.partitions().intersection(partitions)):
            empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
                self.key
            )
            empty_df.write.mode("overwrite").parquet(self.folder(value))

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] | None = None,
        grouped: bool = False,
    ) -> None:
        """Replace all data in ``partitions`` (default: the whole table) with ``rows``, which is evaluated once."""
        previous_versions = self.versions(partitions)
        self.write(rows, grouped)
        self.clear(
            value
            for value, version in self.versions(previous_versions).items()
            if version == previous_versions[value]
        )

    def versions(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, str]:
        """Return a hash of the file names in each given partition (default: all). Every write changes the hash."""
        files_by_partition = defaultdict(list)
        for uri in self.read(partitions).inputFiles():
            *_, partition_dir, file_name = files.uri_to_path(uri).split("/")
            files_by_partition[self._value_of(partition_dir)].append(file_name)
        return {
            value: sha256(" ".join(sorted(file_names)).encode()).hexdigest()
            for value, file_names in files_by_partition.items()
        }

    def changed_at(self) -> dict[Partition, int]:
        """Return each partition directory's modification time in milliseconds, without listing its contents."""
        mtimes = files.list_child_modification_times(self.spark, self.path)
        return {
            self._value_of(name): mtime
            for name, mtime in mtimes.items()
            if name.startswith(f"{self.key}=")
        }

    def folder(self, value: Partition) -> str:
        """Return the path of a partition's directory."""
        return f"{self.path}/{self.key}={value}"

    def _value_of(self, partition_dir: str) -> Partition:
        return _PARTITION_VALUE_PARSERS[self.schema[self.key].dataType](
            partition_dir.removeprefix(f"{self.key}=")
        )
