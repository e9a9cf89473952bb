"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.session import is_local
from tillbook.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the scratch root that exists for the lifetime of the application."""
    path = f"{get_scratch_root(spark)}/tillbook-{label}-{uuid4().hex}"
    files.make_session_folder(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once by writing it to a scratch table and reading it back.

    This truncates the lineage, avoids rescanning the input on each reuse, and gives the planner accurate size
    statistics, so the result is broadcast only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _materialize(rows, create_scratch_folder(rows.sparkSession, "rows"))


class IterationCheckpoint:
    """Materializes a loop's state after each iteration, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, invalidating the DataFrames returned by earlier calls."""
        spark = rows.sparkSession
        path = create_scratch_folder(spark, "pass")
        state_df = _materialize(rows, path)
        if self._own_folder:
            files.remove_session_folder(spark, self._own_folder)
        self._own_folder = path
        return state_df


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Convert a small Python collection, such as one row per day, to a DataFrame readable without Python workers."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([list(values) for values in columns], names=schema.names), schema
    )
