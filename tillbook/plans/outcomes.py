"""Per-day load results. The full history is stored in the warehouse's ``day_outcomes`` table."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tillbook.errors import ConstraintError, DataQualityError
from tillbook.operators.quality import FileCheck, check_rows_loaded
from tillbook.schemas import BOOLEAN, DATE, LONG, TEXT, TIMESTAMP, build_schema
from tillbook.sources import files
from tillbook.sources.partitioned import read_parquet
from tillbook.sources.scratch import create_local_dataframe
from tillbook.sources.warehouse import Warehouse

_FILE_CHECK_SCHEMA = build_schema(
    loadable=LONG,
    other_day=LONG,
    undated=LONG,
    too_large=LONG,
    broken=TEXT,
    ambiguous=BOOLEAN,
)
_OUTCOMES_SCHEMA = build_schema(
    build_schema(
        run_at=TIMESTAMP,
        ds=DATE,
        status=TEXT,
        reason=TEXT,
        rows=LONG,
        landed_at=TIMESTAMP,
        files=LONG,
    ),
    _FILE_CHECK_SCHEMA,
)

NO_FILE = "no_file"
BROKEN = "broken"
REFUSED = "refused"
EMPTY = "empty"
ROLLUP_FAILED = "rollup_failed"
OK = "ok"


@dataclass(frozen=True)
class DayLoadResult:
    """Result of loading one day: status, loaded row count, file check and delivery metadata."""

    ds: date
    status: str
    rows: int = 0
    file: FileCheck | None = None
    landed_at: datetime | None = None
    files: int = 0

    def raise_for_status(self) -> None:
        """Raise unless the load succeeded, so that a scheduler can mark the run as failed."""
        if self.status in (NO_FILE, BROKEN, REFUSED):
            raise DataQualityError(
                f"{self.ds} was not loaded: {self.file.reason if self.file else 'it has no file'}"
            )
        check_rows_loaded(self.ds, self.rows)
        if self.status == ROLLUP_FAILED:
            raise ConstraintError(
                f"{self.ds} was loaded, but a line without a category blocks its rollups."
            )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def record_outcomes(
    warehouse: Warehouse, results: Sequence[DayLoadResult]
) -> list[DayLoadResult]:
    """Append one run's load results to ``day_outcomes`` and return them."""
    run_at = utc_now()
    rows = [
        (
            run_at,
            result.ds,
            result.status,
            result.file and result.file.reason,
            result.rows,
            result.landed_at,
            result.files,
        )
        + astuple(result.file or FileCheck(result.ds))[1:]
        for result in results
    ]
    if rows:
        outcomes_df = create_local_dataframe(warehouse.spark, rows, _OUTCOMES_SCHEMA)
        outcomes_df.coalesce(1).write.parquet(
            warehouse.path("day_outcomes"), mode="append"
        )
    return list(results)


def get_latest_load_results(
    warehouse: Warehouse, since: datetime = datetime.min, landed_only: bool = False
) -> list[DayLoadResult]:
    """Return each day's latest result at or after ``since``, sorted by date, optionally for landing zone loads only."""
    path = warehouse.path("day_outcomes")
    if not files.exists(warehouse.spark, path):
        return []
    outcomes_df = read_parquet(warehouse.spark, _OUTCOMES_SCHEMA, path)
    outcomes_df = outcomes_df.where(
        F.col("run_at") >= F.lit(since.isoformat()).cast(TIMESTAMP)
    )
    if landed_only:
        outcomes_df = outcomes_df.where(F.col("landed_at").isNotNull())
    latest_df = (
        outcomes_df.groupBy("ds")
        .agg(F.max_by(F.struct("*"), "run_at").alias("last"))
        .select("last.*")
    )
    return [
        _row_to_load_result(row)
        for row in sorted(latest_df.toArrow().to_pylist(), key=lambda row: row["ds"])
    ]


def _row_to_load_result(row: dict) -> DayLoadResult:
    check = (
        None
        if row["status"] == NO_FILE
        else FileCheck(row["ds"], *[row[name] for name in _FILE_CHECK_SCHEMA.names])
    )
    return DayLoadResult(
        row["ds"], row["status"], row["rows"], check, row["landed_at"], row["files"]
    )
