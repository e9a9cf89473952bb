"""Read and write the landing zone, which holds each day's raw order lines as CSV files with headers."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import DataQualityError
from tillbook.functions.csv_text import has_open_quote
from tillbook.functions.dates import date_isin
from tillbook.schemas import RAW_LINES, TEXT, build_schema
from tillbook.session import overridden
from tillbook.sources import files
from tillbook.sources.csv_records import (
    BAD_ENCODING,
    BAD_HEADER,
    DAMAGED,
    LONG_RECORD,
    OPEN_QUOTE,
    ParsedCsvFiles,
    read_csv_files,
)
from tillbook.sources.deliveries import (
    SUCCESS_MARKER,
    Delivery,
    extract_delivery_date,
    is_quiet_period_elapsed,
    list_deliveries,
    get_incomplete_reason,
)
from tillbook.sources.partitioned import get_listing_settings, overwrite_partitions
from tillbook.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

EMPTY = "empty"
LINE_BREAK = "line_break"

# File defects, in order of reporting precedence.
_DEFECTS = (
    EMPTY,
    DAMAGED,
    BAD_ENCODING,
    OPEN_QUOTE,
    BAD_HEADER,
    LONG_RECORD,
    LINE_BREAK,
)

_DAY_PATH_PATTERN = r".*/((?:ds=|sales_)\d{4}-\d\d-\d\d)"
_MAX_CONCURRENT_MARKERS = 16

# Quote all values and use a fixed line separator to preserve whitespace and line breaks inside values.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}
# If unset, charToEscapeQuoteEscaping defaults to NUL, which would then be dropped from values containing quotes.
_READ_BACK_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
}


def read_raw_csv(
    spark: SparkSession, paths: Sequence[str], fallback_encoding: str | None = None
) -> DataFrame:
    """Read the ten fields as strings by header name, plus ``ds`` from the path. Raise if any file is invalid."""
    parsed = read_csv_files(
        spark,
        paths,
        {"ds": extract_delivery_date(F.regexp_extract("file", _DAY_PATH_PATTERN, 1))},
        fallback_encoding,
    )
    errors = parsed.headers.select("problem", "file").union(
        parsed.doubtful.select("problem", "file")
    )
    if error := errors.dropna().first():
        raise DataQualityError(f"{error.problem} in {error.file}")
    return parsed.records.select(*RAW_LINES.names)


@dataclass(frozen=True)
class LandedDays:
    """Result of reading one delivery per day: the lines of ``readable`` days and the error for each ``broken`` day."""

    lines: DataFrame
    deliveries: Mapping[date, Delivery]
    readable: list[date]
    broken: dict[date, str]


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives full-day deliveries of CSV files, each with its own header.

    A delivery is a ``sales_<day>.csv`` file, the files in ``ds=<day>/``, or the files in
    ``ds=<day>/landed_at=<yyyyMMddTHHmmss>/``. Only the latest delivery per day is used, ordered by its UTC
    ``landed_at`` timestamp if parseable, or else by file modification time. A directory is read only after a
    ``_SUCCESS`` marker is written following its last part; disable ``markers`` if senders move complete directories
    into place. With ``multi_line`` disabled, a line break inside a value invalidates a ``sales_<day>.csv``, since two
    stray quotes would otherwise merge the lines between them into one value.

    Deliveries that do not use a marker, such as single files, are read only after a ``quiet`` period with no writes.
    A directory with a ``_MANIFEST`` needs no marker, and its files may arrive in any order; see
    ``get_incomplete_reason``.

    Any file may be compressed, as in ``sales_<day>.csv.gz``. A non-UTF-8 file is invalid unless it can be decoded with
    the single-byte ``fallback_encoding``, such as ``cp1252``.
    """

    spark: SparkSession
    path: str
    multi_line: bool = True
    markers: bool = True
    quiet: timedelta = timedelta()
    fallback_encoding: str | None = None

    def write(self, lines: DataFrame, grouped: bool = False) -> list[date]:
        """Overwrite the days in ``lines`` and return them. Row order is preserved if already ``grouped`` by task.

        ``lines`` is evaluated once, as an observation collects the days during the write. A null ``ds`` fails the write.
        """
        observation = Observation()
        day = F.coalesce("ds", F.raise_error("A line has no ds."))

        def observe_days(df: DataFrame) -> DataFrame:
            return df.observe(observation, F.collect_set(day).alias("days"))

        raw_lines = lines.select(*RAW_LINES.names)
        overwrite_partitions(
            raw_lines, self.path, ["ds"], grouped, "csv", observe_days, **_WRITE_OPTIONS
        )
        days = sorted(observation.get["days"])
        with ThreadPoolExecutor(_MAX_CONCURRENT_MARKERS) as pool:
            list(
                pool.map(
                    lambda day: files.write_text(
                        self.spark, f"{self.path}/ds={day}/{SUCCESS_MARKER}", ""
                    ),
                    days,
                )
            )
        return days

    def read_back(self, days: Iterable[date]) -> DataFrame:
        """Read the lines that ``write`` just wrote for ``days``. Those files are size-bounded and need no validation."""
        if not (
            partition_dirs := [
                files.escape_glob(f"{self.path}/ds={day}") for day in days
            ]
        ):
            return create_local_dataframe(self.spark, [], RAW_LINES)
        with overridden(self.spark, get_listing_settings(self.spark)):
            return (
                self.spark.read.schema(RAW_LINES)
                .options(**_READ_BACK_OPTIONS, basePath=self.path)
                .csv(partition_dirs)
            )

    def deliveries(
        self,
        days: Iterable[date] | None = None,
        handled: Mapping[date, str] | None = None,
    ) -> dict[date, Delivery]:
        """Return each day's latest delivery in date order, skipping those that are incomplete or already ``handled``.

        ``days`` defaults to all days. If a day's latest delivery is still arriving, there is no fallback to an earlier
        one, which may be older than the stored data.
        """
        latest = {
            delivery.ds: delivery
            for delivery in list_deliveries(self.spark, self.path, days)
        }
        ready = {}
        for day, delivery in latest.items():
            if handled and delivery.signature == handled.get(day):
                continue
            if wait_reason := self._awaited(delivery):
                log.warning(
                    "%s/%s is left alone until %s",
                    self.path,
                    delivery.name,
                    wait_reason,
                )
            else:
                ready[day] = delivery
        return ready

    def read(self, days: Iterable[date] | None = None) -> LandedDays:
        """Read the order lines for ``days`` (default: all); see ``read_deliveries``."""
        return self.read_deliveries(self.deliveries(days))

    def read_deliveries(self, deliveries: Mapping[date, Delivery]) -> LandedDays:
        """Read and validate the deliveries, rejecting a whole day if any of its files is invalid.

        Validation runs on the same copy of the records that is returned. The files are listed again after copying. A
        delivery that has changed by then may have been read mid-write, so it is skipped as if it were incomplete.
        """
        file_names = [
            name for delivery in deliveries.values() for name in delivery.names
        ]
        parsed = self.read_files(file_names)
        unchanged = self._unchanged(deliveries)
        first_error = F.min_by(F.concat_ws(" in ", "problem", "file"), "file")
        errors_by_day = (
            self.defects(parsed, file_names)
            .groupBy(extract_delivery_date(F.col("file")))
            .agg(first_error)
        )
        invalid_days = {
            day: reason
            for day, reason in sorted(errors_by_day.collect())
            if day in unchanged
        }
        for day, reason in invalid_days.items():
            log.warning("The delivery for %s is broken: %s", day, reason)
        valid_days = [day for day in unchanged if day not in invalid_days]
        lines = parsed.records.where(
            ~date_isin("ds", deliveries.keys() - valid_days)
        ).select(*RAW_LINES.names)
        return LandedDays(lines, unchanged, valid_days, invalid_days)

    def read_files(self, file_names: Sequence[str]) -> ParsedCsvFiles:
        """Parse the given landing files, with the relative path as ``file`` and the delivery date as ``ds``."""
        relative_path = files.extract_relative_path(
            F.col("file"), files.to_absolute_path(self.spark, self.path)
        )
        paths = [f"{self.path}/{name}" for name in file_names]
        return read_csv_files(
            self.spark,
            paths,
            {"file": relative_path, "ds": extract_delivery_date(relative_path)},
            self.fallback_encoding,
        )

    def defects(self, parsed: ParsedCsvFiles, file_names: Sequence[str]) -> DataFrame:
        """Return each invalid ``file`` in ``file_names`` with its highest-precedence ``problem``."""
        is_unclosed = F.col("problem").isNotNull() & has_open_quote(F.col("text"))
        problem = F.when(is_unclosed, OPEN_QUOTE).otherwise(F.col("problem"))
        if not self.multi_line:
            has_line_break = ~F.col("file").contains("/") & F.col("text").rlike(
                r"[\r\n]"
            )
            problem = F.coalesce(problem, F.when(has_line_break, LINE_BREAK))
        expected_files = create_local_dataframe(
            self.spark, [(name,) for name in file_names], build_schema(file=TEXT)
        )
        empty_files = expected_files.join(parsed.headers, "file", "left_anti").select(
            "file", F.lit(EMPTY)
        )
        errors = (
            parsed.headers.select("file", "problem")
            .union(parsed.doubtful.select("file", problem))
            .union(empty_files)
        )
        precedence = F.array_position(F.lit(list(_DEFECTS)), F.col("problem"))
        return (
            errors.dropna()
            .groupBy("file")
            .agg(F.min_by("problem", precedence).alias("problem"))
        )

    def _awaited(self, delivery: Delivery) -> str | None:
        if self.markers and delivery.is_in_parts:
            return get_incomplete_reason(self.spark, self.path, delivery)
        return (
            None
            if is_quiet_period_elapsed(delivery, self.quiet)
            else f"it has not changed for {self.quiet}"
        )

    def _unchanged(self, deliveries: Mapping[date, Delivery]) -> dict[date, Delivery]:
        current = set(list_deliveries(self.spark, self.path, deliveries))
        for delivery in sorted(set(deliveries.values()) - current):
            log.warning(
                "%s/%s changed while it was read, and is left for the next run",
                self.path,
                delivery.name,
            )
        return {
            day: delivery for day, delivery in deliveries.items() if delivery in current
        }
