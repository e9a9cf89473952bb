"""Discover deliveries in a landing directory and checkpoint the ones that have been processed.

Spark lists the files, on the executors if there are many directories, and aggregates them to one row per delivery. A
delivery's *signature* is a hash of the name, size and modification time of each of its files. Unlike a streaming file
source, which tracks only file names, a checkpoint of signatures therefore detects overwritten files.
"""

import logging
import re
import time
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from hashlib import sha256

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook.session import overridden
from tillbook.sources import archives, files
from tillbook.sources.partitioned import get_listing_settings
from tillbook.sources.state import StateFile

log = logging.getLogger(__name__)

# Completion marker that a sender writes last to a delivery directory. Hadoop and Spark jobs write it automatically.
SUCCESS_MARKER = "_SUCCESS"

# Lists a delivery's part files, one per line with its byte size and name, in ``wc -c`` format.
MANIFEST = "_MANIFEST"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DAY_ENTRY_PATTERN = re.compile(
    rf"ds=({_DATE_PATTERN})|sales_({_DATE_PATTERN})\.csv(?:{archives.COMPRESSION_EXTENSION_PATTERN})?"
)
_MANIFEST_LINE_PATTERN = re.compile(r"\s*([0-9]+)\s+(?:\./)?(.+)")
_LANDED_AT_PREFIX = "/landed_at="
_DELIVERY_PATH_PATTERN = rf"\A[^/]+(?:{_LANDED_AT_PREFIX}[^/]*(?=/))?"


@dataclass(frozen=True, order=True)
class Delivery:
    """The files that make up one full day of data. ``name`` and ``names`` are relative to the landing directory."""

    ds: date
    landed_at: datetime
    name: str
    names: tuple[str, ...]
    written_at: datetime
    signature: str
    size: int

    @property
    def is_in_parts(self) -> bool:
        """Whether the delivery is a directory of part files, which may still be arriving."""
        return self.names != (self.name,)


@dataclass(frozen=True)
class DeliveryCheckpoint:
    """Tracks the signature of the last processed delivery for each day."""

    state: StateFile

    def signatures(self) -> dict[date, str]:
        """Return the committed signatures, keyed by day."""
        return {
            date.fromisoformat(day): signature
            for day, signature in (self.state.read() or {}).items()
        }

    def commit(self, deliveries: Collection[Delivery]) -> None:
        """Record the deliveries as processed."""
        if deliveries:
            self.state.write(
                {
                    **(self.state.read() or {}),
                    **{str(delivery.ds): delivery.signature for delivery in deliveries},
                }
            )


def extract_delivery_date(relative_path: Column) -> Column:
    """Extract the delivery date from a file path relative to the landing directory."""
    return F.regexp_extract(relative_path, _DATE_PATTERN, 0).try_cast("date")


def list_deliveries(
    spark: SparkSession, landing_dir: str, days: Iterable[date] | None = None
) -> list[Delivery]:
    """List complete and incomplete deliveries for ``days`` (default: all), sorted by day and then landing time."""
    entries = _list_day_entries(spark, landing_dir, None if days is None else set(days))
    if not entries:
        return []
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with overridden(spark, get_listing_settings(spark)):
        listing = reader.load(
            [files.escape_glob(f"{landing_dir}/{entry}") for entry in entries]
        )
    # Empty files produce no rows in the listing, but do appear in inputFiles().
    names_by_delivery = defaultdict(list)
    root = files.to_absolute_path(spark, landing_dir)
    for name in sorted(
        files.uri_to_path(uri).removeprefix(f"{root}/") for uri in listing.inputFiles()
    ):
        names_by_delivery[re.match(_DELIVERY_PATH_PATTERN, name)[0]].append(name)
    name, mtime = files.extract_relative_path(
        F.col("_metadata.file_path"), root
    ), F.unix_millis("modificationTime")
    grouped = listing.groupBy(F.regexp_extract(name, _DELIVERY_PATH_PATTERN, 0))
    rows = grouped.agg(
        F.max(mtime), F.bit_xor(F.xxhash64(name, "length", mtime)), F.sum("length")
    ).collect()
    fingerprints = {row[0]: row[1:3] for row in rows}
    sizes = {row[0]: row[3] for row in rows}

    def build_delivery(delivery_name: str, file_names: list[str]) -> Delivery:
        if delivery_name in fingerprints:
            written_at = files.EPOCH + timedelta(
                milliseconds=fingerprints[delivery_name][0]
            )
        else:
            written_at = max(
                files.get_modification_time(spark, f"{landing_dir}/{name}")
                for name in file_names
            )
        signature = sha256(
            repr((file_names, written_at, fingerprints.get(delivery_name))).encode()
        ).hexdigest()[:32]
        day = entries[delivery_name.partition("/")[0]]
        landed_at = _parse_landed_at(delivery_name) or written_at
        return Delivery(
            day,
            landed_at,
            delivery_name,
            tuple(file_names),
            written_at,
            signature,
            sizes.get(delivery_name, 0),
        )

    return sorted(
        build_delivery(delivery_name, file_names)
        for delivery_name, file_names in names_by_delivery.items()
    )


def get_incomplete_reason(
    spark: SparkSession, landing_dir: str, delivery: Delivery
) -> str | None:
    """Return the condition that a multipart delivery has yet to meet, or ``None`` if it is complete.

    A delivery is complete when its success marker is at least as recent as every part. Copy tools do not preserve write
    order and may not preserve modification times, so a manifest takes precedence over the marker: the delivery must
    then contain exactly the listed parts and match their total size.
    """
    manifest, marker = (
        f"{landing_dir}/{delivery.name}/{name}" for name in (MANIFEST, SUCCESS_MARKER)
    )
    if files.exists(spark, manifest):
        return _find_manifest_mismatch(delivery, files.read_text(spark, manifest))
    is_complete = (
        files.exists(spark, marker)
        and files.get_modification_time(spark, marker) >= delivery.written_at
    )
    return None if is_complete else f"{SUCCESS_MARKER} follows its last part"


def is_quiet_period_elapsed(delivery: Delivery, quiet_period: timedelta) -> bool:
    """Return whether ``quiet_period`` has passed since the last write. Always true for zero, even with clock skew."""
    return (
        not quiet_period
        or delivery.written_at + quiet_period
        <= files.EPOCH + timedelta(seconds=time.time())
    )


def _find_manifest_mismatch(delivery: Delivery, manifest: str) -> str | None:
    entries = [
        _MANIFEST_LINE_PATTERN.fullmatch(line)
        for line in manifest.removeprefix("\ufeff").splitlines()
        if line.strip()
    ]
    if not entries or not all(entries):
        return f"its {MANIFEST} gives a size and a name on every line"
    actual_parts = {name.removeprefix(f"{delivery.name}/") for name in delivery.names}
    expected_sizes = {
        entry[2]: int(entry[1])
        for entry in entries
        if entry[2] not in ("total", MANIFEST, SUCCESS_MARKER)
    }
    if missing := expected_sizes.keys() - actual_parts:
        return f"{min(missing)} has arrived"
    if unlisted := actual_parts - expected_sizes.keys():
        return f"its {MANIFEST} lists {min(unlisted)}"
    expected_total = sum(expected_sizes.values())
    return (
        None
        if delivery.size == expected_total
        else f"its parts have {expected_total} bytes, not {delivery.size}"
    )


def _list_day_entries(
    spark: SparkSession, landing_dir: str, days: set[date] | None
) -> dict[str, date]:
    entries = {}
    for match in filter(
        None,
        map(_DAY_ENTRY_PATTERN.fullmatch, files.list_child_names(spark, landing_dir)),
    ):
        try:
            entries[match[0]] = date.fromisoformat(match[1] or match[2])
        except ValueError:
            log.warning("%s/%s is skipped: there is no such day", landing_dir, match[0])
    return {entry: day for entry, day in entries.items() if days is None or day in days}


def _parse_landed_at(delivery_name: str) -> datetime | None:
    seconds, _, fraction = delivery_name.partition(_LANDED_AT_PREFIX)[2].partition(".")
    try:
        return datetime.strptime(f"{seconds}.{fraction or 0}", "%Y%m%dT%H%M%S.%f")
    except ValueError:
        return None
