"""Lightweight job state, such as a list of dates, persisted across restarts without running a Spark job."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillbook.sources import files


@dataclass(frozen=True)
class StateFile:
    """A persisted JSON value. Writes alternate between two files, so the previous value survives a partial write."""

    spark: SparkSession
    path: str

    def read(self) -> object:
        """Return the last fully written value, or None if there is none."""
        return self._latest()[1]

    def write(self, value: object) -> None:
        """Replace the stored value."""
        version = self._latest()[0] + 1
        files.write_text(self.spark, self._slot(version), json.dumps([version, value]))

    def _latest(self) -> tuple[int, object]:
        return max(map(self._in_slot, (0, 1)), key=lambda entry: entry[0])

    def _in_slot(self, slot_index: int) -> tuple[int, object]:
        try:
            version, value = json.loads(
                files.read_text(self.spark, self._slot(slot_index))
            )
        except ValueError:
            return 0, None
        return version, value

    def _slot(self, version: int) -> str:
        return f"{self.path}.{version % 2}.json"


@dataclass(frozen=True)
class DayList:
    """A persisted set of dates. Additions propagate to ``follower``, which handles its own removals."""

    state: StateFile
    follower: "DayList | None" = None

    def days(self) -> set[date]:
        """Return the currently stored dates."""
        return set(map(date.fromisoformat, self.state.read() or ()))

    def add(self, days: Iterable[date]) -> None:
        """Add the given dates to this set and to its follower, if any."""
        current_days, days = self.days(), set(days)
        if self.follower:
            self.follower.add(days)
        self._change(current_days, current_days | days)

    def discard(self, days: Iterable[date]) -> None:
        """Remove the given dates from this set."""
        current_days = self.days()
        self._change(current_days, current_days.difference(days))

    def _change(self, current_days: set[date], updated_days: set[date]) -> None:
        if updated_days != current_days:
            self.state.write(sorted(map(date.isoformat, updated_days)))
