"""Date helpers. Lists of days are bounded by the calendar, so jobs can safely hold them on the driver."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str = "order_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a month index in which consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def date_seed(day: Column | str) -> Column:
    """Return the date as the integer ``YYYYMMDD``."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end``; none if reversed, where ``sequence`` would count down."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def date_literal(day: date | None) -> Column:
    """Return a date literal that is exact for every year from 1 onward."""
    return F.lit(day and day.isoformat()).cast("date")


def date_isin(column: str, days: Iterable[date]) -> Column:
    """Check whether the named date column is in ``days``, using a predicate that allows partition pruning."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)


def list_days(start: date, end: date) -> list[date]:
    """List every day from ``start`` to ``end`` inclusive; empty if the range is reversed."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
