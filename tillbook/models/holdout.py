"""Helpers for time-based train/test splits, so that models are evaluated on unseen dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_literal


def last_order_date(df: DataFrame) -> date | None:
    """Return the latest order date, or None if the DataFrame is empty."""
    return df.agg(F.max("order_date")).first()[0]


def days_before(reference_date: date | None, days: int) -> Column:
    """Return ``reference_date`` minus ``days`` as a constant expression."""
    return F.date_sub(date_literal(reference_date), days)
