"""Revenue calculation and exact monetary aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillbook.schemas import MONEY_TOTAL

# A line or order is high-value when its revenue exceeds this amount.
HIGH_VALUE_THRESHOLD = 1000


def round_cents(amount: Column) -> Column:
    """Round a double to cents by scaling it first, then rounding half to even.

    ``round`` and ``bround`` use the double's decimal string representation and differ by a cent on up to 2% of lines.
    """
    return F.rint(amount * 100) / 100


def line_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Compute a line's net revenue in double precision. The multiplication order is part of the definition."""
    return round_cents((quantity * unit_price) * (1 - discount))


def fits_decimal(amount: Column, decimal_type: DecimalType) -> Column:
    """Check whether a double, rounded half away from zero, fits ``decimal_type``. Much cheaper than trying the cast."""
    upper_bound = f"{'9' * (decimal_type.precision - decimal_type.scale)}.{'9' * decimal_type.scale}5"
    return F.abs(amount) < float(upper_bound)


def fits_int(amount: Column) -> Column:
    """Check whether a double, rounded half away from zero, fits in a 32-bit integer."""
    return (amount > -(2**31) - 0.5) & (amount < 2**31 - 0.5)


def is_high_value(revenue: Column) -> Column:
    """Check whether revenue exceeds the high-value threshold; false for null revenue."""
    return F.coalesce(revenue > HIGH_VALUE_THRESHOLD, F.lit(False))


def total(amount: Column | str, data_type: DataType | str = "bigint") -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)


def money_total(amount: Column | str = "revenue") -> Column:
    """Sum the non-null monetary amounts exactly, returning 0 if there are none."""
    return total(amount, MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def format_money(amount: Column) -> Column:
    """Format an amount like ``-1,234.50``."""
    return F.format_number(amount, 2)
