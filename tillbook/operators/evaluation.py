"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but make downstream filters reuse the values instead of recomputing them.

    Predicate pushdown inlines the expressions behind a filter's columns. A few filters on parsed text can then parse
    it a dozen times, in a generated method too large for the JVM to compile. Filters on a generator's output can't be
    pushed down, so the values are passed through a single-row generator. Filters on other columns are unaffected.
    """
    temp_names = {name: f"_{name}_once" for name in columns}
    computed = rows.withColumns(
        {temp_names[name]: column for name, column in columns.items()}
    )
    generator = F.inline(
        F.array(F.struct(*[F.col(temp_names[name]).alias(name) for name in columns]))
    )
    return computed.select(
        *[name for name in rows.columns if name not in columns], generator
    )
