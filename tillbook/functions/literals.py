"""Helpers for literals that are too large to build element by element."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str = "array<string>") -> Column:
    """Convert a Python list or dict to a literal of the given Spark type, passed to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_text(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
