"""Tillbook: a daily sales warehouse on Spark, from raw order lines to reports."""

__version__ = "0.1.0"
