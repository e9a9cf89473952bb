"""Exceptions raised by jobs."""


class DataQualityError(ValueError):
    """The data violates a warehouse data quality rule."""


class EmptyLoadError(DataQualityError):
    """A day's file contained no loadable rows."""


class EmptyRollupError(DataQualityError):
    """A report was requested before any day was rolled up."""


class ConstraintError(DataQualityError):
    """A key is null or duplicated."""


class LoadCountError(DataQualityError):
    """The rows written by a load do not match the counts from validating its files."""


class PublishError(RuntimeError):
    """The rows in the target database do not match the rows that were sent."""
