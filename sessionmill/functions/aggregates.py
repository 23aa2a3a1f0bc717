"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: str | Column, where: Column | None = None) -> Column:
    """Sum ``column`` over rows matching ``where``, returning 0 instead of null if none match."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return the value with the highest count, breaking ties by the smallest value."""
    return F.min_by(value_column, F.struct(-F.col(count_column), value_column))
