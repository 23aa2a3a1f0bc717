"""Collect the dates in a DataFrame to the driver as Python values.

Jobs use them to select files and partitions. Result size depends on the date range, not row count.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.times import date_literal


def collect_distinct_dates(
    df: DataFrame, date_column: str | Column = "event_date"
) -> set[dt.date | None]:
    """Return the distinct values of a date column, with ``None`` for null."""
    return {day for (day,) in df.select(date_column).distinct().collect()}


def count_rows_per_date(
    df: DataFrame, date_column: str = "event_date"
) -> dict[dt.date | None, int]:
    """Return the row count for each value of a date column."""
    return dict(df.groupBy(date_column).count().collect())


def first_date(df: DataFrame, date_column: str | Column) -> dt.date | None:
    """Return the earliest date in a column, or ``None`` if there is none."""
    return df.agg(F.min(date_column)).first()[0]


def last_date(df: DataFrame, date_column: str | Column) -> dt.date | None:
    """Return the latest date in a column, or ``None`` if there is none."""
    return df.agg(F.max(date_column)).first()[0]


def split_latest_load(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows loaded before the latest ``ingest_date`` and rows loaded on it."""
    latest = date_literal(last_date(df, "ingest_date"))
    return df.filter(F.col("ingest_date") < latest), df.filter(
        F.col("ingest_date") == latest
    )
