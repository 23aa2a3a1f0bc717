"""Ranking and share-of-total helpers that avoid sorting a whole table in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_rows(
    df: DataFrame, n: int, *order_by: str | Column, place: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Each task emits at most ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(place), *df.columns)


def share_of_group(column: str, *group_by: str) -> Column:
    """Return ``column`` as a fraction of its group's total. Intended for aggregated results."""
    return F.col(column) / F.sum(column).over(Window.partitionBy(*group_by))
