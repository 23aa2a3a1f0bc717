"""Write partitioning for data that may be heavily skewed towards one date.

Partition assignment is deterministic given the rows, so a retried task gets the same rows again.
"""

import datetime as dt
import math
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmill.functions import quoted

PerDate = Mapping[dt.date | None, int]

_MIN_ROWS_PER_SALT = 50_000
_ROWS_WORTH_A_FILE = 100_000
_ROWS_TO_SORT_IN_MEMORY = 1_000_000


class ScanLayout(NamedTuple):
    """A scan's row counts by date, whether it can be written as is, and its max dates per task."""

    sizes: PerDate
    is_writable: bool
    task_dates: int


def with_row_index(scan_df: DataFrame) -> DataFrame:
    """Add ``row_index``, a row's position in its Parquet file, to distinguish exact duplicates."""
    return scan_df.withColumn("row_index", F.col("_metadata.row_index"))


def inspect_layout(scan_df: DataFrame, date_column: str) -> ScanLayout:
    """Count rows per date and check whether the scan can be written without repartitioning.

    It can if the output files would be large enough on average and no task has more than twice the
    average number of rows per core.
    """
    task_window = Window.partitionBy("task")
    date_stats = (
        scan_df.groupBy(
            F.col(date_column).alias("day"), F.spark_partition_id().alias("task")
        )
        .count()
        .withColumn("task_rows", F.sum("count").over(task_window))
        .withColumn("task_dates", F.count("*").over(task_window))
        .groupBy("day")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_files"),
            F.max("task_rows").alias("task_rows"),
            F.max("task_dates").alias("task_dates"),
        )
        .collect()
    )
    row_counts = {row.day: row.n_rows for row in date_stats}
    n_rows = sum(row_counts.values())
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    has_large_files = n_rows >= _ROWS_WORTH_A_FILE * sum(
        row.n_files for row in date_stats
    )
    is_balanced = all(row.task_rows <= 2 * n_rows / n_cores for row in date_stats)
    max_dates_per_task = max((row.task_dates for row in date_stats), default=1)
    return ScanLayout(row_counts, has_large_files and is_balanced, max_dates_per_task)


def estimate_sort_tasks(spark: SparkSession, layout: ScanLayout) -> int | None:
    """Estimate the tasks needed to sort a scan in memory, or return None if one per core suffices.

    Tasks with many dates are kept large enough to avoid writing a small file for each date.
    """
    rows_per_task = max(_ROWS_TO_SORT_IN_MEMORY, _ROWS_WORTH_A_FILE * layout.task_dates)
    n_tasks = math.ceil(sum(layout.sizes.values()) / rows_per_task)
    return n_tasks if n_tasks > spark.sparkContext.defaultParallelism else None


def count_salts_per_date(spark: SparkSession, row_counts: PerDate) -> PerDate:
    """Return salt counts by date, targeting two per core in total. Small dates are not split."""
    target_salts = 2 * spark.sparkContext.defaultParallelism
    rows_per_salt = max(_MIN_ROWS_PER_SALT, sum(row_counts.values()) / target_salts)
    return {
        day: math.ceil(n_rows / rows_per_salt) for day, n_rows in row_counts.items()
    }


def date_salt(df: DataFrame, date_column: str, row_counts: PerDate) -> Column:
    """Return a salt column that splits each date according to ``count_salts_per_date``.

    The salt hashes all columns, so exact duplicates are only spread if they have a ``row_index``.
    """
    salt_counts = {
        day: n
        for day, n in count_salts_per_date(df.sparkSession, row_counts).items()
        if n > 1
    }
    if not salt_counts:
        return F.lit(0)
    return F.pmod(
        F.xxhash64(*df.columns),
        F.coalesce(_look_up_by_date(date_column, salt_counts), F.lit(1)),
    )


def repartition_by_date(
    scan_df: DataFrame, date_column: str, n_partitions: PerDate
) -> DataFrame:
    """Distribute each date's rows evenly over exactly its ``n_partitions`` dedicated partitions.

    ``scan_df`` must be read directly from Parquet files.
    """
    if not n_partitions:
        return scan_df
    offsets = dict(zip(n_partitions, accumulate(n_partitions.values(), initial=0)))
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    partition_id = _look_up_by_date(date_column, offsets) + F.pmod(
        position_hash, _look_up_by_date(date_column, n_partitions)
    )
    return scan_df.repartitionById(sum(n_partitions.values()), partition_id.cast("int"))


def _look_up_by_date(date_column: str, values: PerDate) -> Column:
    """Look up each row's date in ``values``, returning null if there is no entry."""
    date_sql = quoted(date_column)
    entries = ", ".join(
        f"DATE '{day}', {value}" for day, value in values.items() if day
    )
    lookup_sql = f"map({entries})[{date_sql}]" if entries else "NULL"
    return F.expr(f"if({date_sql} IS NULL, {values.get(None, 'NULL')}, {lookup_sql})")
