"""Partition events so that deduplication, labeling and date-partitioned writes share one shuffle.

Each task gets either whole small dates or a subset of a large date's (user, hour) groups. This
co-locates duplicates, bounds task size as the table grows, and keeps a user's rows together so that
their long IDs compress well. Hours too large for one task, due to duplicates or traffic bursts, are
detected up front and salted across tasks.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.times import HOUR_SECONDS, epoch_to_period
from sessionmill.schemas import EVENT_KEY

TASK_COLUMN = "_task"

# Keyed by epoch day, because bad timestamps can fall outside Python's date range.
_PerDay = dict[int | None, int]

_MOST_ROWS_PER_TASK = 500_000
_MIN_ROWS_TO_WRITE = 50_000
_MIN_ROWS_TO_REPORT = 5_000
# Each date's (user, hour) groups are hashed into buckets. A bucket is skewed if its row count
# exceeds both _LEAST_CROWD and _SKEW_FACTOR times the date's average bucket size.
_N_BUCKETS = 512
_LEAST_CROWD = 20_000
_SKEW_FACTOR = 8


class EventPartitioner:
    """Skew-aware partitioner for ``events`` and the ``stored`` events they are compared against.

    The constructor counts the rows once. Aggregations, windows and joins on partitioned rows need
    no further shuffle if their keys include ``TASK_COLUMN``. ``for_files`` selects fewer, larger
    tasks suited to writing files.
    """

    def __init__(
        self,
        events: DataFrame,
        stored: DataFrame | None = None,
        *,
        for_files: bool = True,
    ):
        spark = events.sparkSession
        event_times = events.select("user_id", "event_ts")
        if stored is not None:
            event_times = event_times.unionByName(stored.select(*event_times.columns))
        row_counts, self._crowds = _collect_partition_stats(event_times)
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        min_rows = _MIN_ROWS_TO_WRITE
        if not for_files:
            n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
            min_rows = _MIN_ROWS_TO_REPORT
        rows_per_task = min(
            _MOST_ROWS_PER_TASK, max(min_rows, sum(row_counts.values()) / n_tasks)
        )
        self._shares = {
            day: math.ceil(n_rows / rows_per_task) for day, n_rows in row_counts.items()
        }
        self._first_tasks, self.n_tasks = _assign_dates_to_tasks(
            row_counts, rows_per_task
        )

    def crowded(self, events: DataFrame) -> DataFrame:
        """Return the events in skewed buckets. Duplicates of an event always share a bucket."""
        return events.filter(self._is_crowded())

    def thinned(
        self, events: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``reduce_fn`` to the events in skewed buckets and leave the rest unchanged."""
        if not self._crowds:
            return events
        return events.filter(~self._is_crowded()).unionByName(
            reduce_fn(self.crowded(events))
        )

    def deal(self, events: DataFrame, *salt_cols: str) -> DataFrame:
        """Assign ``TASK_COLUMN`` and repartition by it.

        Duplicates in skewed buckets may go to different tasks if they differ in ``salt_cols``.
        """
        partition_hash = _user_hour_hash()
        if self._crowds:
            salted_hash = F.xxhash64(*EVENT_KEY, *salt_cols)
            partition_hash = F.when(self._is_crowded(), salted_hash).otherwise(
                partition_hash
            )
        task_id = _look_up_by_day(self._first_tasks, 0) + F.pmod(
            partition_hash, _look_up_by_day(self._shares, 1)
        )
        return self.gather(
            events.withColumn(TASK_COLUMN, F.coalesce(task_id.cast("int"), F.lit(0)))
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition rows derived from the output of ``deal`` by their existing ``TASK_COLUMN``."""
        return df.repartitionById(self.n_tasks, TASK_COLUMN)

    def _is_crowded(self) -> Column:
        return _bucket_id().isin(self._crowds)


def sort_by_user_hour(events: DataFrame) -> DataFrame:
    """Sort within partitions so that rows for the same user and hour are adjacent.

    Shuffle compression only exploits nearby repetition, so unsorted rows each store the full ID.
    """
    return events.sortWithinPartitions(_user_hour_hash())


def _epoch_day() -> Column:
    return F.unix_date(F.to_date("event_ts"))


def _look_up_by_day(values: _PerDay, default: int) -> Column:
    """Look up each event's epoch day in ``values``, falling back to ``default``."""
    entries = (
        f"{day}, {n}" for day, n in values.items() if day is not None and n != default
    )
    day_value = F.expr(f"CAST(map({', '.join(entries)}) AS map<int, int>)")[
        _epoch_day()
    ]
    return F.coalesce(
        F.when(_epoch_day().isNull(), values.get(None, default)),
        day_value,
        F.lit(default),
    )


def _user_hour_hash() -> Column:
    return F.xxhash64(
        "user_id", epoch_to_period(F.unix_timestamp("event_ts"), HOUR_SECONDS)
    )


def _bucket_id() -> Column:
    return F.xxhash64(_epoch_day(), F.pmod(_user_hour_hash(), F.lit(_N_BUCKETS)))


def _collect_partition_stats(events: DataFrame) -> tuple[_PerDay, list[int]]:
    """Collect row counts per date and skewed bucket IDs. The date range bounds the size of both."""
    large_bucket = F.when(F.col("count") > _LEAST_CROWD, F.struct("bucket", "count"))
    daily_stats = (
        events.groupBy(_epoch_day().alias("day"), _bucket_id().alias("bucket"))
        .count()
        .groupBy("day")
        .agg(F.sum("count"), F.collect_list(large_bucket))
        .collect()
    )
    skewed_buckets = [
        bucket
        for _, day_total, buckets in daily_stats
        for bucket, n_rows in buckets
        if n_rows > _SKEW_FACTOR * day_total / _N_BUCKETS
    ]
    return {day: day_total for day, day_total, _ in daily_stats} or {
        None: 1
    }, skewed_buckets


def _assign_dates_to_tasks(
    row_counts: _PerDay, rows_per_task: float
) -> tuple[_PerDay, int]:
    """Return each date's first task ID and the task count, packing small dates into shared tasks."""
    first_tasks = {}
    n_tasks = 0
    remaining_capacity = 0
    for day in sorted(row_counts, key=str):
        if row_counts[day] <= remaining_capacity:
            first_tasks[day] = n_tasks - 1
        else:
            first_tasks[day], remaining_capacity = n_tasks, rows_per_task
            n_tasks += math.ceil(row_counts[day] / rows_per_task)
        remaining_capacity -= row_counts[day]
    return first_tasks, n_tasks
