"""Row-level event transformations: dates, filters and lineage."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.functions.keys import is_complete
from sessionmill.functions.lateness import is_accepted
from sessionmill.functions.times import (
    date_literal,
    epoch_to_date,
    date_to_epoch,
    epoch_to_timestamp,
)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, which is null when ``event_ts`` is null."""
    return events.withColumn("event_date", F.to_date("event_ts"))


def filter_date_range(
    events: DataFrame, start_date: dt.date | None, end_date: dt.date | None
) -> DataFrame:
    """Keep events from ``start_date`` to ``end_date`` inclusive; ``None`` means unbounded.

    Filters on ``event_date`` if present, which enables partition pruning. Otherwise filters on the
    raw timestamp, which enables predicate pushdown against Parquet statistics.
    """
    has_event_date = "event_date" in events.columns
    column = F.col("event_date" if has_event_date else "event_ts")

    def start_of_day(day: Column) -> Column:
        return day if has_event_date else epoch_to_timestamp(date_to_epoch(day))

    if start_date is not None:
        events = events.filter(column >= start_of_day(date_literal(start_date)))
    if end_date is not None:
        events = events.filter(
            column < start_of_day(F.date_add(date_literal(end_date), 1))
        )
    return events


def filter_dates(
    df: DataFrame, dates: Collection[dt.date | None], column: str = "event_date"
) -> DataFrame:
    """Keep rows with one of the given dates; ``None`` matches a null date."""
    non_null_dates = sorted(set(dates) - {None})
    predicate = F.col(column).isin(*map(date_literal, non_null_dates))
    if non_null_dates:
        # Unlike the IN list, a range is still pushed down when the date derives from a timestamp.
        predicate &= F.col(column).between(
            date_literal(non_null_dates[0]), date_literal(non_null_dates[-1])
        )
    return df.filter(predicate | F.isnull(column) if None in dates else predicate)


def filter_user_actions(
    events: DataFrame,
    actions: Collection[str] = USER_ACTIONS,
    type_column: str = "event_id",
) -> DataFrame:
    """Keep user-initiated events. Event types must match exactly, and null never matches."""
    return events.filter(F.col(type_column).isin(sorted(actions)))


def filter_accepted_actions(
    deliveries: DataFrame,
    actions: Collection[str] = USER_ACTIONS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Keep rows that can be sessionized: user actions with complete keys within the lookback."""
    return filter_user_actions(deliveries, actions).filter(
        is_complete() & is_accepted(lookback_days)
    )


def with_load_time(events: DataFrame, load_date: Column) -> DataFrame:
    """Add ``load_date`` as ``ingest_date``, and midnight UTC on that date as ``ingest_ts``."""
    load_time = F.timestamp_seconds(date_to_epoch(load_date))
    return events.withColumns({"ingest_ts": load_time, "ingest_date": load_date})


def with_clock_time(events: DataFrame, epoch_micros: int) -> DataFrame:
    """Add the given timestamp as ``ingest_ts``, and its UTC date as ``ingest_date``."""
    load_time = F.timestamp_micros(F.lit(epoch_micros))
    load_date = epoch_to_date(F.unix_seconds(load_time))
    return events.withColumns({"ingest_ts": load_time, "ingest_date": load_date})
