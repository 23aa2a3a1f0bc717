"""Ingest landing batches into bronze: events of all types, with lineage columns."""

import time
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import LOOKBACK_DAYS
from sessionmill.functions.lateness import is_accepted
from sessionmill.functions.times import DAY_SECONDS
from sessionmill.operators.dates import collect_distinct_dates
from sessionmill.operators.dedup import get_first_deliveries_partitioned
from sessionmill.operators.events import (
    filter_date_range,
    with_clock_time,
    with_event_date,
    with_load_time,
)
from sessionmill.operators.layout import PerDate
from sessionmill.plans.parameters import DateArgument, parse_date
from sessionmill.sources.landing import LandingFolder
from sessionmill.sources.parallel import small_splits
from sessionmill.sources.warehouse import Warehouse

# Metadata key for loads whose write has started but not finished, as (load time, event date) pairs.
_UNFINISHED_LOADS = "unfinished_loads"


def load_bronze(
    landing: LandingFolder,
    warehouse: Warehouse,
    start_date: DateArgument = None,
    end_date: DateArgument = None,
    as_of: DateArgument = None,
) -> None:
    """Insert the events in a date range that are not yet in bronze.

    With ``as_of``, only that day's batch is read, and it must exist. Otherwise the whole folder is
    read as one load and stamped with the current time, or with the original load time when resuming
    an unfinished folder load. Duplicates within a load are all kept.
    """
    batch_date = parse_date(as_of)
    events = landing.read_all() if batch_date is None else landing.read([batch_date])
    events = with_event_date(
        filter_date_range(events, parse_date(start_date), parse_date(end_date))
    )
    if batch_date is None:
        events = with_clock_time(events, _resolve_folder_load_time(events, warehouse))
    else:
        events = with_load_time(events, F.lit(batch_date))
    insert_loads(events, warehouse, load_order=F.lit(0))


def load_batches(
    deliveries: DataFrame, warehouse: Warehouse, lookback_days: int = LOOKBACK_DAYS
) -> PerDate:
    """Load multiple whole batches in one pass, with the same result as loading them day by day.

    Returns the accepted row count per event date, including rows that were not new.
    """
    batch_date = F.col("batch_date")
    events = with_load_time(deliveries.filter(is_accepted(lookback_days)), batch_date)
    return insert_loads(with_event_date(events), warehouse, load_order=batch_date)


def insert_loads(
    events: DataFrame, warehouse: Warehouse, load_order: Column
) -> PerDate:
    """Append each new key's rows from the earliest load, by ``load_order``, that contains the key.

    A write that is killed while committing its files may leave only some of a key's duplicates.
    Loads are therefore marked as unfinished until their write completes. A rerun of such a load
    does not treat its own rows as earlier deliveries, and appends the missing duplicates.

    Returns the input row count per event date.
    """
    bronze = warehouse.create().bronze
    load_time = F.unix_micros("ingest_ts")
    counts = (
        events.groupBy(load_time.alias("time"), "ingest_date", "event_date")
        .count()
        .collect()
    )
    if not counts:
        return {}
    ingest_date_counts = Counter()
    event_date_counts = Counter()
    for row in counts:
        ingest_date_counts[row.ingest_date] += row["count"]
        event_date_counts[row.event_date] += row["count"]

    load_state = bronze.note(_UNFINISHED_LOADS)
    unfinished_loads = set(map(tuple, load_state.read([])))
    incoming_loads = {(row.time, str(row.event_date)) for row in counts}
    stored_df = bronze.read_event_dates({row.event_date for row in counts})
    if resumed_times := {micros for micros, _ in unfinished_loads & incoming_loads}:
        is_resumed_load = load_time.isin(resumed_times)
        inserts_df = get_first_deliveries_partitioned(
            events, load_order, stored_df.filter(~is_resumed_load)
        )
        inserts_df = inserts_df.select(*stored_df.columns).exceptAll(
            stored_df.filter(is_resumed_load)
        )
    else:
        inserts_df = get_first_deliveries_partitioned(events, load_order, stored_df)

    load_state.write(sorted(unfinished_loads | incoming_loads))
    date_pairs = [(row.ingest_date, row.event_date) for row in counts]
    with small_splits(events.sparkSession):
        # Only the exceptAll for resumed loads loses the clustering by date and needs a reshuffle.
        bronze.append(
            inserts_df,
            ingest_date_counts,
            shuffle=bool(resumed_times) and len(ingest_date_counts) > 1,
            date_pairs=date_pairs,
        )
    load_state.write(sorted(unfinished_loads - incoming_loads))
    return event_date_counts


def _resolve_folder_load_time(events: DataFrame, warehouse: Warehouse) -> int:
    """Return the time of the unfinished folder load being resumed, or else the current time."""
    unfinished_loads = warehouse.bronze.note(_UNFINISHED_LOADS).read([])
    # Skip single-batch loads, which are stamped at midnight.
    folder_loads = [
        (micros, day)
        for micros, day in unfinished_loads
        if micros % (DAY_SECONDS * 10**6)
    ]
    dates = set(map(str, collect_distinct_dates(events))) if folder_loads else set()
    return next(
        (micros for micros, day in folder_loads if day in dates), time.time_ns() // 1000
    )
