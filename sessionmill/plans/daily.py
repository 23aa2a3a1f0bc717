"""End-to-end loads from landing batches through bronze, silver and gold.

Each stage starts only after the previous one has succeeded, and reads that stage's stored table.
Stages insert only missing data, so a load that failed at any point can be resumed by rerunning it.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS, LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.plans.bronze import load_batches, load_bronze
from sessionmill.plans.gold import GoldMode, load_gold
from sessionmill.plans.parameters import DateArgument, RunWindow, parse_date
from sessionmill.plans.silver import load_silver
from sessionmill.sources.landing import LandingFolder
from sessionmill.sources.warehouse import Warehouse


def load_day(
    landing: LandingFolder,
    warehouse: Warehouse,
    run_date: dt.date | str,
    start_date: DateArgument = None,
    end_date: DateArgument = None,
    as_of: DateArgument = None,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    actions: Collection[str] = USER_ACTIONS,
    gap_seconds: int = GAP_SECONDS,
    mode: GoldMode = "replace",
) -> None:
    """Load one batch. Defaults to the ``run_date`` batch and event dates in its lookback window."""
    run_window = RunWindow.for_day(run_date, start_date, end_date, as_of, lookback_days)
    date_range = (run_window.start_date, run_window.end_date)
    warehouse.create()
    load_bronze(landing, warehouse, *date_range, run_window.as_of)
    load_silver(
        warehouse.bronze.read([run_window.as_of]),
        warehouse,
        *date_range,
        actions=actions,
    )
    load_gold(
        warehouse.silver.read_range(*date_range),
        warehouse,
        mode=mode,
        gap_seconds=gap_seconds,
    )


def backfill(
    landing: LandingFolder,
    warehouse: Warehouse,
    first_batch: DateArgument = None,
    last_batch: DateArgument = None,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    actions: Collection[str] = USER_ACTIONS,
    gap_seconds: int = GAP_SECONDS,
) -> None:
    """Load the batches in a date range, skipping days without one; ``None`` means unbounded.

    Equivalent to calling ``load_day`` for each batch, but each layer is written only once.
    """
    first_date = parse_date(first_batch) or dt.date.min
    last_date = parse_date(last_batch) or dt.date.max
    batch_dates = [
        day for day in landing.batch_dates() if first_date <= day <= last_date
    ]
    event_dates = {
        day - dt.timedelta(delay)
        for day in batch_dates
        for delay in range(lookback_days + 1)
    }
    in_lookback = F.datediff("ingest_date", "event_date").between(0, lookback_days)

    warehouse.create()
    accepted_counts = load_batches(landing.read(batch_dates), warehouse, lookback_days)
    row_counts = {day: accepted_counts.get(day, 0) for day in event_dates}
    bronze_df = warehouse.bronze.read(batch_dates).filter(in_lookback)
    load_silver(bronze_df, warehouse, actions=actions, sizes=row_counts)
    load_gold(
        warehouse.silver.read(event_dates),
        warehouse,
        gap_seconds=gap_seconds,
        sizes=row_counts,
    )
