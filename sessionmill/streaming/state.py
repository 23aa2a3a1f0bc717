"""Helpers for streams that persist accepted actions in state tables between micro-batches."""

import datetime as dt
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.keys import is_complete
from sessionmill.functions.lateness import is_accepted
from sessionmill.operators.layout import PerDate
from sessionmill.sources.tables import Table

_RETENTION_START = "kept_from"


def summarize_deliveries(
    deliveries: DataFrame, actions: Collection[str], lookback_days: int
) -> tuple[set[dt.date], PerDate]:
    """Compute the batch dates and the accepted action count per event date in a single pass."""
    is_accepted_action = (
        F.col("event_id").isin(sorted(actions))
        & is_complete()
        & is_accepted(lookback_days)
    )
    grouped_counts = deliveries.groupBy(
        "batch_date", F.when(is_accepted_action, F.to_date("event_ts"))
    ).count()
    batch_dates, row_counts = set(), Counter()
    for batch_date, event_date, n_rows in grouped_counts.collect():
        batch_dates.add(batch_date)
        row_counts[event_date] += n_rows
    del row_counts[None]
    return batch_dates - {None}, row_counts


def get_retention_start(state_table: Table) -> dt.date:
    """Return the date before which the table's rows have expired."""
    return dt.date.fromisoformat(
        state_table.note(_RETENTION_START).read(str(dt.date.min))
    )


def expire_state(state_table: Table, before: dt.date) -> None:
    """Clear the date partitions older than ``before``, skipping those already expired."""
    retention_start = get_retention_start(state_table)
    if expired_dates := [
        day for day in state_table.partitions() if retention_start <= day < before
    ]:
        state_table.clear(expired_dates)
        state_table.note(_RETENTION_START).write(str(before))
