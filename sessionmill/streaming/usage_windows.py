"""Exact streaming counts of actions and distinct users over sliding windows."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionmill.defaults import LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.operators.dedup import distinct_actions, exclude_stored_keys
from sessionmill.operators.events import (
    filter_accepted_actions,
    filter_dates,
    with_event_date,
)
from sessionmill.plans.settings import require_settings
from sessionmill.reports.usage import compute_sliding_window_usage
from sessionmill.schemas import DATED_EVENT_DDL
from sessionmill.sources.warehouse import Warehouse
from sessionmill.streaming.runner import start_stream
from sessionmill.streaming.state import (
    expire_state,
    get_retention_start,
    summarize_deliveries,
)

_USAGE_SCHEMA = (
    "product_code string, window_start timestamp_ntz, n_actions bigint, n_users bigint, "
    "window_date date"
)
_DAY = dt.timedelta(days=1)


class UsageWindows:
    """Maintain usage metrics in ``figures`` for one-hour windows that slide every 15 minutes.

    Exact distinct counts are not additive, so the windows of each affected date are recomputed
    from ``counted``, the deduplicated actions seen so far. The lookback bounds the affected dates,
    and older actions are expired.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        *,
        actions: Collection[str] = USER_ACTIONS,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        self.figures = warehouse.derived("usage_windows", _USAGE_SCHEMA, "window_date")
        self.counted = warehouse.derived(
            "counted_actions", DATED_EVENT_DDL, "event_date"
        )
        self.actions = actions
        self.lookback_days = lookback_days

    def start(
        self, deliveries: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(deliveries, self.add_deliveries, checkpoint, interval)

    def add_deliveries(self, deliveries: DataFrame) -> None:
        """Store the new actions in ``deliveries`` and recompute the affected windows.

        Batches must arrive in date order. A batch so late that the actions in its windows have
        expired is rejected entirely, since recomputing those windows would undercount.
        """
        settings = {
            "actions": sorted(self.actions),
            "lookback_days": self.lookback_days,
        }
        require_settings(self.figures, **settings)
        batch_dates, row_counts = summarize_deliveries(deliveries, **settings)
        if not row_counts:
            return
        if min(row_counts) <= (retention_start := get_retention_start(self.counted)):
            raise ValueError(
                f"Cannot count {min(row_counts)}: actions before {retention_start} have expired"
            )
        accepted = filter_accepted_actions(deliveries, **settings)
        new_actions = exclude_stored_keys(
            distinct_actions(accepted), self.counted.read(row_counts.keys())
        )
        self.counted.append(with_event_date(new_actions), row_counts)

        # The last windows of a date extend past midnight into the next date.
        window_dates = {*row_counts, *(day - _DAY for day in row_counts)}
        actions = self.counted.read(window_dates | {day + _DAY for day in window_dates})
        windows = compute_sliding_window_usage(actions).withColumn(
            "window_date", F.to_date("window_start")
        )
        self.figures.replace_partitions(
            filter_dates(windows, window_dates, "window_date")
        )
        # Retain the state that a retry of this micro-batch would read.
        expire_state(
            self.counted, before=min(batch_dates) - (self.lookback_days + 1) * _DAY
        )
