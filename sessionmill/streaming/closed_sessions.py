"""Emit each session exactly once, as soon as no late action within the lookback can change it."""

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionmill.defaults import GAP_SECONDS, LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.functions.times import date_literal, date_to_epoch
from sessionmill.operators.dedup import distinct_actions, exclude_stored_keys
from sessionmill.operators.events import filter_accepted_actions, with_event_date
from sessionmill.operators.sessions import (
    build_activity_spans,
    merge_spans,
    sessions_to_spans,
)
from sessionmill.plans.settings import require_settings
from sessionmill.schemas import DATED_EVENT_DDL, SESSION_DDL, SESSION_ID_COLUMNS
from sessionmill.sources.shared import materialize
from sessionmill.sources.warehouse import Warehouse
from sessionmill.streaming.runner import start_stream
from sessionmill.streaming.state import expire_state, summarize_deliveries

_log = logging.getLogger(__name__)


class ClosedSessions:
    """Sessionize a date-ordered stream of complete batches into the append-only ``closed`` table.

    An event date is *settled* (final) once the last batch that may contain its actions has arrived.
    Actions are buffered in ``received`` until then and are sessionized only once. Sessions that end
    within the session gap of an unsettled date are carried over to the next micro-batch in
    ``still_open``, one row per session. Both state tables retain only the dates needed by the next
    micro-batch or a retry of the last one.

    Spark's built-in session windows are unsuitable: their watermark advances with event time,
    whereas here the batch date closes sessions, even when the batch contains no actions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        *,
        actions: Collection[str] = USER_ACTIONS,
        lookback_days: int = LOOKBACK_DAYS,
        gap_seconds: int = GAP_SECONDS,
    ):
        schema = f"{SESSION_DDL}, settled_through date"
        self.closed = warehouse.derived("closed_sessions", schema, "settled_through")
        self.still_open = warehouse.derived("open_sessions", schema, "settled_through")
        self.received = warehouse.derived(
            "received_actions", DATED_EVENT_DDL, "event_date"
        )
        self.too_late = warehouse.derived(
            "too_late_actions", DATED_EVENT_DDL, "event_date"
        )
        self.actions = actions
        self.lookback_days = lookback_days
        self.gap_seconds = gap_seconds

    def start(
        self, deliveries: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(deliveries, self.add_batches, checkpoint, interval)

    def add_batches(self, deliveries: DataFrame) -> None:
        """Ingest complete batches and emit the sessions closed by the latest batch date.

        An out-of-order batch still contributes to unsettled dates. Its actions for settled dates
        are not sessionized: they are written to ``too_late`` and their count is logged as a warning.
        """
        settings = {
            "lookback_days": self.lookback_days,
            "gap_seconds": self.gap_seconds,
        }
        require_settings(self.closed, actions=sorted(self.actions), **settings)
        batch_dates, row_counts = summarize_deliveries(
            deliveries, self.actions, self.lookback_days
        )
        if not batch_dates:
            return
        cutoff = max(batch_dates) - dt.timedelta(days=self.lookback_days)
        stored_cutoffs = self.closed.partitions() | self.still_open.partitions()
        # A partition for the current cutoff comes from an earlier attempt at the same micro-batch.
        prev_cutoff = max(stored_cutoffs - {cutoff}, default=dt.date.min)

        accepted = with_event_date(
            filter_accepted_actions(deliveries, self.actions, self.lookback_days)
        )
        is_unsettled = F.col("event_date") > date_literal(prev_cutoff)
        # Duplicates, including those from a retried micro-batch, are dropped when their date settles.
        self.received.append(accepted.filter(is_unsettled), row_counts)
        if n_too_late := sum(
            n_rows for date, n_rows in row_counts.items() if date <= prev_cutoff
        ):
            _log.warning(
                "%d rows came too late for the dates through %s",
                n_too_late,
                prev_cutoff,
            )
            too_late_actions = distinct_actions(accepted.filter(~is_unsettled))
            self.too_late.append(
                with_event_date(
                    exclude_stored_keys(
                        too_late_actions, self.too_late.read(row_counts)
                    )
                )
            )
        if cutoff > prev_cutoff:
            self._settle(prev_cutoff, cutoff)
            # Retain the state needed by a retry, which would restart from ``prev_cutoff``.
            expire_state(self.received, before=prev_cutoff + dt.timedelta(days=1))
            expire_state(self.still_open, before=prev_cutoff)

    def _settle(self, prev_cutoff: dt.date, cutoff: dt.date) -> None:
        """Sessionize the event dates in ``(prev_cutoff, cutoff]`` and write the sessions."""
        open_sessions = self.still_open.read([prev_cutoff])
        actions = self.received.read_range(prev_cutoff + dt.timedelta(days=1), cutoff)
        spans = build_activity_spans(
            distinct_actions(actions), gap_seconds=self.gap_seconds
        )
        spans = spans.unionByName(
            sessions_to_spans(open_sessions), allowMissingColumns=True
        )
        sessions = merge_spans(spans, gap_seconds=self.gap_seconds)
        sessions = materialize(sessions.withColumn("settled_through", F.lit(cutoff)))

        first_unsettled_second = date_to_epoch(F.date_add(F.lit(cutoff), 1))
        is_closed = first_unsettled_second - F.col("end_second") > self.gap_seconds
        self.still_open.replace_partitions(sessions.filter(~is_closed))
        newly_closed = exclude_stored_keys(
            sessions.filter(is_closed), self.closed.read([cutoff]), SESSION_ID_COLUMNS
        )
        self.closed.append(newly_closed, {cutoff: sessions.count()})
