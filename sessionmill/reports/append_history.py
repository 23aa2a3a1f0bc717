"""Derive the stale session IDs that append-only gold loads accumulate, using only silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS, LOOKBACK_DAYS
from sessionmill.functions.keys import session_uid
from sessionmill.functions.times import epoch_to_date
from sessionmill.operators.dates import collect_distinct_dates
from sessionmill.operators.dealing import TASK_COLUMN, EventPartitioner
from sessionmill.operators.dedup import get_first_arrivals
from sessionmill.operators.events import filter_dates
from sessionmill.operators.sessions import (
    TIME_BUCKET,
    build_activity_spans,
    link_spans,
    with_time_bucket,
)
from sessionmill.reports.gold import profile_id_versions
from sessionmill.schemas import EVENT_KEY, SESSION_KEY


class AppendHistory:
    """Simulate the gold table produced by one ``mode="append"`` run per ``silver`` ingest date.

    The table is never written, so the cost of append mode can be assessed up front. Actions with
    the same time bucket, event date and ingest date get the same session IDs in every run, so
    runs are replayed on these groups rather than on individual actions.
    """

    _GROUP = (*SESSION_KEY, TIME_BUCKET, "event_date", "ingest_date", TASK_COLUMN)

    def __init__(
        self,
        silver: DataFrame,
        lookback_days: int = LOOKBACK_DAYS,
        gap_seconds: int = GAP_SECONDS,
    ):
        self.gap_seconds = gap_seconds
        self.dealing = EventPartitioner(silver, for_files=False)
        events = self.dealing.thinned(
            silver.select(*EVENT_KEY, "ingest_date"),
            lambda skewed_df: get_first_arrivals(skewed_df).drop("event_date"),
        )
        self.actions = get_first_arrivals(self.dealing.deal(events), TASK_COLUMN)
        spans = build_activity_spans(
            self.actions,
            gap_seconds=gap_seconds,
            split_by=["event_date", "ingest_date", TASK_COLUMN],
        )
        # Shuffle once before exploding the spans so all runs reuse the partitioning. Set the
        # partition count explicitly, since AQE would derive it from the small pre-explode size.
        partitioned_spans = spans.repartition(self.dealing.n_tasks, *SESSION_KEY)
        run_spans = _with_run_dates(partitioned_spans, lookback_days, gap_seconds)
        run_spans = filter_dates(
            run_spans, collect_distinct_dates(silver, "ingest_date"), "run_date"
        )
        version_window = Window.partitionBy(*self._GROUP).orderBy("start_second")
        self.held = (
            link_spans(run_spans, gap_seconds, keys=[*SESSION_KEY, "run_date"])
            .select(
                *spans.columns,
                F.col("start_second").alias("held_start"),
                F.lag("start_second").over(version_window).alias("previous_start"),
                F.min("start_second").over(version_window).alias("least_start"),
                F.dense_rank().over(version_window).alias("id_number"),
            )
            .filter("held_start IS DISTINCT FROM previous_start")
            .withColumn("session_uid", session_uid(F.col("held_start")))
        )

    def profile(self) -> DataFrame:
        """Return the equivalent of ``reports.gold.profile_gold`` for the simulated table."""
        return profile_id_versions(self.held)

    def stale_rows(self) -> DataFrame:
        """Return the equivalent of ``reports.gold.stale_rows`` for the simulated table."""
        # Each run sees a subset of all actions, so a stored session start never precedes the
        # current one.
        stale_spans = (
            link_spans(self.held, self.gap_seconds)
            .filter("held_start != start_second")
            .select(
                *self._GROUP,
                "session_uid",
                session_uid(F.col("start_second")).alias("current_session_uid"),
                F.expr("least_start = start_second").alias("has_current"),
            )
        )
        return (
            with_time_bucket(self.actions, self.gap_seconds)
            .join(self.dealing.gather(stale_spans), list(self._GROUP))
            .select(*EVENT_KEY, "session_uid", "current_session_uid", "has_current")
        )


def _with_run_dates(
    spans: DataFrame, lookback_days: int, gap_seconds: int
) -> DataFrame:
    """Explode each span into one row per ``run_date`` that reads it and may assign a new ID.

    If a user's activity on a date is not within the session gap of either day boundary, all runs
    after its last arrival sessionize it identically, so those runs are skipped.
    """
    padded_start = F.col("first_second") - gap_seconds
    padded_end = F.col("last_second") + gap_seconds
    can_skip_later_runs = (epoch_to_date(padded_start) == epoch_to_date(padded_end)) & (
        F.col("ingest_date") >= F.col("event_date")
    )
    date_window = Window.partitionBy(*SESSION_KEY, "event_date")
    finalized_date = F.when(
        F.bool_and(can_skip_later_runs).over(date_window),
        F.max("ingest_date").over(date_window),
    )
    return (
        spans.withColumn("first_run", F.greatest("event_date", "ingest_date"))
        .withColumn(
            "last_run", F.least(F.date_add("event_date", lookback_days), finalized_date)
        )
        .filter("first_run <= last_run")
        .withColumn("run_date", F.explode(F.sequence("first_run", "last_run")))
    )
