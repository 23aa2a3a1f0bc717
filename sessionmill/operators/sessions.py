"""Gap-based sessionization that stays balanced when the data is skewed towards one account.

The usual window over all of a user's actions sorts a shared account in a single task. Instead,
this module splits time into *time buckets* of ``gap + 1`` seconds. Two actions in one bucket are
at most the gap apart, so they always share a session, and a plain aggregation with a map-side
combine can reduce each bucket to a *span*: its first and last second. Only spans are then sorted
per user, and their number is bounded by the time range (288 a day at the default gap), however
many rows the user sends. When individual rows are needed, they are joined back by bucket, which
spreads a hot key over as many tasks as it has buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.keys import is_complete, session_uid
from sessionmill.functions.times import epoch_second, epoch_to_period
from sessionmill.schemas import SESSION_KEY

TIME_BUCKET = "_slot"


def get_time_bucket(second: Column, gap_seconds: int) -> Column:
    """Return the time bucket that contains an epoch second."""
    if gap_seconds < 0:
        raise ValueError(f"gap_seconds must not be negative, got {gap_seconds}")
    return epoch_to_period(second, gap_seconds + 1)


def with_time_bucket(
    events: DataFrame, gap_seconds: int, time_column: str = "event_ts"
) -> DataFrame:
    """Add the ``TIME_BUCKET`` column, used to join rows to their spans."""
    return events.withColumn(
        TIME_BUCKET, get_time_bucket(epoch_second(time_column), gap_seconds)
    )


def exceeds_gap(pause_seconds: Column, gap_seconds: int | Column) -> Column:
    """Check whether a pause is a session boundary. A null pause (no adjacent action) always is."""
    return pause_seconds.isNull() | (pause_seconds > gap_seconds)


def build_activity_spans(
    events: DataFrame,
    *extra_aggs: Column,
    gap_seconds: int = GAP_SECONDS,
    split_by: Sequence[str | Column] = (),
    keys: Sequence[str] = SESSION_KEY,
    time_column: str = "event_ts",
) -> DataFrame:
    """Aggregate events into one span per key and time bucket.

    Each span has ``first_second``, ``last_second``, ``n_actions`` and any ``extra_aggs`` of its
    rows. ``split_by`` divides a bucket into several spans. Rows with a null key or timestamp are
    excluded.
    """
    second = epoch_second(time_column)
    return (
        with_time_bucket(
            events.filter(is_complete([*keys, time_column])), gap_seconds, time_column
        )
        .groupBy(*keys, TIME_BUCKET, *split_by)
        .agg(
            F.min(second).alias("first_second"),
            F.max(second).alias("last_second"),
            F.count("*").alias("n_actions"),
            *extra_aggs,
        )
    )


def link_spans(
    spans: DataFrame, gap_seconds: int = GAP_SECONDS, keys: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Assign spans, which may overlap, to sessions.

    Adds ``start_second``, the first second of the span's session, and ``pause_seconds``, the time
    since the key's earlier spans ended (null for the first).
    """
    key_window = Window.partitionBy(*keys).orderBy("first_second")
    previous_end = F.max("last_second").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        exceeds_gap(F.col("pause_seconds"), gap_seconds), F.col("first_second")
    )
    return spans.withColumn(
        "pause_seconds", F.col("first_second") - previous_end
    ).withColumn("start_second", F.max(new_session_start).over(key_window))


def merge_spans(
    spans: DataFrame,
    *extra_aggs: Column,
    gap_seconds: int = GAP_SECONDS,
    keys: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Merge spans into one row per session.

    Each session has ``start_second``, ``end_second``, ``length_seconds``, ``n_actions`` and any
    ``extra_aggs`` of its spans.
    """
    return (
        link_spans(spans, gap_seconds, keys)
        .groupBy(*keys, "start_second")
        .agg(
            F.max("last_second").alias("end_second"),
            F.sum("n_actions").alias("n_actions"),
            *extra_aggs,
        )
        .withColumn("length_seconds", F.col("end_second") - F.col("start_second"))
    )


def build_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Build sessions from ``events``, in ``merge_spans`` format. Every row counts as an action."""
    return merge_spans(
        build_activity_spans(events, gap_seconds=gap_seconds), gap_seconds=gap_seconds
    )


def get_session_bounds(df: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return sessions without ``n_actions``. Skips deduplication, which cannot affect bounds."""
    return build_sessions(df.filter(is_complete()), gap_seconds).drop("n_actions")


def sessions_to_spans(sessions: DataFrame) -> DataFrame:
    """Convert sessions back to spans, so that they can be linked with new activity."""
    return sessions.select(
        *SESSION_KEY,
        F.col("start_second").alias("first_second"),
        F.col("end_second").alias("last_second"),
        "n_actions",
    )


def assign_session_ids_by_bucket(
    events: DataFrame,
    linked_spans: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    keys: Sequence[str] = SESSION_KEY,
    time_column: str = "event_ts",
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each event the ``session_uid`` of its time bucket.

    ``linked_spans`` must have one row per bucket. If the spans were built with ``split_by``
    columns, the events must have those columns too.
    """
    session_starts = linked_spans.select(
        *keys, TIME_BUCKET, *split_by, F.col("start_second").alias("_start")
    )
    passthrough_columns = [name for name in events.columns if name != "session_uid"]
    return (
        with_time_bucket(events, gap_seconds, time_column)
        .join(session_starts, [*keys, TIME_BUCKET, *split_by], "left")
        .select(
            *passthrough_columns,
            session_uid(F.col("_start"), keys).alias("session_uid"),
        )
    )


def sessionize(
    events: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    keys: Sequence[str] = SESSION_KEY,
    time_column: str = "event_ts",
    *,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Add ``session_uid`` to every row; it is null if any key or the timestamp is null.

    Timestamps are floored to whole seconds. Per key, only a pause longer than ``gap_seconds``
    starts a new session, and sessions have no length limit.

    If ``events`` is the result of deduplication, pass the rows before that step as ``copies``. They
    have the same session bounds, and computing the bounds from them avoids deduplicating twice.
    """
    source_df = events if copies is None else copies
    spans = build_activity_spans(
        source_df, gap_seconds=gap_seconds, keys=keys, time_column=time_column
    )
    linked_spans = link_spans(spans, gap_seconds, keys)
    return assign_session_ids_by_bucket(
        events, linked_spans, gap_seconds, keys, time_column
    )
