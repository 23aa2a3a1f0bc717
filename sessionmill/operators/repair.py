"""Incremental updates to stored sessions for late-arriving actions.

Adding actions can extend or merge sessions but never split one. A stored session can therefore be
represented as a single span, and only spans need to be relinked.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.keys import session_uid, parse_session_start
from sessionmill.functions.times import date_literal
from sessionmill.operators.sessions import (
    TIME_BUCKET,
    build_activity_spans,
    link_spans,
    sessions_to_spans,
    with_time_bucket,
)
from sessionmill.schemas import SESSION_KEY, SESSION_ID_COLUMNS


def relink(
    stored_df: DataFrame,
    new_actions: DataFrame,
    affected_keys: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Return the linked spans of every session that contains one of the ``new_actions``.

    ``stored_df`` holds sessionized rows close in time to the new actions, and ``affected_keys``
    holds the new actions' users and products. Stored spans have ``event_date`` and
    ``stored_start``, which are null for new spans. Each stored span is extended back to the start
    encoded in its session ID, so the earlier dates of a long session need not be read. New spans
    retain the ``split_by`` columns.
    """
    stored_spans = _stored_spans(stored_df, affected_keys, gap_seconds)
    stored_spans = stored_spans.withColumn("first_second", F.col("stored_start"))
    new_spans = build_activity_spans(
        new_actions, gap_seconds=gap_seconds, split_by=split_by
    )

    span_key = (*SESSION_KEY, TIME_BUCKET, *split_by, "event_date", "stored_start")
    session_window = Window.partitionBy(*SESSION_KEY, "start_second")
    return (
        link_spans(
            stored_spans.unionByName(new_spans, allowMissingColumns=True), gap_seconds
        )
        .withColumn("touched", F.bool_or(F.isnull("stored_start")).over(session_window))
        .filter("touched")
        .select(*span_key, "start_second", "last_second")
    )


def relink_after_delete(
    stored_df: DataFrame,
    affected_keys: DataFrame,
    first_date: dt.date,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Relink the spans of ``affected_keys`` after deleting rows dated ``first_date`` or later.

    Sessions may have split from that date on, so only earlier spans can rely on their session IDs.
    """
    is_earlier = F.col("event_date") < date_literal(first_date)
    first_second = F.when(is_earlier, F.col("stored_start")).otherwise(
        F.col("first_second")
    )
    spans = _stored_spans(stored_df, affected_keys, gap_seconds).withColumn(
        "first_second", first_second
    )
    return link_spans(spans, gap_seconds)


def _stored_spans(
    stored_df: DataFrame, affected_keys: DataFrame, gap_seconds: int
) -> DataFrame:
    stored_start = parse_session_start(F.col("session_uid")).alias("stored_start")
    spans = build_activity_spans(
        stored_df, gap_seconds=gap_seconds, split_by=["event_date", stored_start]
    )
    # Spark pushes this join below the aggregation if the keys are broadcast; otherwise it only
    # processes the aggregated spans.
    return spans.join(affected_keys, list(SESSION_KEY), "left_semi")


def get_new_spans(linked_spans: DataFrame) -> DataFrame:
    """Return the ``relink`` spans that contain new actions, one per time bucket or sub-bucket."""
    return linked_spans.filter(F.isnull("stored_start"))


def get_reassigned_spans(linked_spans: DataFrame) -> DataFrame:
    """Return the stored spans whose session start changed after relinking."""
    return linked_spans.filter(F.col("stored_start") != F.col("start_second"))


def relabel(
    stored_df: DataFrame, reassigned_spans: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return all rows of ``stored_df``, updating ``session_uid`` for those in a reassigned span."""
    span_key = [*SESSION_KEY, TIME_BUCKET, "event_date", "stored_start"]
    return (
        with_time_bucket(stored_df, gap_seconds)
        .withColumn("stored_start", parse_session_start(F.col("session_uid")))
        .join(reassigned_spans.select(*span_key, "start_second"), span_key, "left")
        .withColumn(
            "session_uid", F.coalesce(session_uid(F.col("start_second")), "session_uid")
        )
        .select(*stored_df.columns)
    )


def session_changes(
    sessions: DataFrame, new_actions: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Compute the inserts, updates and deletes that merge ``new_actions`` into ``sessions``.

    ``sessions`` has one row per session. ``new_actions`` must be distinct and not yet counted in
    ``sessions``. A delete carries the old values and, in ``merged_into``, the start of the session
    that now contains its actions. ``stored_end_second`` is the end of the row that an update or
    delete replaces.
    """
    stored_spans = sessions_to_spans(sessions).withColumn(
        "stored_end_second", F.col("last_second")
    )
    new_spans = build_activity_spans(new_actions, gap_seconds=gap_seconds)
    linked_spans = link_spans(
        stored_spans.unionByName(new_spans, allowMissingColumns=True), gap_seconds
    )

    # The first span represents its session. Ties go to the stored span, whose key is preserved.
    is_new = F.isnull("stored_end_second")
    session_window = Window.partitionBy(*SESSION_KEY, "start_second").orderBy(
        "first_second", is_new
    )
    unbounded_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans_with_totals = linked_spans.withColumns(
        {
            "leads": F.row_number().over(session_window) == 1,
            "session_end": F.max("last_second").over(unbounded_window),
            "session_size": F.sum("n_actions").over(unbounded_window),
        }
    )

    is_first = F.col("leads")
    change_type = (
        F.when(is_first & is_new, "insert")
        .when(is_first & (F.col("session_size") > F.col("n_actions")), "update")
        .when(~is_first & ~is_new, "delete")
    )
    return spans_with_totals.filter(change_type.isNotNull()).select(
        *SESSION_KEY,
        F.col("first_second").alias("start_second"),
        change_type.alias("change_type"),
        F.when(is_first, F.col("session_end"))
        .otherwise(F.col("last_second"))
        .alias("end_second"),
        F.when(is_first, F.col("session_size"))
        .otherwise(F.col("n_actions"))
        .alias("n_actions"),
        F.when(~is_first, F.col("start_second")).alias("merged_into"),
        "stored_end_second",
    )


def diff_sessions(stored_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute the changes from ``stored_df`` to ``current_df``, in ``session_changes`` format.

    For a deleted session, ``merged_into`` identifies the session that now covers its start, if any.
    """
    previous_df = stored_df.select(*SESSION_ID_COLUMNS, "end_second", "n_actions")
    previous_df = previous_df.toDF(
        *SESSION_ID_COLUMNS, "stored_end_second", "stored_size"
    )
    joined_df = current_df.join(previous_df, list(SESSION_ID_COLUMNS), "full")
    is_deleted = F.isnull("n_actions")
    is_new = F.isnull("stored_size")
    bounds = F.when(~is_deleted, F.struct("start_second", "end_second"))
    latest_bounds = F.max(bounds).over(
        Window.partitionBy(*SESSION_KEY).orderBy("start_second")
    )
    is_merged = is_deleted & (latest_bounds["end_second"] >= F.col("start_second"))
    is_changed = F.expr("end_second != stored_end_second OR n_actions != stored_size")
    change_type = (
        F.when(is_deleted, "delete").when(is_new, "insert").when(is_changed, "update")
    )
    return joined_df.select(
        *SESSION_ID_COLUMNS,
        change_type.alias("change_type"),
        F.coalesce("end_second", "stored_end_second").alias("end_second"),
        F.coalesce("n_actions", "stored_size").alias("n_actions"),
        F.when(is_merged, latest_bounds["start_second"]).alias("merged_into"),
        "stored_end_second",
    ).filter(F.isnotnull("change_type"))
