"""Gold audits: sessions spanning multiple loads and actions stored under multiple session IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import (
    parse_candidate_keys,
    session_uid,
    parse_session_start,
)
from sessionmill.functions.times import epoch_micros, date_to_epoch
from sessionmill.operators.dedup import get_first_arrivals
from sessionmill.operators.sessions import build_activity_spans, link_spans, sessionize
from sessionmill.schemas import EVENT_KEY
from sessionmill.sources.shared import materialize_lookup, materialize


def count_session_actions_by_load(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return the ``count`` of new actions per ``session_uid`` and ``ingest_date``."""
    first_arrivals = get_first_arrivals(silver)
    spans = build_activity_spans(
        first_arrivals, gap_seconds=gap_seconds, split_by=["ingest_date"]
    )
    return (
        link_spans(spans, gap_seconds)
        .groupBy(session_uid(F.col("start_second")).alias("session_uid"), "ingest_date")
        .agg(F.sum("n_actions").alias("count"))
    )


def rank_sessions_by_batch_count(counts_by_load: DataFrame) -> DataFrame:
    """Rank the sessions from ``count_session_actions_by_load`` by their number of batches.

    Ranks are derived from a histogram of batch counts to avoid a global sort of the sessions.
    """
    sessions = materialize(_count_batches(counts_by_load))
    preceding_window = Window.orderBy(F.desc("n_batches")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = (
        sessions.groupBy("n_batches")
        .count()
        .select("n_batches", rank.alias("batch_rank"))
    )
    return sessions.join(materialize_lookup(ranks), "n_batches").select(
        *sessions.columns, "batch_rank"
    )


def find_most_fragmented_session(counts_by_load: DataFrame) -> str | None:
    """Return the ID of the session spanning the most batches, breaking ties by lowest ID."""
    top_row = (
        _count_batches(counts_by_load)
        .orderBy(F.desc("n_batches"), "session_uid")
        .first()
    )
    return top_row.session_uid if top_row else None


def look_up_session(gold: DataFrame, uid: str | None) -> DataFrame:
    """Return a session's stored actions with raw epoch times, or no rows if the ID is unknown."""
    target_uid = F.lit(uid).cast("string")
    # The ID encodes the session start, so earlier partitions can be pruned.
    partition_filter = date_to_epoch(F.date_add("event_date", 1)) > parse_session_start(
        target_uid
    )
    return gold.filter((F.col("session_uid") == target_uid) & partition_filter).select(
        "session_uid",
        *EVENT_KEY,
        epoch_micros("event_ts").alias("epoch_micros"),
        "ingest_date",
    )


def trace_session(
    silver: DataFrame, uid: str | None, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Run ``look_up_session`` from silver, sessionizing only the user and product in the ID."""
    target_uid = F.lit(uid).cast("string")
    candidate_keys = parse_candidate_keys(uid or "")
    candidate_df = silver.filter(
        F.col("user_id").isin([user for user, _ in candidate_keys])
        & F.col("product_code").isin([product for _, product in candidate_keys])
        & (session_uid(parse_session_start(target_uid)) == target_uid)
    )
    return look_up_session(
        sessionize(get_first_arrivals(candidate_df), gap_seconds, copies=candidate_df),
        uid,
    )


def profile_gold(gold: DataFrame) -> DataFrame:
    """Return one row counting gold's rows, session IDs, actions and actions with multiple IDs."""
    id_number = F.row_number().over(
        Window.partitionBy(*EVENT_KEY).orderBy("session_uid")
    )
    assignment_counts = gold.groupBy(*EVENT_KEY, "session_uid").count()
    id_versions = assignment_counts.withColumns(
        {"id_number": id_number, "n_actions": F.lit(1)}
    )
    return profile_id_versions(id_versions, rows_column="count")


def profile_id_versions(
    id_versions: DataFrame, rows_column: str = "n_actions"
) -> DataFrame:
    """Aggregate session ID versions into row, ID and action totals.

    The input has one row per group of ``n_actions`` actions and session ID assigned to that
    group, numbered from 1 by ``id_number``.
    """
    return id_versions.agg(
        sum_or_zero(rows_column).alias("n_rows"),
        F.count_distinct("session_uid").alias("n_session_ids"),
        sum_or_zero("n_actions", where=F.col("id_number") == 1).alias("n_actions"),
        sum_or_zero("n_actions", where=F.col("id_number") == 2).alias(
            "n_multi_id_actions"
        ),
    )


def stale_rows(gold: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return gold rows whose session ID would change if the whole table were re-sessionized.

    ``has_current`` indicates whether the action is also stored under its current session ID.
    """
    stored_df = gold.select(*EVENT_KEY, F.col("session_uid").alias("stored_uid"))
    is_current = F.col("stored_uid") == F.col("session_uid")
    return (
        sessionize(stored_df, gap_seconds)
        .withColumn(
            "has_current", F.bool_or(is_current).over(Window.partitionBy(*EVENT_KEY))
        )
        .filter(~is_current)
        .toDF(*EVENT_KEY, "session_uid", "current_session_uid", "has_current")
    )


def _count_batches(counts_by_load: DataFrame) -> DataFrame:
    return counts_by_load.groupBy("session_uid").agg(
        F.sum("count").alias("n_actions"), F.count("*").alias("n_batches")
    )
