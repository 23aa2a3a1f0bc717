"""Session reports: boundaries, lengths and event attribution."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS, USER_ACTIONS
from sessionmill.functions.keys import is_complete, session_uid
from sessionmill.operators.dedup import distinct_actions
from sessionmill.operators.events import filter_user_actions
from sessionmill.operators.sequences import attach_to_sessions, with_neighbours
from sessionmill.operators.sessions import (
    build_activity_spans,
    exceeds_gap,
    merge_spans,
    get_session_bounds,
    sessionize,
)
from sessionmill.schemas import EVENT_KEY, SESSION_KEY


def label_actions(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return each distinct action's key with its ``session_uid``."""
    return sessionize(
        distinct_actions(silver), gap_seconds, copies=silver.filter(is_complete())
    )


def boundaries(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return each action with the seconds since the previous action and a session start flag."""
    return with_neighbours(
        distinct_actions(silver), 0, gap_seconds, copies=silver
    ).select(
        *EVENT_KEY,
        "epoch_second",
        F.col("pause_seconds").alias("gap_seconds"),
        exceeds_gap(F.col("pause_seconds"), gap_seconds).alias("starts_session"),
        "start_second",
    )


def summarize(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return each session's exact bounds, length, action count, and first and last actions."""
    action = F.struct("event_ts", "event_id")
    spans = build_activity_spans(
        distinct_actions(silver),
        F.min(action).alias("first"),
        F.max(action).alias("last"),
        gap_seconds=gap_seconds,
    )
    boundary_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    return merge_spans(spans, *boundary_aggs, gap_seconds=gap_seconds).select(
        *SESSION_KEY,
        F.col("first.event_ts").alias("start_ts"),
        session_uid(F.col("start_second")).alias("session_uid"),
        F.col("last.event_ts").alias("end_ts"),
        "length_seconds",
        "n_actions",
        F.col("first.event_id").alias("first_event_id"),
        F.col("last.event_id").alias("last_event_id"),
    )


def compute_length_percentiles(
    silver: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Compute exact session length percentiles per product from a cumulative histogram."""
    product_window = Window.partitionBy("product_code")
    length = F.col("length_seconds")
    percentiles = [
        F.min(
            F.when(F.col("n_up_to") * 100 >= F.col("n_sessions") * percent, length)
        ).alias(f"p{percent}_seconds")
        for percent in percents
    ]
    return (
        get_session_bounds(silver, gap_seconds)
        .groupBy("product_code", length)
        .count()
        .withColumn("n_up_to", F.sum("count").over(product_window.orderBy(length)))
        .withColumn("n_sessions", F.sum("count").over(product_window))
        .groupBy("product_code", "n_sessions")
        .agg(*percentiles, F.max(length).alias("max_seconds"))
    )


def compute_gap_sensitivity(
    silver: DataFrame, gaps: Sequence[int] = (60, 300, 900, 1800, 3600, 21600)
) -> DataFrame:
    """Compute each product's session count and mean length for several inactivity gaps.

    Spans built with the smallest gap fit within the sessions of every larger gap. The pauses before
    and after each span determine the metrics for all gaps, so actions are sorted only once.
    """
    span_window = Window.partitionBy(*SESSION_KEY).orderBy("first_second")
    spans = build_activity_spans(
        distinct_actions(silver), gap_seconds=min(gaps)
    ).select(
        "product_code",
        "n_actions",
        (F.col("last_second") - F.col("first_second")).alias("seconds"),
        (F.col("first_second") - F.lag("last_second").over(span_window)).alias(
            "pause_before"
        ),
        (F.lead("first_second").over(span_window) - F.col("last_second")).alias(
            "pause_after"
        ),
    )
    is_session_start = exceeds_gap(F.col("pause_before"), F.col("gap_seconds"))
    is_session_end = exceeds_gap(F.col("pause_after"), F.col("gap_seconds"))
    in_session_seconds = F.col("seconds") + F.when(is_session_start, 0).otherwise(
        F.col("pause_before")
    )
    return (
        spans.withColumn("gap_seconds", F.explode(F.lit(list(gaps))))
        .groupBy("product_code", "gap_seconds")
        .agg(
            F.count_if(is_session_start).alias("n_sessions"),
            F.count_if(
                is_session_start & is_session_end & (F.col("n_actions") == 1)
            ).alias("n_single_action"),
            (F.sum(in_session_seconds) / F.count_if(is_session_start)).alias(
                "mean_seconds"
            ),
        )
    )


def attribute_background_events(
    events: DataFrame,
    actions: Collection[str] = USER_ACTIONS,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Attribute each event that is not a user action to the session open at its event time."""
    valid_events = events.filter(is_complete())
    background_events = distinct_actions(
        valid_events.filter(~F.col("event_id").isin(sorted(actions)))
    )
    return attach_to_sessions(
        background_events, filter_user_actions(valid_events, actions), gap_seconds
    )
