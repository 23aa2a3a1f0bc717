"""Sessionization and path analysis queries on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from sessionmill.functions.keys import is_complete
from sessionmill.functions.times import HOUR_SECONDS
from sessionmill.operators.events import filter_user_actions
from sessionmill.operators.sessions import sessionize
from sessionmill.reports import paths, sessions
from sessionmill.sources.snapshot import Snapshot


def sessionize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a session id to each user action in the raw deliveries."""
    return sessions.label_actions(
        filter_user_actions(Snapshot(spark, data_dir).deliveries)
    )


def sessionize_custom_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the web shop's ``events`` table by user with a six-hour inactivity gap."""
    schema = "event_id bigint, user_id bigint, event_type string, ts timestamp_ntz"
    events = Snapshot(spark, data_dir).table("events", schema)
    valid_df = events.filter(is_complete(["user_id", "ts"]))
    actions = filter_user_actions(
        valid_df, ["click", "view", "purchase"], type_column="event_type"
    )
    return sessionize(
        actions, gap_seconds=6 * HOUR_SECONDS, keys=["user_id"], time_column="ts"
    )


def session_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's gap since the previous action and flag session starts."""
    return sessions.boundaries(Snapshot(spark, data_dir).silver)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time range, action count and first and last action."""
    return sessions.summarize(Snapshot(spark, data_dir).silver)


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of session length per product."""
    return sessions.compute_length_percentiles(Snapshot(spark, data_dir).silver)


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and lengths for inactivity gaps from one minute to six hours."""
    return sessions.compute_gap_sensitivity(Snapshot(spark, data_dir).silver)


def background_event_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze's background events, each with the session that was open at the time."""
    return sessions.attribute_background_events(Snapshot(spark, data_dir).bronze)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per product that reach each step of the ordered a, b, c funnel."""
    return paths.funnel(Snapshot(spark, data_dir).silver)


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count action transitions within sessions, including session entries and exits."""
    return paths.transitions(Snapshot(spark, data_dir).silver)


def top_action_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten four-action sequences by session count."""
    return paths.top_sequences(Snapshot(spark, data_dir).silver)
