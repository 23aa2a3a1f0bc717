"""Product usage and user activity queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from sessionmill.reports import usage, users
from sessionmill.reports.sessions import label_actions
from sessionmill.sources.snapshot import Snapshot


def daily_product_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, session and action counts and total session time per day and product."""
    return usage.compute_daily_usage(Snapshot(spark, data_dir).silver)


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, sessions and session time by week and product, including totals."""
    return usage.compute_weekly_rollup(Snapshot(spark, data_dir).silver)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per product and day."""
    return usage.compute_peak_concurrency(Snapshot(spark, data_dir).silver)


def hourly_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session time per product and clock hour."""
    return usage.compute_hourly_session_time(Snapshot(spark, data_dir).silver)


def cross_product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between sessions of the same user for each pair of products."""
    return usage.product_overlap(Snapshot(spark, data_dir).silver)


def product_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product switches between each user's consecutive sessions."""
    return usage.count_product_switches(Snapshot(spark, data_dir).silver)


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics for each user."""
    return users.engagement(Snapshot(spark, data_dir).silver)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts per product."""
    return users.count_rolling_active_users(Snapshot(spark, data_dir).silver)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by week for each weekly cohort of new users."""
    return users.retention(Snapshot(spark, data_dir).silver)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive active days."""
    return users.find_activity_streaks(Snapshot(spark, data_dir).silver)


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessionized actions for a deterministic 10% sample of users."""
    return label_actions(users.sample_users(Snapshot(spark, data_dir).silver))
