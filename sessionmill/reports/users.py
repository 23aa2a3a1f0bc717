"""User activity, engagement and retention reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.aggregates import most_frequent, sum_or_zero
from sessionmill.functions.keys import is_complete, key_hash
from sessionmill.functions.times import week_start
from sessionmill.operators.dedup import distinct_actions
from sessionmill.operators.events import with_event_date
from sessionmill.operators.sessions import build_activity_spans, exceeds_gap, link_spans
from sessionmill.schemas import SESSION_KEY


def compute_daily_activity(
    actions: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate actions, new sessions and session time by user, product and active date.

    Duplicate rows are counted in ``n_actions`` but do not affect the other metrics.
    """
    spans = build_activity_spans(
        with_event_date(actions.filter(is_complete())),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        gap_seconds=gap_seconds,
        split_by=["event_date"],
    )
    is_session_start = exceeds_gap(F.col("pause_seconds"), gap_seconds)
    in_session_pause = F.when(is_session_start, 0).otherwise(F.col("pause_seconds"))
    return (
        link_spans(spans, gap_seconds)
        .groupBy(*SESSION_KEY, "event_date")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_actions").alias("n_actions"),
            F.count_if(is_session_start).alias("n_sessions"),
            F.sum(
                F.col("last_second") - F.col("first_second") + in_session_pause
            ).alias("seconds"),
        )
    )


def engagement(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Summarize each user's first and last activity, sessions, time spent and main product."""
    product_actions = F.sum("n_actions").over(Window.partitionBy(*SESSION_KEY))
    first_day = F.min("event_date").over(Window.partitionBy(*SESSION_KEY))
    return (
        compute_daily_activity(distinct_actions(silver), gap_seconds)
        .withColumns({"product_actions": product_actions, "first_day": first_day})
        .groupBy("user_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count_distinct("event_date").alias("active_days"),
            F.count_if(F.col("event_date") == F.col("first_day")).alias("n_products"),
            F.sum("n_sessions").alias("n_sessions"),
            F.sum("n_actions").alias("n_actions"),
            F.sum("seconds").alias("total_seconds"),
            most_frequent("product_code", "product_actions").alias("main_product"),
        )
    )


def count_rolling_active_users(
    silver: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active user counts per product over rolling windows ending on each active date.

    On any date, a user is counted only through their latest active day, which applies until their
    next one. This makes user counts additive, so they can be aggregated before exploding the dates.
    """
    max_days = max(window_days)
    next_active_date = F.lead("event_date").over(
        Window.partitionBy(*SESSION_KEY).orderBy("event_date")
    )
    age = F.col("age")
    user_counts = [
        sum_or_zero("count", where=age < days).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        with_event_date(silver.filter(is_complete()))
        .select(*SESSION_KEY, "event_date")
        .distinct()
        .withColumn(
            "days_as_latest",
            F.least(F.datediff(next_active_date, "event_date"), F.lit(max_days)),
        )
        .groupBy("product_code", "event_date", "days_as_latest")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1)))
        .groupBy("product_code", F.date_add("event_date", age).alias("event_date"))
        .agg(F.min(age).alias("least_age"), *user_counts)
        .filter(F.col("least_age") == 0)
        .drop("least_age")
        .withColumn(
            "stickiness",
            F.col(f"users_{min(window_days)}d") / F.col(f"users_{max_days}d"),
        )
    )


def retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention per product, with users cohorted by their first active week."""
    week = week_start(F.to_date("event_ts")).alias("week")
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    # Every cohort member is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("n_active").over(
        Window.partitionBy("product_code", "cohort_week")
    )
    return (
        silver.filter(is_complete())
        .select(*SESSION_KEY, week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*SESSION_KEY)))
        .groupBy("product_code", "cohort_week", week_no)
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .select("product_code", "cohort_week", "week_no", "cohort_size", "n_active")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def find_activity_streaks(silver: DataFrame) -> DataFrame:
    """Find each user's streaks of consecutive active days and count the idle days before each."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    idle_days = F.col("idle_days")
    streak_start = F.when(exceeds_gap(idle_days, 0), F.col("event_date"))
    return (
        with_event_date(distinct_actions(silver))
        .groupBy("user_id", "event_date")
        .count()
        .withColumn(
            "idle_days",
            F.datediff("event_date", F.lag("event_date").over(user_window)) - 1,
        )
        .withColumn("first_date", F.max(streak_start).over(user_window))
        .groupBy("user_id", "first_date")
        .agg(
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("count").alias("n_actions"),
            F.max(F.when(idle_days > 0, idle_days)).alias("idle_days_before"),
        )
    )


def sample_users(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Keep all rows for a ``fraction`` of users, sampled deterministically by id and ``seed``."""
    normalized_hash = F.shiftrightunsigned(key_hash(["user_id"], seed), 11) / 2**53
    return df.filter(normalized_hash < fraction)
