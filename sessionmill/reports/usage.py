"""Product usage reports: activity over time, concurrency and cross-product usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.aggregates import most_frequent
from sessionmill.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_to_date,
    epoch_to_timestamp,
    week_start,
)
from sessionmill.operators.dedup import distinct_actions
from sessionmill.operators.intervals import split_by_period
from sessionmill.operators.ranking import share_of_group
from sessionmill.operators.sessions import get_session_bounds, build_sessions


def compute_daily_usage(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Aggregate users, sessions, actions and session time by product and session start date."""
    return (
        build_sessions(distinct_actions(silver), gap_seconds)
        .groupBy(
            epoch_to_date(F.col("start_second")).alias("session_date"), "product_code"
        )
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_sessions"),
            F.sum("n_actions").alias("n_actions"),
            F.sum("length_seconds").alias("total_seconds"),
            (F.count_if(F.col("n_actions") == 1) / F.count("*")).alias(
                "single_action_share"
            ),
        )
    )


def compute_weekly_rollup(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate users, sessions and time by week and product, with subtotals and a grand total."""
    grain = F.lit(["week_product", "week", "product", "all"])[
        F.grouping_id().cast("int")
    ]
    week = week_start(epoch_to_date(F.col("start_second")))
    return (
        get_session_bounds(silver, gap_seconds)
        .groupBy("user_id", "product_code", week.alias("week_start"))
        .agg(
            F.count("*").alias("n_sessions"),
            F.sum("length_seconds").alias("total_seconds"),
        )
        .cube("week_start", "product_code")
        .agg(
            grain.alias("grain"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("n_sessions").alias("n_sessions"),
            F.sum("total_seconds").alias("total_seconds"),
        )
        .select(
            "grain",
            "week_start",
            "product_code",
            "n_users",
            "n_sessions",
            "total_seconds",
        )
    )


def compute_peak_concurrency(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Find the peak concurrent session count and the first second it occurs, per product and date.

    Sessions are split at midnight and their start and end deltas are summed per second, which
    limits each running sum to one day of seconds.
    """
    deltas = F.array(
        F.struct(F.col("first_second").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("last_second") + 1).alias("second"), F.lit(-1).alias("change")),
    )
    usage_date = epoch_to_date(F.col("period_start")).alias("usage_date")
    day_window = Window.partitionBy("product_code", "usage_date").orderBy("second")
    return (
        split_by_period(get_session_bounds(silver, gap_seconds), DAY_SECONDS)
        .select("product_code", usage_date, F.inline(deltas))
        .groupBy("product_code", "usage_date", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("n_open", F.sum("change").over(day_window))
        .groupBy("product_code", "usage_date")
        .agg(
            F.max("n_open").alias("peak_sessions"),
            most_frequent("second", "n_open").alias("peak_second"),
        )
    )


def compute_hourly_session_time(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Split sessions at hour boundaries and aggregate session time by product and hour."""
    # Exclude each session's last second so that hourly totals add up to the session lengths.
    active_intervals = (
        get_session_bounds(silver, gap_seconds)
        .filter(F.col("length_seconds") > 0)
        .withColumn("end_second", F.col("end_second") - 1)
    )
    return (
        split_by_period(active_intervals, HOUR_SECONDS)
        .groupBy(
            "product_code",
            epoch_to_timestamp(F.col("period_start")).alias("hour_start"),
        )
        .agg(
            F.sum(F.col("last_second") - F.col("first_second") + 1).alias(
                "active_seconds"
            ),
            F.count("*").alias("n_sessions"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def compute_sliding_window_usage(
    actions: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count actions and users per product and sliding window. Expects deduplicated ``actions``."""
    return (
        actions.withColumn(
            "window", F.window("event_ts", window_duration, slide_duration)
        )
        .groupBy("product_code", F.col("window.start").alias("window_start"))
        .agg(
            F.count("*").alias("n_actions"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def product_overlap(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Measure how often and for how long users have concurrent sessions, per product pair.

    Two sessions overlap if and only if one starts while the other is open. Each start is therefore
    joined only to the user's sessions in the same time bucket, which has at most one per product.
    """
    segments = split_by_period(get_session_bounds(silver, gap_seconds), gap_seconds + 1)
    start_segments = segments.filter(
        F.col("first_second") == F.col("start_second")
    ).alias("starting")
    product_columns = ["running.product_code", "starting.product_code"]
    starts_later = F.struct(
        "starting.start_second", "starting.product_code"
    ) > F.struct("running.start_second", "running.product_code")
    overlap_end = F.least("running.end_second", "starting.end_second")
    return (
        segments.alias("running")
        .join(start_segments, ["user_id", "period_start"])
        .withColumn("shared_seconds", overlap_end - F.col("starting.start_second") + 1)
        .filter(starts_later & (F.col("shared_seconds") > 0))
        .groupBy(
            F.least(*product_columns).alias("product_a"),
            F.greatest(*product_columns).alias("product_b"),
        )
        .agg(
            F.count("*").alias("n_overlaps"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("shared_seconds").alias("shared_seconds"),
        )
    )


def count_product_switches(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count how often a user's next session is in a different product, per product pair."""
    user_window = Window.partitionBy("user_id").orderBy("start_second", "product_code")
    return (
        get_session_bounds(silver, gap_seconds)
        .select(
            "user_id",
            F.col("product_code").alias("from_product"),
            F.lead("product_code").over(user_window).alias("to_product"),
        )
        .filter(F.col("from_product") != F.col("to_product"))
        .groupBy("from_product", "to_product")
        .agg(
            F.count("*").alias("n_switches"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .withColumn("switch_share", share_of_group("n_switches", "from_product"))
    )
