"""Reports on how late-arriving actions and lookback limits affect sessions."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS, USER_ACTIONS
from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import is_complete
from sessionmill.functions.lateness import delay_days
from sessionmill.functions.times import date_literal, epoch_to_date, epoch_second
from sessionmill.operators.dedup import get_first_arrivals, distinct_actions
from sessionmill.operators.events import filter_user_actions, with_event_date
from sessionmill.operators.sessions import (
    build_activity_spans,
    exceeds_gap,
    link_spans,
    merge_spans,
)
from sessionmill.schemas import EVENT_KEY, SESSION_KEY, SESSION_ID_COLUMNS


def find_affected_dates(
    silver: DataFrame, since: dt.date | None, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return row counts for the gold dates affected by actions ingested on or after ``since``."""
    spans = build_activity_spans(
        get_first_arrivals(silver),
        gap_seconds=gap_seconds,
        split_by=["event_date", _is_new(since)],
    )
    after_df = link_spans(spans, gap_seconds).withColumnRenamed(
        "start_second", "start_after"
    )
    comparison_df = link_spans(after_df, gap_seconds, keys=[*SESSION_KEY, "is_new"])
    is_new = F.col("is_new")
    start_changed = F.col("start_after") != F.col("start_second")
    return (
        comparison_df.groupBy("event_date")
        .agg(
            sum_or_zero("n_actions", where=is_new).alias("n_new"),
            sum_or_zero("n_actions", where=~is_new & start_changed).alias(
                "n_relabelled"
            ),
            sum_or_zero("n_actions", where=~is_new & ~start_changed).alias(
                "n_unchanged"
            ),
        )
        .filter(F.col("n_new") + F.col("n_relabelled") > 0)
    )


def compute_usage_restatement(
    silver: DataFrame, since: dt.date | None, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return the daily session metrics changed by actions ingested on or after ``since``."""
    valid_df = silver.filter(is_complete())
    versions = F.when(F.col("is_new"), F.lit(["after"])).otherwise(
        F.lit(["before", "after"])
    )
    spans = (
        build_activity_spans(
            valid_df, gap_seconds=gap_seconds, split_by=[_is_new(since)]
        )
        .repartition(*SESSION_KEY)
        .withColumn("version", F.explode(versions))
    )
    is_before = F.col("version") == "before"
    return (
        merge_spans(spans, gap_seconds=gap_seconds, keys=[*SESSION_KEY, "version"])
        .groupBy(
            epoch_to_date(F.col("start_second")).alias("session_date"), "product_code"
        )
        .agg(
            F.count_if(is_before).alias("sessions_before"),
            F.count_if(~is_before).alias("sessions_after"),
            sum_or_zero("length_seconds", where=is_before).alias("seconds_before"),
            sum_or_zero("length_seconds", where=~is_before).alias("seconds_after"),
        )
        .filter("sessions_before != sessions_after OR seconds_before != seconds_after")
    )


def find_midnight_splits(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Find sessions that would be split by a run whose date range starts on ``cut_date``."""
    actions = with_event_date(distinct_actions(silver))
    spans = build_activity_spans(
        actions, gap_seconds=gap_seconds, split_by=["event_date"]
    )
    date_desc_window = Window.partitionBy(*SESSION_ID_COLUMNS).orderBy(
        F.desc("cut_date")
    )
    return (
        link_spans(spans, gap_seconds)
        .filter(F.col("event_date") > epoch_to_date(F.col("start_second")))
        .groupBy(*SESSION_ID_COLUMNS, F.col("event_date").alias("cut_date"))
        .agg(
            F.min("first_second").alias("cut_start_second"),
            F.sum("n_actions").alias("n_actions_cut"),
        )
        .withColumn("n_actions_cut", F.sum("n_actions_cut").over(date_desc_window))
    )


def lookback_sensitivity(
    deliveries: DataFrame,
    lookbacks: Sequence[int] = (0, 1, 2, 3, 5, 7, 14, 30),
    actions: Collection[str] = USER_ACTIONS,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Count accepted actions, resulting sessions and dropped actions for each lookback.

    Each time bucket stores its bounds for every lookback, so a single sorted pass covers them all.
    """
    first_arrivals = (
        filter_user_actions(deliveries, actions)
        .filter(is_complete() & (delay_days() >= 0))
        .groupBy(*EVENT_KEY)
        .agg(F.min(delay_days()).alias("delay_days"))
        .withColumn("second", epoch_second("event_ts"))
    )
    span_window = Window.partitionBy(*SESSION_KEY).orderBy("first_second")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)

    agg_exprs, gap_exprs, result_structs = [], {}, []
    for days in lookbacks:
        accepted_second = F.when(F.col("delay_days") <= days, F.col("second"))
        first_col, last_col, count_col, gap_col = (
            f"{name}_{days}" for name in ("first", "last", "n", "pause")
        )
        agg_exprs += [
            F.min(accepted_second).alias(first_col),
            F.max(accepted_second).alias(last_col),
            F.count(accepted_second).alias(count_col),
        ]
        gap_exprs[gap_col] = F.col(first_col) - F.max(last_col).over(preceding_window)
        is_session_start = (F.col(count_col) > 0) & exceeds_gap(
            F.col(gap_col), gap_seconds
        )
        result_structs.append(
            F.struct(
                F.lit(days).alias("lookback_days"),
                sum_or_zero(count_col).alias("n_actions"),
                F.count_if(is_session_start).alias("n_sessions"),
                (sum_or_zero("n_actions") - sum_or_zero(count_col)).alias("n_lost"),
            )
        )
    return (
        build_activity_spans(first_arrivals, *agg_exprs, gap_seconds=gap_seconds)
        .withColumns(gap_exprs)
        .agg(F.array(*result_structs).alias("results"))
        .select(F.inline("results"))
    )


def _is_new(since: dt.date | None) -> Column:
    return (F.col("ingest_date") >= date_literal(since)).alias("is_new")
