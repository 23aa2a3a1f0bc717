"""Path analysis within sessions: funnels, transitions and frequent action sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS, USER_ACTIONS
from sessionmill.functions.keys import is_complete
from sessionmill.operators.dedup import distinct_actions
from sessionmill.operators.events import filter_user_actions
from sessionmill.operators.ranking import share_of_group
from sessionmill.operators.sequences import with_neighbours
from sessionmill.operators.sessions import (
    TIME_BUCKET,
    build_activity_spans,
    exceeds_gap,
    link_spans,
    with_time_bucket,
)
from sessionmill.schemas import SESSION_KEY, SESSION_ID_COLUMNS


def funnel(
    silver: DataFrame,
    steps: Sequence[str] = USER_ACTIONS,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Count the sessions that reach each of ``steps`` in strict order, per product.

    A step is reached at its earliest action after the previous step. The first and last steps
    come from the time bucket aggregates; each intermediate step needs one join with its actions.
    """
    if len(steps) < 2:
        raise ValueError("A funnel needs at least two steps")

    def get_step_ts(step: str) -> Column:
        return F.when(F.col("event_id") == step, F.col("event_ts"))

    valid_actions = silver.filter(is_complete())
    step_columns = [f"passed_{index}" for index in range(len(steps))]
    session_window = Window.partitionBy(*SESSION_ID_COLUMNS)
    spans = build_activity_spans(
        valid_actions,
        F.min(get_step_ts(steps[0])).alias("candidate"),
        F.max(get_step_ts(steps[-1])).alias("last_candidate"),
        gap_seconds=gap_seconds,
    )
    buckets = link_spans(spans, gap_seconds).select(
        *SESSION_ID_COLUMNS,
        TIME_BUCKET,
        "last_candidate",
        F.min("candidate").over(session_window).alias(step_columns[0]),
    )
    for step, previous_column, column in zip(
        steps[1:-1], step_columns, step_columns[1:]
    ):
        step_actions = with_time_bucket(
            distinct_actions(filter_user_actions(valid_actions, [step])), gap_seconds
        )
        buckets = (
            buckets.join(step_actions, [*SESSION_KEY, TIME_BUCKET], "left")
            .groupBy(*buckets.columns)
            .agg(F.min(_if_later(F.col("event_ts"), previous_column)).alias(column))
            .withColumn(column, F.min(column).over(session_window))
        )

    step_counts = [
        F.count(column).alias("n_" + "".join(steps[: i + 1]))
        for i, column in enumerate(step_columns)
    ]
    return (
        buckets.withColumn(
            step_columns[-1], _if_later(F.col("last_candidate"), step_columns[-2])
        )
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(*(F.min(column).alias(column) for column in step_columns))
        .groupBy("product_code")
        .agg(F.count("*").alias("n_sessions"), *step_counts)
    )


def transitions(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Compute action transition counts and probabilities. Null marks a session's start or end."""
    event_id = F.col("event_id")
    next_event_id = F.col("next_event_ids")[0]
    transition = F.struct(
        event_id.alias("from_event_id"), next_event_id.alias("to_event_id")
    )
    entry_transition = F.struct(
        F.lit(None).alias("from_event_id"), event_id.alias("to_event_id")
    )
    is_session_start = exceeds_gap(F.col("pause_seconds"), gap_seconds)
    row_transitions = F.when(
        is_session_start, F.array(entry_transition, transition)
    ).otherwise(F.array(transition))
    return (
        with_neighbours(distinct_actions(silver), 1, gap_seconds, copies=silver)
        .select("product_code", F.inline(row_transitions))
        .groupBy("product_code", "from_event_id", "to_event_id")
        .agg(F.count("*").alias("n_transitions"))
        .withColumn(
            "probability",
            share_of_group("n_transitions", "product_code", "from_event_id"),
        )
    )


def top_sequences(
    silver: DataFrame, length: int = 4, n: int = 10, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return each product's top ``n`` paths of ``length`` consecutive actions by session count."""
    if length < 2:
        raise ValueError("A sequence needs at least two actions")
    path = F.concat_ws(">", "event_id", "next_event_ids").alias("action_path")
    rank_window = Window.partitionBy("product_code").orderBy(
        F.desc("n_sessions"), "action_path"
    )
    return (
        with_neighbours(
            distinct_actions(silver), length - 1, gap_seconds, copies=silver
        )
        .filter(F.col("next_event_ids")[length - 2].isNotNull())
        .groupBy("product_code", path)
        .agg(
            F.count_distinct("user_id", "start_second").alias("n_sessions"),
            F.count("*").alias("n_occurrences"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select("product_code", "place", "action_path", "n_sessions", "n_occurrences")
    )


def _if_later(timestamp: Column, reference_column: str) -> Column:
    return F.when(timestamp > F.col(reference_column), timestamp)
