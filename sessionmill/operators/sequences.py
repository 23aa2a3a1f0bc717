"""Lag and lead lookups on actions, without sorting a user's entire history in one task.

Rows are sorted only within short time periods. Values across period boundaries come from a lookup
table with one row per period. Bursts cannot skew a period, because either only distinct seconds
are sorted or the period is split into sub-buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions import quoted
from sessionmill.functions.keys import session_uid
from sessionmill.functions.times import epoch_micros, epoch_second, epoch_to_period
from sessionmill.operators.sessions import (
    TIME_BUCKET,
    build_activity_spans,
    link_spans,
    get_time_bucket,
    with_time_bucket,
)
from sessionmill.schemas import SESSION_KEY
from sessionmill.sources.shared import broadcast_if_small, materialize

# The longest time range whose actions are sorted together, regardless of the session gap.
_MAX_SORT_SECONDS = 300
# Larger time buckets are split into sub-buckets of about this many rows, at most a second wide.
_ROWS_PER_SORT = 2_000
_PERIOD_KEY = (*SESSION_KEY, TIME_BUCKET, "_part")


def with_neighbours(
    actions: DataFrame,
    lookahead: int = 0,
    gap_seconds: int = GAP_SECONDS,
    *,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Add lag and lead context to each action, ordered by ``event_ts``, then ``event_id``.

    ``actions`` must be distinct and have complete keys. Adds these columns:

    - ``epoch_second``, and ``start_second`` of the action's session;
    - ``pause_seconds`` and ``previous_event_id``, from the key's previous action in any session;
    - ``next_event_ids``, the types of the next ``lookahead`` actions, null past the session's end.

    Skewed time buckets are detected first. This is cheaper on ``copies``, the rows before
    deduplication.
    """
    bucket_gap = min(gap_seconds, _MAX_SORT_SECONDS)
    period_window = Window.partitionBy(*_PERIOD_KEY).orderBy("event_ts", "event_id")
    leads = {
        f"_lead_{n}": F.lead("event_id", n).over(period_window)
        for n in range(1, lookahead + 1)
    }
    bucketed_df = _with_periods(
        actions, actions if copies is None else copies, bucket_gap
    ).withColumns(
        {
            "_prior_ts": F.lag("event_ts").over(period_window),
            "_prior_type": F.lag("event_id").over(period_window),
            **leads,
        }
    )
    n_leads = sum((F.isnotnull(name).cast("int") for name in leads), F.lit(0))
    current_and_next_types = F.slice(F.array("event_id", *leads), 1, n_leads + 1)
    period_context = _compute_period_context(
        bucketed_df, current_and_next_types, lookahead, gap_seconds
    )

    second = epoch_second("event_ts")
    previous_second = F.coalesce(epoch_second("_prior_ts"), "_earlier_second")
    next_types = [
        F.coalesce(name, F.get("_later_types", index - n_leads))
        for index, name in enumerate(leads)
    ]
    return bucketed_df.join(period_context, list(_PERIOD_KEY), "left").select(
        *actions.columns,
        second.alias("epoch_second"),
        "start_second",
        (second - previous_second).alias("pause_seconds"),
        F.coalesce("_prior_type", "_earlier_type").alias("previous_event_id"),
        F.array(*next_types).cast("array<string>").alias("next_event_ids"),
    )


def _with_periods(
    actions: DataFrame, raw_actions: DataFrame, bucket_gap: int
) -> DataFrame:
    """Add the time bucket and the sub-bucket ``_part``, which is 0 unless the bucket is skewed."""
    first_micros = epoch_micros("first_ts")
    last_micros = epoch_micros("last_ts")
    width_micros = F.least(
        F.ceil((last_micros - first_micros + 1) * _ROWS_PER_SORT / F.col("n")),
        F.lit(1_000_000),
    )
    skewed_buckets = materialize(
        with_time_bucket(raw_actions, bucket_gap)
        .groupBy(*SESSION_KEY, TIME_BUCKET)
        .agg(
            F.count("*").alias("n"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .filter(F.col("n") > _ROWS_PER_SORT)
        .select(*SESSION_KEY, TIME_BUCKET, width_micros.alias("_width"))
    )
    bucketed_df = with_time_bucket(actions, bucket_gap)
    if not (n_skewed := skewed_buckets.count()):
        return bucketed_df.withColumn("_part", F.lit(0))
    return (
        bucketed_df.join(
            broadcast_if_small(skewed_buckets, n_skewed),
            [*SESSION_KEY, TIME_BUCKET],
            "left",
        )
        .withColumn("_micros", epoch_micros("event_ts"))
        .selectExpr(
            *map(quoted, bucketed_df.columns),
            "coalesce(_micros DIV _width, 0) AS _part",
        )
    )


def _compute_period_context(
    df: DataFrame, current_and_next_types: Column, lookahead: int, gap_seconds: int
) -> DataFrame:
    """Return each period's session start, preceding action and following event types."""
    periods = df.groupBy(*_PERIOD_KEY).agg(
        F.min(epoch_second("event_ts")).alias("first_second"),
        F.max(epoch_second("event_ts")).alias("last_second"),
        F.max(F.when(F.isnull("_prior_ts"), current_and_next_types)).alias(
            "opening_types"
        ),
        F.max(F.struct("event_ts", "event_id"))["event_id"].alias("last_type"),
    )
    key_window = Window.partitionBy(*SESSION_KEY).orderBy("first_second", "_part")
    # Every period has at least one action, so checking ``lookahead`` periods is enough.
    later_types = [
        F.when(
            F.lead("start_second", offset).over(key_window) == F.col("start_second"),
            F.lead("opening_types", offset).over(key_window),
        ).otherwise(F.array())
        for offset in range(1, lookahead + 1)
    ]
    return link_spans(periods, gap_seconds).select(
        *_PERIOD_KEY,
        "start_second",
        F.lag("last_second").over(key_window).alias("_earlier_second"),
        F.lag("last_type").over(key_window).alias("_earlier_type"),
        F.slice(F.concat(F.array(), *later_types), 1, lookahead).alias("_later_types"),
    )


def compute_pauses(seconds_df: DataFrame) -> DataFrame:
    """Compute ``pause_seconds`` between each key's consecutive ``active_seconds``.

    Cheaper than ``with_neighbours`` when the pauses need not be joined back to their actions.
    """
    period = epoch_to_period(F.col("epoch_second"), _MAX_SORT_SECONDS)
    bucketed_df = seconds_df.withColumn("period", period)
    period_window = Window.partitionBy(*SESSION_KEY, "period").orderBy("epoch_second")
    intra_period_pause = F.col("epoch_second") - F.lag("epoch_second").over(
        period_window
    )

    periods = bucketed_df.groupBy(*SESSION_KEY, "period").agg(
        F.min("epoch_second").alias("first_second"),
        F.max("epoch_second").alias("last_second"),
    )
    return (
        bucketed_df.select(*SESSION_KEY, intra_period_pause.alias("pause_seconds"))
        .unionByName(link_spans(periods).select(*SESSION_KEY, "pause_seconds"))
        .filter(F.col("pause_seconds").isNotNull())
    )


def compute_action_pauses(actions: DataFrame) -> DataFrame:
    """Like ``compute_pauses``, plus a zero pause for each extra distinct action in a second."""
    second = epoch_second("event_ts").alias("epoch_second")
    seconds_df = actions.groupBy(*SESSION_KEY, second).count()
    zero_pauses = F.explode(
        F.array_repeat(F.lit(0).cast("long"), (F.col("count") - 1).cast("int"))
    )
    return compute_pauses(seconds_df).unionByName(
        seconds_df.select(*SESSION_KEY, zero_pauses.alias("pause_seconds"))
    )


def active_seconds(actions: DataFrame) -> DataFrame:
    """Return the distinct ``epoch_second`` values in which each key has an action."""
    second = epoch_second("event_ts").alias("epoch_second")
    return actions.select(*SESSION_KEY, second).distinct()


def attach_to_sessions(
    events: DataFrame, actions: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """As-of join each event to its key's latest action, at most ``gap_seconds`` earlier.

    Adds that action's ``session_uid`` and ``seconds_since_action``, or nulls if there is no match.
    A match is either in the event's time bucket or the last action of the previous one, so each
    bucket is matched independently. Only distinct seconds are sorted, and the events are joined
    back by second.
    """
    linked_spans = link_spans(
        build_activity_spans(actions, gap_seconds=gap_seconds), gap_seconds
    )
    # Emit two session markers per bucket: one at its first action, and one that carries its last
    # action forward into the next bucket.
    boundaries = F.array(
        F.struct(F.col(TIME_BUCKET), F.col("first_second").alias("epoch_second")),
        F.struct(
            (F.col(TIME_BUCKET) + 1).alias(TIME_BUCKET),
            F.col("last_second").alias("epoch_second"),
        ),
    )
    session_markers = linked_spans.select(
        *SESSION_KEY, "start_second", F.inline(boundaries)
    )
    timeline = (
        active_seconds(events)
        .withColumn("_is_event", F.lit(True))
        .unionByName(active_seconds(actions), allowMissingColumns=True)
        .withColumn(TIME_BUCKET, get_time_bucket(F.col("epoch_second"), gap_seconds))
        .unionByName(session_markers, allowMissingColumns=True)
    )

    running_window = Window.partitionBy(*SESSION_KEY, TIME_BUCKET).orderBy(
        "epoch_second"
    )
    last_action_second = F.max(
        F.when(F.isnull("_is_event"), F.col("epoch_second"))
    ).over(running_window)
    is_within_gap = F.col("_idle") <= gap_seconds
    matches = (
        timeline.withColumns(
            {
                "_idle": F.col("epoch_second") - last_action_second,
                "_start": F.max("start_second").over(running_window),
            }
        )
        .filter("_is_event")
        .select(
            *SESSION_KEY,
            "epoch_second",
            F.when(is_within_gap, session_uid(F.col("_start"))).alias("session_uid"),
            F.when(is_within_gap, F.col("_idle")).alias("seconds_since_action"),
        )
    )
    return (
        events.withColumn("epoch_second", epoch_second("event_ts"))
        .join(matches, [*SESSION_KEY, "epoch_second"], "left")
        .select(*events.columns, "session_uid", "seconds_since_action")
    )
