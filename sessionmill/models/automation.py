"""Detect automated accounts from the timing of their activity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.keys import is_complete
from sessionmill.functions.times import HOUR_SECONDS, epoch_to_timestamp
from sessionmill.operators.sequences import active_seconds, compute_pauses
from sessionmill.operators.sessions import build_sessions
from sessionmill.sources.shared import materialize

# Value at which each signal on its own gives an automation score of 0.5.
AUTOMATION_THRESHOLDS = {
    "longest_session_hours": 8.0,
    "most_hours_in_a_day": 18.0,
    "pause_regularity": 0.45,
}

# Ratio between the upper and lower bound of each log-scale pause bucket.
_BAND_RATIO = 1.25

# Pseudocount added to each account's pause total, so that a few equal pauses do not look regular.
_PRIOR_IRREGULAR_PAUSES = 20


def score_accounts(silver: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return three signals, an ``automation_score`` in [0, 1] and ``is_automated`` for each user.

    - ``longest_session_hours``: length of the longest session. Detects activity without breaks.
    - ``most_hours_in_a_day``: maximum active clock hours per date. Detects round-the-clock activity.
    - ``pause_regularity``: share of pauses in the most common bucket. Detects fixed intervals.

    The score rises steeply as a signal nears its value in ``AUTOMATION_THRESHOLDS``, and any one
    signal can flag an account. The thresholds are fixed, so a score does not depend on how much of
    the other traffic is automated.
    """
    activity = materialize(active_seconds(silver.filter(is_complete())))
    events = activity.withColumn("event_ts", epoch_to_timestamp(F.col("epoch_second")))
    human_score = F.lit(1.0)
    for signal, threshold in AUTOMATION_THRESHOLDS.items():
        human_score /= 1 + F.pow(F.col(signal) / threshold, 4)
    return (
        _session_signals(events, gap_seconds)
        .join(_day_signals(events), "user_id")
        .join(_pause_signals(activity), "user_id", "left")
        .fillna(0.0, ["pause_regularity"])
        .withColumn("automation_score", 1 - human_score)
        .withColumn("is_automated", F.col("automation_score") >= 0.5)
    )


def _session_signals(events: DataFrame, gap_seconds: int) -> DataFrame:
    longest_session = (F.max("length_seconds") / HOUR_SECONDS).alias(
        "longest_session_hours"
    )
    sessions = build_sessions(events, gap_seconds)
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("n_sessions"), longest_session
    )


def _day_signals(events: DataFrame) -> DataFrame:
    n_active_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(event_ts))")))
    return (
        events.groupBy("user_id", F.to_date("event_ts"))
        .agg(n_active_hours.alias("n_hours"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            F.max("n_hours").alias("most_hours_in_a_day"),
        )
    )


def _pause_signals(activity: DataFrame) -> DataFrame:
    bucket = F.round(F.log("pause_seconds") / math.log(_BAND_RATIO))
    regularity = F.max("count") / (F.sum("count") + _PRIOR_IRREGULAR_PAUSES)
    return (
        compute_pauses(activity)
        .groupBy("user_id", bucket)
        .count()
        .groupBy("user_id")
        .agg(regularity.alias("pause_regularity"))
    )
