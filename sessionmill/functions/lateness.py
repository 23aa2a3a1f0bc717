"""Expressions for late-arriving events. All require ``batch_date`` and ``event_ts`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmill.defaults import LOOKBACK_DAYS

TIMELINESS_CLASSES = ("on_time", "late", "too_late", "future", "no_time")


def delay_days() -> Column:
    """Return the arrival delay in calendar days, negative if the source clock runs ahead."""
    return F.datediff("batch_date", F.to_date("event_ts"))


def is_accepted(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return whether the event arrived within the lookback window. Never null."""
    return F.col("event_ts").isNotNull() & delay_days().between(0, lookback_days)


def classify_timeliness(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Classify each row by arrival delay as one of ``TIMELINESS_CLASSES``."""
    delay = delay_days()
    return (
        F.when(delay.isNull(), "no_time")
        .when(delay < 0, "future")
        .when(delay == 0, "on_time")
        .when(delay <= lookback_days, "late")
        .otherwise("too_late")
    )
