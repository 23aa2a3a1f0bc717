"""Conversions between event times, dates and epoch seconds.

Event times have no zone and are read as UTC. Nothing here depends on the session's time zone.
"""

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmill.functions import quoted

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def epoch_second(column: str) -> Column:
    """A time column as seconds since 1970, floored."""
    time = quoted(column)
    # unix_timestamp cuts towards zero, so earlier times must lose their fraction first.
    whole = f"{time} - make_dt_interval(0, 0, 0, {_fractional_second_sql(time)})"
    return F.expr(f"unix_timestamp(if(unix_timestamp({time}) > 0, {time}, {whole}))")


def epoch_micros(column: str) -> Column:
    """A time column as microseconds since 1970."""
    micros = F.expr(f"bigint({_fractional_second_sql(quoted(column))} * 1000000)")
    return epoch_second(column) * 1_000_000 + micros


def epoch_to_period(second: Column, period_seconds: int) -> Column:
    """Number of the fixed-length period, counted from 1970, that holds an epoch second."""
    return F.floor(second / period_seconds)


def epoch_to_timestamp(second: Column) -> Column:
    """The zoneless time at which an epoch second begins."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + second.cast(
        "interval second"
    )


def epoch_to_date(second: Column) -> Column:
    """The date that holds an epoch second."""
    return F.date_from_unix_date(epoch_to_period(second, DAY_SECONDS).cast("int"))


def date_to_epoch(date: Column) -> Column:
    """The first epoch second of a date."""
    return F.unix_date(date).cast("long") * DAY_SECONDS


def days_spanned(seconds: int) -> int:
    """The most midnights that a stretch of ``seconds`` can cross."""
    return math.ceil(seconds / DAY_SECONDS)


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def date_literal(day: dt.date | None) -> Column:
    """A date constant that keeps its type when it is null."""
    # Passed as text: ``lit`` fails on the year 1, which is a common value for an unset clock.
    return F.expr(f"DATE '{day}'" if day else "CAST(NULL AS DATE)")


def _fractional_second_sql(time: str) -> str:
    return f"(extract(SECOND FROM {time}) % 1)"
