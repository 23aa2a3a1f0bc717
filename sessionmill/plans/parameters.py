"""Parsing and defaults for a load's date parameters."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from sessionmill.defaults import LOOKBACK_DAYS

DateArgument = dt.date | str | None

# A string parameter must be either a marker that selects the default or a YYYY-MM-DD date.
DEFAULT_MARKERS = ("", "auto")
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: DateArgument) -> dt.date | None:
    """Parse a strict ``YYYY-MM-DD`` date, or return ``None`` if ``value`` selects the default."""
    if isinstance(value, dt.datetime):
        return value.date()
    if value is None or isinstance(value, dt.date):
        return value
    if value in DEFAULT_MARKERS:
        return None
    if not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"Expected a date as YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class RunWindow:
    """A run's batch date (``as_of``) and the event date range to load from that batch."""

    start_date: dt.date
    end_date: dt.date
    as_of: dt.date

    @classmethod
    def for_day(
        cls,
        run_date: dt.date | str,
        start_date: DateArgument = None,
        end_date: DateArgument = None,
        as_of: DateArgument = None,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> RunWindow:
        """Build a window, defaulting to the run date's batch and lookback period."""
        day = parse_date(run_date)
        if day is None:
            raise ValueError("A run needs a run date")
        return cls(
            start_date=parse_date(start_date) or day - dt.timedelta(days=lookback_days),
            end_date=parse_date(end_date) or day,
            as_of=parse_date(as_of) or day,
        )
