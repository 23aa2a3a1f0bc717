"""Operations on sessions as time intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.times import epoch_to_period


def split_by_period(sessions: DataFrame, period_seconds: int) -> DataFrame:
    """Explode each session into one row per period from ``start_second`` to ``end_second``.

    Adds ``period_start``, and the session's bounds clipped to the period as ``first_second`` and
    ``last_second``.
    """
    start = F.col("start_second")
    end = F.col("end_second")
    period_starts = F.sequence(
        epoch_to_period(start, period_seconds) * period_seconds,
        end,
        F.lit(period_seconds),
    )
    return sessions.withColumn("period_start", F.explode(period_starts)).withColumns(
        {
            "first_second": F.greatest(start, "period_start"),
            "last_second": F.least(end, F.col("period_start") + (period_seconds - 1)),
        }
    )
