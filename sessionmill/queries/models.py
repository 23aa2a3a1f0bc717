"""Models fitted to a snapshot. Predictive models are scored on its last week."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sessionmill.models.automation import score_accounts
from sessionmill.models.late_volume import forecast_late_volume
from sessionmill.models.next_action import NextActionModel
from sessionmill.models.pause_mixture import fit_pause_mixture
from sessionmill.models.returning_users import score_returning_users
from sessionmill.models.segments import segment_users
from sessionmill.operators.dates import last_date
from sessionmill.sources.snapshot import Snapshot


def gap_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model of within-session and between-session gaps for each product."""
    return fit_pause_mixture(Snapshot(spark, data_dir).silver)


def late_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final event count for dates that can still receive late data."""
    return forecast_late_volume(Snapshot(spark, data_dir).deliveries)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by usage frequency and duration."""
    return segment_users(Snapshot(spark, data_dir).silver)


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent user's predicted probability of last-week activity and actual outcome."""
    silver = Snapshot(spark, data_dir).silver
    return score_returning_users(silver, cutoff=_get_last_week_start(silver))


def next_action_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next step for each action in the last week."""
    silver = Snapshot(spark, data_dir).silver
    cutoff = _get_last_week_start(silver)
    return NextActionModel.train(silver, before=cutoff).predict(silver, since=cutoff)


def automated_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's automation score and the underlying signals."""
    return score_accounts(Snapshot(spark, data_dir).silver)


def _get_last_week_start(silver: DataFrame) -> dt.date | None:
    latest_date = last_date(silver, "ingest_date")
    return latest_date and latest_date - dt.timedelta(days=6)
