"""Reports on the impact of late-arriving actions in a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from sessionmill.operators.dates import last_date
from sessionmill.reports import late_data
from sessionmill.reports.retired_ids import compute_id_stability, find_retired_sessions
from sessionmill.sources.snapshot import Snapshot


def affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold dates where the latest load inserts rows or changes session ids."""
    silver = Snapshot(spark, data_dir).silver
    return late_data.find_affected_dates(silver, since=last_date(silver, "ingest_date"))


def daily_usage_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of daily session metrics restated by the latest load."""
    silver = Snapshot(spark, data_dir).silver
    return late_data.compute_usage_restatement(
        silver, since=last_date(silver, "ingest_date")
    )


def window_edge_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that span midnight and where a run starting at midnight would split them."""
    return late_data.find_midnight_splits(Snapshot(spark, data_dir).silver)


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions and sessions retained by lookback windows of 0 to 30 days."""
    return late_data.lookback_sensitivity(Snapshot(spark, data_dir).deliveries)


def session_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each session id retired by a late-arriving action to its current id."""
    return find_retired_sessions(Snapshot(spark, data_dir).silver)


def session_id_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of session ids that changed after waiting periods of 0 to 5 days."""
    return compute_id_stability(Snapshot(spark, data_dir).silver)
