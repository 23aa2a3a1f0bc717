"""Reports on a snapshot's landing batches."""

from pyspark.sql import DataFrame, SparkSession

from sessionmill.reports import deliveries
from sessionmill.sources.snapshot import Snapshot


def late_arrival_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected by the lookback filter, with a rejection reason."""
    return deliveries.get_rejected_rows(Snapshot(spark, data_dir).deliveries)


def first_delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with their first and last batch dates and delivery counts."""
    return deliveries.build_delivery_history(Snapshot(spark, data_dir).deliveries)


def redelivery_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered events by original batch and redelivery batch."""
    return deliveries.count_redeliveries(Snapshot(spark, data_dir).deliveries)


def batch_load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each step and the rows that reach gold, per batch."""
    return deliveries.load_accounting(Snapshot(spark, data_dir).deliveries)


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, malformed user ids, unknown types and embedded id separators per batch."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.build_quality_report(snapshot.deliveries, snapshot.event_types)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative completeness of each event date by days of arrival delay."""
    return deliveries.compute_completeness(Snapshot(spark, data_dir).deliveries)


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily batch sizes, flagging missing batches and outliers against the prior week."""
    return deliveries.detect_volume_anomalies(Snapshot(spark, data_dir).deliveries)


def busiest_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (user, product) keys by action row count."""
    return deliveries.find_hot_keys(Snapshot(spark, data_dir).deliveries)
