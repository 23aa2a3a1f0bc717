"""Sketch-based approximate queries on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from sessionmill.operators.dates import split_latest_load
from sessionmill.reports.layers import audit_layers
from sessionmill.schemas import EVENT_KEY
from sessionmill.sketches import estimates
from sessionmill.sketches.active_users import ActiveUserSketches
from sessionmill.sketches.key_filter import build_bloom_filter, probe_bloom_filter
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.shared import create_scratch_folder
from sessionmill.sources.snapshot import Snapshot


def approx_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count and approximate distinct event and user counts."""
    return audit_layers(Snapshot(spark, data_dir).layers, estimates.estimate_profile)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts (at least 0.5% of all rows) and estimate their row counts."""
    return estimates.find_heavy_hitters(Snapshot(spark, data_dir).deliveries)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the gap between actions for each product."""
    return estimates.pause_quantiles(Snapshot(spark, data_dir).silver)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling active users from stored daily sketches, merging the latest load last."""
    sketches = ActiveUserSketches(Sandbox(spark).warehouse)
    for df in split_latest_load(Snapshot(spark, data_dir).silver):
        sketches.add(df)
    return sketches.rolling()


def approx_redelivery_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possibly redelivered events using a stored Bloom filter of bronze event keys."""
    snapshot = Snapshot(spark, data_dir)
    path = (create_scratch_folder(spark) / "bronze_keys").path
    bloom_filter = build_bloom_filter(snapshot.bronze)
    bloom_filter.write.parquet(path)
    stored_filter = spark.read.schema(bloom_filter.schema).parquet(path)
    return probe_bloom_filter(
        snapshot.deliveries.select(*EVENT_KEY), stored_filter, distinct=True
    )
