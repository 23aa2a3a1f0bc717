"""Spark session setup for the CLI. Library functions use the session provided by the caller."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting by using a shuffled hash join when every partition of one side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Event keys are nearly unique, so a small first-level hash map would only hash them twice.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Clean up unreferenced checkpoints, so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load overflows the default codegen cache, so streams would keep recompiling every class.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with ``SETTINGS`` and any overrides in ``settings``."""
    conf = {**SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("sessionmill").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()
