"""Audits of a snapshot's layers and of the gold data derived from its silver layer."""

from pyspark.sql import DataFrame, SparkSession

from sessionmill.reports import gold, layers, warehouse_audit
from sessionmill.reports.append_history import AppendHistory
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.snapshot import Snapshot


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct rows and distinct events in each layer."""
    return layers.audit_layers(Snapshot(spark, data_dir).layers, layers.profile)


def layer_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event dates in bronze and silver, and the gaps between them."""
    snapshot = Snapshot(spark, data_dir)
    layer_dfs = {"bronze": snapshot.bronze, "silver": snapshot.silver}
    return layers.audit_layers(layer_dfs, layers.date_coverage)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions per date found only in bronze, only in silver, or in both."""
    snapshot = Snapshot(spark, data_dir)
    return layers.reconcile(snapshot.bronze, snapshot.silver)


def bronze_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event keys that are duplicated in bronze."""
    return layers.duplicate_keys(Snapshot(spark, data_dir).bronze)


def latest_actions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 rows in silver."""
    return layers.preview(Snapshot(spark, data_dir).silver)


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows, session ids and actions that append-only daily runs produce."""
    return AppendHistory(Snapshot(spark, data_dir).silver).profile()


def stale_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that append-only daily runs leave with a stale session id."""
    return AppendHistory(Snapshot(spark, data_dir).silver).stale_rows()


def batches_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sessions by the number of daily batches their actions arrived in."""
    return gold.rank_sessions_by_batch_count(
        gold.count_session_actions_by_load(Snapshot(spark, data_dir).silver)
    )


def session_lookup(
    spark: SparkSession, data_dir: str, session_uid: str | None = None
) -> DataFrame:
    """Return one session's actions, defaulting to the session spanning the most daily batches."""
    silver = Snapshot(spark, data_dir).silver
    if session_uid is None:
        session_uid = gold.find_most_fragmented_session(
            gold.count_session_actions_by_load(silver)
        )
    return gold.trace_session(silver, session_uid)


def stored_warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates and dates per stored layer, plus gold's session ids and stale rows."""
    return warehouse_audit.summary(Sandbox(spark).restore(Snapshot(spark, data_dir)))
