"""Retention, user erasure and load rollback run against a snapshot in a sandbox."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.times import date_literal
from sessionmill.operators.dates import collect_distinct_dates, first_date
from sessionmill.plans.gold import load_gold
from sessionmill.plans.removal import (
    find_dormant_users,
    erase_users,
    expire_bronze,
    roll_back_load,
)
from sessionmill.reports.layers import audit_layers
from sessionmill.schemas import EVENT_KEY
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.shared import materialize
from sessionmill.sources.snapshot import Snapshot
from sessionmill.sources.tables import Table


def bronze_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expired bronze rows, and retained rows by reason, for each ingest date."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark).warehouse
    warehouse.bronze.copy_in(snapshot.bronze)
    report = expire_bronze(warehouse, snapshot.silver)
    return _with_rows_after(report, warehouse.bronze, "ingest_date")


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per layer and partition date before and after erasing dormant accounts."""
    warehouse = Sandbox(spark).restore(Snapshot(spark, data_dir))
    reports = erase_users(warehouse, find_dormant_users(warehouse))
    audit_inputs = {
        name: (reports[name], table) for name, table in warehouse.layers.items()
    }
    return audit_layers(
        audit_inputs, lambda args: _with_rows_after(*args, "partition_date")
    ).select("layer", "partition_date", "rows_before", "rows_after", "n_users_erased")


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the second-latest load and return gold with each action's previous session id."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark).restore(snapshot, "bronze", "silver")
    load_gold(warehouse.silver.read(), warehouse)
    load_dates = sorted(collect_distinct_dates(snapshot.silver, "ingest_date"))
    rollback_date = load_dates[-2] if len(load_dates) > 1 else None

    # Removing an action cannot change session ids before its event date, so skip capturing those.
    rollback_df = snapshot.silver.filter(
        F.col("ingest_date") == date_literal(rollback_date)
    )
    first_affected_date = first_date(rollback_df, "event_date") or dt.date.max
    may_change = F.col("event_date") >= date_literal(first_affected_date)
    previous_id = F.col("session_uid").alias("previous_session_uid")
    previous_ids_df = materialize(
        warehouse.gold.read().filter(may_change).select(*EVENT_KEY, previous_id)
    )
    if rollback_date:
        roll_back_load(warehouse, rollback_date)

    gold = warehouse.gold.read()
    return (
        gold.filter(~may_change)
        .select("*", previous_id)
        .unionByName(gold.filter(may_change).join(previous_ids_df, list(EVENT_KEY)))
        .select(*EVENT_KEY, "session_uid", "previous_session_uid", "ingest_date")
    )


def _with_rows_after(report: DataFrame, table: Table, date_column: str) -> DataFrame:
    counts_df = (
        table.read().groupBy(F.col(table.partition_column).alias("stored_date")).count()
    )
    joined_df = report.join(
        counts_df, F.col(date_column).eqNullSafe(F.col("stored_date")), "left"
    )
    return joined_df.select(
        *report.columns, F.coalesce("count", F.lit(0)).alias("rows_after")
    )
