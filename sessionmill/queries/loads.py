"""Batch loads run against a snapshot in a sandbox."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.times import date_literal
from sessionmill.operators.dates import first_date, last_date, split_latest_load
from sessionmill.plans.bronze import load_bronze
from sessionmill.plans.daily import backfill, load_day
from sessionmill.plans.gold import load_gold, rebuild_gold, replay_append_runs
from sessionmill.plans.parameters import RunWindow
from sessionmill.plans.schedule import apply_runs, plan_backfill
from sessionmill.plans.silver import load_silver
from sessionmill.schemas import EVENT_KEY
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.shared import materialize
from sessionmill.sources.snapshot import Snapshot


def bronze_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first pending batch into bronze and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    sandbox = Sandbox(spark)
    bronze = sandbox.warehouse.bronze
    batch_date = sandbox.restore_for_first_batch(snapshot, "bronze")
    if batch_date is None:
        return bronze.read([])
    run = RunWindow.for_day(batch_date)
    inserted_df = bronze.rows_added_by(
        lambda: load_bronze(
            sandbox.landing, sandbox.warehouse, run.start_date, run.end_date, batch_date
        )
    )
    return _with_file_names(inserted_df)


def bronze_ingest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into bronze with no date filter and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    sandbox = Sandbox(spark)
    bronze = sandbox.warehouse.bronze
    sandbox.deliver(snapshot.deliveries)
    bronze.copy_in(snapshot.bronze)
    inserted_df = bronze.rows_added_by(
        lambda: load_bronze(sandbox.landing, sandbox.warehouse)
    )
    return _with_file_names(inserted_df).drop("ingest_ts", "ingest_date")


def silver_refine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest bronze load into silver and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark).warehouse
    ingest_date = last_date(snapshot.bronze, "ingest_date")
    if ingest_date is None:
        return warehouse.silver.read()
    warehouse.silver.copy_in(snapshot.silver)
    run = RunWindow.for_day(ingest_date)
    return warehouse.silver.rows_added_by(
        lambda: load_silver(
            snapshot.bronze, warehouse, run.start_date, run.end_date, ingest_date
        )
    )


def silver_refine_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all of bronze into silver and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark).warehouse
    warehouse.silver.copy_in(snapshot.silver)
    return warehouse.silver.rows_added_by(
        lambda: load_silver(snapshot.bronze, warehouse)
    )


def gold_sessionize_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new gold table from the lookback window of the latest silver load."""
    silver = Snapshot(spark, data_dir).silver
    warehouse = Sandbox(spark).warehouse
    if ingest_date := last_date(silver, "ingest_date"):
        run = RunWindow.for_day(ingest_date)
        load_gold(silver, warehouse, run.start_date, run.end_date)
    return warehouse.gold.read()


def gold_append_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after insert-only runs for the last two days, retaining superseded ids."""
    silver = Snapshot(spark, data_dir).silver
    warehouse = Sandbox(spark).warehouse
    if latest_date := last_date(silver, "ingest_date"):
        replay_append_runs(
            silver, warehouse, [latest_date - dt.timedelta(days=1), latest_date]
        )
    return warehouse.gold.read().drop("source_file", "ingest_ts")


def gold_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after merging the latest load into earlier loads, with previous session ids."""
    silver = Snapshot(spark, data_dir).silver
    warehouse = Sandbox(spark).warehouse
    earlier_df, latest_df = split_latest_load(silver)
    load_gold(earlier_df, warehouse)

    # An action cannot change session ids before its event date, so skip capturing those ids.
    first_new_date = first_date(latest_df, "event_date") or dt.date.max
    may_change = F.col("event_date") >= date_literal(first_new_date)
    previous_ids_df = warehouse.gold.read().filter(may_change)
    previous_ids_df = materialize(
        previous_ids_df.select(*EVENT_KEY, F.col("session_uid").alias("former"))
    )
    load_gold(latest_df, warehouse)

    gold = warehouse.gold.read().select(*EVENT_KEY, "event_date", "session_uid")
    return (
        gold.filter(~may_change)
        .withColumn("former", F.col("session_uid"))
        .unionByName(
            gold.filter(may_change).join(previous_ids_df, list(EVENT_KEY), "left")
        )
        .withColumnRenamed("former", "previous_session_uid")
    )


def gold_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver actions quarantined for a null key column, with their earliest lineage."""
    warehouse = Sandbox(spark).warehouse
    load_gold(Snapshot(spark, data_dir).silver, warehouse)
    return warehouse.set_aside.read()


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from bronze with the configured user actions and a 30-minute session gap."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(spark).warehouse
    rebuild_gold(
        snapshot.bronze, warehouse, actions=snapshot.user_actions(), gap_seconds=1800
    )
    return warehouse.gold.read().drop("source_file", "ingest_ts")


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first pending batch through all three layers and return gold."""
    snapshot = Snapshot(spark, data_dir)
    sandbox = Sandbox(spark)
    warehouse = sandbox.warehouse
    if batch_date := sandbox.restore_for_first_batch(snapshot, "bronze", "silver"):
        load_day(sandbox.landing, warehouse, batch_date)
    return warehouse.gold.read().select(*EVENT_KEY, "session_uid", "ingest_date")


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all batches into an empty warehouse and return gold."""
    sandbox = Sandbox(spark)
    sandbox.deliver(Snapshot(spark, data_dir).deliveries)
    backfill(sandbox.landing, sandbox.warehouse)
    return _with_file_names(sandbox.warehouse.gold.read()).drop("ingest_ts")


def run_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requested runs on an empty warehouse and report their status and insert counts."""
    snapshot = Snapshot(spark, data_dir)
    sandbox = Sandbox(spark)
    sandbox.deliver(snapshot.deliveries)
    return apply_runs(snapshot.load_runs, sandbox.landing, sandbox.warehouse)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill loads for runs that were missed, invalid or covered too few dates."""
    snapshot = Snapshot(spark, data_dir)
    return plan_backfill(snapshot.load_runs, snapshot.deliveries)


def _with_file_names(df: DataFrame) -> DataFrame:
    """Replace ``source_file`` with its basename, since the sandbox path is irrelevant."""
    return df.withColumn("source_file", F.substring_index("source_file", "/", -1))
