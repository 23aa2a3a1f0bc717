"""Deletion jobs: retention, user erasure and rollback of a bad load.

Each job rewrites only the date partitions with deleted or updated rows, and is safe to retry if
interrupted.
"""

import datetime as dt
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS, LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.functions.times import date_literal, days_spanned
from sessionmill.operators.dates import collect_distinct_dates, last_date
from sessionmill.operators.dedup import deduplicate_events, exclude_stored_keys
from sessionmill.operators.events import filter_user_actions
from sessionmill.operators.layout import with_row_index
from sessionmill.operators.repair import (
    get_reassigned_spans,
    relabel,
    relink_after_delete,
)
from sessionmill.plans.settings import require_settings
from sessionmill.schemas import EVENT_KEY, SESSION_KEY
from sessionmill.sources.parallel import run_in_parallel
from sessionmill.sources.shared import materialize_lookup, materialize
from sessionmill.sources.tables import Table
from sessionmill.sources.warehouse import Warehouse

RETENTION_STATUSES = ("recent", "unrefined", "redeliverable", "expired")
_LINEAGE_COLUMNS = ("source_file", "ingest_ts", "ingest_date")


def expire_bronze(
    warehouse: Warehouse,
    silver: DataFrame | None = None,
    *,
    keep_days: int = 2,
    lookback_days: int = LOOKBACK_DAYS,
    actions: Collection[str] = USER_ACTIONS,
) -> DataFrame:
    """Delete expired bronze rows and return row counts by ingest date and retention status.

    A row is retained under the first status that applies: ``recent``, loaded at most ``keep_days``
    before the latest load; ``unrefined``, a user action missing from ``silver`` (by default the
    warehouse's); or ``redeliverable``, needed for deduplication if the next batch resends it.
    """
    bronze = warehouse.bronze
    latest_ingest_date = date_literal(last_date(bronze.read(), "ingest_date"))
    is_recent = F.col("ingest_date") >= F.date_sub(latest_ingest_date, keep_days)
    old_actions = filter_user_actions(bronze.read().filter(~is_recent), actions)
    if silver is None:
        silver = warehouse.silver.read(collect_distinct_dates(old_actions))
    missing_keys = exclude_stored_keys(
        old_actions.select(*EVENT_KEY).distinct(), silver
    )
    missing_key_lookup = materialize_lookup(
        missing_keys.select(F.struct(*EVENT_KEY).alias("unrefined"))
    )
    retention_status = (
        F.when(is_recent, "recent")
        .when(F.isnotnull("unrefined"), "unrefined")
        .when(
            F.col("event_date") > F.date_sub(latest_ingest_date, lookback_days),
            "redeliverable",
        )
        .otherwise("expired")
    )

    def with_retention_status(rows: DataFrame) -> DataFrame:
        joined = rows.join(
            missing_key_lookup, F.struct(*EVENT_KEY) == F.col("unrefined"), "left"
        )
        return joined.select(*rows.columns, retention_status.alias("fate"))

    status_counts = (
        F.count_if(F.col("fate") == status).alias(f"n_{status}")
        for status in RETENTION_STATUSES
    )
    report = with_retention_status(bronze.read()).groupBy("ingest_date")
    report = materialize(report.agg(F.count("*").alias("rows_before"), *status_counts))
    if dates := collect_distinct_dates(report.filter("n_expired > 0"), "ingest_date"):
        stored = with_row_index(bronze.read(dates))
        bronze.rewrite(dates, with_retention_status(stored).filter("fate != 'expired'"))
    return report


def find_dormant_users(warehouse: Warehouse, idle_days: int = 7) -> DataFrame:
    """Return users last ingested, across all layers, over ``idle_days`` before the latest load."""
    bronze, silver, gold = (
        table.read().select("user_id", "ingest_date")
        for table in warehouse.layers.values()
    )
    loads_by_user = bronze.union(silver).union(gold).groupBy("user_id")
    last_seen = materialize(loads_by_user.agg(F.max("ingest_date").alias("last_load")))
    cutoff = F.date_sub(date_literal(last_date(last_seen, "last_load")), idle_days)
    return last_seen.filter(F.col("last_load") < cutoff).select("user_id").dropna()


def erase_users(warehouse: Warehouse, users: DataFrame) -> dict[str, DataFrame]:
    """Delete all rows whose ``user_id`` is in ``users``, which can be of any size.

    Covers every layer, the quarantine table and all derived tables with a ``user_id`` column.
    Other users' sessions are unaffected. Returns a report per layer, with ``rows_before`` and
    ``n_users_erased`` for each ``partition_date``.
    """
    users = materialize_lookup(
        users.select(F.col("user_id").alias("erased")).dropna().distinct()
    )
    join_condition = F.col("user_id") == F.col("erased")

    def erase_from_table(table: Table) -> DataFrame:
        counts_per_user = (
            table.read().groupBy(table.partition_column, "user_id").count()
        )
        report = materialize(
            counts_per_user.join(users, join_condition, "left")
            .groupBy(F.col(table.partition_column).alias("partition_date"))
            .agg(
                F.sum("count").alias("rows_before"),
                F.count("erased").alias("n_users_erased"),
            )
        )
        if dates := collect_distinct_dates(
            report.filter("n_users_erased > 0"), "partition_date"
        ):
            stored = with_row_index(table.read(dates))
            table.rewrite(dates, stored.join(users, join_condition, "left_anti"))
        return report

    tables = (
        *warehouse.layers.values(),
        warehouse.set_aside,
        *warehouse.derived_tables(),
    )
    jobs = (
        partial(erase_from_table, table)
        for table in tables
        if "user_id" in table.schema.names
    )
    return dict(zip(warehouse.layers, run_in_parallel(warehouse.spark, *jobs)))


def roll_back_load(
    warehouse: Warehouse, load_date: dt.date, gap_seconds: int = GAP_SECONDS
) -> None:
    """Delete the rows ingested on ``load_date`` from all layers, keeping rows from other loads.

    An action stays in gold if silver has a duplicate from another load, and takes its lineage.
    Sessions that lose their first action or are split get new ids. Gold is rolled back first,
    while silver still identifies the affected users and dates.
    """
    bronze, silver, gold = warehouse.layers.values()
    require_settings(gold, gap_seconds=gap_seconds, mode="replace")
    is_rolled_back = F.col("ingest_date") == load_date
    silver_keys, gold_keys = (
        table.read().filter(is_rolled_back).select(*SESSION_KEY, "event_date")
        for table in (silver, gold)
    )
    affected_keys = materialize(silver_keys.union(gold_keys).distinct())
    if dates := collect_distinct_dates(affected_keys):
        remaining_silver = silver.read(dates).filter(~is_rolled_back)
        _roll_back_gold(
            gold, affected_keys, remaining_silver, is_rolled_back, gap_seconds
        )
        if quarantine_dates := collect_distinct_dates(
            warehouse.set_aside.read(dates).filter(is_rolled_back)
        ):
            rows = _roll_back_rows(
                warehouse.set_aside.read(quarantine_dates),
                remaining_silver,
                is_rolled_back,
            )
            warehouse.set_aside.rewrite(quarantine_dates, rows)
        silver_dates = collect_distinct_dates(silver.read(dates).filter(is_rolled_back))
        silver.rewrite(silver_dates, silver.read(silver_dates).filter(~is_rolled_back))
    bronze.clear(collect_distinct_dates(bronze.read([load_date]), "ingest_date"))


def _roll_back_rows(
    stored: DataFrame, remaining_silver: DataFrame, is_rolled_back: Column
) -> DataFrame:
    """Drop rolled-back rows, or give them the lineage of a duplicate in ``remaining_silver``."""
    join_key = F.struct(*EVENT_KEY)
    rolled_back_rows = stored.filter(is_rolled_back).drop(*_LINEAGE_COLUMNS)
    replacement_lineage = deduplicate_events(remaining_silver).select(
        join_key.alias("key"), *_LINEAGE_COLUMNS
    )
    updated_rows = materialize(
        rolled_back_rows.join(replacement_lineage, join_key == F.col("key")).drop("key")
    )
    return stored.filter(~is_rolled_back).unionByName(updated_rows)


def _roll_back_gold(
    gold: Table,
    affected_keys: DataFrame,
    remaining_silver: DataFrame,
    is_rolled_back: Column,
    gap_seconds: int,
) -> None:
    dates = collect_distinct_dates(affected_keys.dropna())
    if not dates:
        return
    # Ids before the first affected date cannot change; earlier days only supply session starts.
    first_date = min(dates)
    gap_days = days_spanned(gap_seconds)
    stored = gold.read(
        day for day in gold.partitions() if (first_date - day).days <= gap_days
    )
    retained_rows = _roll_back_rows(stored, remaining_silver, is_rolled_back)
    session_keys = materialize_lookup(affected_keys.select(*SESSION_KEY).distinct())
    reassigned_spans = materialize_lookup(
        get_reassigned_spans(
            relink_after_delete(retained_rows, session_keys, first_date, gap_seconds)
        )
    )
    changed_dates = collect_distinct_dates(reassigned_spans) | collect_distinct_dates(
        stored.filter(is_rolled_back)
    )
    gold.rewrite(changed_dates, relabel(retained_rows, reassigned_spans, gap_seconds))
