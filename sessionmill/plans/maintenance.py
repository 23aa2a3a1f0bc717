"""Table maintenance jobs. Each job rewrites only the affected date partitions."""

import datetime as dt

from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import parse_session_start
from sessionmill.operators.dates import collect_distinct_dates, count_rows_per_date
from sessionmill.operators.dedup import deduplicate_events
from sessionmill.operators.events import filter_dates
from sessionmill.operators.layout import repartition_by_date
from sessionmill.operators.sessions import (
    TIME_BUCKET,
    build_activity_spans,
    assign_session_ids_by_bucket,
    link_spans,
)
from sessionmill.plans.settings import require_settings, reset_settings
from sessionmill.schemas import EVENT_KEY, SESSION_ID_COLUMNS
from sessionmill.sources.shared import materialize
from sessionmill.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Files below this fraction of the target size count as small.
_SMALL_FILE_RATIO = 0.75


def remove_duplicates(silver: Table) -> set[dt.date | None]:
    """Deduplicate silver, keeping each event's earliest row, and return the rewritten dates."""
    key_counts = silver.read().groupBy(*EVENT_KEY, "event_date").count()
    dates = collect_distinct_dates(key_counts.filter(F.col("count") > 1))
    if dates:
        rows = silver.read(dates)
        silver.replace_partitions(deduplicate_events(rows), count_rows_per_date(rows))
    return dates


def remove_stale_session_ids(
    gold: Table, gap_seconds: int = GAP_SECONDS
) -> set[dt.date | None]:
    """Reduce an append-only gold table to one row per action, with its current session id.

    Afterwards the table can be loaded with ``mode="replace"``. Unlike a rebuild, this reads no
    other layer. Returns the rewritten dates.
    """
    require_settings(gold, gap_seconds=gap_seconds)
    stored_start = parse_session_start(F.col("session_uid"))
    spans = build_activity_spans(
        gold.read(),
        F.min(stored_start).alias("least_start"),
        F.max(stored_start).alias("greatest_start"),
        gap_seconds=gap_seconds,
        split_by=["event_date"],
    )
    linked_spans = materialize(link_spans(spans, gap_seconds))
    dates = collect_distinct_dates(
        linked_spans.filter(
            "start_second != least_start OR start_second != greatest_start"
        )
    )
    if dates:
        rows = gold.read(dates)
        session_buckets = (
            filter_dates(linked_spans, dates)
            .select(*SESSION_ID_COLUMNS, TIME_BUCKET)
            .distinct()
        )
        sessionized = assign_session_ids_by_bucket(
            deduplicate_events(rows), session_buckets, gap_seconds
        )
        gold.replace_partitions(sessionized, count_rows_per_date(rows))
    reset_settings(gold, gap_seconds=gap_seconds)
    return dates


def compact(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> set[dt.date | None]:
    """Compact the partitions whose small files can be merged, and return their dates.

    Only whole partitions can be replaced safely, so their full-size files are rewritten too.
    """
    is_small = F.col("n_bytes") < _SMALL_FILE_RATIO * target_file_bytes
    n_merged_files = F.ceil(sum_or_zero("n_bytes", where=is_small) / target_file_bytes)
    n_rebalanced_files = F.ceil(F.sum("n_bytes") / target_file_bytes)
    fragmented_partitions = (
        table.files()
        .groupBy(table.partition_column)
        .agg(
            (F.count_if(is_small) > n_merged_files).alias("can_merge"),
            F.least(F.count_if(~is_small) + n_merged_files, n_rebalanced_files).alias(
                "n_needed"
            ),
        )
        .filter("can_merge")
    )
    target_file_counts = dict(
        fragmented_partitions.select(table.partition_column, "n_needed").collect()
    )
    if target_file_counts:
        stored = table.read(target_file_counts.keys())
        rows = repartition_by_date(stored, table.partition_column, target_file_counts)
        table.replace_partitions(rows, shuffle=False)
    return set(target_file_counts)
