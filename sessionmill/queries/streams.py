"""Streaming jobs replayed against a snapshot.

Input arrives in chunks. The query stops after each chunk and resumes from its checkpoint.
"""

import datetime as dt
import math
from collections.abc import Callable, Collection, Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionmill.operators.dates import collect_distinct_dates
from sessionmill.operators.events import filter_dates
from sessionmill.schemas import EVENT_KEY
from sessionmill.sources.parallel import small_splits
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.snapshot import Snapshot
from sessionmill.sources.tables import Table
from sessionmill.streaming.closed_sessions import ClosedSessions
from sessionmill.streaming.delivery_monitor import DeliveryMonitor
from sessionmill.streaming.layers import stream_bronze, stream_gold, stream_silver
from sessionmill.streaming.usage_windows import UsageWindows

StartQuery = Callable[[DataFrame], StreamingQuery]


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, n_portions: int = 2
) -> DataFrame:
    """Stream all batches into an empty bronze table and return its rows."""
    sandbox = Sandbox(spark)
    for stream in _simulate_arrivals(
        Snapshot(spark, data_dir).deliveries, sandbox, n_portions
    ):
        with small_splits(spark):
            stream_bronze(
                stream, sandbox.warehouse, sandbox.stream_checkpoint
            ).awaitTermination()
    return sandbox.warehouse.bronze.read().drop("source_file", "ingest_ts")


def stream_silver_refine(
    spark: SparkSession, data_dir: str, n_portions: int = 2
) -> DataFrame:
    """Stream the configured user actions from bronze into silver and return the added rows."""
    snapshot = Snapshot(spark, data_dir)
    sandbox = Sandbox(spark)
    warehouse = sandbox.warehouse
    actions = snapshot.user_actions()
    warehouse.silver.copy_in(snapshot.silver)

    def start_query(stream: DataFrame) -> StreamingQuery:
        return stream_silver(
            stream, warehouse, sandbox.stream_checkpoint, actions=actions
        )

    added_df = warehouse.silver.rows_added_by(
        lambda: _stream_loads(
            snapshot.bronze, warehouse.bronze, start_query, n_portions
        )
    )
    return added_df.drop("ingest_ts", "ingest_date")


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, n_portions: int = 3
) -> DataFrame:
    """Stream silver into an empty gold table and return its rows with up-to-date session IDs."""
    sandbox = Sandbox(spark)
    _stream_loads(
        Snapshot(spark, data_dir).silver,
        sandbox.warehouse.silver,
        lambda stream: stream_gold(
            stream, sandbox.warehouse, sandbox.stream_checkpoint
        ),
        n_portions,
    )
    return sandbox.warehouse.gold.read().select(*EVENT_KEY, "event_date", "session_uid")


def stream_closed_sessions(
    spark: SparkSession, data_dir: str, n_portions: int = 2
) -> DataFrame:
    """Stream all batches and return the finalized sessions."""
    sandbox = Sandbox(spark)
    sessions = ClosedSessions(sandbox.warehouse)
    _stream_batches(
        Snapshot(spark, data_dir).deliveries,
        sandbox,
        lambda stream: sessions.start(stream, sandbox.stream_checkpoint),
        n_portions,
    )
    return sessions.closed.read().drop("settled_through")


def stream_usage_windows(
    spark: SparkSession, data_dir: str, n_portions: int = 2
) -> DataFrame:
    """Stream all batches and count actions and users per product and one-hour sliding window."""
    sandbox = Sandbox(spark)
    windows = UsageWindows(sandbox.warehouse)
    _stream_batches(
        Snapshot(spark, data_dir).deliveries,
        sandbox,
        lambda stream: windows.start(stream, sandbox.stream_checkpoint),
        n_portions,
    )
    return windows.figures.read().drop("window_date")


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, n_portions: int = 2
) -> DataFrame:
    """Stream all batches and count rows in each timeliness class per batch and product."""
    sandbox = Sandbox(spark)
    monitor = DeliveryMonitor(sandbox.warehouse)
    _stream_batches(
        Snapshot(spark, data_dir).deliveries,
        sandbox,
        lambda stream: monitor.start(stream, sandbox.stream_checkpoint),
        n_portions,
    )
    return monitor.counts.read()


def _stream_batches(
    deliveries: DataFrame, sandbox: Sandbox, start: StartQuery, n_portions: int
) -> None:
    for stream in _simulate_arrivals(deliveries, sandbox, n_portions):
        start(stream).awaitTermination()


def _simulate_arrivals(
    deliveries: DataFrame, sandbox: Sandbox, n_portions: int
) -> Iterator[DataFrame]:
    """Release batches to the landing directory in chunks, yielding its stream after each chunk."""
    for batch_dates in _chunk_dates(sandbox.prepare_batches(deliveries), n_portions):
        sandbox.release_batches(batch_dates)
        yield sandbox.landing.read_stream()


def _stream_loads(
    df: DataFrame, table: Table, start: StartQuery, n_portions: int
) -> None:
    for ingest_dates in _chunk_dates(
        collect_distinct_dates(df, "ingest_date"), n_portions
    ):
        table.copy_in(filter_dates(df, ingest_dates, "ingest_date"))
        start(table.read_stream()).awaitTermination()


def _chunk_dates(
    days: Collection[dt.date], n_portions: int
) -> Iterator[tuple[dt.date, ...]]:
    return batched(sorted(days), max(1, math.ceil(len(days) / n_portions)))
