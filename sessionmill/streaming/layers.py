"""Streaming loads for bronze, silver and gold. Each layer can stream from the previous one."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sessionmill.defaults import GAP_SECONDS, LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.plans.bronze import load_batches
from sessionmill.plans.gold import load_gold
from sessionmill.plans.silver import load_silver
from sessionmill.sources.warehouse import Warehouse
from sessionmill.streaming.runner import start_stream


def stream_bronze(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load complete batches as they arrive, dropping redeliveries and rows outside the lookback.

    Spark plans a stream's file splits before the load function runs. Await the query inside
    ``small_splits`` so that large batches are sorted without spilling.
    """
    process_batch = partial(
        load_batches, warehouse=warehouse, lookback_days=lookback_days
    )
    return start_stream(deliveries, process_batch, checkpoint, interval)


def stream_silver(
    bronze: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    actions: Collection[str] = USER_ACTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load deduplicated user actions into silver, regardless of arrival order or lateness."""
    process_batch = partial(load_silver, warehouse=warehouse, actions=actions)
    return start_stream(bronze, process_batch, checkpoint, interval)


def stream_gold(
    silver: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    gap_seconds: int = GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load actions into gold, updating the existing rows whose sessions they extend or merge."""
    process_batch = partial(load_gold, warehouse=warehouse, gap_seconds=gap_seconds)
    return start_stream(silver, process_batch, checkpoint, interval)
