"""Streaming metrics on delivery timeliness per product."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sessionmill.defaults import LOOKBACK_DAYS
from sessionmill.functions.lateness import TIMELINESS_CLASSES
from sessionmill.reports.deliveries import count_by_timeliness
from sessionmill.sources.shared import materialize
from sessionmill.sources.warehouse import Warehouse
from sessionmill.streaming.runner import start_stream, state_partitions

# Rows are pre-aggregated before the shuffle, so the state stays small regardless of batch size.
_STATE_PARTITIONS = 4


class DeliveryMonitor:
    """Maintain ``counts`` of on-time, late and rejected rows per batch and product.

    The running counts, one row per batch and product, are kept in Spark's state store. Rows may
    arrive in any order, and each micro-batch upserts only the counts that changed.
    """

    def __init__(self, warehouse: Warehouse, *, lookback_days: int = LOOKBACK_DAYS):
        counts_ddl = ", ".join(f"n_{name} bigint" for name in TIMELINESS_CLASSES)
        schema = f"batch_date date, product_code string, {counts_ddl}"
        self.counts = warehouse.derived("delivery_timeliness", schema, "batch_date")
        self.lookback_days = lookback_days

    def start(
        self, deliveries: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        running_counts = count_by_timeliness(deliveries, self.lookback_days)
        with state_partitions(deliveries.sparkSession, _STATE_PARTITIONS):
            return start_stream(
                running_counts, self._store, checkpoint, interval, output_mode="update"
            )

    def _store(self, updated_counts: DataFrame) -> None:
        self.counts.merge(
            materialize(updated_counts), key=["batch_date", "product_code"]
        )
