"""A temporary landing folder and warehouse for test runs against a snapshot."""

import datetime as dt
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.operators.dates import first_date
from sessionmill.sources.landing import LandingFolder
from sessionmill.sources.parallel import run_in_parallel
from sessionmill.sources.shared import create_scratch_folder
from sessionmill.sources.snapshot import Snapshot
from sessionmill.sources.tables import Table
from sessionmill.sources.warehouse import Warehouse


class Sandbox:
    """An empty ``landing`` folder and ``warehouse`` that are deleted when the application exits."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.root = create_scratch_folder(spark)
        self.landing = LandingFolder(spark, (self.root / "landing").path)
        self.warehouse = Warehouse(spark, (self.root / "warehouse").path, database)
        self.stream_checkpoint = (self.root / "stream").path
        self._outbox = self.root / "outbox"
        self.landing.folder.create()

    def restore(self, snapshot: Snapshot, *layers: str) -> Warehouse:
        """Restore the given warehouse layers (all three by default) from a snapshot."""
        run_in_parallel(
            self.root.spark, *self._fills(snapshot, layers or self.warehouse.layers)
        )
        return self.warehouse

    def restore_for_first_batch(
        self, snapshot: Snapshot, *layers: str
    ) -> dt.date | None:
        """Restore the given layers, deliver the earliest batch and return its date, if any."""
        deliver = partial(self.deliver_first_batch, snapshot.deliveries)
        return run_in_parallel(
            self.root.spark, deliver, *self._fills(snapshot, layers)
        )[0]

    def prepare_batches(self, deliveries: DataFrame) -> list[dt.date]:
        """Stage one batch per ``batch_date`` for later delivery and return the dates."""
        staging_table = Table(self._outbox, deliveries.schema, "batch_date")
        staging_table.copy_in(deliveries)
        return sorted(staging_table.partitions())

    def release_batches(self, days: Iterable[dt.date]) -> None:
        """Move the staged batches for ``days`` into the landing folder, each atomically."""
        for day in days:
            (self._outbox / f"batch_date={day}").move_to(self.landing.batch(day))

    def deliver(self, deliveries: DataFrame) -> None:
        """Write all ``deliveries`` to the landing folder."""
        self.release_batches(self.prepare_batches(deliveries))

    def deliver_first_batch(self, deliveries: DataFrame) -> dt.date | None:
        """Write the earliest batch to the landing folder and return its date, if any."""
        day = first_date(deliveries, "batch_date")
        if day is not None:
            self.deliver(deliveries.filter(F.col("batch_date") == day))
        return day

    def _fills(
        self, snapshot: Snapshot, layers: Iterable[str]
    ) -> list[Callable[[], None]]:
        tables = self.warehouse.layers
        return [
            partial(tables[name].copy_in, getattr(snapshot, name)) for name in layers
        ]
