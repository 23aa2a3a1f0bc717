"""Helpers for starting streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch of ``stream``.

    With a trigger ``interval`` such as ``"10 minutes"`` the query keeps running. Without one, it
    processes all available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override shuffle partitions so new queries use ``count`` state partitions."""
    conf_key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original)
