"""Tests for write volume: long IDs are stored compactly and per-task sorting is minimized."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sessionmill.operators.events import with_event_date, with_load_time
from sessionmill.sources.parallel import session_setting
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.tables import Table
from sessionmill.streaming.layers import stream_bronze
from tests.support import list_data_files, event, make_loaded_df
from tests.test_dealing import assert_same_rows
from tests.test_scale import get_executed_plan, iter_plan_nodes

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def deliveries(spark, n_rows, n_days, n_partitions=1):
    """Generate unsorted synthetic events for 20,000 users, with the event date as batch_date."""
    return spark.range(n_rows, numPartitions=n_partitions).selectExpr(
        "sha2(string(pmod(xxhash64(id), 20000)), 256) AS user_id",
        "'a' AS event_id",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id % {n_days}, 0, 0, id / 10) AS event_ts",
        "'KD' AS product_code",
        "date(event_ts) AS batch_date",
    )


def get_stored_bytes(folder):
    files_df = folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(F.sum("length")).first()[0]


@pytest.fixture
def export(spark, tmp_path, monkeypatch):
    """Return an export with one 3,000-row file per core, each spanning three dates.

    The row threshold is lowered so that these batches count as large.
    """
    monkeypatch.setattr("sessionmill.operators.layout._ROWS_WORTH_A_FILE", 100)
    n_files = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "export")
    deliveries(spark, 3000 * n_files, 3, n_files).write.parquet(path)
    return spark.read.parquet(path)


def test_append_stores_high_cardinality_user_ids_compactly(spark, warehouse):
    events_df = deliveries(spark, 150_000, n_days=1)
    table = Table(warehouse.root / "batches", events_df.schema, "batch_date")
    table.append(events_df, shuffle=False)
    assert table.read().count() == 150_000
    assert get_stored_bytes(table.folder) < 15 * 150_000


def test_large_batches_are_delivered_without_sort_or_shuffle(
    spark, export, monkeypatch
):
    plan_node_names = set()
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        plan_node_names.update(
            node.nodeName()
            for node in iter_plan_nodes(get_executed_plan(writer._df.select("*")))
        )
        writer_limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    sandbox = Sandbox(spark)
    sandbox.deliver(export)
    assert not plan_node_names & {"Sort", "Exchange"}
    # Spark falls back to sorting unless the concurrent writer limit exceeds the number of dates.
    assert min(writer_limits) > 3
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    assert_same_rows(sandbox.landing.read_all(), export)


def test_append_uses_session_compression_codec(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    warehouse.silver.append(make_loaded_df(session, [event(0)]))
    assert [
        path.endswith(".gz.parquet") for path in list_data_files(warehouse.silver)
    ] == [True]


def test_session_setting_restores_previous_value_on_failure(spark):
    with session_setting(spark, MAX_CONCURRENT_WRITERS_KEY, 2):
        with pytest.raises(InterruptedError), session_setting(
            spark, MAX_CONCURRENT_WRITERS_KEY, 5
        ):
            raise InterruptedError("made-up failure")
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "2"


def test_stream_bronze_stores_high_cardinality_user_ids_compactly(spark, tmp_path):
    deliveries(spark, 150_000, n_days=1).write.parquet(str(tmp_path / "export"))
    sandbox = Sandbox(spark)
    sandbox.deliver(spark.read.parquet(str(tmp_path / "export")))
    stream_df = sandbox.landing.read_stream()
    stream_bronze(
        stream_df, sandbox.warehouse, sandbox.stream_checkpoint
    ).awaitTermination()
    assert sandbox.warehouse.bronze.read().count() == 150_000
    assert get_stored_bytes(sandbox.landing.folder) < 25 * 150_000
    assert get_stored_bytes(sandbox.warehouse.bronze.folder) < 25 * 150_000


def test_bronze_copy_in_keeps_tasks_within_in_memory_sort_limit(
    spark, warehouse, tmp_path, monkeypatch, with_settings
):
    monkeypatch.setattr("sessionmill.operators.layout._ROWS_WORTH_A_FILE", 100)
    monkeypatch.setattr("sessionmill.operators.layout._ROWS_TO_SORT_IN_MEMORY", 1000)
    with_settings({"spark.sql.files.openCostInBytes": "1"})
    n_files = 8 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "export")
    events_df = with_event_date(deliveries(spark, 500 * n_files, 1, n_files))
    events_df = with_load_time(events_df, F.col("batch_date")).withColumn(
        "source_file", F.lit("made-up")
    )
    events_df.drop("batch_date").write.parquet(path)

    warehouse.bronze.copy_in(spark.read.parquet(path))
    rows_per_file_df = warehouse.bronze.read().groupBy("_metadata.file_path").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 1000
    assert_same_rows(warehouse.bronze.read(), spark.read.parquet(path))
