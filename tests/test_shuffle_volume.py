"""Tests for job shuffle volume, measured relative to one full shuffle of the input events."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sessionmill.operators.events import with_event_date, with_load_time
from sessionmill.plans.bronze import load_bronze
from sessionmill.plans.daily import backfill
from sessionmill.plans.schedule import apply_runs
from sessionmill.queries.audits import layer_profile
from sessionmill.queries.removal import load_rollback
from sessionmill.queries.sketches import approx_redelivery_screen
from sessionmill.queries.streams import stream_gold_upsert
from sessionmill.reports.append_history import AppendHistory
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.snapshot import Snapshot
from sessionmill.streaming.layers import stream_bronze
from tests.test_scale import get_executed_plan, iter_plan_nodes


def get_shuffle_bytes(df):
    stages = [
        n
        for n in iter_plan_nodes(get_executed_plan(df.select("*")))
        if n.nodeName() == "ShuffleQueryStage"
    ]
    map_stats = [
        stage.mapStats().get() for stage in stages if stage.mapStats().isDefined()
    ]
    return sum(
        {
            stats.shuffleId(): sum(stats.bytesByPartitionId()) for stats in map_stats
        }.values()
    )


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Synthetic 20-action sessions over four days, delivered unordered and up to two days late."""
    folder = tmp_path_factory.mktemp("sessions")
    deliveries_df = spark.range(80_000).orderBy(F.xxhash64("id")).coalesce(1)
    deliveries_df = deliveries_df.selectExpr(
        "sha2(string(id % 2000), 256) AS user_id",
        "char(97 + id % 3) AS event_id",
        "TIMESTAMP_NTZ '2024-01-01'"
        " + make_dt_interval(0, 0, 0, id % 4000 * 86 + id DIV 4000) AS event_ts",
        "'KD' AS product_code",
        "date(event_ts) + int(id % 7 % 3) AS batch_date",
    )
    deliveries_df.write.parquet(f"{folder}/landing_events.parquet")
    synthetic_snapshot = Snapshot(spark, str(folder))
    loaded_df = with_load_time(
        with_event_date(synthetic_snapshot.deliveries), F.col("batch_date")
    )
    loaded_df = loaded_df.withColumn("source_file", F.lit("made-up"))
    loaded_df.write.parquet(f"{folder}/silver_actions.parquet")
    loaded_df.limit(1000).write.parquet(f"{folder}/bronze_events.parquet")
    return synthetic_snapshot


@pytest.fixture
def sandbox(spark, snapshot):
    seeded_sandbox = Sandbox(spark)
    seeded_sandbox.deliver(snapshot.deliveries)
    return seeded_sandbox


@pytest.fixture
def shuffles_of(snapshot, monkeypatch, with_settings):
    """Measure a job's relative shuffle volume across its writes, checkpoints and result."""
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls = type(snapshot.deliveries)

    def measure(job):
        shuffle_bytes = []
        original_write = DataFrameWriter.parquet
        original_checkpoint = dataframe_cls.checkpoint

        def measure_and_write(writer, *args, **options):
            shuffle_bytes.append(get_shuffle_bytes(writer._df))
            original_write(writer, *args, **options)

        def measure_and_checkpoint(df):
            shuffle_bytes.append(get_shuffle_bytes(df))
            return original_checkpoint(df)

        monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
        monkeypatch.setattr(dataframe_cls, "checkpoint", measure_and_checkpoint)
        if isinstance(result := job(), dataframe_cls):
            shuffle_bytes.append(get_shuffle_bytes(result))
        return sum(shuffle_bytes) / get_shuffle_bytes(
            snapshot.deliveries.repartition(8, "event_ts")
        )

    return measure


def test_backfill_shuffles_each_layer_once(sandbox, shuffles_of):
    assert shuffles_of(lambda: backfill(sandbox.landing, sandbox.warehouse)) < 3


def test_gold_upsert_colocates_rows_by_user(spark, snapshot, shuffles_of):
    assert shuffles_of(lambda: stream_gold_upsert(spark, snapshot.folder)) < 3


def test_apply_runs_shuffles_each_layer_once(spark, sandbox, shuffles_of):
    default_exprs = (
        f"'auto' AS {name}" for name in ("start_date", "end_date", "as_of")
    )
    runs_df = spark.range(7).selectExpr(
        "id run_id", "DATE '2024-01-01' + int(id) run_date", *default_exprs
    )
    assert (
        shuffles_of(lambda: apply_runs(runs_df, sandbox.landing, sandbox.warehouse)) < 2
    )


def test_streamed_batches_are_shuffled_once(sandbox, shuffles_of):
    args = sandbox.landing.read_stream(), sandbox.warehouse, sandbox.stream_checkpoint
    assert shuffles_of(lambda: stream_bronze(*args).awaitTermination()) < 1.5


def test_rollback_compares_only_potentially_affected_ids(spark, snapshot, shuffles_of):
    assert shuffles_of(lambda: load_rollback(spark, snapshot.folder)) < 4


def test_full_landing_folder_load_shuffles_once(snapshot, sandbox, shuffles_of):
    sandbox.restore(snapshot, "bronze")
    assert shuffles_of(lambda: load_bronze(sandbox.landing, sandbox.warehouse)) < 1.5


def test_span_replay_stays_parallel_for_small_shuffles(snapshot):
    plan = get_executed_plan(AppendHistory(snapshot.silver).held)
    windows = [node for node in iter_plan_nodes(plan) if node.nodeName() == "Window"]
    assert min(window.execute().getNumPartitions() for window in windows) >= 8


def test_redelivery_screen_shuffles_keys_once(spark, snapshot, shuffles_of):
    assert shuffles_of(lambda: approx_redelivery_screen(spark, snapshot.folder)) < 1.5


def test_layer_profile_shuffles_each_layer_once(spark, snapshot, shuffles_of):
    assert shuffles_of(lambda: layer_profile(spark, snapshot.folder)) < 2.5
