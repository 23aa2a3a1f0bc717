"""Test that bronze loads cluster shuffled rows by user and sort them in tasks of bounded size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sessionmill.plans.bronze import load_batches
from sessionmill.queries.streams import stream_bronze_ingest
from sessionmill.sources.parallel import session_setting, small_splits
from sessionmill.sources.tables import Table
from tests.support import list_data_files
from tests.test_dealing import assert_same_rows
from tests.test_shuffle_volume import get_shuffle_bytes

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def generate_batch(spark, n_rows, user_id_expr):
    """Generate synthetic actions within one hour, with batch_date equal to the event date."""
    return spark.range(n_rows, numPartitions=1).selectExpr(
        f"{user_id_expr} AS user_id",
        "'a' AS event_id",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id * 3600 / {n_rows}) AS event_ts",
        "'KD' AS product_code",
        "date(event_ts) AS batch_date",
    )


def test_load_does_not_shuffle_full_user_id_per_row(
    spark, landing, warehouse, monkeypatch
):
    batch_df = generate_batch(spark, 40_000, "sha2(string(id % 2000), 256)").drop(
        "batch_date"
    )
    batch_df.write.parquet(f"{landing.folder.path}/batch_2024-01-01.parquet")
    shuffle_bytes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_shuffle(writer, *args, **options):
        shuffle_bytes.append(get_shuffle_bytes(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffle)
    load_batches(landing.read_all(), warehouse)
    assert 0 < sum(shuffle_bytes) < 32 * 40_000
    assert_same_rows(warehouse.bronze.read(), batch_df)


def test_large_batch_is_streamed_in_small_splits(spark, tmp_path, monkeypatch):
    long_id_expr = (
        "concat_ws('', transform(sequence(1, 4), n -> sha2(string(4 * id + n), 256)))"
    )
    generate_batch(spark, 200_000, long_id_expr).write.parquet(
        f"{tmp_path}/landing_events.parquet"
    )
    partition_counts = []

    def load_and_record_partitions(batch_df, **options):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        load_batches(batch_df, **options)

    monkeypatch.setattr(
        "sessionmill.streaming.layers.load_batches", load_and_record_partitions
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    assert stream_bronze_ingest(session, str(tmp_path)).count() == 200_000
    assert min(partition_counts) >= 3


def test_large_file_is_split_into_row_groups(spark, warehouse):
    batch_df = generate_batch(spark, 1_200_000, "'u1'")
    table = Table(warehouse.root / "batches", batch_df.schema, "batch_date")
    table.append(batch_df, shuffle=False, task_dates=1)
    [path] = list_data_files(table)
    footer = pq.read_metadata(f"{table.folder.path}/{path}")
    row_group_sizes = [
        footer.row_group(i).num_rows for i in range(footer.num_row_groups)
    ]
    assert row_group_sizes == [1_000_000, 200_000]


@pytest.mark.parametrize(
    ("given", "used"),
    [
        (None, "8388608"),
        ("1G", "8388608"),
        ("134217728b", "8388608"),
        ("512kb", "512kb"),
    ],
)
def test_split_size_is_capped_and_restored_after_failure(spark, given, used):
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, given):
        with pytest.raises(InterruptedError), small_splits(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == used
            raise InterruptedError("made-up failure")
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == given
