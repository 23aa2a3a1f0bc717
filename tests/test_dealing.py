"""Tests that skew-aware partitioning bounds task size and matches the results of a plain shuffle."""

import pytest
from pyspark.sql import functions as F

from sessionmill.operators.dealing import TASK_COLUMN, EventPartitioner
from sessionmill.operators.dedup import (
    deduplicate_events_partitioned,
    get_first_deliveries_partitioned,
    deduplicate_events,
    get_first_deliveries,
)
from sessionmill.operators.events import with_event_date, with_load_time
from sessionmill.plans.gold import gold_rows, load_gold


@pytest.fixture
def events(spark, monkeypatch):
    """Create skewed synthetic events: 25% duplicates of two events, 25% in a burst, some with nulls."""
    monkeypatch.setattr("sessionmill.operators.dealing._MOST_ROWS_PER_TASK", 1000)
    monkeypatch.setattr("sessionmill.operators.dealing._LEAST_CROWD", 200)
    seconds_expr = "CASE id % 4 WHEN 0 THEN id % 8 WHEN 1 THEN 3500 + id / 100 ELSE id % 6000 * 29 END"
    events_df = spark.range(12_000, numPartitions=3).selectExpr(
        "if(id % 4 < 2, 'hot', string(nullif(id % 5, 0))) AS user_id",
        "'a' AS event_id",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, if(id % 499 = 7, NULL, {seconds_expr}))"
        " AS event_ts",
        "'KD' AS product_code",
        "string(id % 11) AS source_file",
        "DATE '2024-01-03' + int(id % 7 % 2) AS batch_date",
        "id AS row_index",
    )
    return with_load_time(with_event_date(events_df), F.col("batch_date"))


def assert_same_rows(actual_df, expected_df):
    actual_df = actual_df.select(*expected_df.columns)
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_task_size_is_bounded_despite_duplicates_and_bursts(events):
    task_sizes_df = (
        EventPartitioner(events).deal(events, "row_index").groupBy(TASK_COLUMN).count()
    )
    assert task_sizes_df.agg(F.max("count")).first()[0] < 1500


def test_partitioned_deduplication_matches_plain_shuffle(events):
    existing_df = events.filter("row_index % 24 IN (0, 1, 2)")
    order_col = F.col("batch_date")
    assert_same_rows(
        get_first_deliveries_partitioned(events, order_col, existing_df),
        get_first_deliveries(events, order_col, existing_df),
    )
    assert_same_rows(
        deduplicate_events_partitioned(
            EventPartitioner(events, existing_df), events, existing_df
        ),
        deduplicate_events(events, existing_df),
    )


def test_sessions_span_task_boundaries(events, warehouse):
    load_gold(events.filter("batch_date = '2024-01-03'"), warehouse)
    load_gold(events, warehouse)
    assert_same_rows(warehouse.gold.read(), gold_rows(events.dropna()))
