"""Test reports on a small dataset against manually calculated results.

The data includes gaps of exactly 300 and 301 seconds, a timestamp tie, a duplicate event and a
session that spans midnight.
"""

from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.models.late_volume import forecast_late_volume
from sessionmill.reports import deliveries, late_data, retired_ids, usage, users
from tests.support import (
    DAY,
    MIDNIGHT_OFFSET,
    NOON_EPOCH_SECONDS,
    event,
    make_events_df,
    january,
    make_loaded_df,
)

EVENING = MIDNIGHT_OFFSET - 200
MORNING = MIDNIGHT_OFFSET + 100
NEXT_WEEK = 8 * DAY
LOADS = {
    1: [
        *(event(0), event(0), event(0, "b"), event(300), event(601)),
        *(event(100, product="LM"), event(200, product="LM")),
    ],
    2: [event(MORNING, user="u2"), event(200, user="u3"), event(5, user=None)],
    3: [event(450), event(EVENING, user="u2")],
    9: [event(NEXT_WEEK)],
}
BATCHES = {
    1: [event(0), event(0), event(601), event(5, "d"), event(DAY), event(None)],
    2: [event(0), event(300), event(DAY), event(DAY, product=None)],
    7: [event(450), event(6 * DAY, "z", user="x#y")],
}
JAN_1, JAN_2, JAN_3, JAN_7, JAN_8, JAN_9 = map(january, (1, 2, 3, 7, 8, 9))


def make_batches_df(spark, batches):
    batch_dfs = (
        make_events_df(spark, events).withColumn("batch_date", F.lit(january(day)))
        for day, events in batches.items()
    )
    return reduce(DataFrame.union, batch_dfs)


@pytest.fixture(scope="module")
def silver(spark):
    return reduce(
        DataFrame.union,
        (make_loaded_df(spark, events, day) for day, events in LOADS.items()),
    )


@pytest.fixture(scope="module")
def delivered(spark):
    return make_batches_df(spark, BATCHES)


def assert_rows_equal(result_df, *expected_rows):
    assert Counter(map(tuple, result_df.collect())) == Counter(expected_rows)


def second(seconds_after_noon):
    return NOON_EPOCH_SECONDS + seconds_after_noon


def time(seconds_after_noon):
    return event(seconds_after_noon).event_ts


def test_rejected_rows(delivered):
    assert_rows_equal(
        deliveries.get_rejected_rows(delivered),
        (*event(DAY), JAN_1, -1, "future"),
        (*event(None), JAN_1, None, "no_time"),
        (*event(450), JAN_7, 6, "too_late"),
    )


def test_redeliveries(delivered):
    history_df = deliveries.build_delivery_history(delivered)
    assert history_df.count() == 9
    assert_rows_equal(
        history_df.filter("n_rows > 1"),
        (*event(0), JAN_1, JAN_2, 2, 3),
        (*event(DAY), JAN_1, JAN_2, 2, 2),
    )
    assert_rows_equal(deliveries.count_redeliveries(delivered), (JAN_1, JAN_2, 2, 0.5))


def test_previously_rejected_event_is_not_counted_as_redelivery(delivered):
    assert_rows_equal(
        deliveries.load_accounting(delivered),
        (JAN_1, 6, 2, 0, 1, 1, 0, 2),
        (JAN_2, 4, 0, 1, 0, 0, 1, 2),
        (JAN_7, 2, 1, 0, 1, 0, 0, 0),
    )


def test_quality_report(spark, delivered):
    known_event_ids_df = spark.createDataFrame([("a",), ("d",)], "event_id string")
    assert_rows_equal(
        deliveries.build_quality_report(delivered, known_event_ids_df),
        (JAN_1, 6, 0, 0, 1, 0, 6, 0, 0),
        (JAN_2, 4, 0, 0, 0, 1, 4, 0, 0),
        (JAN_7, 2, 0, 0, 0, 0, 2, 1, 1),
    )


def test_completeness(delivered):
    assert_rows_equal(
        deliveries.compute_completeness(delivered),
        *[(JAN_1, 0, 3, 0.6), (JAN_1, 1, 1, 0.8), (JAN_1, 6, 1, 1)],
        *[(JAN_2, 0, 2, 1), (JAN_7, 0, 1, 1)],
    )


def test_volume_anomalies(delivered):
    assert_rows_equal(
        deliveries.detect_volume_anomalies(delivered),
        (JAN_1, 6, None, "no_baseline"),
        (JAN_2, 4, 6, "ok"),
        *((january(day), 0, 5, "missing") for day in (3, 4, 5, 6)),
        (JAN_7, 2, 5, "low"),
    )


def test_hot_keys_count_duplicates_and_break_ties_by_key(silver):
    hot_keys_df = deliveries.find_hot_keys(silver, n=2)
    assert_rows_equal(
        hot_keys_df.select("user_id", "product_code", "n_rows", "row_share"),
        ("u1", "KD", 7, 7 / 12),
        ("u1", "LM", 2, 2 / 12),
    )


def test_late_volume_forecast_extrapolates_from_earlier_dates(spark):
    batches = {
        1: [event(0), event(1)],
        2: [event(2), event(1), event(DAY), event(DAY + 1)],
        3: [
            event(DAY + 2),
            *(event(2 * DAY + n) for n in range(4)),
            event(2 * DAY, product="LM"),
        ],
    }
    assert_rows_equal(
        forecast_late_volume(make_batches_df(spark, batches), lookback_days=1),
        ("KD", JAN_3, 4, 6),
        ("LM", JAN_3, 1, None),
    )


def test_lookback_sensitivity(delivered):
    result_df = late_data.lookback_sensitivity(delivered, lookbacks=(0, 1, 6))
    assert_rows_equal(result_df, (0, 3, 3, 2), (1, 4, 3, 1), (6, 5, 2, 0))


def test_affected_dates(silver):
    result_df = late_data.find_affected_dates(silver, since=JAN_3)
    assert_rows_equal(result_df, (JAN_1, 2, 1, 6), (JAN_2, 0, 1, 0), (JAN_9, 1, 0, 0))


def test_usage_restatement(silver):
    assert_rows_equal(
        late_data.compute_usage_restatement(silver, since=JAN_3),
        (JAN_1, "KD", 3, 3, 300, 901),
        (JAN_2, "KD", 1, 0, 0, 0),
        (JAN_9, "KD", 0, 1, 0, 0),
    )


def test_midnight_splits(silver):
    expected = ("u2", "KD", second(EVENING), JAN_2, second(MORNING), 1)
    assert_rows_equal(late_data.find_midnight_splits(silver), expected)


def test_retired_ids(silver):
    assert_rows_equal(
        retired_ids.find_retired_sessions(silver),
        ("u1", "KD", second(601), JAN_3, second(0), second(0), 1),
        ("u2", "KD", second(MORNING), JAN_3, second(EVENING), second(EVENING), 1),
    )
    assert_rows_equal(
        retired_ids.compute_id_stability(silver, waits=(0, 1, 2)),
        *[("KD", 0, 5, 2, 0.4), ("KD", 1, 4, 1, 0.25), ("KD", 2, 3, 0, 0)],
        *(("LM", wait_days, 1, 0, 0) for wait_days in (0, 1, 2)),
    )


def test_daily_usage(silver):
    assert_rows_equal(
        usage.compute_daily_usage(silver),
        (JAN_1, "KD", 3, 3, 8, 901, 1 / 3),
        (JAN_1, "LM", 1, 1, 2, 100, 0),
        (JAN_9, "KD", 1, 1, 1, 0, 1),
    )


def test_weekly_rollup(silver):
    assert_rows_equal(
        usage.compute_weekly_rollup(silver),
        ("week_product", JAN_1, "KD", 3, 3, 901),
        ("week_product", JAN_1, "LM", 1, 1, 100),
        ("week_product", JAN_8, "KD", 1, 1, 0),
        ("week", JAN_1, None, 3, 4, 1001),
        ("week", JAN_8, None, 1, 1, 0),
        ("product", None, "KD", 3, 4, 901),
        ("product", None, "LM", 1, 1, 100),
        ("all", None, None, 3, 5, 1001),
    )


def test_peak_concurrency(silver):
    assert_rows_equal(
        usage.compute_peak_concurrency(silver),
        ("KD", JAN_1, 2, second(200)),
        ("KD", JAN_2, 1, second(MIDNIGHT_OFFSET)),
        ("KD", JAN_9, 1, second(NEXT_WEEK)),
        ("LM", JAN_1, 1, second(100)),
    )


def test_hourly_session_time(silver):
    assert_rows_equal(
        usage.compute_hourly_session_time(silver),
        ("KD", time(0), 601, 1, 1),
        ("KD", time(MIDNIGHT_OFFSET - 3600), 200, 1, 1),
        ("KD", time(MIDNIGHT_OFFSET), 100, 1, 1),
        ("LM", time(0), 100, 1, 1),
    )


def test_product_overlap_and_switches(silver):
    assert_rows_equal(usage.product_overlap(silver), ("KD", "LM", 1, 1, 101))
    assert_rows_equal(
        usage.count_product_switches(silver),
        ("KD", "LM", 1, 1, 1),
        ("LM", "KD", 1, 1, 1),
    )


def test_engagement(silver):
    assert_rows_equal(
        users.engagement(silver),
        ("u1", time(0), time(NEXT_WEEK), 2, 2, 3, 8, 701, "KD"),
        ("u2", time(EVENING), time(MORNING), 2, 1, 1, 2, 300, "KD"),
        ("u3", time(200), time(200), 1, 1, 1, 1, 0, "KD"),
    )


def test_rolling_active_users(silver):
    assert_rows_equal(
        users.count_rolling_active_users(silver),
        ("KD", JAN_1, 3, 3, 3, 1),
        ("KD", JAN_2, 1, 3, 3, 1 / 3),
        ("KD", JAN_9, 1, 1, 3, 1 / 3),
        ("LM", JAN_1, 1, 1, 1, 1),
    )


def test_retention(silver):
    assert_rows_equal(
        users.retention(silver),
        ("KD", JAN_1, 0, 3, 3, 1),
        ("KD", JAN_1, 1, 3, 1, 1 / 3),
        ("LM", JAN_1, 0, 1, 1, 1),
    )


def test_activity_streaks(silver):
    assert_rows_equal(
        users.find_activity_streaks(silver),
        ("u1", JAN_1, JAN_1, 1, 7, None),
        ("u1", JAN_9, JAN_9, 1, 1, 7),
        ("u2", JAN_1, JAN_2, 2, 2, None),
        ("u3", JAN_1, JAN_1, 1, 1, None),
    )
