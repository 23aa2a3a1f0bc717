"""Tests that sketch estimates and samples stay within their error bounds against exact counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionmill.queries import sketches
from sessionmill.queries.common_sql import EVENT_KEY, SILVER_SESSIONS
from sessionmill.queries.usage import user_sample
from sessionmill.queries.usage_sql import ROLLING_ACTIVE_USERS
from sessionmill.reports.users import sample_users
from sessionmill.sketches.active_users import ActiveUserSketches
from sessionmill.sketches.estimates import find_heavy_hitters
from sessionmill.sketches.key_filter import build_bloom_filter, probe_bloom_filter
from tests.support import event, january, make_loaded_df, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_numbered_events(spark, start, end):
    return spark.range(start, end).selectExpr(
        "CAST(id AS STRING) AS user_id",
        "'a' AS event_id",
        "TIMESTAMP_NTZ '2024-01-01' AS event_ts",
        "CAST(NULL AS STRING) AS product_code",
    )


def test_layer_estimates(spark, folder):
    tables = {
        "landing": "landing_events",
        "bronze": "bronze_events",
        "silver": "silver_actions",
    }
    estimates = sketches.approx_layer_audit(spark, folder).collect()
    assert [row.layer for row in estimates] == list(tables)
    for row in estimates:
        [(n_rows, n_keys, n_users)] = fetch_sql_rows(
            folder,
            f"SELECT count(*), count(DISTINCT ({EVENT_KEY})), count(DISTINCT user_id) "
            f"FROM {tables[row.layer]}",
        )
        assert row.n_rows == n_rows
        assert (row.approx_keys, row.approx_users) == pytest.approx(
            (n_keys, n_users), rel=0.03
        )


def test_active_user_estimates(spark, folder):
    exact_counts = {
        row[:2]: row[2:5] for row in fetch_sql_rows(folder, ROLLING_ACTIVE_USERS)
    }
    estimates = sketches.approx_active_users(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.03)


def test_adding_users_to_sketch_is_idempotent(spark, warehouse):
    daily_sketches = ActiveUserSketches(warehouse)
    for users in (["", "u1"], ["u1", "u2"], ["u1", "u2"]):
        daily_sketches.add(
            make_loaded_df(spark, [event(0, user=user) for user in users])
        )
    assert daily_sketches.rolling([1]).collect() == [("KD", january(1), 3)]


def test_gap_quantiles_are_within_rank_error(spark, folder):
    gaps_by_product = dict(
        fetch_sql_rows(
            folder,
            f"WITH {SILVER_SESSIONS} "
            "SELECT product_code, list(pause) FROM labelled WHERE pause IS NOT NULL GROUP BY ALL",
        )
    )
    quantiles = sketches.approx_gap_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(gaps_by_product)
    for product, pct, n_gaps, value in quantiles:
        gaps = gaps_by_product[product]
        assert n_gaps == len(gaps)
        assert value in gaps
        assert 100 * sum(gap <= value for gap in gaps) / n_gaps >= pct - 0.1
        assert 100 * sum(gap < value for gap in gaps) / n_gaps <= pct + 0.1


def assert_heavy_hitters_found(estimates, exact_counts):
    n_rows = sum(exact_counts.values())
    assert {user for user, n in exact_counts.items() if n >= 0.005 * n_rows} <= set(
        estimates
    )
    for user, estimate in estimates.items():
        assert exact_counts[user] >= 0.003 * n_rows
        assert abs(estimate - exact_counts[user]) <= 0.001 * n_rows


def test_heavy_users(spark, folder):
    exact_counts = fetch_sql_rows(
        folder,
        "SELECT user_id, count(*) FROM landing_events WHERE user_id NOT NULL GROUP BY ALL",
    )
    estimates = sketches.approx_heavy_users(spark, folder).collect()
    assert_heavy_hitters_found(dict(estimates), dict(exact_counts))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    user = (
        F.when(bucket < 330, "shared")
        .when(bucket < 335, "just heavy")
        .when(bucket < 337, "light")
    )
    df = spark.range(400_000).select(
        user.otherwise(F.col("id").cast("string")).alias("user_id")
    )
    exact_counts = Counter(df.toArrow()["user_id"].to_pylist())
    assert_heavy_hitters_found(dict(find_heavy_hitters(df).collect()), exact_counts)


def test_redelivery_screen_has_no_false_negatives(spark, folder):
    stored_keys = set(fetch_sql_rows(folder, f"SELECT {EVENT_KEY} FROM bronze_events"))
    delivered_keys = fetch_sql_rows(
        folder, f"SELECT DISTINCT {EVENT_KEY} FROM landing_events"
    )
    screened_rows = sketches.approx_redelivery_screen(spark, folder).collect()
    assert Counter(row[:4] for row in screened_rows) == Counter(delivered_keys)
    assert all(row.maybe_stored for row in screened_rows if row[:4] in stored_keys)
    false_positive_flags = [
        row.maybe_stored for row in screened_rows if row[:4] not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    n_keys = 200_000
    bloom_filter = build_bloom_filter(make_numbered_events(spark, 0, n_keys))
    assert bloom_filter.count() * 8 * len(bloom_filter.columns) < 2 * n_keys
    absent_keys_df = probe_bloom_filter(
        make_numbered_events(spark, n_keys, 2 * n_keys), bloom_filter
    )
    assert absent_keys_df.filter("maybe_stored").count() < 0.006 * n_keys


def test_sample_includes_all_events_and_sessions_of_sampled_users(spark, medium_dir):
    all_rows = fetch_sql_rows(
        medium_dir,
        f"WITH {SILVER_SESSIONS} SELECT {EVENT_KEY}, session_uid FROM labelled",
    )
    sample = user_sample(spark, medium_dir).collect()
    sampled_users = {row.user_id for row in sample}
    n_users = len({row[0] for row in all_rows})
    assert abs(len(sampled_users) - n_users / 10) <= math.sqrt(n_users)
    assert Counter(sample) == Counter(
        row for row in all_rows if row[0] in sampled_users
    )


def test_user_sampling_is_independent_of_other_rows(spark):
    small_sample, large_sample = (
        {
            int(row.user_id)
            for row in sample_users(make_numbered_events(spark, 0, n)).collect()
        }
        for n in (1_000, 50_000)
    )
    assert small_sample == {user for user in large_sample if user < 1_000}
    assert len(large_sample) == pytest.approx(5_000, rel=0.05)
