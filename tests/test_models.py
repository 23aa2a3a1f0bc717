"""Evaluate models on held-out data or on synthetic accounts with known labels."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionmill.models.automation import score_accounts
from sessionmill.models.next_action import NextActionModel
from sessionmill.models.pause_mixture import fit_pause_mixture
from sessionmill.models.returning_users import score_returning_users
from sessionmill.models.segments import segment_users
from sessionmill.queries import models
from sessionmill.queries.common_sql import (
    EVENT_KEY,
    LATEST_INGEST_DATE,
    SESSION_ID_COLUMNS,
    SILVER_SESSIONS,
)
from sessionmill.sources.snapshot import Snapshot
from tests.support import (
    DAY,
    MIDNIGHT_OFFSET,
    assert_matches_sql,
    event,
    january,
    make_loaded_df,
    fetch_sql_rows,
)

CUTOFF = f"({LATEST_INGEST_DATE} - 6)"


def compute_roc_auc(scores, labels):
    positive = scores[labels][:, np.newaxis]
    negative = scores[~labels]
    return ((positive > negative) + (positive == negative) / 2).mean()


def test_segments_are_compact_and_ordered_by_activity(spark, medium_dir):
    result_df = models.user_segments(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("segment"),
        medium_dir,
        f"""WITH {SILVER_SESSIONS}
        FROM (SELECT user_id, count(DISTINCT event_date) AS active_days FROM actions GROUP BY ALL)
        JOIN (SELECT user_id, count(*) AS n_sessions, avg(length_seconds) AS mean_seconds
              FROM sessions GROUP BY ALL) USING (user_id)""",
    )
    users = np.array([row[1:] for row in result_df.collect()])
    features, segments = np.log1p(users[:, :3]), users[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_segments = (
        ((features[:, np.newaxis] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_segments == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert list(centroids.sum(axis=1).argsort()) == [0, 1, 2, 3]


@pytest.mark.parametrize("n_users", [1, 3])
def test_identical_users_share_one_segment(spark, n_users):
    silver_df = make_loaded_df(
        spark, [event(0, user=user) for user in (*"uvw"[:n_users], None)]
    )
    assert [row.segment for row in segment_users(silver_df).collect()] == [0] * n_users


def test_return_score_auc_meets_active_days_baseline(spark, medium_dir):
    result_df = models.user_return_model(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("return_score"),
        medium_dir,
        f"""WITH {SILVER_SESSIONS}
        SELECT user_id,
               count(DISTINCT event_date) FILTER ({CUTOFF} - event_date BETWEEN 1 AND 28)
               AS active_days, bool_or(event_date - {CUTOFF} BETWEEN 0 AND 6) AS returned
        FROM actions GROUP BY user_id HAVING active_days > 0""",
    )
    users_pdf = result_df.toPandas()
    scores = users_pdf.return_score.to_numpy()
    labels = users_pdf.returned.to_numpy()
    assert ((scores > 0) & (scores < 1)).all()
    baseline_auc = compute_roc_auc(users_pdf.active_days.to_numpy(), labels)
    assert compute_roc_auc(scores, labels) >= baseline_auc - 0.01
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.1)


def test_return_scores_ignore_actions_on_or_after_cutoff(spark, medium_dir):
    silver_df = Snapshot(spark, medium_dir).silver
    cutoff = dt.date(2024, 2, 20)
    full_data_scores, pre_cutoff_scores = (
        dict(
            score_returning_users(df, cutoff)
            .select("user_id", "return_score")
            .collect()
        )
        for df in (silver_df, silver_df.where(F.col("event_date") < cutoff))
    )
    assert full_data_scores == pytest.approx(pre_cutoff_scores, abs=1e-12)


def test_return_scores_without_training_data(spark):
    silver_df = make_loaded_df(
        spark, [event(0), event(DAY), event(DAY, user="u2"), event(None)]
    )
    scores = dict(
        score_returning_users(silver_df, january(3))
        .select("user_id", "return_score")
        .collect()
    )
    assert 1 > scores["u1"] > scores["u2"] > 0


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_next_action_accuracy_meets_most_frequent_successor_baseline(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    transitions = fetch_sql_rows(
        folder,
        f"""WITH {SILVER_SESSIONS}
        SELECT event_date >= {CUTOFF}, {EVENT_KEY},
               lead(event_id, 1, 'end') OVER (PARTITION BY {SESSION_ID_COLUMNS} ORDER BY event_ts, event_id)
        FROM labelled""",
    )
    successor_counts = defaultdict(Counter)
    for is_held_out, _, event_id, _, _, next_step in transitions:
        successor_counts[event_id][next_step] += not is_held_out

    predictions = models.next_action_model(spark, folder).collect()
    assert Counter(row[:5] for row in predictions) == Counter(
        row[1:] for row in transitions if row[0]
    )
    n_correct = sum(row.next_step == row.predicted_step for row in predictions)
    n_baseline_correct = sum(
        row.next_step == successor_counts[row.event_id].most_common(1)[0][0]
        for row in predictions
    )
    assert n_correct >= n_baseline_correct - 0.01 * len(predictions)


def test_next_action_uses_previous_action_and_handles_unseen_types(spark):
    train_events = [event(n, "abac"[n % 4]) for n in range(400)]
    held_out_events = [event(DAY + n, event_id) for n, event_id in enumerate("bacabx")]
    silver_df = make_loaded_df(spark, train_events + held_out_events)
    predictions_df = NextActionModel.train(silver_df, before=january(2)).predict(
        silver_df, since=january(2)
    )
    sorted_predictions = predictions_df.orderBy("event_ts").collect()
    assert "".join(row.predicted_step for row in sorted_predictions) == "acabaa"


def test_next_action_avoids_leakage_from_session_spanning_cutoff(spark):
    silver_df = make_loaded_df(
        spark,
        [
            event(MIDNIGHT_OFFSET - 1),
            event(MIDNIGHT_OFFSET, "b"),
            event(MIDNIGHT_OFFSET + 1),
        ],
    )
    predictions_df = NextActionModel.train(silver_df, before=january(2)).predict(
        silver_df, since=january(2)
    )
    assert [row.predicted_step for row in predictions_df.collect()] == ["end", "end"]


def test_mixture_recovers_known_components(spark):
    rng = np.random.default_rng(0)
    log_gaps = np.concatenate([rng.normal(4, 0.5, 3000), rng.normal(11, 1, 1000)])
    offsets = np.exp(rng.permutation(log_gaps)).round().cumsum()
    constant_gap_events = [event(n, product="LM") for n in range(101)]
    too_few_events = [event(n, product="QX") for n in range(100)]
    fits_df = fit_pause_mixture(
        make_loaded_df(
            spark, [*map(event, offsets), *constant_gap_events, *too_few_events]
        )
    )
    assert {row[0]: row[1:] for row in fits_df.collect()} == {
        "KD": pytest.approx((3999, 0.75, 4, 0.25, 11, 1), abs=0.1),
        "LM": pytest.approx((100, 1, 0, 0.01, 0, 0.01)),
    }


def test_flags_periodic_and_always_active_accounts_but_not_humans(spark):
    rng = random.Random(0)

    def generate_activity(user, start, hours, max_gap_seconds):
        offset = start
        while offset < start + hours * 3600:
            yield event(offset, user=user)
            offset += min(rng.lognormvariate(4, 1.3), rng.uniform(1, max_gap_seconds))

    events = [event(60 * n + rng.randint(-2, 2), user="fast timer") for n in range(200)]
    events += [event(3 * 3600 * n, user="slow timer") for n in range(200)]
    events += generate_activity("never stops", 0, 30, 300)
    events += [
        row
        for day in range(5)
        for row in generate_activity("busy person", day * DAY, 10, 9000)
    ]
    events += [event(n * 60, user="brief visit") for n in range(4)] * 50 + [
        event(0, user=None)
    ]

    scores = score_accounts(make_loaded_df(spark, events)).collect()
    assert {row.user_id: row.is_automated for row in scores} == {
        "fast timer": True,
        "slow timer": True,
        "never stops": True,
        "busy person": False,
        "brief visit": False,
    }
    assert all(0 <= row.automation_score <= 1 for row in scores)


def test_all_users_are_scored_and_user_with_longest_session_ranks_highest(
    spark, medium_dir
):
    scores = models.automated_account_detection(spark, medium_dir).collect()
    max_duration_by_user = dict(
        fetch_sql_rows(
            medium_dir,
            f"WITH {SILVER_SESSIONS} "
            "SELECT user_id, max(length_seconds) FROM sessions GROUP BY ALL",
        )
    )
    assert sorted(row.user_id for row in scores) == sorted(max_duration_by_user)
    top_account = max(scores, key=lambda row: row.automation_score)
    assert top_account.user_id == max(
        max_duration_by_user, key=max_duration_by_user.get
    )
    assert sum(row.is_automated for row in scores) <= 0.02 * len(scores)
