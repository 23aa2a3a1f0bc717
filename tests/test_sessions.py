"""Tests for the sessionization rule and the operators that apply it."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionmill import sessionize
from sessionmill.functions.times import epoch_micros, epoch_second, epoch_to_timestamp
from sessionmill.operators.sequences import attach_to_sessions, with_neighbours
from sessionmill.reports.paths import funnel
from tests.support import (
    EPOCH,
    MIDNIGHT_OFFSET,
    NOON_EPOCH_SECONDS,
    Event,
    brute_force_session_ids,
    brute_force_sessions,
    event,
    make_events_df,
    collect_session_ids,
    to_epoch_seconds,
    collect_session_starts,
)

# Timestamps around the Unix epoch exercise flooring and time bucketing on both sides of zero.
EVENTS = st.lists(
    st.builds(
        Event,
        st.sampled_from(["u1", "u2"]),
        st.sampled_from("abc"),
        st.integers(-120, 120).map(
            lambda half_seconds: EPOCH + dt.timedelta(seconds=half_seconds / 2)
        ),
        st.just("KD"),
    ),
    min_size=20,
    max_size=80,
    unique=True,
)
GAPS = st.sampled_from([0, 1, 2, 5, 30])
hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.mark.parametrize(
    ("times", "starts"),
    [
        pytest.param([0, 300, 601], [0, 0, 601], id="only a pause above the gap cuts"),
        pytest.param([0, 300.9], [0, 0], id="times are floored first"),
        pytest.param([0.9, 301], [0, 301], id="flooring can also widen a pause"),
        pytest.param([0, 240, 480, 720], [0, 0, 0, 0], id="no length limit"),
        pytest.param(
            [MIDNIGHT_OFFSET - 1, MIDNIGHT_OFFSET + 1],
            [MIDNIGHT_OFFSET - 1] * 2,
            id="across midnight",
        ),
    ],
)
def test_session_starts(spark, times, starts):
    sessionized_df = sessionize(make_events_df(spark, map(event, times)))
    assert collect_session_starts(sessionized_df) == list(zip(times, starts))


def test_sessions_are_scoped_to_user_and_product(spark):
    events = [event(0), event(500), event(250, user="u2"), event(260, product="LM")]
    assert [
        uid for _, uid in collect_session_ids(sessionize(make_events_df(spark, events)))
    ] == [
        f"u1#KD#{NOON_EPOCH_SECONDS}",
        f"u1#LM#{NOON_EPOCH_SECONDS + 260}",
        f"u1#KD#{NOON_EPOCH_SECONDS + 500}",
        f"u2#KD#{NOON_EPOCH_SECONDS + 250}",
    ]


def test_duplicates_and_timestamp_ties_are_preserved_in_same_session(spark):
    events = [event(0), event(0, "b"), event(400), event(400), event(400, "c")]
    assert (
        collect_session_starts(sessionize(make_events_df(spark, events)))
        == [(0, 0)] * 2 + [(400, 400)] * 3
    )


def test_null_key_or_timestamp_yields_null_session_id(spark):
    events = [event(0, user=None), event(0, product=None), event(None)]
    sessionized_df = sessionize(make_events_df(spark, events))
    assert [row.session_uid for row in sessionized_df.collect()] == [None] * 3


def test_rejects_negative_gap(spark):
    with pytest.raises(ValueError, match="gap_seconds"):
        sessionize(make_events_df(spark, []), gap_seconds=-1)


def test_epoch_conversions_ignore_session_time_zone(spark, with_settings):
    with_settings({"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 999_999),
        dt.datetime(1970, 1, 1, 0, 0, 0, 1),
        dt.datetime(1601, 1, 1, 0, 0, 1, 500_000),
        dt.datetime(2024, 3, 10, 2, 30, 0, 700_000),
        dt.datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    converted_df = make_events_df(
        spark, [Event("u1", "a", ts, "KD") for ts in timestamps]
    ).select(
        epoch_second("event_ts").alias("second"),
        epoch_micros("event_ts").alias("micros"),
        epoch_to_timestamp(epoch_second("event_ts")).alias("whole"),
    )
    assert converted_df.toArrow().to_pydict() == {
        "second": [to_epoch_seconds(ts) for ts in timestamps],
        "micros": [(ts - EPOCH) // dt.timedelta(microseconds=1) for ts in timestamps],
        "whole": [ts.replace(microsecond=0) for ts in timestamps],
    }


@hypothesis_settings
@given(EVENTS, GAPS)
def test_session_ids_match_brute_force(spark, events, gap):
    assert collect_session_ids(
        sessionize(make_events_df(spark, events), gap)
    ) == brute_force_session_ids(events, gap)


@hypothesis_settings
@given(EVENTS, GAPS)
def test_neighbours_cross_time_buckets_but_not_session_boundaries(spark, events, gap):
    expected = {}
    for session in brute_force_sessions(events, gap):
        event_ids = [row.event_id for row in session] + [None] * 3
        for position, row in enumerate(session):
            expected[row] = (
                event_ids[position - 1],
                event_ids[position + 1 : position + 4],
            )

    actual = {}
    for row in with_neighbours(make_events_df(spark, events), 3, gap).collect():
        is_same_session = row.pause_seconds is not None and row.pause_seconds <= gap
        actual[Event(*row[:4])] = (
            row.previous_event_id if is_same_session else None,
            row.next_event_ids,
        )
    assert actual == expected


@hypothesis_settings
@given(EVENTS, GAPS, st.sampled_from(["ab", "aaa", "cabc"]))
def test_funnel_supports_arbitrary_steps(spark, events, gap, steps):
    depths = []
    for session in brute_force_sessions(events, gap):
        depth, last_step_ts = 0, dt.datetime.min
        for row in session:
            if steps[depth : depth + 1] == row.event_id and row.event_ts > last_step_ts:
                depth, last_step_ts = depth + 1, row.event_ts
        depths.append(depth)
    expected = [
        sum(depth >= step for depth in depths) for step in range(len(steps) + 1)
    ]
    assert list(funnel(make_events_df(spark, events), steps, gap).first()) == [
        "KD",
        *expected,
    ]


def test_neighbours_when_gap_exceeds_sort_bucket_width(spark):
    events = [event(1000 * n, event_id) for n, event_id in enumerate("abc")] + [
        event(9000)
    ]
    neighbours_df = with_neighbours(
        make_events_df(spark, events), 2, gap_seconds=1800
    ).orderBy("event_ts")
    assert [
        (row.start_second - NOON_EPOCH_SECONDS, row.next_event_ids)
        for row in neighbours_df.collect()
    ] == [
        (0, ["b", "c"]),
        (0, ["c", None]),
        (0, [None, None]),
        (9000, [None, None]),
    ]


def test_background_events_attach_to_the_latest_action_within_the_gap(spark):
    actions_df = make_events_df(spark, [event(0.7), event(200), event(1000)])
    times = [-1, 0.1, 199, 500.9, 501, 1000]
    background_df = make_events_df(spark, [event(time, "d") for time in times])
    attached_df = attach_to_sessions(background_df, actions_df).orderBy("event_ts")
    first_uid, second_uid = (
        f"u1#KD#{NOON_EPOCH_SECONDS}",
        f"u1#KD#{NOON_EPOCH_SECONDS + 1000}",
    )
    assert [row[4:] for row in attached_df.collect()] == [
        (None, None),
        (first_uid, 0),
        (first_uid, 199),
        (first_uid, 300),
        (None, None),
        (second_uid, 0),
    ]
