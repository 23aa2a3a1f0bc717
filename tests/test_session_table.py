"""Tests for the session table (one row per session) and its change feed."""

import random

import pytest

from sessionmill import load_day
from sessionmill.plans.session_table import SessionTable
from sessionmill.sources.tables import Table
from tests.support import (
    DAY,
    MIDNIGHT_OFFSET,
    NOON_EPOCH_SECONDS,
    brute_force_sessions,
    deliver,
    event,
    january,
    make_loaded_df,
    to_epoch_seconds,
)

MERGED_SESSION = (MIDNIGHT_OFFSET - 250, MIDNIGHT_OFFSET + 250, 3)
INSERTED_SESSION = (3 * DAY, 3 * DAY, 1)


def to_relative_session(row):
    return (
        row.start_second - NOON_EPOCH_SECONDS,
        row.end_second - NOON_EPOCH_SECONDS,
        row.n_actions,
    )


def stored(table):
    return sorted(
        (row.end_date, to_relative_session(row))
        for row in table.sessions.read().collect()
    )


def assert_sessions_match_events(table, events):
    assert sorted(row[:5] for row in table.sessions.read().collect()) == sorted(
        (
            session[0].user_id,
            "KD",
            to_epoch_seconds(session[0].event_ts),
            to_epoch_seconds(session[-1].event_ts),
            len(session),
        )
        for session in brute_force_sessions(events, table.gap_seconds)
    )


@pytest.fixture
def silver(spark):
    first_batch = [
        event(MIDNIGHT_OFFSET - 250),
        event(MIDNIGHT_OFFSET + 250),
        event(MIDNIGHT_OFFSET + 250),
    ]
    late_batch = [
        event(MIDNIGHT_OFFSET),
        event(MIDNIGHT_OFFSET + 250),
        event(3 * DAY),
        event(None),
    ]
    return make_loaded_df(spark, first_batch, day=2).union(
        make_loaded_df(spark, late_batch, day=4)
    )


def test_merged_session_moves_to_new_end_date(warehouse, silver):
    table = SessionTable(warehouse)
    for day in (2, 4, 4, 3, 5):
        table.catch_up(silver, january(day))

    changes_df = table.changes.read()
    assert sorted(
        (row.change_type, to_relative_session(row)) for row in changes_df.collect()
    ) == [
        ("delete", (MIDNIGHT_OFFSET + 250, MIDNIGHT_OFFSET + 250, 1)),
        ("insert", INSERTED_SESSION),
        ("update", MERGED_SESSION),
    ]
    assert stored(table) == [
        (january(2), MERGED_SESSION),
        (january(4), INSERTED_SESSION),
    ]
    table.apply(changes_df)
    assert stored(table) == [
        (january(2), MERGED_SESSION),
        (january(4), INSERTED_SESSION),
    ]


def test_interrupted_update_is_completed_by_next_run(warehouse, silver, monkeypatch):
    table = SessionTable(warehouse)
    table.catch_up(silver, january(2))
    replace_partitions = Table.replace_partitions

    def fail_after_writing_sessions(target, df, *args):
        replace_partitions(target, df, *args)
        if target is table.sessions:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", fail_after_writing_sessions)
        table.catch_up(silver, january(4))
    table.catch_up(silver, january(5))
    assert stored(table) == [
        (january(2), MERGED_SESSION),
        (january(4), INSERTED_SESSION),
    ]


def test_out_of_order_updates_match_full_recompute(spark, warehouse):
    rng, gap = random.Random(0), 4 * 3600
    events = [event(rng.uniform(0, 6 * DAY), user=rng.choice("uv")) for _ in range(120)]
    table = SessionTable(warehouse, gap)
    for day, batch in enumerate([events[:50], events[40:100], events[100:]], start=1):
        warehouse.silver.append(make_loaded_df(spark, batch, day))
        table.catch_up(warehouse.silver.read(), january(day))

    assert_sessions_match_events(table, events)


def test_processes_backfills_and_reruns_with_wider_date_range(landing, warehouse):
    table = SessionTable(warehouse)
    outside_lookback = event(-9 * DAY)
    batches = {
        1: [event(0), event(MIDNIGHT_OFFSET - 100)],
        2: [event(300), event(0), event(MIDNIGHT_OFFSET + 200), outside_lookback],
        3: [event(600), event(MIDNIGHT_OFFSET + 501)],
        4: [event(3 * DAY)],
    }
    for day in (1, 3, 2, 4):
        deliver(landing, day, batches[day])
        load_day(landing, warehouse, january(day))
        table.catch_up(warehouse.silver.read(), january(day))
    all_events = [row for events in batches.values() for row in events]
    assert_sessions_match_events(table, set(all_events) - {outside_lookback})

    load_day(landing, warehouse, january(2), start_date=january(-20))
    table.catch_up(warehouse.silver.read(), january(2))
    assert_sessions_match_events(table, all_events)
    assert {row.update_no for row in table.changes.read().collect()} == {1, 2, 3, 4}


def test_modified_load_is_reprocessed(spark, warehouse):
    table = SessionTable(warehouse)
    for times in ([100, 400, 700, 5000, 9000], [0, 100, 700, 9000, 9001]):
        table.catch_up(make_loaded_df(spark, map(event, times)), january(1))
        assert_sessions_match_events(table, map(event, times))
    changes = table.changes.read().collect()
    assert sorted(
        (to_relative_session(row), row.change_type, row.merged_into) for row in changes
    ) == [
        ((0, 100, 2), "insert", None),
        ((100, 700, 3), "delete", NOON_EPOCH_SECONDS),
        ((700, 700, 1), "insert", None),
        ((5000, 5000, 1), "delete", None),
        ((9000, 9001, 2), "update", None),
    ]
