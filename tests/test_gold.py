"""Tests for late-arriving actions in gold (replace and append modes) and for gold audits."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sessionmill import load_gold, rebuild_gold
from sessionmill.plans.maintenance import remove_stale_session_ids
from sessionmill.plans.settings import SettingsMismatchError
from sessionmill.reports.append_history import AppendHistory
from sessionmill.reports.gold import look_up_session, profile_gold, stale_rows
from sessionmill.reports.warehouse_audit import read_stored_session
from sessionmill.sources.tables import Table
from tests.support import (
    DAY,
    MIDNIGHT_OFFSET,
    NOON_EPOCH_SECONDS,
    Event,
    brute_force_session_ids,
    list_data_files,
    event,
    collect_session_ids,
    january,
    make_loaded_df,
    collect_session_starts,
)

SEVEN_DAY_SESSION = [event(offset) for offset in range(0, 7 * DAY, 300)]


@pytest.mark.parametrize(
    ("mode", "stored", "late", "expected"),
    [
        ("replace", [0, 500], [250], [(0, 0), (250, 0), (500, 0)]),
        ("append", [0, 500], [250], [(0, 0), (250, 0), (500, 0), (500, 500)]),
        ("replace", [100], [0], [(0, 0), (100, 0)]),
        ("append", [100], [0], [(0, 0), (100, 0), (100, 100)]),
    ],
)
def test_late_action_merges_or_extends_sessions(
    spark, warehouse, mode, stored, late, expected
):
    load_gold(make_loaded_df(spark, map(event, stored)), warehouse, mode=mode)
    load_gold(make_loaded_df(spark, map(event, late), day=2), warehouse, mode=mode)
    assert collect_session_starts(warehouse.gold.read()) == expected

    files_before = list_data_files(warehouse.gold)
    load_gold(make_loaded_df(spark, map(event, late), day=3), warehouse, mode=mode)
    assert list_data_files(warehouse.gold) == files_before


@pytest.mark.parametrize(("mode", "cut"), [("replace", False), ("append", True)])
def test_date_range_starting_mid_session(spark, warehouse, mode, cut):
    evening = MIDNIGHT_OFFSET - 120
    morning = MIDNIGHT_OFFSET + 60
    silver_df = make_loaded_df(spark, [event(evening), event(morning)])
    load_gold(silver_df, warehouse, january(1), january(2), mode=mode)
    load_gold(silver_df, warehouse, january(2), january(2), mode=mode)
    full_session = [(evening, evening), (morning, evening)]
    assert (
        collect_session_starts(warehouse.gold.read())
        == full_session + [(morning, morning)] * cut
    )


def test_relabelling_covers_whole_session_and_skips_unaffected_partitions(
    spark, warehouse
):
    other_events = [event(-DAY), event(9 * DAY), event(2 * DAY, user="u2")]
    load_gold(make_loaded_df(spark, SEVEN_DAY_SESSION + other_events), warehouse)
    unaffected_files = {
        path
        for path in list_data_files(warehouse.gold)
        if "12-31" in path or "01-10" in path
    }

    load_gold(make_loaded_df(spark, [event(-10)]), warehouse)
    all_events = [*SEVEN_DAY_SESSION, *other_events, event(-10)]
    assert collect_session_ids(warehouse.gold.read()) == brute_force_session_ids(
        all_events
    )
    assert len(unaffected_files) == 2
    assert unaffected_files <= list_data_files(warehouse.gold)


def test_extending_long_session_does_not_rewrite_files(spark, warehouse):
    load_gold(make_loaded_df(spark, SEVEN_DAY_SESSION), warehouse)
    files_before = list_data_files(warehouse.gold)
    load_gold(make_loaded_df(spark, [event(7 * DAY)]), warehouse)
    assert collect_session_starts(warehouse.gold.read())[-1] == (7 * DAY, 0)
    assert files_before < list_data_files(warehouse.gold)


def test_merge_recovers_from_partial_partition_overwrite(spark, warehouse, monkeypatch):
    load_gold(make_loaded_df(spark, SEVEN_DAY_SESSION), warehouse)
    late_df = make_loaded_df(spark, [event(-10)])
    original_replace_partitions = Table.replace_partitions

    def replace_some_partitions_then_fail(table, df, sizes):
        original_replace_partitions(
            table, df.filter(F.dayofmonth("event_date").isin(1, 2, 3, 6)), sizes
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", replace_some_partitions_then_fail)
        load_gold(late_df, warehouse)
    load_gold(late_df, warehouse)
    assert collect_session_ids(warehouse.gold.read()) == brute_force_session_ids(
        [*SEVEN_DAY_SESSION, event(-10)]
    )


@pytest.mark.parametrize(("gap", "days"), [(6 * 3600, 8), (2 * DAY + 1, 60)])
def test_session_ids_are_independent_of_arrival_order(spark, warehouse, gap, days):
    rng = random.Random(gap)
    events = [
        event(rng.uniform(0, days * DAY), user=rng.choice("uv")) for _ in range(120)
    ]
    batches = [events[:60], events[50:116], events[116:118], events[118:]]
    for batch in batches:
        load_gold(make_loaded_df(spark, batch), warehouse, gap_seconds=gap)
    assert collect_session_ids(warehouse.gold.read()) == brute_force_session_ids(
        events, gap
    )


def test_handles_min_and_max_timestamps(spark, warehouse):
    minute = dt.timedelta(minutes=1)
    late_events = [
        Event("u1", "a", ts, "KD") for ts in (dt.datetime.min, dt.datetime.max - minute)
    ]
    stored_events = [
        row._replace(event_ts=row.event_ts + minute) for row in late_events
    ]
    for batch in (stored_events, late_events, late_events):
        load_gold(make_loaded_df(spark, batch), warehouse)
    session_ids = [
        row.session_uid for row in warehouse.gold.read().select("session_uid").collect()
    ]
    assert sorted(session_ids) == sorted(
        uid for _, uid in brute_force_session_ids(stored_events + late_events)
    )


def test_rebuild_overwrites_all_existing_rows(spark, warehouse):
    load_gold(make_loaded_df(spark, [event(0), event(5 * DAY)]), warehouse)
    events = [
        event(0),
        event(100, "d"),
        event(1900, "d"),
        event(2000, "e"),
        event(3701, "d"),
    ]
    rebuild_gold(
        make_loaded_df(spark, events), warehouse, actions=["d"], gap_seconds=1800
    )
    assert collect_session_starts(warehouse.gold.read()) == [
        (100, 100),
        (1900, 100),
        (3701, 3701),
    ]


def test_rebuild_write_failure_preserves_existing_gold(spark, warehouse, monkeypatch):
    silver_df = make_loaded_df(spark, [event(0), event(1000)])
    load_gold(silver_df, warehouse)
    original_write = Table._write

    def write_with_failing_tasks(table, df, sizes, mode, **_):
        failing_df = df.withColumn("event_id", F.raise_error("made-up failure"))
        original_write(table, failing_df, sizes, mode, shuffle=False)

    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="made-up"
    ):
        patch.setattr(Table, "_write", write_with_failing_tasks)
        rebuild_gold(silver_df, warehouse, gap_seconds=1800)
    load_gold(make_loaded_df(spark, [event(1)]), warehouse)
    assert collect_session_starts(warehouse.gold.read()) == [
        (0, 0),
        (1, 0),
        (1000, 1000),
    ]


def test_gold_rejects_loads_with_mismatched_settings(spark, warehouse):
    rebuild_gold(
        make_loaded_df(spark, [event(0), event(1000)]), warehouse, gap_seconds=1800
    )
    late_df = make_loaded_df(spark, [event(2000)])
    with pytest.raises(SettingsMismatchError, match="gap_seconds=1800"):
        load_gold(late_df, warehouse)
    load_gold(late_df, warehouse, gap_seconds=1800, mode="append")
    with pytest.raises(SettingsMismatchError, match="mode='append'"):
        load_gold(late_df, warehouse, gap_seconds=1800)
    remove_stale_session_ids(warehouse.gold, 1800)
    load_gold(late_df, warehouse, gap_seconds=1800)
    assert collect_session_starts(warehouse.gold.read()) == [
        (0, 0),
        (1000, 0),
        (2000, 0),
    ]


def test_rejects_unknown_mode(spark, warehouse):
    with pytest.raises(ValueError, match="mode"):
        load_gold(make_loaded_df(spark, []), warehouse, mode="upsert")


def test_append_history_matches_audits_of_actual_runs(spark, warehouse):
    rng = random.Random(1)
    for day in (2, 3, 4):
        offsets = [
            n * DAY + MIDNIGHT_OFFSET + rng.randint(-900, 900)
            for n in range(3)
            for _ in range(4)
        ]
        warehouse.silver.append(make_loaded_df(spark, map(event, offsets), day))
        load_gold(
            warehouse.silver.read(),
            warehouse,
            january(day - 1),
            january(day),
            mode="append",
        )

    gold_df = warehouse.gold.read()
    history = AppendHistory(warehouse.silver.read(), lookback_days=1)
    profile = profile_gold(gold_df).first()
    assert profile.n_multi_id_actions > 0
    assert history.profile().first() == profile
    assert Counter(history.stale_rows().collect()) == Counter(
        stale_rows(gold_df).collect()
    )


def test_removing_stale_ids_rewrites_only_affected_partitions(spark, warehouse):
    evening = MIDNIGHT_OFFSET - 1
    morning = MIDNIGHT_OFFSET + 1
    for offsets in ([morning, 3 * DAY], [evening], [3 * DAY - 5]):
        load_gold(make_loaded_df(spark, map(event, offsets)), warehouse, mode="append")
    assert remove_stale_session_ids(warehouse.gold) == {january(2), january(4)}
    assert collect_session_starts(warehouse.gold.read()) == [
        (evening, evening),
        (morning, evening),
        (3 * DAY - 5, 3 * DAY - 5),
        (3 * DAY, 3 * DAY - 5),
    ]
    assert remove_stale_session_ids(warehouse.gold) == set()


def test_look_up_session(spark, warehouse):
    offsets = [-DAY, MIDNIGHT_OFFSET - 0.5, MIDNIGHT_OFFSET + 1]
    load_gold(make_loaded_df(spark, map(event, offsets)), warehouse)
    gold_df = warehouse.gold.read()
    session_df = look_up_session(
        gold_df, f"u1#KD#{NOON_EPOCH_SECONDS + MIDNIGHT_OFFSET - 1}"
    )
    assert (
        sorted(
            row.epoch_micros / 1e6 - NOON_EPOCH_SECONDS for row in session_df.collect()
        )
        == offsets[1:]
    )
    for unknown_id in ("u1#KD#5", "no such id", f"u1#KD#{2**62}", None):
        assert look_up_session(gold_df, unknown_id).count() == 0
        assert read_stored_session(warehouse, unknown_id).count() == 0


@pytest.mark.parametrize(
    ("gap_seconds", "days", "n_dates_read"), [(300, [1], 2), (2 * DAY, [1, 3, 5], 8)]
)
def test_read_stored_session_prunes_partitions(
    spark, warehouse, gap_seconds, days, n_dates_read
):
    other_events = [event(day * DAY, user="other") for day in range(12)]
    silver_df = make_loaded_df(
        spark, [*other_events, *(event(day * DAY) for day in days)]
    )
    load_gold(silver_df, warehouse, gap_seconds=gap_seconds)
    session_df = read_stored_session(warehouse, f"u1#KD#{NOON_EPOCH_SECONDS + DAY}")
    assert (
        sorted(
            (row.epoch_micros / 1e6 - NOON_EPOCH_SECONDS) / DAY
            for row in session_df.collect()
        )
        == days
    )
    assert len(session_df.inputFiles()) == n_dates_read
