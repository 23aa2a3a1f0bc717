"""Test that expiry, erasure and rollback delete only target rows and skip other partitions."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sessionmill import load_gold
from sessionmill.plans.removal import (
    find_dormant_users,
    erase_users,
    expire_bronze,
    roll_back_load,
)
from sessionmill.plans.session_table import SessionTable
from sessionmill.sources.tables import Table
from tests.support import (
    DAY,
    MIDNIGHT_OFFSET,
    Event,
    brute_force_session_ids,
    list_data_files,
    event,
    collect_session_ids,
    january,
    make_loaded_df,
    collect_session_starts,
)


def populate_warehouse(spark, warehouse, loads, **options):
    for day, events in loads.items():
        warehouse.bronze.append(make_loaded_df(spark, events, day))
        warehouse.silver.append(make_loaded_df(spark, events, day))
    load_gold(warehouse.silver.read(), warehouse, **options)


def list_warehouse_files(warehouse):
    tables = {**warehouse.layers, "set_aside": warehouse.set_aside}
    return {
        f"{name}/{path}"
        for name, table in tables.items()
        for path in list_data_files(table)
    }


def test_expiry_retains_unprocessed_and_redeliverable_rows(spark, warehouse):
    unprocessed = [event(1), event(1), event(None, product=None)]
    redeliverable = [event(5 * DAY)]
    expired = [event(0), event(4 * DAY), event(None, "d")]
    for day, events in [
        (2, [event(2, "d")]),
        (7, unprocessed + redeliverable + expired),
    ]:
        warehouse.bronze.append(make_loaded_df(spark, events, day))
    for day in (8, 10):
        warehouse.bronze.append(make_loaded_df(spark, [event(day, "d")], day))
    warehouse.silver.append(make_loaded_df(spark, redeliverable + expired[:2]))
    recent_files = {
        path
        for path in list_data_files(warehouse.bronze)
        if "01-08" in path or "01-10" in path
    }

    assert sorted(map(tuple, expire_bronze(warehouse).collect())) == [
        (january(2), 1, 0, 0, 0, 1),
        (january(7), 7, 0, 3, 1, 3),
        (january(8), 1, 1, 0, 0, 0),
        (january(10), 1, 1, 0, 0, 0),
    ]
    remaining_rows = warehouse.bronze.read_range(None, january(7)).collect()
    assert Counter(Event(*row[:4]) for row in remaining_rows) == Counter(
        unprocessed + redeliverable
    )
    files = list_data_files(warehouse.bronze)
    assert recent_files <= files
    expire_bronze(warehouse)
    assert list_data_files(warehouse.bronze) == files


def test_erasure_removes_user_from_all_files(spark, warehouse):
    events_to_erase = [event(0, user="x"), event(DAY, user="x"), event(None, user="x")]
    other_events = [event(0, user="X"), event(0, user=None), event(0, user=None)]
    populate_warehouse(
        spark,
        warehouse,
        {1: events_to_erase + other_events, 9: [event(8 * DAY, user="X")]},
    )
    SessionTable(warehouse).catch_up(warehouse.silver.read(), january(9))
    unaffected_files = {
        path for path in list_warehouse_files(warehouse) if "01-09" in path
    }

    dormant_users_df = find_dormant_users(warehouse)
    assert dormant_users_df.collect() == [("x",)]
    report_df = erase_users(warehouse, dormant_users_df)["silver"]
    assert set(map(tuple, report_df.collect())) == {
        (None, 1, 1),
        (january(1), 4, 1),
        (january(2), 1, 1),
        (january(9), 1, 0),
    }
    for path in Path(warehouse.root.path).rglob("*.parquet"):
        assert "x" not in pq.ParquetFile(path).read()["user_id"].to_pylist()
    assert [table.read().count() for table in warehouse.layers.values()] == [4, 4, 2]
    files = list_warehouse_files(warehouse)
    assert unaffected_files <= files
    erase_users(warehouse, dormant_users_df)
    assert list_warehouse_files(warehouse) == files


def test_rollback_splits_sessions_and_reassigns_lineage(spark, warehouse):
    evening = MIDNIGHT_OFFSET - 250
    morning = MIDNIGHT_OFFSET + 250
    null_user_event = event(7, user=None)
    loads = {
        1: [event(evening), event(morning), event(9 * DAY)],
        2: [
            event(MIDNIGHT_OFFSET),
            event(3 * DAY),
            event(5 * DAY),
            null_user_event,
            event(None),
        ],
        3: [event(3 * DAY), null_user_event],
    }
    populate_warehouse(spark, warehouse, loads)
    unaffected_files = {
        path for path in list_warehouse_files(warehouse) if "01-10" in path
    }

    roll_back_load(warehouse, january(2))
    gold_df = warehouse.gold.read()
    assert collect_session_starts(gold_df) == [
        (offset, offset) for offset in (evening, morning, 3 * DAY, 9 * DAY)
    ]
    assert sorted(row.ingest_date.day for row in gold_df.collect()) == [1, 1, 1, 3]
    assert [row.ingest_date.day for row in warehouse.set_aside.read().collect()] == [3]
    assert warehouse.bronze.read().count() == warehouse.silver.read().count() == 5
    files = list_warehouse_files(warehouse)
    assert unaffected_files <= files
    roll_back_load(warehouse, january(2))
    assert list_warehouse_files(warehouse) == files


def test_rollback_retry_after_partial_overwrite_matches_brute_force(
    spark, warehouse, monkeypatch
):
    rng, gap = random.Random(0), 5 * 3600
    events = [event(rng.uniform(0, 9 * DAY), user=rng.choice("uv")) for _ in range(260)]
    bad_events = [row for row in events[:130] if row.event_ts.day in (4, 5)]
    valid_events = [row for row in events if row not in bad_events]
    populate_warehouse(
        spark, warehouse, {1: valid_events, 2: bad_events}, gap_seconds=gap
    )
    original_replace_partitions = Table.replace_partitions

    def replace_one_partition_then_fail(table, df, sizes):
        original_replace_partitions(
            table, df.filter(F.col("event_date") == january(4)), sizes
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", replace_one_partition_then_fail)
        roll_back_load(warehouse, january(2), gap)
    roll_back_load(warehouse, january(2), gap)
    assert collect_session_ids(warehouse.gold.read()) == brute_force_session_ids(
        valid_events, gap
    )
