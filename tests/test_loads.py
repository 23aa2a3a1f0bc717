"""Tests for bronze and silver loads, end-to-end daily loads, backfills and restarts."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sessionmill import (
    LandingFolder,
    Warehouse,
    backfill,
    load_bronze,
    load_day,
    load_silver,
)
from sessionmill.plans.parameters import RunWindow, parse_date
from sessionmill.plans.schedule import apply_runs
from sessionmill.sources.landing import MissingBatchError
from sessionmill.sources.tables import Table
from tests.support import (
    DAY,
    MIDNIGHT_OFFSET,
    list_data_files,
    deliver,
    write_drifted_batch,
    event,
    january,
    make_loaded_df,
    collect_session_starts,
)

BATCHES = {
    1: [
        event(0),
        event(0),
        event(500),
        event(9, "d"),
        event(7, product=None),
        event(DAY),
    ],
    2: [
        event(250, "b"),
        event(0),
        event(7, product=None),
        event(MIDNIGHT_OFFSET + 60),
        event(DAY),
    ],
    4: [event(MIDNIGHT_OFFSET - 60), event(3 * DAY), event(-9 * DAY), event(None)],
}


def collect_table_contents(warehouse):
    tables = {**warehouse.layers, "set_aside": warehouse.set_aside}
    return {name: Counter(table.read().collect()) for name, table in tables.items()}


def sizes(warehouse):
    return [table.read().count() for table in warehouse.layers.values()]


def list_warehouse_files(warehouse):
    return [
        list_data_files(table)
        for table in (*warehouse.layers.values(), warehouse.set_aside)
    ]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    landing = LandingFolder(spark, str(tmp_path_factory.mktemp("landing")))
    for day, events in BATCHES.items():
        deliver(landing, day, events)
    return landing


@pytest.fixture(scope="module")
def loaded_daily(spark, delivered, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for day in BATCHES:
        load_day(delivered, warehouse, january(day))
    return warehouse


def test_daily_loads_deduplicate_redeliveries_and_repair_sessions(loaded_daily):
    assert sizes(loaded_daily) == [10, 8, 7]
    assert collect_session_starts(loaded_daily.gold.read()) == [
        (0, 0),
        (250, 0),
        (500, 0),
        (MIDNIGHT_OFFSET - 60, MIDNIGHT_OFFSET - 60),
        (MIDNIGHT_OFFSET + 60, MIDNIGHT_OFFSET - 60),
        (DAY, DAY),
        (3 * DAY, 3 * DAY),
    ]
    assert [row.product_code for row in loaded_daily.set_aside.read().collect()] == [
        None
    ]


def test_lineage_comes_from_first_delivery(loaded_daily, delivered):
    first_row = loaded_daily.gold.read().orderBy("event_ts").toArrow().to_pylist()[0]
    assert first_row["source_file"] == delivered.batch(january(1)).uri
    assert first_row["ingest_ts"] == dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    assert first_row["ingest_date"] == january(1)


def test_rerunning_daily_load_leaves_files_unchanged(loaded_daily, delivered):
    files_before = list_warehouse_files(loaded_daily)
    load_day(delivered, loaded_daily, "2024-01-02", "auto", "", None)
    assert list_warehouse_files(loaded_daily) == files_before


def test_backfill_matches_daily_loads_and_is_idempotent(
    loaded_daily, delivered, warehouse
):
    backfill(delivered, warehouse, last_batch=january(1))
    backfill(delivered, warehouse, first_batch=january(2))
    assert collect_table_contents(warehouse) == collect_table_contents(loaded_daily)
    files_before = list_warehouse_files(warehouse)
    backfill(delivered, warehouse)
    assert list_warehouse_files(warehouse) == files_before


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_restart_recovers_from_partial_write(
    loaded_daily, delivered, warehouse, monkeypatch, layer
):
    original_append = Table.append

    def append_one_date_then_fail(table, df, sizes, **options):
        if table is not warehouse.layers[layer]:
            return original_append(table, df, sizes, **options)
        original_append(
            table, df.filter(F.col("event_date") == january(2)), sizes, **options
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_one_date_then_fail)
        backfill(delivered, warehouse)
    if layer != "gold":
        assert warehouse.gold.partitions() == set()

    backfill(delivered, warehouse)
    assert collect_table_contents(warehouse) == collect_table_contents(loaded_daily)


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [(5, 10, [5, 10]), (10, None, [10, 11]), (None, 4, [4]), (10, 5, [])],
)
def test_date_range_bounds_are_inclusive_and_optional(
    landing, warehouse, start, end, days
):
    day_boundaries = [3 * DAY + MIDNIGHT_OFFSET, 9 * DAY + MIDNIGHT_OFFSET]
    deliver(
        landing,
        10,
        [
            event(boundary + offset)
            for boundary in day_boundaries
            for offset in (-0.000001, 0)
        ],
    )
    load_bronze(
        landing, warehouse, start and january(start), end and january(end), january(10)
    )
    assert (
        sorted(row.event_date.day for row in warehouse.bronze.read().collect()) == days
    )


def test_missing_batch_fails_before_anything_is_written(landing, warehouse):
    with pytest.raises(MissingBatchError, match="batch_2024-01-03"):
        load_day(landing, warehouse, january(3))
    assert sizes(warehouse) == [0, 0, 0]


def test_folder_load_keeps_duplicates_in_bronze_and_deduplicates_silver(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "in box"
    folder.mkdir()
    landing = LandingFolder(spark, str(folder))
    deliver(landing, 1, [event(0), event(None)])
    deliver(landing, 2, [event(0)])
    Path(landing.batch(january(2)).path).rename(folder / "resent.parquet")

    started_at = dt.datetime.now(dt.UTC)
    for _ in range(2):
        load_bronze(landing, warehouse)
        load_silver(warehouse.bronze.read(), warehouse)

    def count_by_source_file(table):
        return Counter(
            row.source_file.rsplit("/")[-1] for row in table.read().collect()
        )

    assert count_by_source_file(warehouse.bronze) == {
        "batch_2024-01-01.parquet": 2,
        "resent.parquet": 1,
    }
    assert count_by_source_file(warehouse.silver) == {"batch_2024-01-01.parquet": 2}
    for row in warehouse.bronze.read().toArrow().to_pylist():
        assert started_at <= row["ingest_ts"] <= dt.datetime.now(dt.UTC)
        assert row["ingest_date"] == row["ingest_ts"].date()


def test_timestamp_column_name_is_configurable(spark, landing, warehouse):
    write_drifted_batch(landing, 1, [event(0)])
    with pytest.raises(
        SparkRuntimeException, match="01-01.parquet lacks the column event_ts"
    ):
        load_day(landing, warehouse, january(1))
    load_day(
        LandingFolder(spark, landing.folder.path, "timestamp"), warehouse, january(1)
    )
    assert collect_session_starts(warehouse.gold.read()) == [(0, 0)]


@pytest.mark.parametrize(
    ("bad_day", "column"), [(1, "event_ts"), (2, "event_ts"), (2, "user_id")]
)
def test_missing_column_in_any_batch_fails_load(
    spark, landing, warehouse, bad_day, column
):
    for day in (1, 2, 3):
        deliver(landing, day, [event(day)])
    write_drifted_batch(landing, bad_day, [event(0)], column)
    schema = (
        "run_id long, run_date date, start_date string, end_date string, as_of string"
    )
    runs_df = spark.createDataFrame(
        [(day, january(day), "", "", "") for day in (1, 2, 3)], schema
    )

    for load_fn in (backfill, load_bronze, lambda *args: apply_runs(runs_df, *args)):
        with pytest.raises(
            SparkRuntimeException, match=f"0{bad_day}.parquet lacks .* {column}"
        ):
            load_fn(landing, warehouse)
    Path(landing.batch(january(bad_day)).path).rename(
        f"{landing.folder.path}/resent.pq"
    )
    with pytest.raises(SparkRuntimeException, match="resent.pq lacks"):
        load_bronze(landing, warehouse)
    assert list_warehouse_files(warehouse) == [set()] * 4


@pytest.mark.parametrize("as_of", [january(2), None], ids=["batch", "folder"])
def test_restart_appends_missing_duplicates_after_partial_commit(
    landing, warehouse, stop_after_one_row, as_of
):
    deliver(landing, 1, [event(9)])
    load_bronze(landing, warehouse, as_of=january(1))
    deliver(landing, 2, [event(0)] * 4 + [event(9)])
    deliver(landing, 3, [event(0), event(1)])
    with stop_after_one_row(warehouse.bronze), pytest.raises(InterruptedError):
        load_bronze(landing, warehouse, as_of=as_of)
    assert warehouse.bronze.read().count() == 2

    load_bronze(landing, warehouse, as_of=january(3))
    for _ in range(2):
        load_bronze(landing, warehouse, as_of=as_of)
    event_counts = Counter(row[:4] for row in warehouse.bronze.read().collect())
    assert event_counts == {event(0): 4 if as_of else 5, event(1): 1, event(9): 1}


def test_read_by_event_date_prunes_ingest_partitions(spark, landing, warehouse):
    bronze = warehouse.bronze
    legacy_table = Table(bronze.folder, bronze.schema, "ingest_date")
    legacy_table.append(make_loaded_df(spark, [event(19 * DAY), event(None)], day=1))
    for day in (2, 3, 20):
        deliver(landing, day, [event((day - 1) * DAY), event((day - 1) * DAY, "b")])
        load_bronze(landing, warehouse, as_of=january(day))

    assert [row.event_id for row in bronze.read([january(20)]).collect()] == ["b"]
    listed_partitions = {
        Path(uri).parent.name
        for uri in bronze.read_event_dates([january(20)]).inputFiles()
    }
    assert listed_partitions == {"ingest_date=2024-01-01", "ingest_date=2024-01-20"}


def test_apply_runs_matches_sequential_runs(spark, delivered, warehouse, tmp_path):
    requests = [
        (1, january(2), "2024-01-02", None, None),
        (2, january(1), "auto", "2024-01-09", ""),
        (3, january(3), None, None, None),
        (4, january(4), "4.1.2024", None, None),
        (5, january(2), None, None, None),
    ]
    sequential_warehouse = Warehouse(spark, str(tmp_path / "one_by_one"))
    for _, *parameters in (requests[0], requests[1], requests[4]):
        run = RunWindow.for_day(*parameters)
        load_bronze(
            delivered, sequential_warehouse, run.start_date, run.end_date, run.as_of
        )
        load_silver(
            sequential_warehouse.bronze.read(),
            sequential_warehouse,
            run.start_date,
            run.end_date,
            run.as_of,
        )

    schema = (
        "run_id long, run_date date, start_date string, end_date string, as_of string"
    )
    runs_df = spark.createDataFrame(requests, schema)
    assert sorted(apply_runs(runs_df, delivered, warehouse).collect()) == [
        (1, "ok", 2, 2),
        (2, "ok", 5, 3),
        (3, "missing_batch", 0, 0),
        (4, "bad_date", 0, 0),
        (5, "ok", 1, 1),
    ]
    assert collect_table_contents(warehouse) == collect_table_contents(
        sequential_warehouse
    )
    assert {row[2:] for row in apply_runs(runs_df, delivered, warehouse).collect()} == {
        (0, 0)
    }


def test_run_window_defaults():
    assert RunWindow.for_day("2024-01-10") == RunWindow(
        january(5), january(10), january(10)
    )
    assert RunWindow.for_day(
        january(10), as_of="2024-01-08", lookback_days=1
    ) == RunWindow(january(9), january(10), january(8))


@pytest.mark.parametrize(
    "text",
    ["AUTO", " 2024-01-01", "2024-01-01\n", "2024-1-1", "20240101", "2024-02-30"],
)
def test_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_date(text)
