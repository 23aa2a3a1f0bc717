"""Tests for warehouse audits, using rows with known data quality issues."""

from collections import Counter

from sessionmill import load_gold
from sessionmill.reports.warehouse_audit import CHECKS
from tests.support import (
    DAY,
    NOON_EPOCH_SECONDS,
    list_data_files,
    event,
    january,
    make_loaded_df,
)


def test_audits_report_duplicates_stale_ids_and_rejected_actions(spark, warehouse):
    first_batch = [event(100), event(100), event(401), event(5, user=None)]
    late_events = [event(0)]
    for day, events in [
        (1, first_batch),
        (2, [*late_events, event(2 * DAY), event(5, user=None)]),
    ]:
        warehouse.silver.append(make_loaded_df(spark, events, day))
        load_gold(warehouse.silver.read(), warehouse, mode="append")
    files_before = list_data_files(warehouse.gold)
    results = {name: check(warehouse).collect() for name, check in CHECKS.items()}

    assert sorted(map(tuple, results["summary"])) == [
        ("bronze", 0, 0, 0, 0, None, None, None, None),
        ("gold", 5, 4, 1, 2, 4, 1, 1, 1),
        ("silver", 7, 5, 2, 2, None, None, None, None),
    ]
    assert Counter(row[:6] for row in results["repeated-keys"]) == Counter(
        [
            ("silver", *event(100), 2),
            ("silver", *event(5, user=None), 2),
            ("gold", *event(100), 2),
        ]
    )
    assert {(row.event_date, row.days_missing_before) for row in results["dates"]} == {
        (january(1), None),
        (january(3), 1),
    }
    assert [
        tuple(row) for row in results["session-batches"] if row.batch_rank == 1
    ] == [(f"u1#KD#{NOON_EPOCH_SECONDS}", 2, 2, 1)]
    assert results["stale-rows"] == [
        (
            *event(100),
            f"u1#KD#{NOON_EPOCH_SECONDS + 100}",
            f"u1#KD#{NOON_EPOCH_SECONDS}",
            True,
        )
    ]
    assert [(row[:4], row.ingest_date) for row in results["set-aside"]] == [
        (event(5, user=None), january(1))
    ]
    assert Counter(row.layer for row in results["preview"]) == {"silver": 5, "gold": 5}
    assert list_data_files(warehouse.gold) == files_before
