"""Streaming jobs give the same tables whatever the portions, failures and restarts."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from sessionmill.operators.dates import collect_distinct_dates
from sessionmill.queries import streams, streams_sql
from sessionmill.queries.common_sql import EVENT_KEY
from sessionmill.sources.tables import Table
from sessionmill.streaming.closed_sessions import ClosedSessions
from sessionmill.streaming.delivery_monitor import DeliveryMonitor
from sessionmill.streaming.layers import stream_bronze, stream_gold, stream_silver
from sessionmill.streaming.usage_windows import UsageWindows
from tests.support import (
    DAY,
    MIDNIGHT_OFFSET,
    NOON_EPOCH_SECONDS,
    assert_matches_sql,
    list_data_files,
    deliver,
    write_drifted_batch,
    event,
    january,
    fetch_sql_rows,
    collect_session_starts,
)


@pytest.fixture
def run_with_failure(monkeypatch):
    """Run a query that fails just after it has written ``table``, then run it again."""

    def run(start, table):
        write = Table._write

        def write_and_fail(target, *args, **options):
            write(target, *args, **options)
            if target is table:
                raise InterruptedError("made-up failure")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_fail)
            with pytest.raises(StreamingQueryException, match="made-up"):
                start().awaitTermination()
        start().awaitTermination()

    return run


@pytest.mark.parametrize(
    "name", ["stream_bronze_ingest", "stream_closed_sessions", "stream_usage_windows"]
)
def test_result_does_not_depend_on_portions(spark, odd_dir, name):
    result = getattr(streams, name)(spark, odd_dir, n_portions=7)
    assert_matches_sql(result, odd_dir, getattr(streams_sql, name.upper()))


def test_silver_gains_each_configured_action_once(spark, odd_dir):
    added = streams.stream_silver_refine(spark, odd_dir, n_portions=3).collect()
    expected = fetch_sql_rows(
        odd_dir,
        f"""SELECT {EVENT_KEY}, event_date FROM bronze_events JOIN event_types USING (event_id)
        WHERE is_user_action EXCEPT SELECT {EVENT_KEY}, event_date FROM silver_actions""",
    )
    assert expected
    assert Counter(row[:5] for row in added) == Counter(expected)
    copies = fetch_sql_rows(
        odd_dir, f"SELECT {EVENT_KEY}, event_date, source_file FROM bronze_events"
    )
    assert set(added) <= set(copies)


def test_chained_layers_survive_repeated_micro_batches(
    landing, warehouse, tmp_path, run_with_failure
):
    stages = [
        (stream_bronze, landing, warehouse.bronze),
        (stream_silver, warehouse.bronze, warehouse.silver),
        (stream_gold, warehouse.silver, warehouse.gold),
    ]

    def starter(job, source):
        return lambda: job(
            source.read_stream(), warehouse, str(tmp_path / job.__name__)
        )

    deliver(landing, 1, [event(0), event(0), event(500), event(5, "d")])
    for job, source, _ in stages:
        starter(job, source)().awaitTermination()
    deliver(landing, 2, [event(0), event(250), event(DAY), event(-9 * DAY)])
    for job, source, target in stages:
        run_with_failure(starter(job, source), target)

    assert warehouse.bronze.read().count() == 6
    assert collect_session_starts(warehouse.gold.read()) == [
        (0, 0),
        (250, 0),
        (500, 0),
        (DAY, DAY),
    ]


def test_running_queries_can_start_on_empty_folders(landing, warehouse, tmp_path):
    queries = [
        job(
            source.read_stream(),
            warehouse,
            str(tmp_path / job.__name__),
            interval="0.1 seconds",
        )
        for job, source in [(stream_bronze, landing), (stream_silver, warehouse.bronze)]
    ]
    try:
        deliver(landing, 2, [event(0), event(1, "d")])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    dates = warehouse.silver.read().select("event_date", "ingest_date")
    assert dates.collect() == [(january(1), january(2))]


def test_sessions_close_by_batch_date_and_only_once(
    landing, warehouse, tmp_path, run_with_failure
):
    sessions = ClosedSessions(warehouse)

    def start():
        return sessions.start(landing.read_stream(), str(tmp_path / "checkpoint"))

    def closed():
        rows = sessions.closed.read().collect()
        return sorted(
            (row.user_id, row.end_second - NOON_EPOCH_SECONDS, row.n_actions)
            for row in rows
        )

    deliver(
        landing,
        1,
        [event(MIDNIGHT_OFFSET - 301), event(MIDNIGHT_OFFSET - 300, user="u2")],
    )
    deliver(landing, 5, [event(MIDNIGHT_OFFSET - 301)])
    start().awaitTermination()
    assert closed() == []

    deliver(landing, 6, [event(None, "d")])
    run_with_failure(start, sessions.closed)
    assert closed() == [("u1", MIDNIGHT_OFFSET - 301, 1)]
    emitted = list_data_files(sessions.closed)

    deliver(
        landing, 7, [event(MIDNIGHT_OFFSET, user="u2"), event(MIDNIGHT_OFFSET - 302)]
    )
    run_with_failure(start, sessions.still_open)
    assert closed() == [("u1", MIDNIGHT_OFFSET - 301, 1), ("u2", MIDNIGHT_OFFSET, 2)]
    assert emitted <= list_data_files(sessions.closed)


def test_batch_out_of_order_cannot_change_emitted_sessions(landing, warehouse, caplog):
    sessions = ClosedSessions(warehouse)
    for day, events in [
        (6, [event(0)]),
        (3, [event(1), event(DAY)]),
        (7, [event(DAY + 1)]),
    ]:
        deliver(landing, day, events)
        sessions.add_batches(landing.read([january(day)]))
    assert sorted(row.n_actions for row in sessions.closed.read().collect()) == [1, 2]
    assert "1 rows came too late" in caplog.text
    assert [row[:4] for row in sessions.too_late.read().collect()] == [event(1)]


def test_late_action_corrects_the_windows_of_the_day_before(
    landing, warehouse, tmp_path, run_with_failure
):
    windows = UsageWindows(warehouse)

    def start():
        return windows.start(landing.read_stream(), str(tmp_path / "checkpoint"))

    deliver(landing, 1, [event(MIDNIGHT_OFFSET - 1)])
    start().awaitTermination()
    deliver(
        landing,
        4,
        [
            event(MIDNIGHT_OFFSET),
            event(MIDNIGHT_OFFSET),
            event(MIDNIGHT_OFFSET, user="u2"),
        ],
    )
    run_with_failure(start, windows.counted)
    figures = (
        windows.figures.read().orderBy("window_start").select("n_actions", "n_users")
    )
    assert figures.collect() == [(1, 1), (3, 2), (3, 2), (3, 2), (2, 2)]


def test_monitor_counts_a_repeated_micro_batch_once(
    landing, warehouse, tmp_path, run_with_failure
):
    monitor = DeliveryMonitor(warehouse)
    deliver(landing, 7, [event(n * DAY) for n in (0, 1, 5, 6, 7)] + [event(None)])
    run_with_failure(
        lambda: monitor.start(landing.read_stream(), str(tmp_path / "checkpoint")),
        monitor.counts,
    )
    assert monitor.counts.read().collect() == [(january(7), "KD", 1, 2, 1, 1, 1)]


@pytest.mark.parametrize(
    "live_table", [None, ClosedSessions, UsageWindows, DeliveryMonitor]
)
def test_a_drifted_batch_stops_a_stream_that_began_before_it(
    landing, warehouse, tmp_path, live_table
):
    stream = landing.read_stream()
    checkpoint = str(tmp_path / "checkpoint")
    write_drifted_batch(landing, 1, [event(0)])
    deliver(landing, 2, [event(1)])
    with pytest.raises(
        StreamingQueryException, match="01-01.parquet lacks the column event_ts"
    ):
        if live_table:
            live_table(warehouse).start(stream, checkpoint).awaitTermination()
        else:
            stream_bronze(stream, warehouse, checkpoint).awaitTermination()
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_stream_adds_the_copies_that_half_a_commit_left_out(
    landing, warehouse, tmp_path, stop_after_one_row
):
    def run():
        stream_bronze(
            landing.read_stream(), warehouse, str(tmp_path / "state")
        ).awaitTermination()

    deliver(landing, 1, [event(0)] * 4)
    deliver(landing, 2, [event(0), event(1)])
    with stop_after_one_row(warehouse.bronze), pytest.raises(StreamingQueryException):
        run()
    run()
    stored = Counter(
        (row[:4], row.ingest_date.day) for row in warehouse.bronze.read().collect()
    )
    assert stored == {(event(0), 1): 4, (event(1), 2): 1}


def test_state_holds_only_recent_dates_and_every_micro_batch_can_be_repeated(
    landing, warehouse
):
    sessions = ClosedSessions(warehouse, lookback_days=1)
    windows = UsageWindows(warehouse, lookback_days=1)
    for day in range(1, 7):
        midnight = MIDNIGHT_OFFSET + (day - 2) * DAY
        deliver(landing, day, [event(midnight - 1), event(midnight + 1)])
        for _ in range(2 if day > 4 else 1):
            sessions.add_batches(landing.read([january(day)]))
            windows.add_deliveries(landing.read([january(day)]))

    assert collect_distinct_dates(sessions.received.read()) == {january(5), january(6)}
    assert collect_distinct_dates(sessions.still_open.read(), "settled_through") == {
        january(4),
        january(5),
    }
    assert [row.n_actions for row in sessions.closed.read().collect()] == [2] * 5
    assert collect_distinct_dates(windows.counted.read()) == {
        january(4),
        january(5),
        january(6),
    }
    assert Counter(row.n_actions for row in windows.figures.read().collect()) == {
        1: 12,
        2: 18,
    }
    with pytest.raises(ValueError, match="expired"):
        windows.add_deliveries(landing.read([january(2)]))
