"""Test data builders, reference implementations and assertion helpers."""

import datetime as dt
from collections import defaultdict
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from sessionmill import schemas

EPOCH = dt.datetime(1970, 1, 1)
NOON = dt.datetime(2024, 1, 1, 12)
NOON_EPOCH_SECONDS = 1_704_110_400
DAY = 86_400
MIDNIGHT_OFFSET = DAY // 2


class Event(NamedTuple):
    user_id: str | None
    event_id: str | None
    event_ts: dt.datetime | None
    product_code: str | None


def event(seconds, kind="a", user="u1", product="KD"):
    """Create an event timestamped ``seconds`` after noon on 2024-01-01."""
    return Event(
        user,
        kind,
        None if seconds is None else NOON + dt.timedelta(0, seconds),
        product,
    )


def january(day):
    return dt.date(2023, 12, 31) + dt.timedelta(days=day)


def make_stored_row(row, load_date, source_file=None, load_time=dt.time()):
    """Convert an event to a bronze/silver row by adding its event date and lineage columns."""
    return (
        *row,
        row.event_ts and row.event_ts.date(),
        source_file or f"batch_{load_date}.parquet",
        dt.datetime.combine(load_date, load_time, dt.UTC),
        load_date,
    )


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_events_df(spark, events):
    table = make_arrow_table(events, to_arrow_schema(schemas.LANDING))
    return spark.createDataFrame(table, schemas.LANDING)


def make_loaded_df(spark, events, day=1):
    """Create an events DataFrame with lineage columns for a load on the given day of January."""
    rows = [make_stored_row(row, january(day)) for row in events]
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(schemas.SILVER)), schemas.SILVER
    )


def deliver(landing, day, events):
    """Write the landing batch for the given day of January as a single Parquet file."""
    table = make_arrow_table(events, to_arrow_schema(schemas.LANDING))
    pq.write_table(table, landing.batch(january(day)).path)


def write_drifted_batch(landing, day, events, column="event_ts"):
    """Write a batch with one column renamed to simulate schema drift."""
    table = make_arrow_table(events, to_arrow_schema(schemas.LANDING))
    pq.write_table(
        table.rename_columns({column: "timestamp"}), landing.batch(january(day)).path
    )


def to_epoch_seconds(timestamp):
    return (timestamp - EPOCH) // dt.timedelta(seconds=1)


def brute_force_sessions(events, gap_seconds=300):
    """Deduplicate and sessionize events in timestamp order, returning one event list per session."""
    sessions_by_key = defaultdict(list)
    for row in sorted(set(events), key=lambda row: (row.event_ts, row.event_id)):
        sessions = sessions_by_key[row.user_id, row.product_code]
        if (
            not sessions
            or to_epoch_seconds(row.event_ts)
            - to_epoch_seconds(sessions[-1][-1].event_ts)
            > gap_seconds
        ):
            sessions.append([])
        sessions[-1].append(row)
    return [session for sessions in sessions_by_key.values() for session in sessions]


def brute_force_session_ids(events, gap_seconds=300):
    """Return sorted (event, session id) pairs, one per distinct event."""
    return sorted(
        (
            row,
            f"{row.user_id}#{row.product_code}#{to_epoch_seconds(session[0].event_ts)}",
        )
        for session in brute_force_sessions(events, gap_seconds)
        for row in session
    )


def collect_session_ids(sessionized_df):
    """Collect sorted (event, session id) pairs, one per row."""
    rows = sessionized_df.select(*schemas.EVENT_KEY, "session_uid").collect()
    return sorted((Event(*row[:4]), row.session_uid) for row in rows)


def collect_session_starts(sessionized_df):
    """Collect sorted (event time, session start) pairs, both in seconds after ``NOON``."""
    return sorted(
        (
            (row.event_ts - NOON).total_seconds(),
            int(session_uid.rsplit("#", 1)[1]) - NOON_EPOCH_SECONDS,
        )
        for row, session_uid in collect_session_ids(sessionized_df)
    )


def list_data_files(table):
    """Return the table's Parquet file paths, relative to its root directory."""
    root = Path(table.folder.path)
    return {str(path.relative_to(root)) for path in root.glob("*=*/*.parquet")}


def connect_duckdb(snapshot_dir):
    """Open a DuckDB connection with one view per snapshot table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(snapshot_dir, sql):
    with connect_duckdb(snapshot_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df, snapshot_dir, sql):
    """Assert that ``result_df`` has the same columns and rows as the SQL result, ignoring row order."""
    with connect_duckdb(snapshot_dir) as connection:
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        expected = _sort_rows(relation.fetchall())
    actual = _sort_rows(tuple(row.values()) for row in result_df.toArrow().to_pylist())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-8, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
