"""A small synthetic snapshot in which nearly every row is an edge case."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sessionmill import schemas
from tests.support import (
    Event,
    make_arrow_table,
    brute_force_session_ids,
    make_stored_row,
)

# Session ids for ("x#y", "z") and ("x", "y#z") collide when both start in the same second.
_USERS = [
    "f" * 64,
    "f" * 64 + "\n",
    "F" * 64,
    "x",
    "x#y",
    "",
    " x",
    "é",
    "é",
    "😀",
    "￿",
]
_PRODUCTS = ["KD", "KD", "KD", "kd", "", "z", "y#z"]
_EVENT_TYPES = [*"aaabbbcccdef", "A", "", "a>b"]
_GAP_SECONDS = [
    0,
    0,
    0.4,
    1,
    60,
    61,
    150,
    299,
    299.7,
    300,
    300,
    300.9,
    301,
    602,
    900,
    3_600,
]

_FIRST_DAY = dt.date(2024, 3, 1)
_N_DAYS = 14

_BURST_START_TIMES = [
    *(dt.datetime(2024, 3, day, 23, 45) for day in (1, 2, 4, 7, 8, 9, 12, 13)),
    # Just before the hour skipped by New York's daylight saving time transition.
    dt.datetime(2024, 3, 10, 1, 55),
    dt.datetime(2024, 2, 20, 12),
    dt.datetime(1969, 12, 31, 23, 48, 0, 500_000),
    dt.datetime(2037, 1, 1),
]

_RUNS = [
    (1, "auto", "auto", "auto"),
    (1, None, "", None),
    (3, "2024-03-03", "auto", "auto"),
    (4, "auto", "auto", "2024-03-02"),
    (4, "2024-02-20", "2024-03-04", "2024-03-03"),
    (5, "2024-03-05", "2024-03-01", "auto"),
    (6, "auto", "auto", "auto"),
    (8, "2024-02-30", "auto", "auto"),
    (8, "auto", "AUTO", "auto"),
    (8, "2024-3-3", "auto", "auto"),
    (8, "auto", "auto", "2024-03-08\n"),
    (10, "1969-12-01", "2040-01-01", "auto"),
    (9, "auto", "auto", "auto"),
    (14, "auto", "auto", "2025-01-01"),
]


def write_edge_case_snapshot(output_dir, seed=0, n_bursts=70):
    """Write all tables to ``output_dir``. The event tables are empty if ``n_bursts`` is 0."""
    rng = random.Random(seed)
    events = [row for _ in range(n_bursts) for row in _generate_burst(rng)]
    if n_bursts:
        events += (
            _make_long_session()
            + _make_id_collision_events()
            + _make_extreme_timestamp_events()
        )

    def simulate_loads(rows):
        return [
            _load(rng, row, day) for row in rows for day in _generate_arrivals(rng, row)
        ]

    actions = [row for row in events if row.event_id in ("a", "b", "c", "a>b")]
    stored_schema = to_arrow_schema(schemas.SILVER.toNullable())
    tables = {
        "landing_events": make_arrow_table(
            [(*row, day) for row in events for day in _generate_arrivals(rng, row)],
            to_arrow_schema(schemas.LANDING).append(
                pa.field("batch_date", pa.date32())
            ),
        ),
        "bronze_events": make_arrow_table(
            simulate_loads(rng.sample(events, len(events) * 2 // 3)), stored_schema
        ),
        "silver_actions": make_arrow_table(
            simulate_loads(rng.sample(actions, len(actions) * 49 // 50))
            + _make_backdated_session(n_bursts),
            stored_schema,
        ),
        "load_runs": pa.table(
            [
                list(range(len(_RUNS))),
                [dt.date(2024, 3, run[0]) for run in _RUNS],
                *([run[position] for run in _RUNS] for position in (1, 2, 3)),
            ],
            ["run_id", "run_date", "start_date", "end_date", "as_of"],
        ),
        "event_types": pa.table(
            {
                "event_id": [*"abcde", ""],
                "is_user_action": [True, True, False, False, True, True],
            }
        ),
        "events": _build_shop_events(rng, events),
        "gold_actions": make_arrow_table(
            _build_insert_only_gold(rng, actions), to_arrow_schema(schemas.GOLD)
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_burst(rng):
    user = rng.choice(_USERS)
    product = rng.choice(_PRODUCTS)
    event_ts = rng.choice(_BURST_START_TIMES)
    for _ in range(rng.randint(1, 24)):
        row = Event(user, rng.choice(_EVENT_TYPES), event_ts, product)
        yield Event(*(None if rng.random() < 0.03 else value for value in row))
        event_ts += dt.timedelta(seconds=rng.choice(_GAP_SECONDS))


def _make_long_session():
    start_ts = dt.datetime(2024, 3, 7, 22)
    return [
        Event(
            "shared", "abc"[n % 5 % 3], start_ts + dt.timedelta(seconds=140 * n), "KD"
        )
        for n in range(720)
    ]


def _make_id_collision_events():
    event_ts = dt.datetime(2024, 3, 11, 9)
    return [
        Event("x#y", "a", event_ts, "z"),
        Event("x", "b", event_ts, "y#z"),
        Event(*[None] * 4),
    ]


def _make_extreme_timestamp_events():
    """Return events at the minimum and maximum datetimes and in the Gregorian cutover gap."""
    timestamps = [dt.datetime.min, dt.datetime.max, dt.datetime(1582, 10, 10)]
    return [
        Event("x", event_type, event_ts, "KD")
        for event_ts in timestamps
        for event_type in "abc"
    ]


def _make_backdated_session(n_loads):
    """Build a session whose start moves earlier with each load, forming a chain of superseded ids."""
    start_ts = dt.datetime(2024, 3, 1, 0, 20)
    return [
        make_stored_row(
            Event("late", "a", start_ts - dt.timedelta(seconds=250 * n), "KD"),
            _FIRST_DAY + dt.timedelta(days=n),
        )
        for n in range(min(n_loads, _N_DAYS))
    ]


def _generate_arrivals(rng, row):
    """Return the batch dates for an event and its duplicates. The sixth day has no batch."""
    event_day_offset = (row.event_ts.date() - _FIRST_DAY).days if row.event_ts else 0
    batch_dates = []
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        offset = min(
            max(event_day_offset + rng.choice([-1, 0, 0, 0, 1, 1, 2, 3, 5, 6, 9]), 0),
            _N_DAYS - 1,
        )
        batch_dates.append(_FIRST_DAY + dt.timedelta(days=offset + (offset == 5)))
    return batch_dates


def _load(rng, row, load_date):
    source_file = f"file:///inbox/batch_{load_date - dt.timedelta(days=rng.randint(0, 1))}.parquet"
    return make_stored_row(
        row, load_date, source_file, rng.choice([dt.time(), dt.time(23, 58)])
    )


def _build_insert_only_gold(rng, actions):
    """Build the gold rows from two insert-only runs, each processing a subset of the actions."""
    non_null_actions = [row for row in actions if None not in row]
    return [
        (*stored_row[:5], session_uid, *stored_row[5:])
        for _ in range(2)
        for row, session_uid in brute_force_session_ids(
            rng.sample(non_null_actions, len(non_null_actions) * 3 // 4)
        )
        for load_date in [
            _FIRST_DAY if row.user_id in ("x", "") else _generate_arrivals(rng, row)[0]
        ]
        for stored_row in [_load(rng, row, load_date)]
    ]


def _build_shop_events(rng, events):
    event_type_by_id = {
        "a": "click",
        "b": "view",
        "c": "purchase",
        "d": "error",
        "A": "Click",
    }
    rows = [
        (
            rng.randint(0, 99),
            row.event_ts,
            row.user_id and len(row.user_id) or None,
            event_type,
        )
        for row in events
        for event_type in [event_type_by_id.get(row.event_id)] * rng.randint(1, 2)
    ]
    column_types = [pa.int64(), pa.timestamp("us"), pa.int64(), pa.string()]
    return make_arrow_table(
        rows, pa.schema(zip(["event_id", "ts", "user_id", "event_type"], column_types))
    )
