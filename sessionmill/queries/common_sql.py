"""Shared DuckDB SQL fragments for the reference queries."""

BRONZE = "(SELECT * REPLACE (event_ts::DATE AS event_date) FROM bronze_events)"
SILVER = "(SELECT * REPLACE (event_ts::DATE AS event_date) FROM silver_actions)"

EVENT_KEY = "user_id, event_id, event_ts, product_code"
SESSION_ID_COLUMNS = "user_id, product_code, start_second"
IS_COMPLETE = (
    "user_id IS NOT NULL AND event_id IS NOT NULL AND event_ts IS NOT NULL "
    "AND product_code IS NOT NULL"
)
IS_ACTION = "event_id IN ('a', 'b', 'c')"
DELAY_DAYS = "(batch_date - event_ts::DATE)"
IS_ACCEPTED = f"{DELAY_DAYS} BETWEEN 0 AND 5"
EPOCH_SECOND = "epoch(date_trunc('second', event_ts))::BIGINT"
LATEST_INGEST_DATE = "(SELECT max(ingest_date) FROM silver_actions)"
IS_EARLIEST_COPY = (
    f"row_number() OVER (PARTITION BY {EVENT_KEY} ORDER BY ingest_ts, source_file) = 1"
)


def event_keys_match(left: str, right: str) -> str:
    """Build a null-safe join condition on the event key for two table aliases."""
    columns = EVENT_KEY.split(", ")
    return " AND ".join(
        f"{left}.{col} IS NOT DISTINCT FROM {right}.{col}" for col in columns
    )


def epoch_to_timestamp(epoch_second: str) -> str:
    """Build an expression that converts epoch seconds to a timestamp."""
    return f"make_timestamp(({epoch_second})::BIGINT * 1000000)"


def labelled(
    source: str, gap: int | str = 300, keys: str = "user_id, product_code"
) -> str:
    """Build a standard sessionization subquery over ``source``, with one window per key."""
    window_spec = f"(PARTITION BY {keys} ORDER BY event_ts, event_id)"
    return f"""(
    SELECT *, user_id || '#' || product_code || '#' || start_second AS session_uid FROM (
        SELECT *, max(CASE WHEN pause IS NULL OR pause > {gap} THEN sec END) OVER {window_spec}
                  AS start_second
        FROM (SELECT *, sec - lag(sec) OVER {window_spec} AS pause
              FROM (SELECT *, {EPOCH_SECOND} AS sec FROM {source})))
)"""


def aggregate_sessions(source: str, keys: str = "user_id, product_code") -> str:
    """Build a subquery that aggregates a ``labelled`` source to one row per session."""
    return f"""(
    SELECT {keys}, start_second, max(sec) AS end_second, count(*) AS n_actions,
           max(sec) - start_second AS length_seconds,
           {epoch_to_timestamp("start_second")}::DATE AS session_date
    FROM {source} GROUP BY {keys}, start_second
)"""


# CTEs for silver actions with their first ingest date, sessionized actions and session aggregates.
SILVER_SESSIONS = f"""
actions AS (
    SELECT {EVENT_KEY}, event_ts::DATE AS event_date, min(ingest_date) AS ingest_date
    FROM silver_actions WHERE {IS_COMPLETE} GROUP BY {EVENT_KEY}
),
labelled AS {labelled("actions")},
sessions AS {aggregate_sessions("labelled")}"""

# The same session CTEs, excluding the latest load.
EARLIER_SESSIONS = f"""
labelled_before AS {labelled(f"(FROM actions WHERE ingest_date < {LATEST_INGEST_DATE})")},
sessions_before AS {aggregate_sessions("labelled_before")}"""

# CTE for actions delivered within the lookback window, with their first batch date.
ACCEPTED_ACTIONS = f"""
actions AS (
    SELECT {EVENT_KEY}, event_ts::DATE AS event_date, min(batch_date) AS ingest_date
    FROM landing_events WHERE {IS_COMPLETE} AND {IS_ACTION} AND {IS_ACCEPTED} GROUP BY {EVENT_KEY}
)"""
