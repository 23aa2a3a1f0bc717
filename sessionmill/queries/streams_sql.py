"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from sessionmill.queries.common_sql import (
    IS_ACCEPTED,
    ACCEPTED_ACTIONS,
    DELAY_DAYS,
    EVENT_KEY,
    SESSION_ID_COLUMNS,
    SILVER_SESSIONS,
    labelled,
    aggregate_sessions,
)

STREAM_BRONZE_INGEST = f"""
SELECT {EVENT_KEY}, event_ts::DATE AS event_date, batch_date AS ingest_date
FROM landing_events WHERE {IS_ACCEPTED} QUALIFY batch_date = min(batch_date) OVER (PARTITION BY {EVENT_KEY})
"""

STREAM_GOLD_UPSERT = (
    f"WITH {SILVER_SESSIONS} SELECT {EVENT_KEY}, event_date, session_uid FROM labelled"
)

STREAM_CLOSED_SESSIONS = f"""
WITH {ACCEPTED_ACTIONS}
SELECT {SESSION_ID_COLUMNS}, end_second, n_actions FROM {aggregate_sessions(labelled("actions"))}
WHERE (SELECT epoch(max(batch_date) - 4) FROM landing_events) - end_second > 300
"""

STREAM_USAGE_WINDOWS = f"""
WITH {ACCEPTED_ACTIONS},
windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM actions
)
SELECT product_code, window_start, count(*) AS n_actions, count(DISTINCT user_id) AS n_users
FROM windows GROUP BY ALL
"""

STREAM_DELIVERY_MONITOR = f"""
SELECT batch_date, product_code, count(*) FILTER ({DELAY_DAYS} = 0) AS n_on_time,
       count(*) FILTER ({DELAY_DAYS} BETWEEN 1 AND 5) AS n_late,
       count(*) FILTER ({DELAY_DAYS} > 5) AS n_too_late, count(*) FILTER ({DELAY_DAYS} < 0) AS n_future,
       count(*) FILTER (event_ts IS NULL) AS n_no_time
FROM landing_events GROUP BY ALL
"""
