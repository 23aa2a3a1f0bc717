"""DuckDB reference queries for sessionization and path analysis."""

from sessionmill.queries.common_sql import (
    IS_COMPLETE,
    EPOCH_SECOND,
    IS_ACTION,
    EVENT_KEY,
    SESSION_ID_COLUMNS,
    SILVER_SESSIONS,
    labelled,
    aggregate_sessions,
)

_SESSION_WINDOW = f"(PARTITION BY {SESSION_ID_COLUMNS} ORDER BY event_ts, event_id)"

SESSIONIZE_ACTIONS = f"""
WITH actions AS (SELECT DISTINCT {EVENT_KEY} FROM landing_events WHERE {IS_COMPLETE} AND {IS_ACTION})
SELECT {EVENT_KEY}, session_uid FROM {labelled("actions")}
"""

SESSIONIZE_CUSTOM_KEYS = f"""
WITH actions AS (
    SELECT *, ts AS event_ts, '' AS product_code FROM events
    WHERE event_type IN ('click', 'view', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT event_id, user_id, event_type, ts, user_id || '#' || start_second AS session_uid
FROM {labelled("actions", gap=21600)}
"""

SESSION_BOUNDARIES = f"""
WITH {SILVER_SESSIONS}
SELECT {EVENT_KEY}, sec AS epoch_second, pause AS gap_seconds,
       coalesce(pause > 300, true) AS starts_session, start_second
FROM labelled
"""

SESSION_SUMMARY = f"""
WITH {SILVER_SESSIONS}
SELECT user_id, product_code, min(event_ts) AS start_ts, session_uid, max(event_ts) AS end_ts,
       max(sec) - min(sec) AS length_seconds, count(*) AS n_actions,
       first(event_id ORDER BY event_ts, event_id) AS first_event_id,
       last(event_id ORDER BY event_ts, event_id) AS last_event_id
FROM labelled GROUP BY user_id, product_code, session_uid
"""

SESSION_LENGTH_PERCENTILES = f"""
WITH {SILVER_SESSIONS},
lengths AS (
    SELECT product_code, count(*) AS n, list(length_seconds ORDER BY length_seconds) AS sorted
    FROM sessions GROUP BY product_code
)
SELECT product_code, n AS n_sessions, sorted[(n * 50 + 99) // 100] AS p50_seconds,
       sorted[(n * 90 + 99) // 100] AS p90_seconds, sorted[(n * 99 + 99) // 100] AS p99_seconds,
       sorted[n] AS max_seconds
FROM lengths
"""

_GAP_SESSION_KEY = "gap_seconds, user_id, product_code"

GAP_SENSITIVITY = f"""
WITH {SILVER_SESSIONS},
per_gap AS (SELECT *, unnest([60, 300, 900, 1800, 3600, 21600]) AS gap_seconds FROM actions)
SELECT product_code, gap_seconds, count(*) AS n_sessions,
       count(*) FILTER (n_actions = 1) AS n_single_action, avg(length_seconds) AS mean_seconds
FROM {aggregate_sessions(labelled("per_gap", "gap_seconds", _GAP_SESSION_KEY), _GAP_SESSION_KEY)} GROUP BY ALL
"""

BACKGROUND_EVENT_ATTRIBUTION = f"""
WITH distinct_events AS (SELECT DISTINCT {EVENT_KEY} FROM bronze_events WHERE {IS_COMPLETE}),
background AS (SELECT *, {EPOCH_SECOND} AS sec FROM distinct_events WHERE NOT {IS_ACTION}),
moments AS (
    SELECT DISTINCT user_id, product_code, sec, sec AS action_second, session_uid
    FROM {labelled(f"(FROM distinct_events WHERE {IS_ACTION})")}
)
SELECT {EVENT_KEY}, CASE WHEN sec - action_second <= 300 THEN session_uid END AS session_uid,
       CASE WHEN sec - action_second <= 300 THEN sec - action_second END AS seconds_since_action
FROM background ASOF LEFT JOIN moments USING (user_id, product_code, sec)
"""

SESSION_FUNNEL = f"""
WITH {SILVER_SESSIONS},
a AS (SELECT {SESSION_ID_COLUMNS}, min(event_ts) AS at_a FROM labelled WHERE event_id = 'a' GROUP BY ALL),
b AS (
    SELECT {SESSION_ID_COLUMNS}, min(event_ts) AS at_b FROM labelled JOIN a USING ({SESSION_ID_COLUMNS})
    WHERE event_id = 'b' AND event_ts > at_a GROUP BY ALL
),
c AS (
    SELECT {SESSION_ID_COLUMNS}, min(event_ts) AS at_c FROM labelled JOIN b USING ({SESSION_ID_COLUMNS})
    WHERE event_id = 'c' AND event_ts > at_b GROUP BY ALL
)
SELECT product_code, count(*) AS n_sessions, count(at_a) AS n_a, count(at_b) AS n_ab,
       count(at_c) AS n_abc
FROM sessions LEFT JOIN a USING ({SESSION_ID_COLUMNS}) LEFT JOIN b USING ({SESSION_ID_COLUMNS})
LEFT JOIN c USING ({SESSION_ID_COLUMNS}) GROUP BY product_code
"""

ACTION_TRANSITIONS = f"""
WITH {SILVER_SESSIONS},
steps AS (
    SELECT product_code, lag(event_id) OVER {_SESSION_WINDOW} AS from_event_id, event_id AS to_event_id
    FROM labelled
    UNION ALL
    SELECT product_code, last(event_id ORDER BY event_ts, event_id), NULL
    FROM labelled GROUP BY {SESSION_ID_COLUMNS}
)
SELECT *, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY product_code, from_event_id) AS probability
FROM steps GROUP BY product_code, from_event_id, to_event_id
"""

TOP_ACTION_SEQUENCES = f"""
WITH {SILVER_SESSIONS},
occurrences AS (
    SELECT {SESSION_ID_COLUMNS}, event_id || '>' || lead(event_id, 1) OVER later || '>'
           || lead(event_id, 2) OVER later || '>' || lead(event_id, 3) OVER later AS action_path
    FROM labelled WINDOW later AS {_SESSION_WINDOW}
),
paths AS (
    SELECT product_code, action_path, count(DISTINCT ({SESSION_ID_COLUMNS})) AS n_sessions,
           count(*) AS n_occurrences
    FROM occurrences WHERE action_path IS NOT NULL GROUP BY ALL
)
SELECT product_code,
       row_number() OVER (PARTITION BY product_code ORDER BY n_sessions DESC, action_path)::INT
       AS place, action_path, n_sessions, n_occurrences
FROM paths QUALIFY place <= 10
"""
