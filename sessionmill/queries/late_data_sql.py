"""DuckDB reference queries for the impact of late-arriving actions."""

from sessionmill.queries.common_sql import (
    IS_COMPLETE,
    DELAY_DAYS,
    EARLIER_SESSIONS,
    IS_ACTION,
    EVENT_KEY,
    LATEST_INGEST_DATE,
    SESSION_ID_COLUMNS,
    SILVER_SESSIONS,
    labelled,
    aggregate_sessions,
    epoch_to_timestamp,
)

AFFECTED_DATES = f"""
WITH {SILVER_SESSIONS}, {EARLIER_SESSIONS}
SELECT labelled.event_date, count(*) FILTER (was.start_second IS NULL) AS n_new,
       count(*) FILTER (was.start_second <> labelled.start_second) AS n_relabelled,
       count(*) FILTER (was.start_second = labelled.start_second) AS n_unchanged
FROM labelled LEFT JOIN labelled_before was USING ({EVENT_KEY})
GROUP BY labelled.event_date HAVING n_new + n_relabelled > 0
"""

DAILY_USAGE_RESTATEMENT = f"""
WITH {SILVER_SESSIONS}, {EARLIER_SESSIONS}
SELECT session_date, product_code, count(*) FILTER (is_earlier) AS sessions_before,
       count(*) FILTER (NOT is_earlier) AS sessions_after,
       coalesce(sum(length_seconds) FILTER (is_earlier), 0)::BIGINT AS seconds_before,
       coalesce(sum(length_seconds) FILTER (NOT is_earlier), 0)::BIGINT AS seconds_after
FROM (SELECT *, true AS is_earlier FROM sessions_before UNION ALL SELECT *, false FROM sessions)
GROUP BY session_date, product_code
HAVING sessions_before <> sessions_after OR seconds_before <> seconds_after
"""

WINDOW_EDGE_CUTS = f"""
WITH {SILVER_SESSIONS}
SELECT {SESSION_ID_COLUMNS}, event_date AS cut_date, min(sec) AS cut_start_second,
       (sum(count(*)) OVER (PARTITION BY {SESSION_ID_COLUMNS} ORDER BY event_date DESC))::BIGINT
       AS n_actions_cut
FROM labelled WHERE event_date > {epoch_to_timestamp("start_second")}::DATE GROUP BY {SESSION_ID_COLUMNS}, event_date
"""

LOOKBACK_SENSITIVITY = f"""
WITH lookbacks AS (SELECT unnest([0, 1, 2, 3, 5, 7, 14, 30]) AS lookback_days),
delivered AS (FROM landing_events WHERE {IS_COMPLETE} AND {IS_ACTION} AND {DELAY_DAYS} >= 0),
kept AS (
    SELECT DISTINCT lookback_days, {EVENT_KEY} FROM delivered JOIN lookbacks ON {DELAY_DAYS} <= lookback_days
)
SELECT lookback_days, count(sec) AS n_actions,
       count(DISTINCT ({SESSION_ID_COLUMNS})) FILTER (sec IS NOT NULL) AS n_sessions,
       (SELECT count(DISTINCT ({EVENT_KEY})) FROM delivered) - count(sec) AS n_lost
FROM lookbacks LEFT JOIN {labelled("kept", keys="lookback_days, user_id, product_code")}
USING (lookback_days) GROUP BY lookback_days
"""

_RUN_SESSION_KEY = "run_date, user_id, product_code"

_RETIRED_STARTS = f"""{SILVER_SESSIONS},
runs AS (SELECT DISTINCT ingest_date AS run_date FROM silver_actions),
seen AS (FROM actions JOIN runs ON ingest_date <= run_date),
history AS {aggregate_sessions(labelled("seen", keys=_RUN_SESSION_KEY), keys=_RUN_SESSION_KEY)},
starts AS (SELECT {SESSION_ID_COLUMNS}, min(run_date) AS born_on FROM history GROUP BY ALL),
retired AS (
    SELECT user_id, product_code, starts.start_second, min(run_date) AS retired_on,
           arg_min(history.start_second, run_date) AS successor_start
    FROM starts JOIN history USING (user_id, product_code)
    WHERE run_date > born_on AND starts.start_second > history.start_second
      AND starts.start_second <= history.end_second
    GROUP BY ALL
)"""

SESSION_ID_RESOLUTION = f"""
WITH RECURSIVE {_RETIRED_STARTS},
chains AS (
    SELECT *, successor_start AS final_start, 1 AS n_hops FROM retired
    UNION ALL
    SELECT chains.* REPLACE (retired.successor_start AS final_start, n_hops + 1 AS n_hops)
    FROM chains JOIN retired ON retired.user_id = chains.user_id
     AND retired.product_code = chains.product_code AND retired.start_second = chains.final_start
)
FROM chains QUALIFY n_hops = max(n_hops) OVER (PARTITION BY {SESSION_ID_COLUMNS})
"""

SESSION_ID_STABILITY = f"""
WITH {_RETIRED_STARTS}
SELECT product_code, wait_days, count(*) AS n_ids, count(retired_on) AS n_retired,
       n_retired / n_ids AS retired_share
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS wait_days FROM starts)
LEFT JOIN retired USING ({SESSION_ID_COLUMNS})
WHERE born_on + wait_days < coalesce(retired_on, {LATEST_INGEST_DATE}) GROUP BY product_code, wait_days
"""
