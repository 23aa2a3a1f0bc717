"""DuckDB reference queries for retention, user erasure and load rollback."""

from sessionmill.queries.common_sql import (
    IS_COMPLETE,
    IS_ACTION,
    EVENT_KEY,
    SILVER_SESSIONS,
    labelled,
    event_keys_match,
)

BRONZE_EXPIRY = f"""
WITH fates AS (
    SELECT ingest_date, CASE
        WHEN ingest_date >= latest - 2 THEN 'recent'
        WHEN {IS_ACTION} AND NOT EXISTS (FROM silver_actions s WHERE {event_keys_match("s", "b")})
            THEN 'unrefined'
        WHEN event_ts::DATE >= latest - 4 THEN 'redeliverable'
        ELSE 'expired' END AS fate
    FROM (SELECT *, max(ingest_date) OVER () AS latest FROM bronze_events) b
)
SELECT ingest_date, count(*) AS rows_before, count(*) FILTER (fate = 'recent') AS n_recent,
       count(*) FILTER (fate = 'unrefined') AS n_unrefined,
       count(*) FILTER (fate = 'redeliverable') AS n_redeliverable,
       count(*) FILTER (fate = 'expired') AS n_expired, rows_before - n_expired AS rows_after
FROM fates GROUP BY ingest_date
"""

USER_ERASURE = """
WITH stored AS (
    SELECT 'bronze' AS layer, ingest_date AS partition_date, user_id, ingest_date FROM bronze_events
    UNION ALL SELECT 'silver', event_ts::DATE, user_id, ingest_date FROM silver_actions
    UNION ALL SELECT 'gold', event_ts::DATE, user_id, ingest_date FROM gold_actions
), judged AS (
    SELECT *, user_id IS NOT NULL
              AND max(ingest_date) OVER (PARTITION BY user_id) < max(ingest_date) OVER () - 7
              AS is_erased
    FROM stored
)
SELECT layer, partition_date, count(*) AS rows_before,
       count(*) FILTER (NOT is_erased) AS rows_after,
       count(DISTINCT user_id) FILTER (is_erased) AS n_users_erased
FROM judged GROUP BY layer, partition_date
"""

LOAD_ROLLBACK = f"""
WITH {SILVER_SESSIONS},
withdrawn AS (
    SELECT DISTINCT ingest_date FROM silver_actions ORDER BY ingest_date DESC LIMIT 1 OFFSET 1
),
remaining AS (
    SELECT {EVENT_KEY}, min(ingest_date) AS ingest_date
    FROM silver_actions ANTI JOIN withdrawn USING (ingest_date) WHERE {IS_COMPLETE} GROUP BY {EVENT_KEY}
)
SELECT {EVENT_KEY}, now.session_uid, labelled.session_uid AS previous_session_uid, now.ingest_date
FROM {labelled("remaining")} now JOIN labelled USING ({EVENT_KEY})
"""
