"""DuckDB SQL for the expected results of table setup and maintenance."""

from sessionmill.queries.common_sql import (
    IS_COMPLETE,
    EARLIER_SESSIONS,
    EVENT_KEY,
    SESSION_ID_COLUMNS,
    SILVER_SESSIONS,
)

WAREHOUSE_SETUP = """
SELECT 'bronze' AS layer, 'ingest_date' AS partition_column, 8 AS n_columns,
       count(DISTINCT ingest_date) AS n_partitions, count(*) AS n_rows
FROM bronze_events
UNION ALL
SELECT 'silver', 'event_date', 8, count(DISTINCT [event_date]), count(*) FROM silver_actions
UNION ALL
SELECT 'gold', 'event_date', 9, 0, 0
"""

GOLD_NULL_CHECK = f"""
WITH keys AS (SELECT DISTINCT {EVENT_KEY}, {IS_COMPLETE} AS is_complete FROM silver_actions),
attempts AS (
    SELECT attempt, count(is_complete) AS n_offered,
           n_offered - count(user_id) AS user_id, n_offered - count(event_id) AS event_id,
           n_offered - count(event_ts) AS event_ts,
           n_offered - count(user_id || product_code || event_ts) AS session_uid,
           0 AS source_file, 0 AS ingest_ts, 0 AS ingest_date
    FROM (VALUES ('raw'), ('clean')) names(attempt)
    LEFT JOIN keys ON attempt = 'raw' OR is_complete GROUP BY attempt
)
SELECT attempt, column_name, n_nulls, max(n_nulls) OVER (PARTITION BY attempt) = 0 AS committed,
       CASE WHEN committed THEN n_offered ELSE 0 END AS gold_rows
FROM (
    UNPIVOT attempts ON COLUMNS(* EXCLUDE (attempt, n_offered)) INTO NAME column_name VALUE n_nulls
)
"""

SILVER_DEDUP_REWRITE = f"""
SELECT event_ts::DATE AS event_date, count(*) AS rows_before,
       count(DISTINCT ({EVENT_KEY})) AS rows_after, rows_before <> rows_after AS changed
FROM silver_actions GROUP BY event_ts::DATE
"""

SESSION_TABLE_MERGE = f"""
WITH {SILVER_SESSIONS}, {EARLIER_SESSIONS}
SELECT {SESSION_ID_COLUMNS}, CASE WHEN was.n_actions IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       sessions.end_second, sessions.n_actions, NULL::BIGINT AS merged_into
FROM sessions LEFT JOIN sessions_before was USING ({SESSION_ID_COLUMNS})
WHERE sessions.n_actions IS DISTINCT FROM was.n_actions
UNION ALL
SELECT user_id, product_code, was.start_second, 'delete', was.end_second, was.n_actions,
       sessions.start_second
FROM sessions_before was JOIN sessions USING (user_id, product_code)
WHERE was.start_second > sessions.start_second AND was.start_second <= sessions.end_second
"""
