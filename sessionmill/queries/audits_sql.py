"""DuckDB SQL reference queries for the audits."""

from sessionmill.queries.common_sql import (
    BRONZE,
    IS_COMPLETE,
    IS_ACTION,
    EVENT_KEY,
    SILVER,
    SILVER_SESSIONS,
    labelled,
)

LAYER_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, count(*) AS n_rows, {n_columns} AS n_columns,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
           count(DISTINCT ({EVENT_KEY})) AS n_distinct_keys,
           count(*) FILTER (NOT ({IS_COMPLETE})) AS n_null_key_rows
    FROM {table}
    """
    for layer, table, n_columns in [
        ("landing", "landing_events", 5),
        ("bronze", "bronze_events", 8),
        ("silver", "silver_actions", 8),
    ]
)

LAYER_DATE_COVERAGE = f"""
SELECT layer, event_date, count(*) AS n_rows, min(ingest_date) AS first_ingest_date,
       max(ingest_date) AS last_ingest_date,
       (event_date - lag(event_date) OVER (PARTITION BY layer ORDER BY event_date) - 1)::INT
       AS days_missing_before
FROM (SELECT 'bronze' AS layer, * FROM {BRONZE} UNION ALL SELECT 'silver', * FROM {SILVER})
GROUP BY layer, event_date
"""

LAYER_RECONCILIATION = f"""
WITH bronze AS (SELECT {EVENT_KEY} FROM bronze_events WHERE {IS_ACTION}),
silver AS (SELECT {EVENT_KEY} FROM silver_actions),
keys AS (
    SELECT 'both' AS side, event_ts FROM (FROM bronze INTERSECT FROM silver)
    UNION ALL SELECT 'bronze', event_ts FROM (FROM bronze EXCEPT FROM silver)
    UNION ALL SELECT 'silver', event_ts FROM (FROM silver EXCEPT FROM bronze)
)
SELECT event_ts::DATE AS event_date, count(*) FILTER (side = 'both') AS n_both,
       count(*) FILTER (side = 'bronze') AS n_bronze_only,
       count(*) FILTER (side = 'silver') AS n_silver_only
FROM keys GROUP BY ALL
"""

BRONZE_DUPLICATE_KEYS = f"""
SELECT {EVENT_KEY}, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT ingest_date) AS n_ingest_dates
FROM bronze_events GROUP BY ALL HAVING count(*) > 1
"""

LATEST_ACTIONS_PREVIEW = f"""
SELECT row_number() OVER (
           ORDER BY event_ts DESC NULLS LAST,
                    user_id, product_code, event_id, ingest_ts, source_file
       )::INT AS row_no, {EVENT_KEY}, source_file, ingest_ts
FROM silver_actions QUALIFY row_no <= 100
"""

_APPEND_ONLY_GOLD = f"""{SILVER_SESSIONS},
runs AS (SELECT DISTINCT ingest_date AS run_date FROM silver_actions),
seen AS (
    FROM actions JOIN runs ON ingest_date <= run_date AND run_date - event_date BETWEEN 0 AND 5
),
gold AS (
    SELECT DISTINCT {EVENT_KEY}, session_uid
    FROM {labelled("seen", keys="run_date, user_id, product_code")}
)"""

GOLD_PROFILE = f"""
WITH {_APPEND_ONLY_GOLD}
SELECT count(*) AS n_rows, count(DISTINCT session_uid) AS n_session_ids,
       count(DISTINCT ({EVENT_KEY})) AS n_actions,
       (SELECT count(*) FROM (SELECT 1 FROM gold GROUP BY {EVENT_KEY} HAVING count(*) > 1))
       AS n_multi_id_actions
FROM gold
"""

STALE_GOLD_ROWS = f"""
WITH {_APPEND_ONLY_GOLD}
SELECT {EVENT_KEY}, gold.session_uid, latest.session_uid AS current_session_uid,
       bool_or(gold.session_uid = latest.session_uid) OVER (PARTITION BY {EVENT_KEY}) AS has_current
FROM gold JOIN {labelled(f"(SELECT DISTINCT {EVENT_KEY} FROM gold)")} latest USING ({EVENT_KEY})
QUALIFY gold.session_uid <> latest.session_uid
"""

BATCHES_PER_SESSION = f"""
WITH {SILVER_SESSIONS}
SELECT session_uid, count(*) AS n_actions, count(DISTINCT ingest_date) AS n_batches,
       rank() OVER (ORDER BY count(DISTINCT ingest_date) DESC) AS batch_rank
FROM labelled GROUP BY session_uid
"""

SESSION_LOOKUP = f"""
WITH {SILVER_SESSIONS}
SELECT session_uid, {EVENT_KEY}, epoch_us(event_ts) AS epoch_micros, ingest_date FROM labelled
WHERE session_uid = (
    SELECT session_uid FROM labelled GROUP BY session_uid
    ORDER BY count(DISTINCT ingest_date) DESC, session_uid LIMIT 1
)
"""

STORED_WAREHOUSE_AUDIT = f"""
WITH keys AS (
    SELECT 'bronze' AS layer, event_ts, count(*) AS n FROM bronze_events GROUP BY {EVENT_KEY}
    UNION ALL SELECT 'silver', event_ts, count(*) FROM silver_actions GROUP BY {EVENT_KEY}
    UNION ALL SELECT 'gold', event_ts, count(*) FROM gold_actions GROUP BY {EVENT_KEY}
), sizes AS (
    SELECT layer, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
           count(*) FILTER (n > 1) AS n_repeated_keys, count(DISTINCT event_ts::DATE) AS n_dates
    FROM (VALUES ('bronze'), ('silver'), ('gold')) layers(layer) LEFT JOIN keys USING (layer)
    GROUP BY layer
), held AS (SELECT {EVENT_KEY}, session_uid AS stored_uid, ingest_date FROM gold_actions),
batches AS (SELECT count(DISTINCT ingest_date) AS n FROM held GROUP BY stored_uid),
ids AS (SELECT count(DISTINCT stored_uid) AS n FROM held GROUP BY {EVENT_KEY})
FROM sizes LEFT JOIN (
    SELECT 'gold' AS layer, (SELECT count(*) FROM batches) AS n_session_ids,
           (SELECT count(*) FROM batches WHERE n > 1) AS n_multi_batch_ids,
           (SELECT count(*) FROM ids WHERE n > 1) AS n_multi_id_keys,
           (SELECT count(*) FROM {labelled("held")} WHERE stored_uid <> session_uid) AS n_stale_rows
) USING (layer)
"""
