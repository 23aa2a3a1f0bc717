"""DuckDB reference queries for the output of the batch loads."""

from sessionmill.queries.common_sql import (
    IS_ACCEPTED,
    ACCEPTED_ACTIONS,
    BRONZE,
    IS_COMPLETE,
    EARLIER_SESSIONS,
    IS_EARLIEST_COPY,
    IS_ACTION,
    EVENT_KEY,
    LATEST_INGEST_DATE,
    SILVER,
    SILVER_SESSIONS,
    labelled,
    event_keys_match,
)

_FIRST_BATCH = "(SELECT min(batch_date) FROM landing_events)"
_NOT_IN_BRONZE = f"NOT EXISTS (FROM bronze_events stored WHERE {event_keys_match('stored', 'offered')})"
_NOT_IN_SILVER = f"NOT EXISTS (FROM silver_actions stored WHERE {event_keys_match('stored', 'offered')})"

BRONZE_INGEST_BATCH = f"""
SELECT {EVENT_KEY}, event_ts::DATE AS event_date, 'batch_' || batch_date || '.parquet' AS source_file,
       batch_date::TIMESTAMP AT TIME ZONE 'UTC' AS ingest_ts, batch_date AS ingest_date
FROM landing_events offered
WHERE batch_date = {_FIRST_BATCH} AND {IS_ACCEPTED} AND {_NOT_IN_BRONZE}
"""

BRONZE_INGEST_FOLDER = f"""
SELECT {EVENT_KEY}, event_ts::DATE AS event_date, 'batch_' || batch_date || '.parquet' AS source_file
FROM landing_events offered WHERE {_NOT_IN_BRONZE}
"""

SILVER_REFINE_BATCH = f"""
SELECT * FROM {BRONZE} offered
WHERE ingest_date = (SELECT max(ingest_date) FROM bronze_events)
  AND ingest_date - event_date BETWEEN 0 AND 5 AND {IS_ACTION} AND {_NOT_IN_SILVER}
QUALIFY {IS_EARLIEST_COPY}
"""

SILVER_REFINE_ALL = f"""
SELECT * FROM {BRONZE} offered WHERE {IS_ACTION} AND {_NOT_IN_SILVER} QUALIFY {IS_EARLIEST_COPY}
"""

GOLD_SESSIONIZE_WINDOW = f"""
WITH actions AS (
    FROM {SILVER} WHERE {IS_COMPLETE} AND {LATEST_INGEST_DATE} - event_date BETWEEN 0 AND 5
    QUALIFY {IS_EARLIEST_COPY}
)
SELECT {EVENT_KEY}, event_date, session_uid, source_file, ingest_ts, ingest_date
FROM {labelled("actions")}
"""

GOLD_APPEND_MERGE = f"""
WITH {SILVER_SESSIONS},
runs AS (SELECT unnest([{LATEST_INGEST_DATE} - 1, {LATEST_INGEST_DATE}]) AS run_date),
seen AS (
    FROM actions JOIN runs ON ingest_date <= run_date AND run_date - event_date BETWEEN 0 AND 5
)
SELECT DISTINCT {EVENT_KEY}, event_date, session_uid, ingest_date
FROM {labelled("seen", keys="run_date, user_id, product_code")}
"""

GOLD_LATE_REPAIR = f"""
WITH {SILVER_SESSIONS}, {EARLIER_SESSIONS}
SELECT {EVENT_KEY}, labelled.event_date, labelled.session_uid,
       labelled_before.session_uid AS previous_session_uid
FROM labelled LEFT JOIN labelled_before USING ({EVENT_KEY})
"""

GOLD_REBUILD = f"""
WITH actions AS (
    SELECT {EVENT_KEY}, min(ingest_date) AS ingest_date FROM bronze_events
    WHERE {IS_COMPLETE} AND event_id IN (SELECT event_id FROM event_types WHERE is_user_action)
    GROUP BY ALL
)
SELECT {EVENT_KEY}, event_ts::DATE AS event_date, session_uid, ingest_date
FROM {labelled("actions", gap=1800)}
"""

LAYERS_AFTER_FIRST_BATCH = f"""
bronze AS (FROM {BRONZE} UNION ALL BY NAME ({BRONZE_INGEST_BATCH})),
silver AS (
    SELECT {EVENT_KEY}, ingest_date FROM silver_actions
    UNION ALL
    SELECT DISTINCT {EVENT_KEY}, ingest_date FROM bronze offered
    WHERE ingest_date = {_FIRST_BATCH} AND ingest_date - event_date BETWEEN 0 AND 5
      AND {IS_ACTION} AND {_NOT_IN_SILVER}
),
actions AS (
    SELECT {EVENT_KEY}, min(ingest_date) AS ingest_date FROM silver
    WHERE {IS_COMPLETE} AND {_FIRST_BATCH} - event_ts::DATE BETWEEN 0 AND 5 GROUP BY ALL
)"""

DAILY_LOAD = f"""
WITH {LAYERS_AFTER_FIRST_BATCH}
SELECT {EVENT_KEY}, session_uid, ingest_date FROM {labelled("actions")}
"""

BACKFILL_LOAD = f"""
WITH {ACCEPTED_ACTIONS}
SELECT {EVENT_KEY}, event_date, session_uid, 'batch_' || ingest_date || '.parquet' AS source_file,
       ingest_date
FROM {labelled("actions")}
"""


def _parse_date(column: str, default: str) -> str:
    return f"""CASE WHEN coalesce({column}, '') IN ('', 'auto') THEN {default}
        WHEN strftime(try_cast({column} AS DATE), '%Y-%m-%d') = {column} AND length({column}) = 10
        THEN try_cast({column} AS DATE) END"""


_LOADED_ROWS = f"""
runs AS (
    SELECT run_id, {_parse_date("start_date", "run_date - 5")} AS first_day,
           {_parse_date("end_date", "run_date")} AS last_day,
           {_parse_date("as_of", "run_date")} AS batch
    FROM load_runs
),
loaded AS (
    SELECT run_id, {EVENT_KEY} FROM runs JOIN landing_events
    ON batch_date = batch AND event_ts::DATE BETWEEN first_day AND last_day
)"""

RUN_SCHEDULE_REPLAY = f"""
WITH {_LOADED_ROWS},
added AS (
    SELECT run_id, count(*) AS n_bronze, count(DISTINCT ({EVENT_KEY})) FILTER ({IS_ACTION}) AS n_silver
    FROM (FROM loaded QUALIFY run_id = min(run_id) OVER (PARTITION BY {EVENT_KEY})) GROUP BY run_id
)
SELECT run_id,
       CASE WHEN first_day IS NULL OR last_day IS NULL OR batch IS NULL THEN 'bad_date'
            WHEN batch IN (SELECT batch_date FROM landing_events) THEN 'ok'
            ELSE 'missing_batch' END AS status,
       coalesce(n_bronze, 0) AS bronze_added, coalesce(n_silver, 0) AS silver_added
FROM runs LEFT JOIN added USING (run_id)
"""

BACKFILL_PLAN = f"""
WITH {_LOADED_ROWS},
due AS (
    SELECT {EVENT_KEY}, min(batch_date) AS batch_date FROM landing_events WHERE {IS_ACCEPTED} GROUP BY ALL
)
SELECT batch_date, min(event_ts)::DATE AS start_date, max(event_ts)::DATE AS end_date,
       count(*) AS n_missing
FROM due WHERE NOT EXISTS (FROM loaded WHERE {event_keys_match("loaded", "due")}) GROUP BY batch_date
"""

GOLD_SET_ASIDE = f"""
SELECT {EVENT_KEY}, event_date, source_file, ingest_ts, ingest_date
FROM {SILVER} WHERE NOT ({IS_COMPLETE}) QUALIFY {IS_EARLIEST_COPY}
"""
