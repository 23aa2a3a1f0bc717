"""DuckDB reference queries for the landing batch reports."""

from sessionmill.queries.common_sql import IS_ACCEPTED, DELAY_DAYS, IS_ACTION, EVENT_KEY

LATE_ARRIVAL_REJECTS = f"""
SELECT *, {DELAY_DAYS}::INT AS delay_days,
       CASE WHEN event_ts IS NULL THEN 'no_time' WHEN {DELAY_DAYS} < 0 THEN 'future' ELSE 'too_late' END
       AS reason
FROM landing_events WHERE ({IS_ACCEPTED}) IS NOT TRUE
"""

FIRST_DELIVERY_DEDUP = f"""
SELECT {EVENT_KEY}, min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       count(DISTINCT batch_date) AS n_batches, count(*) AS n_rows
FROM landing_events GROUP BY ALL
"""

REDELIVERY_MATRIX = f"""
WITH keys AS (
    SELECT batch_date, min(batch_date) OVER (PARTITION BY {EVENT_KEY}) AS first_batch_date,
           count(*) OVER (PARTITION BY batch_date) AS batch_keys
    FROM (SELECT DISTINCT * FROM landing_events)
)
SELECT first_batch_date, batch_date, count(*) AS n_keys, count(*) / max(batch_keys) AS batch_share
FROM keys WHERE first_batch_date < batch_date GROUP BY ALL
"""

BATCH_LOAD_ACCOUNTING = f"""
WITH fates AS (
    SELECT batch_date, CASE
        WHEN ({IS_ACCEPTED}) IS NOT TRUE THEN 'out_of_range'
        WHEN min(batch_date) FILTER ({IS_ACCEPTED}) OVER (PARTITION BY {EVENT_KEY}) < batch_date
            THEN 'redelivered'
        WHEN ({IS_ACTION}) IS NOT TRUE THEN 'not_action'
        WHEN row_number() OVER (PARTITION BY {EVENT_KEY}, batch_date) > 1 THEN 'repeat'
        WHEN user_id IS NULL OR product_code IS NULL THEN 'null_key'
        ELSE 'gold' END AS fate
    FROM landing_events
)
SELECT batch_date, count(*) AS n_rows, count(*) FILTER (fate = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (fate = 'redelivered') AS n_redelivered,
       count(*) FILTER (fate = 'not_action') AS n_not_action,
       count(*) FILTER (fate = 'repeat') AS n_repeats,
       count(*) FILTER (fate = 'null_key') AS n_null_key, count(*) FILTER (fate = 'gold') AS n_gold
FROM fates GROUP BY batch_date
"""

LANDING_QUALITY_REPORT = """
SELECT batch_date, count(*) AS n_rows, count(*) - count(user_id) AS n_null_user,
       count(*) - count(event_id) AS n_null_type, count(*) - count(event_ts) AS n_null_time,
       count(*) - count(product_code) AS n_null_product,
       count(*) FILTER (NOT regexp_full_match(user_id, '[0-9a-f]{64}')) AS n_bad_user,
       count(event_id) FILTER (event_id NOT IN (SELECT event_id FROM event_types))
       AS n_unknown_type,
       count(*) FILTER (user_id LIKE '%#%' OR product_code LIKE '%#%') AS n_separator
FROM landing_events GROUP BY batch_date
"""

ARRIVAL_COMPLETENESS = f"""
WITH arrivals AS (
    SELECT event_ts::DATE AS event_date, min({DELAY_DAYS})::INT AS delay_days
    FROM landing_events WHERE {DELAY_DAYS} >= 0 GROUP BY {EVENT_KEY}
)
SELECT event_date, delay_days, count(*) AS n_events,
       sum(count(*)) OVER (PARTITION BY event_date ORDER BY delay_days)
       / sum(count(*)) OVER (PARTITION BY event_date) AS cumulative_share
FROM arrivals GROUP BY event_date, delay_days
"""

BATCH_VOLUME_ANOMALIES = """
WITH sizes AS (SELECT batch_date, count(*) AS size FROM landing_events GROUP BY batch_date),
calendar AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
           AS batch_date
    FROM sizes
)
SELECT batch_date, coalesce(size, 0) AS n_rows,
       median(size) OVER (ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN size IS NULL THEN 'missing' WHEN baseline IS NULL THEN 'no_baseline'
            WHEN size < baseline / 2 THEN 'low' WHEN size > baseline * 1.5 THEN 'high'
            ELSE 'ok' END AS status
FROM calendar LEFT JOIN sizes USING (batch_date)
"""

BUSIEST_SESSION_KEYS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id, product_code)::INT AS place,
       user_id, product_code, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM landing_events WHERE {IS_ACTION} AND user_id IS NOT NULL AND product_code IS NOT NULL
GROUP BY user_id, product_code QUALIFY place <= 100
"""
