"""DuckDB SQL for the product usage and user activity queries."""

from sessionmill.queries.common_sql import (
    SESSION_ID_COLUMNS,
    SILVER_SESSIONS,
    epoch_to_timestamp,
)

DAILY_PRODUCT_USAGE = f"""
WITH {SILVER_SESSIONS}
SELECT session_date, product_code, count(DISTINCT user_id) AS n_users, count(*) AS n_sessions,
       sum(n_actions)::BIGINT AS n_actions, sum(length_seconds)::BIGINT AS total_seconds,
       avg((n_actions = 1)::INT) AS single_action_share
FROM sessions GROUP BY ALL
"""

USAGE_ROLLUP = f"""
WITH {SILVER_SESSIONS}
SELECT ['week_product', 'week', 'product', 'all'][grouping(week_start, product_code) + 1] AS grain,
       week_start, product_code, count(DISTINCT user_id) AS n_users, count(*) AS n_sessions,
       sum(length_seconds)::BIGINT AS total_seconds
FROM (SELECT *, date_trunc('week', session_date)::DATE AS week_start FROM sessions)
GROUP BY CUBE (week_start, product_code) HAVING count(*) > 0
"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH {SILVER_SESSIONS},
open_seconds AS (
    SELECT product_code, unnest(generate_series(start_second, end_second)) AS sec FROM sessions
)
SELECT product_code, {epoch_to_timestamp("sec")}::DATE AS usage_date, count(*) AS peak_sessions,
       sec AS peak_second
FROM open_seconds GROUP BY product_code, sec
QUALIFY row_number() OVER (PARTITION BY product_code, usage_date ORDER BY count(*) DESC, sec) = 1
"""

HOURLY_SESSION_TIME = f"""
WITH {SILVER_SESSIONS},
occupied AS (SELECT {SESSION_ID_COLUMNS}, unnest(range(start_second, end_second)) AS sec FROM sessions)
SELECT product_code, date_trunc('hour', {epoch_to_timestamp("sec")}) AS hour_start, count(*) AS active_seconds,
       count(DISTINCT ({SESSION_ID_COLUMNS})) AS n_sessions, count(DISTINCT user_id) AS n_users
FROM occupied GROUP BY ALL
"""

CROSS_PRODUCT_OVERLAP = f"""
WITH {SILVER_SESSIONS}
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS n_overlaps,
       count(DISTINCT user_id) AS n_users,
       sum(least(a.end_second, b.end_second) - greatest(a.start_second, b.start_second) + 1)::BIGINT
       AS shared_seconds
FROM sessions a JOIN sessions b USING (user_id)
WHERE a.product_code < b.product_code AND a.start_second <= b.end_second
  AND b.start_second <= a.end_second
GROUP BY ALL
"""

PRODUCT_SWITCHES = f"""
WITH {SILVER_SESSIONS},
steps AS (
    SELECT user_id, product_code AS to_product,
           lag(product_code) OVER (PARTITION BY user_id ORDER BY start_second, product_code)
           AS from_product
    FROM sessions
)
SELECT from_product, to_product, count(*) AS n_switches, count(DISTINCT user_id) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS switch_share
FROM steps WHERE from_product <> to_product GROUP BY from_product, to_product
"""

USER_ENGAGEMENT = f"""
WITH {SILVER_SESSIONS},
days AS (
    SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
           count(DISTINCT event_date) AS active_days
    FROM actions GROUP BY user_id
),
products AS (
    SELECT user_id, product_code, count(*) AS n, sum(n_actions) AS size,
           sum(length_seconds) AS spent
    FROM sessions GROUP BY ALL
)
SELECT user_id, first_ts, last_ts, active_days, count(*) AS n_products,
       sum(n)::BIGINT AS n_sessions, sum(size)::BIGINT AS n_actions,
       sum(spent)::BIGINT AS total_seconds,
       first(product_code ORDER BY size DESC, product_code) AS main_product
FROM days JOIN products USING (user_id) GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {SILVER_SESSIONS},
visits AS (SELECT DISTINCT product_code, user_id, event_date AS visit_date FROM actions)
SELECT product_code, event_date,
       count(DISTINCT user_id) FILTER (visit_date = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (visit_date > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT product_code, event_date FROM actions) JOIN visits USING (product_code)
WHERE visit_date BETWEEN event_date - 27 AND event_date GROUP BY product_code, event_date
"""

RETENTION_COHORTS = f"""
WITH {SILVER_SESSIONS},
members AS (
    SELECT user_id, product_code, date_trunc('week', min(event_date))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY product_code, cohort_week) AS cohort_size
    FROM actions GROUP BY user_id, product_code
)
SELECT product_code, cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM actions JOIN members USING (user_id, product_code)
GROUP BY product_code, cohort_week, week_no, cohort_size
"""

ACTIVITY_STREAKS = f"""
WITH {SILVER_SESSIONS},
islands AS (
    SELECT *, event_date - dense_rank() OVER (PARTITION BY user_id ORDER BY event_date)::INT
              AS island
    FROM actions
)
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date)::INT AS n_days, count(*) AS n_actions,
       (first_date - lag(last_date) OVER (PARTITION BY user_id ORDER BY island) - 1)::INT
       AS idle_days_before
FROM islands GROUP BY user_id, island
"""
