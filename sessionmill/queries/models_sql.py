"""DuckDB reference queries for the models with a deterministic fit."""

from sessionmill.queries.common_sql import (
    IS_ACCEPTED,
    DELAY_DAYS,
    EVENT_KEY,
    SILVER_SESSIONS,
)

GAP_MIXTURE_FIT = f"""
WITH RECURSIVE {SILVER_SESSIONS},
gaps AS (
    SELECT product_code, ln(pause) AS x FROM labelled WHERE pause > 0
    QUALIFY count(*) OVER (PARTITION BY product_code) >= 100
),
fits AS (
    SELECT product_code, 0 AS iteration, count(*) AS n_gaps, 0.5::DOUBLE AS short_weight,
           ln(30) AS short_mean, 1::DOUBLE AS short_variance, ln(10000) AS long_mean,
           1::DOUBLE AS long_variance
    FROM gaps GROUP BY product_code
    UNION ALL
    SELECT product_code, iteration + 1, n_gaps, avg(p),
           sum(p * x) / sum(p), greatest(sum(p * x * x) / sum(p) - (sum(p * x) / sum(p)) ^ 2, 0.01),
           sum(q * x) / sum(q), greatest(sum(q * x * x) / sum(q) - (sum(q * x) / sum(q)) ^ 2, 0.01)
    FROM (
        SELECT *, ln(short_weight / (1 - short_weight)) + ln(long_variance / short_variance) / 2
                  + (x - long_mean) ^ 2 / long_variance / 2
                  - (x - short_mean) ^ 2 / short_variance / 2 AS log_odds,
               1 / (1 + exp(-log_odds)) AS p, 1 / (1 + exp(log_odds)) AS q
        FROM fits JOIN gaps USING (product_code) WHERE iteration < 20
    )
    GROUP BY product_code, iteration, n_gaps
)
SELECT * EXCLUDE (iteration) FROM fits WHERE iteration = 20
"""

LATE_VOLUME_FORECAST = f"""
WITH arrivals AS (
    SELECT product_code, event_ts::DATE AS event_date, min({DELAY_DAYS}) AS delay,
           (SELECT max(batch_date) FROM landing_events) - event_ts::DATE AS days_old
    FROM landing_events WHERE product_code IS NOT NULL AND {IS_ACCEPTED} GROUP BY {EVENT_KEY}
),
training AS (
    FROM arrivals WHERE days_old >= 5 AND event_date >= (SELECT min(batch_date) FROM landing_events)
),
seen AS (
    SELECT product_code, event_date, days_old, count(*) AS n_seen
    FROM arrivals WHERE days_old < 5 GROUP BY ALL
)
SELECT product_code, event_date, n_seen, n_seen * (
           SELECT count(*) / nullif(count(*) FILTER (delay <= seen.days_old), 0)
           FROM training WHERE training.product_code = seen.product_code
       ) AS expected_total
FROM seen
"""
