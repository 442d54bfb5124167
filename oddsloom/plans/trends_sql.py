"""DuckDB SQL equivalents of the time series jobs."""

from oddsloom.plans.collect_sql import MARKET_CHANCES
from oddsloom.plans.inputs_sql import READINGS_CTE, LATEST_CALLS_CTE

_READING_CHANGES_CTE = f"""{READINGS_CTE},
steps AS (
    SELECT *, lag(forecast_at) OVER onward AS previous_at, lag(p_a) OVER onward AS p_before
    FROM readings WINDOW onward AS (PARTITION BY contest_id, unit_code ORDER BY forecast_at)
)"""

FEED_FRESHNESS = f"""WITH {_READING_CHANGES_CTE}
SELECT contest_id, unit_code, count(forecast_at) AS n_readings, max(forecast_at) AS last_at,
       date_diff('second', last_at, max(last_at) OVER (PARTITION BY contest_id)) AS seconds_behind,
       max(date_diff('second', previous_at, forecast_at)) AS longest_gap_seconds,
       CASE WHEN n_readings = 0 THEN 'missing' WHEN seconds_behind = 0 THEN 'fresh' ELSE 'stale' END AS status
FROM contest_units LEFT JOIN steps USING (contest_id, unit_code) GROUP BY contest_id, unit_code"""

DAILY_FORECAST_SERIES = f"""WITH {READINGS_CTE},
spans AS (
    SELECT contest_id, unit_code, min(forecast_at)::DATE AS first_day,
           max(max(forecast_at)) OVER (PARTITION BY contest_id)::DATE AS last_day
    FROM readings GROUP BY contest_id, unit_code
),
days AS (SELECT contest_id, unit_code,
         unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS forecast_date FROM spans)
SELECT d.*, p_a, forecast_at::DATE < forecast_date AS carried,
       avg(p_a) OVER (PARTITION BY d.contest_id, d.unit_code ORDER BY forecast_date ROWS 6 PRECEDING) AS p_week
FROM days d ASOF JOIN readings r
     ON r.contest_id = d.contest_id AND r.unit_code = d.unit_code AND forecast_date + INTERVAL 1 DAY > forecast_at"""

FORECAST_MOVERS = f"""WITH {_READING_CHANGES_CTE}
SELECT contest_id,
       row_number() OVER (PARTITION BY contest_id ORDER BY round(abs(p_a - p_before), 9) DESC, forecast_at,
                unit_code)::INT AS place,
       unit_code, forecast_at AS moved_at, p_before, p_a AS p_after,
       sign(p_before - 0.5) * sign(p_a - 0.5) < 0 AS flipped
FROM steps WHERE round(abs(p_a - p_before), 9) > 0 QUALIFY place <= 5"""

ACCURACY_BY_LEAD_TIME = f"""WITH {READINGS_CTE}, {LATEST_CALLS_CTE}
SELECT (date_diff('microsecond', forecast_at, called_at) // 86400000000)::INT AS days_ahead, count(*) AS n_readings,
       count(DISTINCT (contest_id, unit_code)) AS n_units, avg((p_a - outcome) ** 2) AS brier,
       avg(((outcome = 1 AND p_a > 0.5) OR (outcome = 0 AND p_a < 0.5))::INT) AS hit_rate
FROM readings JOIN outcomes USING (contest_id, unit_code) WHERE forecast_at <= called_at GROUP BY days_ahead"""

MARKET_VS_MODEL_ASOF = f"""WITH {READINGS_CTE}, {MARKET_CHANCES},
quoted AS (
    SELECT snapshot_id, contest_id, unit_code, taken_at, max(p_a) AS p_market
    FROM market_chances JOIN contest_units USING (contest_id, unit_name) WHERE p_a IS NOT NULL GROUP BY ALL
)
SELECT q.*, p_a AS p_model, forecast_at AS model_at,
       date_diff('microsecond', forecast_at, taken_at) // 1000000 AS age_seconds
FROM quoted q ASOF LEFT JOIN readings r ON r.contest_id = q.contest_id AND r.unit_code = q.unit_code
     AND taken_at >= forecast_at"""
