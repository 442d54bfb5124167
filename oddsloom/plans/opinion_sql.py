"""DuckDB SQL equivalents of the jobs that aggregate and score the current forecasts."""

from oddsloom.plans.inputs_sql import (
    CONTEST_TOTALS_CTE,
    CURRENT_FORECASTS_CTE,
    LATEST_CALLS_CTE,
)

CONSENSUS_FORECAST = f"""WITH {CURRENT_FORECASTS_CTE}
SELECT contest_id, unit_code, weight, count(p_a) AS n_sources, avg(p_a) AS p_mean, median(p_a) AS p_median,
       min(p_a) AS p_min, max(p_a) AS p_max, count(*) FILTER (p_a > 0.5) AS n_for_a,
       count(*) FILTER (p_a < 0.5) AS n_for_b
FROM contest_units LEFT JOIN forecasts USING (contest_id, unit_code, weight) GROUP BY ALL"""

OUTLIER_FORECASTS = f"""WITH {CURRENT_FORECASTS_CTE}
SELECT contest_id, unit_code, source, p_a, count(*) OVER rest AS n_others, median(p_a) OVER rest AS p_others
FROM forecasts
WINDOW rest AS (PARTITION BY contest_id,
         unit_code ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY n_others >= 3 AND round(abs(p_a - p_others), 9) > 0.25"""

EXPECTED_WEIGHT_BY_SOURCE = f"""WITH {CURRENT_FORECASTS_CTE}, {CONTEST_TOTALS_CTE}
SELECT contest_id, source, sum(weight * p_a) AS expected_a,
       coalesce(sum(weight) FILTER (p_a > 0.5), 0)::BIGINT AS favoured_a,
       coalesce(sum(weight) FILTER (p_a < 0.5), 0)::BIGINT AS favoured_b,
       coalesce(sum(weight) FILTER (p_a = 0.5), 0)::BIGINT AS toss_up,
       (max(total_weight) - sum(weight))::BIGINT AS uncovered
FROM forecasts JOIN totals USING (contest_id) GROUP BY contest_id, source"""

TIPPING_POINT_LADDER = f"""WITH {CURRENT_FORECASTS_CTE}, {CONTEST_TOTALS_CTE},
ladder AS (
    SELECT contest_id, source, unit_code, p_a, (row_number() OVER down)::INT AS rung,
           (sum(weight) OVER down)::BIGINT AS running_weight
    FROM forecasts WINDOW down AS (PARTITION BY contest_id, source ORDER BY p_a DESC, unit_code)
)
SELECT ladder.*,
       rung IS NOT DISTINCT FROM min(rung) FILTER (running_weight > total_weight / 2)
            OVER (PARTITION BY contest_id, source) AS is_tipping
FROM ladder JOIN totals USING (contest_id)"""

SOURCE_AGREEMENT = f"""WITH {CURRENT_FORECASTS_CTE}
SELECT x.source AS source_1, y.source AS source_2, count(*) AS n_units, avg(abs(x.p_a - y.p_a)) AS mean_gap,
       sum(weight * abs(x.p_a - y.p_a)) / sum(weight) AS weighted_gap,
       count(*) FILTER (least(x.p_a, y.p_a) < 0.5 AND greatest(x.p_a, y.p_a) > 0.5) AS n_opposed,
       CASE WHEN count(DISTINCT x.p_a) > 1 AND count(DISTINCT y.p_a) > 1 THEN corr(x.p_a, y.p_a) END AS correlation
FROM forecasts x JOIN forecasts y USING (contest_id, unit_code, weight)
WHERE x.source < y.source GROUP BY x.source, y.source"""

INDEPENDENT_WEIGHT_DISTRIBUTION = f"""WITH RECURSIVE {CURRENT_FORECASTS_CTE}, {CONTEST_TOTALS_CTE},
chances AS MATERIALIZED (
    SELECT contest_id, weight, coalesce(avg(p_a), 0.5) AS chance,
           row_number() OVER (PARTITION BY contest_id ORDER BY unit_code) AS turn
    FROM contest_units LEFT JOIN forecasts USING (contest_id, unit_code, weight) GROUP BY contest_id, unit_code, weight
),
folded(contest_id, turns, weight_a, probability) AS (
    SELECT contest_id, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM totals
    UNION ALL
    SELECT contest_id, turn, total, sum(mass)
    FROM (
        SELECT c.contest_id, turn, unnest([weight_a, weight_a + weight]) AS total,
               unnest([probability * (1 - chance), probability * chance]) AS mass
        FROM folded f JOIN chances c ON c.contest_id = f.contest_id AND turn = turns + 1
    )
    GROUP BY contest_id, turn, total
)
SELECT contest_id, weight_a, coalesce(probability, 0) AS probability
FROM (SELECT contest_id, n_units AS turns, unnest(range(total_weight + 1)) AS weight_a FROM totals)
     LEFT JOIN folded USING (contest_id, turns, weight_a)"""

SOURCE_SCORES = f"""WITH {CURRENT_FORECASTS_CTE}, {LATEST_CALLS_CTE}
SELECT source, count(*) AS n_units, avg((p_a - outcome) ** 2) AS brier,
       sum(weight * (p_a - outcome) ** 2) / sum(weight) AS weighted_brier,
       avg(-ln(abs(1 - outcome - least(greatest(p_a, 0.001), 0.999)))) AS log_loss,
       avg(((outcome = 1 AND p_a > 0.5) OR (outcome = 0 AND p_a < 0.5))::INT) AS hit_rate
FROM forecasts JOIN outcomes USING (contest_id, unit_code) GROUP BY source"""

CALIBRATION_TABLE = f"""WITH {CURRENT_FORECASTS_CTE}, {LATEST_CALLS_CTE}
SELECT source, least(floor(10 * p_a), 9)::INT AS bin, count(*) AS n_units, avg(p_a) AS mean_p,
       sum(outcome)::BIGINT AS n_won, sum(outcome) / count(*) AS won_share
FROM forecasts JOIN outcomes USING (contest_id, unit_code) GROUP BY source, bin"""

SOURCE_HEAD_TO_HEAD = f"""WITH {CURRENT_FORECASTS_CTE}, {LATEST_CALLS_CTE},
shared AS (
    SELECT x.source AS source_1, y.source AS source_2, contest_id,
           (x.p_a - outcome) ** 2 AS error_1, (y.p_a - outcome) ** 2 AS error_2
    FROM forecasts x JOIN forecasts y USING (contest_id, unit_code) JOIN outcomes USING (contest_id, unit_code)
    WHERE x.source < y.source
),
pairs AS (
    SELECT source_1, source_2, count(*) AS n_units, count(DISTINCT contest_id) AS n_contests,
           avg(error_1) AS brier_1, avg(error_2) AS brier_2
    FROM shared GROUP BY ALL
),
residuals AS (
    SELECT source_1, source_2, contest_id, sum(error_1 - error_2 - (brier_1 - brier_2)) AS residual
    FROM shared NATURAL JOIN pairs GROUP BY ALL
),
squares AS (SELECT source_1, source_2, sum(residual ** 2) AS squared FROM residuals GROUP BY ALL)
SELECT pairs.*, sqrt(n_contests / nullif(n_contests - 1, 0) * squared) / n_units AS std_error,
       CASE WHEN brier_2 - brier_1 > 1.96 * std_error + 1e-9 THEN source_1
            WHEN brier_1 - brier_2 > 1.96 * std_error + 1e-9 THEN source_2 END AS better
FROM pairs NATURAL JOIN squares"""
