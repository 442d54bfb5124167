"""DuckDB SQL equivalents of the forecast normalisation jobs, for publishers whose format SQL can read."""

from oddsloom.plans.inputs_sql import (
    CODED_RECORDS_CTE,
    DRAWS_CTE,
    QUOTES_CTE,
    MODEL_RUNS_CTE,
    NESTED_RECORDS_CTE,
    files_by_kind_sql,
)

NEWEST_RUNS = f"""{MODEL_RUNS_CTE},
newest_runs AS (SELECT * FROM runs QUALIFY forecast_at = max(forecast_at) OVER (PARTITION BY contest_id, unit_name))"""

LOG_LINES = """
sided_lines AS (
    SELECT *, CASE WHEN contains(candidate, 'Birch') THEN 'b' WHEN contains(candidate, 'Amber') THEN 'a' END AS side
    FROM forecast_log
),
counted_lines AS (
    SELECT * REPLACE (replace(replace(unit_name, 'Velmor CD', 'VL'), 'Ostrane CD', 'OS') AS unit_name)
    FROM sided_lines WHERE unit_name != 'ALL' AND side IS NOT NULL
),
last_lines AS (SELECT * FROM counted_lines
         QUALIFY line_id = max(line_id) OVER (PARTITION BY contest_id, unit_name, side)),
log_chances AS (
    SELECT contest_id, unit_name, max(win / 100) FILTER (side = 'b') AS p_b, max(win / 100) FILTER (side = 'a') AS p_a
    FROM last_lines GROUP BY ALL
)"""

MARKET_CHANCES = f"""{QUOTES_CTE},
unit_markets AS (
    SELECT *, replace(replace(split_part(replace(title, 'Which side will carry ', ''), ' in the ', 1), '-0', '-'),
                      'CQ', 'Crown Quarter') AS unit_name
    FROM listed_markets
    WHERE (contains(title, 'in the 2025 general') OR contains(title, 'in the  2025 general'))
      AND NOT contains(title, 'Grand Tally') AND NOT contains(title, 'overall vote')
),
market_chances AS (
    SELECT contest_id, snapshot_id, taken_at, unit_name,
           CASE WHEN bool_and(coalesce(NOT isnan(last_trade_price), false))
                THEN nullif(sum(last_trade_price), 0) END AS total,
           sum(last_trade_price) FILTER (contract_name = 'Birch') / total AS p_b,
           sum(last_trade_price) FILTER (contract_name = 'Amber') / total AS p_a
    FROM unit_markets NATURAL JOIN quotes
    GROUP BY contest_id, snapshot_id, taken_at, title, unit_name
)"""

FORECAST_FROM_HISTORY = f"""WITH {NEWEST_RUNS}
SELECT 'History' AS source, contest_id, unit_name, unit_code, p_b, p_a
FROM newest_runs FULL JOIN contest_units USING (contest_id, unit_name)"""

FORECAST_FROM_LOG = f"""WITH {LOG_LINES}
SELECT 'Log' AS source, contest_id, unit_name, unit_code, p_b, p_a
FROM log_chances FULL JOIN contest_units USING (contest_id, unit_name)"""

FORECAST_FROM_MARKET = f"""WITH {MARKET_CHANCES},
expected AS (SELECT contest_id, snapshot_id, unit_name, unit_code FROM snapshots JOIN contest_units USING (contest_id))
SELECT 'Market' AS source, contest_id, snapshot_id, unit_name, unit_code, p_b, p_a
FROM market_chances FULL JOIN expected USING (contest_id, snapshot_id, unit_name)"""

FORECAST_FROM_DRAWS = f"""WITH {DRAWS_CTE},
shares AS (
    SELECT contest_id, unit_name,
           count(*) FILTER (winner = 'birch') / count(*) AS p_b, count(*) FILTER (winner = 'amber') / count(*) AS p_a
    FROM cells GROUP BY ALL
)
SELECT 'Draws' AS source, contest_id, unit_name, unit_code, p_b, p_a
FROM shares FULL JOIN contest_units USING (contest_id, unit_name)"""

FORECAST_FROM_CODED = f"""WITH {CODED_RECORDS_CTE},
expected AS (SELECT contest_id, file_id, unit_name, unit_code
         FROM ({files_by_kind_sql("coded")}) JOIN contest_units USING (contest_id))
SELECT 'Coded' AS source, contest_id, file_id, unit_name, unit_code, p_b, p_a
FROM coded FULL JOIN expected USING (contest_id, file_id, unit_code)"""

FORECAST_FROM_NESTED = f"""WITH {NESTED_RECORDS_CTE},
named AS (SELECT *, replace(replace(race_name, 'Velmor ', 'VL-'), 'Ostrane ', 'OS-') AS unit_name FROM newest_nested),
expected AS (SELECT contest_id, file_id, unit_name, unit_code FROM responses JOIN contest_units USING (contest_id))
SELECT 'Nested' AS source, contest_id, file_id, unit_name, unit_code, p_b, p_a
FROM named FULL JOIN expected USING (contest_id, file_id, unit_name)"""
