"""DuckDB SQL equivalents of the table feed adapters' intermediate results."""

from oddsloom.plans.collect_sql import LOG_LINES, MARKET_CHANCES, NEWEST_RUNS
from oddsloom.plans.inputs_sql import (
    CURRENT_FILINGS_CTE,
    FORECAST_FILES_CTE,
    LIVE_CALLS_CTE,
    MODEL_RUNS_CTE,
    QUOTES_CTE,
)

HISTORY_RUNS = "SELECT contest_id, unit_name, winstate_inc AS p_b, winstate_chal AS p_a, stamp FROM forecast_history"

HISTORY_STAMPS = f"WITH {MODEL_RUNS_CTE} SELECT contest_id, stamp, count(*) AS n_rows, forecast_at FROM runs GROUP BY ALL"

HISTORY_STAMP_PARTS = """
SELECT contest_id, stamp, count(*) AS n_rows, stamp[1:8] AS clock_part, stamp[9:] AS date_part FROM forecast_history
GROUP BY ALL"""

NEWEST_HISTORY_RUNS = f"WITH {NEWEST_RUNS} SELECT * EXCLUDE (stamp) FROM newest_runs"

HISTORY_NAME_MATCHES = """
SELECT contest_id, unit_name, n_rows, unit_code
FROM (SELECT contest_id, unit_name, count(*) AS n_rows FROM forecast_history GROUP BY ALL)
     FULL JOIN contest_units USING (contest_id, unit_name)"""

LOG_WITHOUT_DATES = "SELECT * EXCLUDE (forecast_date) FROM forecast_log"

LOG_UNIT_LINES = "SELECT * FROM forecast_log WHERE unit_name != 'ALL'"

LOG_LINE_POSITIONS = """
SELECT contest_id, line_id, row_number() OVER (PARTITION BY contest_id ORDER BY line_id) AS row_no FROM forecast_log"""

LOG_CANDIDATE_SIDES = (
    f"WITH {LOG_LINES} SELECT line_id, contest_id, candidate, side FROM sided_lines"
)

LOG_COUNTED_LINES = f"WITH {LOG_LINES} SELECT line_id, contest_id, unit_name, side, win FROM counted_lines"

LOG_LINE_CHANCES = f"WITH {LOG_LINES} SELECT line_id, contest_id, win, win / 100 AS chance FROM counted_lines"

LAST_LOG_LINES = """
SELECT contest_id, unit_name, candidate, line_id, forecast_date, win
FROM forecast_log QUALIFY line_id = max(line_id) OVER (PARTITION BY contest_id, unit_name, candidate)"""

NEWEST_LOG_DAY = (
    "SELECT * FROM forecast_log QUALIFY forecast_date = max(forecast_date) OVER ()"
)

LOG_MATCHUPS = f"""WITH {LOG_LINES}
SELECT contest_id, unit_name, max(candidate) FILTER (side = 'a') AS candidate_a,
       max(candidate) FILTER (side = 'b') AS candidate_b
FROM last_lines GROUP BY ALL"""

LABELLED_LOG_CHANCES = f"WITH {LOG_LINES} SELECT 'Log' AS source, * FROM log_chances"

UNIT_MARKETS = f"WITH {MARKET_CHANCES} SELECT snapshot_id, contest_id, market_no, title FROM unit_markets"

MARKET_TITLE_NAMES = f"WITH {MARKET_CHANCES} SELECT DISTINCT contest_id, title, unit_name FROM unit_markets"

MARKET_PRICE_SHARES = f"""WITH {QUOTES_CTE}
SELECT snapshot_id, market_no, contract_no, contract_name, last_trade_price,
       CASE WHEN bool_and(coalesce(NOT isnan(last_trade_price), false)) OVER market
            THEN last_trade_price / nullif(sum(last_trade_price) OVER market, 0) END AS share
FROM quotes WINDOW market AS (PARTITION BY snapshot_id, market_no)"""

DRAW_CELL_COUNTS = "SELECT contest_id, unit_name, winner, count(*) AS n_cells FROM draw_cells GROUP BY ALL"

WINNER_SPELLINGS = """
SELECT contest_id, winner, count(*) AS n_cells, lower(winner) AS counted_as FROM draw_cells GROUP BY ALL"""

TRIMMED_FILED_NAMES = r"""
SELECT DISTINCT contest_id, unit_name,
       regexp_replace(unit_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed_name
FROM filed_forecasts"""

POOLED_HAND_FORECAST = f"""WITH {CURRENT_FILINGS_CTE},
pooled AS (
    SELECT contest_id, unit_name, avg(p_b) AS p_b, avg(p_a) AS p_a
    FROM current_filings WHERE p_a BETWEEN 0 AND 1 AND p_b BETWEEN 0 AND 1 GROUP BY contest_id, unit_name
)
SELECT 'Pooled' AS source, contest_id, unit_name, unit_code, p_b, p_a
FROM pooled FULL JOIN contest_units USING (contest_id, unit_name)"""

WEIGHTED_FILINGS = f"""WITH {CURRENT_FILINGS_CTE}
SELECT contest_id, unit_name, unit_code, weight, source, p_a
FROM current_filings FULL JOIN contest_units USING (contest_id, unit_name, unit_code)"""

STACKED_HAND_FORECASTS = f"""WITH {FORECAST_FILES_CTE}
SELECT * EXCLUDE (filed_at) FROM filed_forecasts
UNION ALL BY NAME SELECT file_id, contest_id, source, unit_name, unit_code, p_b, p_a FROM dropped"""

LIVE_CALLED_SETS = f"WITH {LIVE_CALLS_CTE} SELECT * FROM calls"
