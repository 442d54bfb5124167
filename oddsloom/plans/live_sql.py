"""Expected final tables of the streaming jobs, as DuckDB SQL batch queries over the full input."""

from oddsloom.plans.compare_sql import COMPARISON_MATRIX
from oddsloom.plans.inputs_sql import (
    LIVE_CALLS_CTE,
    MODEL_RUNS_CTE,
    QUOTES_CTE,
    LATEST_CALLS_CTE,
)
from oddsloom.plans.night_sql import CONDITIONAL_PROBABILITIES_QUERY

STREAM_LIVE_OUTCOMES = f"WITH {LATEST_CALLS_CTE} SELECT * FROM standing"

STREAM_CALLED_WEIGHT = f"""WITH {LATEST_CALLS_CTE}
SELECT contest_id, coalesce(sum(weight) FILTER (outcome = 1), 0)::BIGINT AS weight_a,
       coalesce(sum(weight) FILTER (outcome = 0), 0)::BIGINT AS weight_b,
       (sum(weight) - weight_a - weight_b)::BIGINT AS weight_open,
       CASE WHEN weight_a > sum(weight) / 2 THEN 'a' WHEN weight_b > sum(weight) / 2 THEN 'b' END AS winner
FROM contest_units LEFT JOIN outcomes USING (contest_id, unit_code) GROUP BY contest_id"""

STREAM_CONDITIONAL_FORECAST = (
    f"WITH {LIVE_CALLS_CTE}, {CONDITIONAL_PROBABILITIES_QUERY}"
)

STREAM_LATEST_FORECAST = f"""WITH {MODEL_RUNS_CTE}
SELECT contest_id, unit_name, unit_code, forecast_at, p_b, p_a
FROM runs LEFT JOIN contest_units USING (contest_id, unit_name)
WHERE unit_name IS NOT NULL AND forecast_at IS NOT NULL
QUALIFY row_number()
     OVER (PARTITION BY contest_id, unit_name ORDER BY forecast_at DESC, p_a DESC NULLS LAST,
              p_b DESC NULLS LAST) = 1"""

STREAM_MARKET_BARS = f"""WITH {QUOTES_CTE}
SELECT contest_id, title, contract_name, taken_at::DATE AS quote_date,
       first(last_trade_price ORDER BY taken_at, snapshot_id, market_no, contract_no) AS open_price,
       max(last_trade_price) AS high_price, min(last_trade_price) AS low_price,
       last(last_trade_price ORDER BY taken_at, snapshot_id, market_no, contract_no) AS close_price,
       count(*) AS n_quotes
FROM quotes WHERE title IS NOT NULL AND contract_name IS NOT NULL AND NOT isnan(last_trade_price) GROUP BY ALL"""

STREAM_COMPARISON_MATRIX = COMPARISON_MATRIX
