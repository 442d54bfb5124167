"""DuckDB SQL equivalents of the exact (non-approximate) simulation draw summaries."""

from oddsloom.plans.inputs_sql import CONTEST_TOTALS_CTE, DRAWS_CTE

_DRAW_SERIES_CTE = f"""{DRAWS_CTE},
series AS MATERIALIZED (
    SELECT contest_id, draw_id, unit_code, u.weight, weight_a, (w.weight IS NOT NULL)::INT AS won
    FROM draws JOIN contest_units u USING (contest_id) LEFT JOIN wins w USING (contest_id, draw_id, unit_code)
)"""

WINNER_TALLIES = f"""WITH {DRAWS_CTE},
named AS (SELECT contest_id, draw_id, unit_name, coalesce(winner, '(blank)') AS winner FROM cells)
SELECT contest_id, unit_name, winner, count(draw_id) AS n_cells,
       n_cells / sum(n_cells) OVER (PARTITION BY contest_id, unit_name) AS share
FROM (SELECT DISTINCT contest_id, unit_name FROM named)
     JOIN (SELECT DISTINCT contest_id, winner FROM named) USING (contest_id)
     LEFT JOIN named USING (contest_id, unit_name, winner)
GROUP BY contest_id, unit_name, winner"""

DRAW_WEIGHT_DISTRIBUTION = f"""WITH {DRAWS_CTE}
SELECT DISTINCT contest_id, weight_a, count(*) OVER (PARTITION BY contest_id, weight_a) AS n_draws,
       n_draws / count(*) OVER (PARTITION BY contest_id) AS share,
       cume_dist() OVER (PARTITION BY contest_id ORDER BY weight_a DESC) AS share_at_least
FROM draws"""

DECISIVE_UNITS = f"""WITH {_DRAW_SERIES_CTE}, {CONTEST_TOTALS_CTE}
SELECT contest_id, unit_code, count(draw_id) AS n_draws,
       count(*) FILTER (weight_a - won * weight <= total_weight / 2
                AND weight_a + (1 - won) * weight > total_weight / 2) AS n_decisive,
       n_decisive / nullif(n_draws, 0) AS decisive_share
FROM contest_units JOIN totals USING (contest_id) LEFT JOIN series USING (contest_id, unit_code, weight)
GROUP BY contest_id, unit_code"""

COMMON_MAPS = f"""WITH {DRAWS_CTE}
SELECT contest_id, row_number() OVER (PARTITION BY contest_id ORDER BY count(*) DESC, codes_a)::INT AS place,
       codes_a, weight_a, count(*) AS n_draws, count(*) / sum(count(*)) OVER (PARTITION BY contest_id) AS share
FROM draws GROUP BY contest_id, codes_a, weight_a QUALIFY place <= 5"""

WHAT_IF_MATRIX = f"""WITH {_DRAW_SERIES_CTE}
SELECT contest_id, given.unit_code AS given_code, other.unit_code,
       count(*) FILTER (given.won = 1) AS n_won, count(*) FILTER (given.won = 0) AS n_not_won,
       avg(other.won) FILTER (given.won = 1) AS p_if_won, avg(other.won) FILTER (given.won = 0) AS p_if_not_won
FROM series given JOIN series other USING (contest_id, draw_id)
WHERE given.unit_code != other.unit_code GROUP BY ALL"""

UNIT_BLOCS = f"""WITH RECURSIVE {_DRAW_SERIES_CTE},
links AS MATERIALIZED (
    SELECT contest_id, x.unit_code AS reached, y.unit_code AS neighbour
    FROM series x JOIN series y USING (contest_id, draw_id)
    GROUP BY contest_id, x.unit_code, y.unit_code
    HAVING min(x.won) < max(x.won) AND min(y.won) < max(y.won) AND round(corr(x.won, y.won), 9) >= 0.5
),
chains(contest_id, unit_code, weight, reached) AS (
    SELECT contest_id, unit_code, weight, unit_code FROM contest_units
    UNION
    SELECT contest_id, unit_code, weight, neighbour FROM chains JOIN links USING (contest_id, reached)
)
SELECT contest_id, unit_code, bloc_code, count(*) OVER bloc AS bloc_size, (sum(weight) OVER bloc)::BIGINT AS bloc_weight
FROM (SELECT contest_id, unit_code, weight, min(reached) AS bloc_code FROM chains GROUP BY ALL)
WINDOW bloc AS (PARTITION BY contest_id, bloc_code)"""
