"""DuckDB SQL equivalents of the results-night jobs."""

from oddsloom.plans.inputs_sql import (
    CONTEST_TOTALS_CTE,
    DRAWS_CTE,
    FEED_UPDATES_CTE,
    FILE_CALLS_CTE,
    RESULTS_CTE,
    LATEST_CALLS_CTE,
    files_by_kind_sql,
)

# The next two fragments require a preceding CTE named "calls".
MATCHING_DRAWS_CTE = f"""{DRAWS_CTE},
called_cells AS (
    SELECT c.contest_id, side, c.unit_code, draw_id,
           winner IS NOT DISTINCT FROM if(side = 'a', 'amber', 'birch') AS agrees
    FROM calls c
    JOIN contest_units u ON u.contest_id = c.contest_id AND replace(u.unit_code, '-', '') = c.unit_code
    JOIN cells ON cells.contest_id = c.contest_id AND cells.unit_name = u.unit_name
),
survivors AS (SELECT * FROM draws ANTI JOIN (FROM called_cells WHERE NOT agrees) USING (contest_id, draw_id))"""

CONDITIONAL_PROBABILITIES_QUERY = f"""{MATCHING_DRAWS_CTE},
shares AS (
    SELECT contest_id, unit_name, count(*) FILTER (winner = 'amber') / count(*) AS p_a
    FROM cells SEMI JOIN survivors USING (contest_id, draw_id) GROUP BY ALL
)
SELECT contest_id, unit_code, p_a, (SELECT count(*) FROM survivors s WHERE s.contest_id = u.contest_id) AS n_draws
FROM contest_units u LEFT JOIN shares USING (contest_id, unit_name)"""

CALLED_SETS = f"WITH {FILE_CALLS_CTE} SELECT * FROM calls"

CONDITIONAL_FORECAST = f"WITH {FILE_CALLS_CTE}, {CONDITIONAL_PROBABILITIES_QUERY}"

CONTEST_WIN_PROBABILITY = f"""WITH {FILE_CALLS_CTE}, {MATCHING_DRAWS_CTE}, {CONTEST_TOTALS_CTE}
SELECT contest_id, total_weight,
       count(d.weight_a) AS n_draws, avg((d.weight_a > total_weight / 2)::INT) AS p_before,
       avg(d.weight_a) AS weight_before,
       count(s.weight_a) AS n_surviving, avg((s.weight_a > total_weight / 2)::INT) AS p_after,
       avg(s.weight_a) AS weight_after
FROM totals LEFT JOIN draws d USING (contest_id) LEFT JOIN survivors s USING (contest_id, draw_id)
GROUP BY contest_id, total_weight"""

CALL_CONFLICTS = f"""WITH {FILE_CALLS_CTE}, {MATCHING_DRAWS_CTE}
SELECT *, 'both_sides' AS problem FROM calls QUALIFY count(*) OVER (PARTITION BY contest_id, unit_code) = 2
UNION ALL
SELECT *, 'unknown_code' FROM calls
ANTI JOIN (SELECT contest_id, replace(unit_code, '-', '') AS unit_code FROM contest_units) USING (contest_id, unit_code)
UNION ALL
SELECT contest_id, side, unit_code, 'no_draw' FROM called_cells GROUP BY contest_id, side, unit_code
HAVING NOT bool_or(agrees)"""

RESULTS_FILE_CHANGES = f"""WITH {RESULTS_CTE},
records AS (SELECT * REPLACE (replace(unit_code, '-', '') AS unit_code) FROM results WHERE unit_code IS NOT NULL),
last_records AS (SELECT * FROM records QUALIFY row_no = max(row_no) OVER (PARTITION BY file_id, unit_code)),
states AS (
    SELECT contest_id, file_id, landed_at, unit_code, CASE WHEN outcome IN (0, 1) THEN outcome END AS new_outcome
    FROM ({files_by_kind_sql("results")}) JOIN (SELECT DISTINCT contest_id, unit_code FROM records) USING (contest_id)
         LEFT JOIN last_records USING (contest_id, file_id, unit_code)
)
SELECT * EXCLUDE (new_outcome),
       lag(new_outcome) OVER (PARTITION BY contest_id, unit_code ORDER BY file_id) AS old_outcome, new_outcome
FROM states QUALIFY old_outcome IS DISTINCT FROM new_outcome"""

CALL_REVISIONS = f"""WITH {FEED_UPDATES_CTE},
changes AS (
    SELECT *, CASE outcome WHEN 1 THEN 'a' WHEN 0 THEN 'b' ELSE 'open' END AS new_state,
           lag(new_state, 1, 'open') OVER (PARTITION BY contest_id, unit_code ORDER BY call_id) AS old_state
    FROM updates QUALIFY old_state != new_state
)
SELECT call_id, contest_id, unit_code, called_at, (row_number() OVER onward)::INT AS revision_no,
       CASE WHEN old_state = 'open' THEN 'call' WHEN new_state = 'open'
            THEN 'retraction' ELSE 'reversal' END AS revision,
       old_state, new_state,
       floor(date_diff('microsecond', lag(called_at) OVER onward, called_at) / 1e6)::BIGINT AS seconds_stood
FROM changes WINDOW onward AS (PARTITION BY contest_id, unit_code ORDER BY call_id)"""

CLINCH_MOMENT = f"""WITH {FEED_UPDATES_CTE}, {CONTEST_TOTALS_CTE},
moments AS (
    SELECT u.contest_id, call_id, called_at, u.unit_code, weight, outcome,
           lead(call_id) OVER (PARTITION BY u.contest_id, u.unit_code ORDER BY call_id) AS replaced_by
    FROM updates f JOIN contest_units u ON u.contest_id = f.contest_id AND replace(u.unit_code, '-', '') = f.unit_code
),
held AS (
    SELECT m.contest_id, m.call_id, m.called_at, m.unit_code,
           sum(s.weight) FILTER (s.outcome = 1) AS held_a, sum(s.weight) FILTER (s.outcome = 0) AS held_b
    FROM moments m JOIN moments s
         ON s.contest_id = m.contest_id AND s.call_id <= m.call_id
              AND (s.replaced_by IS NULL OR s.replaced_by > m.call_id)
    GROUP BY ALL
),
leads AS (
    SELECT *, CASE WHEN held_a > total_weight / 2 THEN 'a' WHEN held_b > total_weight / 2 THEN 'b' END AS side
    FROM held JOIN totals USING (contest_id)
),
firsts AS (
    SELECT contest_id, side, call_id, called_at, unit_code, if(side = 'a', held_a, held_b)::BIGINT AS held_weight,
           NOT EXISTS (FROM leads l
                    WHERE l.contest_id = f.contest_id AND l.call_id > f.call_id AND l.side IS DISTINCT FROM f.side)
                             AS lasted
    FROM leads f WHERE side IS NOT NULL QUALIFY call_id = min(call_id) OVER (PARTITION BY contest_id)
)
SELECT * FROM (SELECT contest_id FROM totals) LEFT JOIN firsts USING (contest_id)"""

NIGHT_REPLAY = f"""WITH {LATEST_CALLS_CTE}, {DRAWS_CTE}, {CONTEST_TOTALS_CTE},
steps AS (
    SELECT contest_id, row_number() OVER (PARTITION BY contest_id ORDER BY call_id)::INT AS step, call_id, unit_code,
           outcome FROM outcomes
    UNION ALL BY NAME SELECT contest_id, 0 AS step FROM totals
),
exits AS (
    SELECT contest_id, draw_id, min(step) AS exit_step
    FROM steps JOIN contest_units USING (contest_id, unit_code) JOIN cells USING (contest_id, unit_name)
    WHERE winner IS DISTINCT FROM if(outcome = 1, 'amber', 'birch') GROUP BY ALL
)
SELECT contest_id, step, call_id, unit_code, count(weight_a) FILTER (exit_step IS NULL OR exit_step > step) AS n_draws,
       avg((weight_a > total_weight / 2)::INT) FILTER (exit_step IS NULL OR exit_step > step) AS p_majority
FROM steps JOIN totals USING (contest_id) LEFT JOIN draws USING (contest_id) LEFT JOIN exits USING (contest_id, draw_id)
GROUP BY contest_id, step, call_id, unit_code"""

RECONCILE_CALLS = f"""WITH {FILE_CALLS_CTE}, {LATEST_CALLS_CTE},
by_hand AS (SELECT contest_id, unit_code, if(count(*) = 2, 'both', min(side)) AS hand_side FROM calls GROUP BY ALL),
weights AS (SELECT contest_id, replace(unit_code, '-', '') AS unit_code, weight FROM contest_units)
SELECT contest_id, unit_code, weight, hand_side, side AS feed_side, call_id,
       CASE WHEN hand_side = side THEN 'agree' WHEN hand_side != side THEN 'differ'
            WHEN side IS NULL THEN 'hand_only' ELSE 'feed_only' END AS status
FROM by_hand FULL JOIN standing USING (contest_id, unit_code) LEFT JOIN weights USING (contest_id, unit_code)
WHERE coalesce(hand_side, side) IS NOT NULL"""
