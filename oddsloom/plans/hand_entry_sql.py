"""DuckDB SQL equivalents of the jobs for manually entered forecasts."""

from oddsloom.plans.inputs_sql import (
    CONTEST_TOTALS_CTE,
    CURRENT_FILINGS_CTE,
    CURRENT_FORECASTS_CTE,
    FORECAST_FILES_CTE,
)

MASTER_UNIT_LIST = """WITH names AS (
    SELECT DISTINCT unit_name, unit_code, 'listed' AS origin FROM contest_units
    WHERE parent_code IS NULL AND unit_code != 'CQ'
    UNION ALL SELECT 'Crown Quarter', 'CQ', 'added'
    UNION ALL SELECT code, code, 'added' FROM unnest(['VL-1', 'VL-2', 'OS-1', 'OS-2', 'OS-3']) AS districts(code)
)
SELECT unit_name, unit_code, origin, count(DISTINCT contest_id) AS n_contests
FROM names LEFT JOIN contest_units USING (unit_name, unit_code) GROUP BY ALL"""

BLANK_TEMPLATE = """
SELECT unnest((SELECT list(source) FROM hand_sources)) AS source, contest_id, unit_name, unit_code,
       NULL::DOUBLE AS p_b, NULL::DOUBLE AS p_a
FROM contest_units"""

VALIDATE_FORECASTS = """WITH typed AS (
    SELECT filing_id, contest_id, source, unit_name, unit_code, p_a, p_b, weight,
           count(*) OVER (PARTITION BY filing_id, contest_id, source, unit_name, unit_code) AS copies
    FROM filed_forecasts LEFT JOIN contest_units USING (contest_id, unit_name, unit_code)
),
faults AS (
    SELECT *, 'unknown_unit' AS problem FROM typed WHERE weight IS NULL
    UNION ALL SELECT *, 'missing_probability' FROM typed WHERE p_a IS NULL OR p_b IS NULL
    UNION ALL SELECT *, 'out_of_range' FROM typed
    WHERE isnan(p_a) OR isnan(p_b) OR p_a < 0 OR p_a > 1 OR p_b < 0 OR p_b > 1
    UNION ALL SELECT *, 'bad_sum' FROM typed
              WHERE p_a BETWEEN 0 AND 1 AND p_b BETWEEN 0 AND 1
                   AND (round(p_a + p_b, 9) < 0.995 OR round(p_a + p_b, 9) > 1.005)
    UNION ALL SELECT *, 'repeated_unit' FROM typed WHERE copies > 1
)
SELECT filing_id, contest_id, source, unit_name, unit_code, problem, count(*) AS n_rows FROM faults GROUP BY ALL
UNION ALL
SELECT filing_id, contest_id, source, unit_name, unit_code, 'missing_unit', 0
FROM (SELECT DISTINCT filing_id, contest_id, source FROM filed_forecasts) JOIN contest_units USING (contest_id)
     ANTI JOIN typed USING (filing_id, contest_id, source, unit_name, unit_code)"""

REPLACE_SOURCE_FORECASTS = f"""WITH {CURRENT_FILINGS_CTE}, {FORECAST_FILES_CTE},
stored AS (
    SELECT source, contest_id, unit_name, unit_code, p_b, p_a, 'filed' AS origin,
           timezone('UTC', filed_at) AS version_at
    FROM current_filings
),
incoming AS (
    SELECT source, contest_id, unit_name, unit_code, p_b, p_a, 'dropped' AS origin, landed_at AS version_at
    FROM dropped WHERE source IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY contest_id, source ORDER BY landed_at DESC, file_id DESC) = 1
),
replacing AS (
    SELECT * FROM incoming i
    WHERE NOT EXISTS (FROM stored s
             WHERE s.contest_id = i.contest_id AND s.source = i.source AND s.version_at >= i.version_at)
)
SELECT * FROM replacing UNION ALL SELECT * FROM stored ANTI JOIN replacing USING (contest_id, source)"""

SOURCE_COVERAGE = f"""WITH {CURRENT_FORECASTS_CTE}, {CONTEST_TOTALS_CTE},
wanted AS (SELECT *, unnest((SELECT list(source) FROM hand_sources)) AS source FROM totals),
newest AS (SELECT contest_id, source, max(filing_id) AS filing_id FROM filed_forecasts GROUP BY ALL)
SELECT contest_id, source, filing_id, n_units, total_weight,
       count(weight) AS n_covered, coalesce(sum(weight), 0)::BIGINT AS covered_weight,
       CASE WHEN filing_id IS NULL THEN 'absent' WHEN n_covered = 0 THEN 'blank'
            WHEN n_covered = n_units THEN 'complete' ELSE 'partial' END AS status
FROM wanted LEFT JOIN newest USING (contest_id, source) LEFT JOIN forecasts USING (contest_id, source)
GROUP BY contest_id, source, filing_id, n_units, total_weight"""

FORECAST_VERSIONS = """WITH filings AS (
    SELECT contest_id, source, filing_id, timezone('UTC', min(filed_at)) AS filed_at,
           row_number() OVER (PARTITION BY contest_id, source ORDER BY filing_id) AS turn
    FROM filed_forecasts GROUP BY contest_id, source, filing_id
),
stated AS (
    SELECT contest_id, source, unit_code, turn, max(p_a) AS p_a
    FROM filed_forecasts JOIN filings USING (contest_id, source, filing_id)
    WHERE unit_code IS NOT NULL AND p_a BETWEEN 0 AND 1 GROUP BY ALL
),
spans AS (
    SELECT contest_id, source, unit_code, p_a, island, min(turn) AS first_turn, max(turn) + 1 AS next_turn
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY contest_id, source, unit_code, p_a ORDER BY turn) AS island
             FROM stated)
    GROUP BY ALL
)
SELECT s.contest_id, s.source, unit_code, opening.filing_id AS from_filing_id, closing.filing_id AS to_filing_id,
       opening.filed_at AS valid_from, closing.filed_at AS valid_to, p_a
FROM spans s
JOIN filings opening ON opening.contest_id = s.contest_id AND opening.source = s.source AND opening.turn = first_turn
LEFT JOIN filings closing ON closing.contest_id = s.contest_id AND closing.source = s.source
     AND closing.turn = next_turn"""

PUBLISHING_ORDER = f"""WITH {CURRENT_FILINGS_CTE}
SELECT source,
       row_number() OVER (PARTITION BY source ORDER BY contest_id, lower(unit_name) NULLS LAST, unit_name) AS line_no,
       contest_id, row_number()
            OVER (PARTITION BY source, contest_id ORDER BY lower(unit_name) NULLS LAST, unit_name)::INT AS unit_no,
       unit_name
FROM (SELECT DISTINCT source, contest_id, unit_name FROM current_filings)"""

DICTIONARY_ORDER = PUBLISHING_ORDER.replace(
    "lower(unit_name)", "icu_sort_key(unit_name, 'en')"
)
