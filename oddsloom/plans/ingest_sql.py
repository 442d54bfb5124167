"""DuckDB SQL equivalents of the ingestion jobs, for the formats that SQL can parse."""

from oddsloom.plans.inputs_sql import (
    CODED_RECORDS_CTE,
    FORECAST_FILES_CTE,
    QUOTES_CTE,
    NESTED_RECORDS_CTE,
    ODDS_RECORDS_CTE,
    RESULTS_CTE,
    csv_records_cte,
    parse_decimal_sql,
    files_by_kind_sql,
)

FORECAST_FILE_RECORDS = f"""WITH {FORECAST_FILES_CTE}
SELECT file_id, contest_id, row_no, source, unit_name, unit_code, p_b, p_a,
       (text_a IS NOT NULL AND p_a IS NULL) OR (text_b IS NOT NULL AND p_b IS NULL) AS bad_number
FROM dropped"""

RESULTS_FILE_RECORDS = f"WITH {RESULTS_CTE} SELECT * FROM results"

CODED_FILE_RECORDS = f"""WITH {CODED_RECORDS_CTE} SELECT file_id, contest_id, row_no, "percent", own_code FROM coded"""

ODDS_SHEET_RECORDS = f"WITH {ODDS_RECORDS_CTE} SELECT * FROM odds"

EXPORT_COLUMN_TYPES = rf"""WITH {csv_records_cte("exports", files_by_kind_sql("export"), "file_id")},
headers AS (SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS name
         FROM exports_headers),
texts AS (SELECT file_id, column_no, name, row_no, fields[column_no] AS text
         FROM headers LEFT JOIN exports USING (file_id))
SELECT file_id, column_no, nullif(name, '') AS header,
       CASE count(text)
            WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN count({parse_decimal_sql("text")}) THEN 'double'
            WHEN count(try_cast(regexp_extract(text, '^\d{{4}}-\d\d-\d\d$') AS DATE)) THEN 'date'
            ELSE 'string' END AS column_type,
       count(text) AS n_values, count(row_no) - count(text) AS n_missing
FROM texts GROUP BY file_id, column_no, name"""

NESTED_JSON_RECORDS = (
    f"WITH {NESTED_RECORDS_CTE} SELECT * EXCLUDE (written) FROM nested"
)

RACES_BESIDE_CHANCES = f"""WITH {NESTED_RECORDS_CTE}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no)::INT AS row_no, race_id, race_name, p_b, p_a
FROM newest_nested
WHERE file_id NOT IN (SELECT file_id FROM newest_nested GROUP BY file_id, race_id, race_name, full_state, state_code
         HAVING count(*) > 1)"""

MARKET_QUOTES = f"WITH {QUOTES_CTE} SELECT * FROM quotes"

SCRIPT_KEY_VALUES = r"""WITH scripts AS (
    SELECT fetch_id, contest_id, regexp_extract_all(body, '"[^"]+":-?\d+(\.\d+)?([eE][-+]?\d+)?') AS pairs
    FROM site_pages WHERE kind = 'asset' AND url LIKE '%.js'
)
SELECT fetch_id, contest_id, generate_subscripts(pairs, 1)::INT AS pair_no,
       regexp_extract(unnest(pairs), '"([^"]+)"', 1) AS pair_key,
       regexp_extract(unnest(pairs), '[^:]+$')::DOUBLE AS pair_value
FROM scripts"""
