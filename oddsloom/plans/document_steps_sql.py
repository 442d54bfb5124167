"""DuckDB SQL equivalents of the file and site adapters' intermediate results, for formats that SQL can read."""

from oddsloom.plans.inputs_sql import (
    CODED_RECORDS_CTE,
    NESTED_RECORDS_CTE,
    ODDS_RECORDS_CTE,
    extract_first_number_sql,
)

TEXT_FILE_LINES = r"""
SELECT file_id, kind, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT *, regexp_extract_all(body || if(body LIKE '%' || chr(10), '', chr(13) || chr(10)), '(?s)(.*?)\r?\n', 1)
      AS lines FROM text_files WHERE body != '')"""

CODED_UNIT_CODES = (
    f"WITH {CODED_RECORDS_CTE} SELECT file_id, row_no, own_code, unit_code FROM coded"
)

CODED_CHANCES = f"""WITH {CODED_RECORDS_CTE} SELECT file_id, row_no, "percent", p_a, p_b FROM coded"""

NESTED_RACES = f"""WITH {NESTED_RECORDS_CTE}
SELECT file_id, record_no, race_id, race_name, full_state, state_code FROM nested"""

DISTINCT_RACES = f"""WITH {NESTED_RECORDS_CTE}
SELECT DISTINCT contest_id, race_id, race_name, full_state, state_code FROM nested"""

NESTED_DATES = f"""WITH {NESTED_RECORDS_CTE}
SELECT file_id, written, count(*) AS n_records, forecast_date FROM nested GROUP BY ALL"""

FIRST_SCRIPT_OBJECTS = r"""
SELECT fetch_id, url, nullif(regexp_extract(body, '\{"[^{}]*\}'), '') AS first_object
FROM site_pages WHERE kind = 'asset' AND url LIKE '%.js' AND body IS NOT NULL"""

ODDS_PERCENTAGES = f"""WITH {ODDS_RECORDS_CTE}
SELECT *, {extract_first_number_sql("odds_b")} AS percent_b, {extract_first_number_sql("odds_a")} AS percent_a FROM odds"""

ODDS_DIGITS = f"""WITH {ODDS_RECORDS_CTE}
SELECT fetch_id, row_no, odds_a, try_cast(regexp_replace(odds_a, '[^0-9.]', '', 'g') AS DOUBLE) AS all_digits
FROM odds"""
