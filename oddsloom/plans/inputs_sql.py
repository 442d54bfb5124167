"""DuckDB SQL definitions of the cleaned input views, shared by the queries in the other ``_sql`` modules.

These favour clarity over performance: they use plain window functions, self joins and correlated subqueries.
Each ``*_CTE`` constant holds one or more common table expressions (CTEs) for a ``WITH`` clause.
"""

CURRENT_FILINGS_CTE = """
current_filings AS (
    SELECT * FROM filed_forecasts QUALIFY filing_id = max(filing_id) OVER (PARTITION BY contest_id, source)
)"""

CURRENT_FORECASTS_CTE = f"""{CURRENT_FILINGS_CTE},
forecasts AS (
    SELECT contest_id, source, unit_code, weight, max(p_a) AS p_a
    FROM current_filings JOIN contest_units USING (contest_id, unit_code)
    WHERE p_a BETWEEN 0 AND 1
    GROUP BY ALL
)"""

CONTEST_TOTALS_CTE = """
totals AS (SELECT contest_id, count(*) AS n_units, sum(weight)::BIGINT AS total_weight FROM contest_units
         GROUP BY ALL)"""

MODEL_RUNS_CTE = r"""
runs AS (
    SELECT contest_id, unit_name, winstate_inc AS p_b, winstate_chal AS p_a, stamp,
           CASE WHEN regexp_full_match(stamp, ' *\d\d:\d\d:\d\d +\d\d? +[A-Za-z]{3} +\d{4} *')
                THEN try_strptime(trim(regexp_replace(stamp, ' +', ' ', 'g')), '%H:%M:%S %d %b %Y') END AS forecast_at
    FROM forecast_history
)"""

READINGS_CTE = f"""{MODEL_RUNS_CTE},
readings AS (
    SELECT contest_id, unit_code, forecast_at, max(p_a) AS p_a
    FROM runs JOIN contest_units USING (contest_id, unit_name)
    WHERE forecast_at IS NOT NULL AND p_a BETWEEN 0 AND 1
    GROUP BY ALL
)"""

QUOTES_CTE = """
snapshots AS (SELECT DISTINCT snapshot_id, contest_id, timezone('UTC', taken_at) AS taken_at, markets
         FROM market_snapshots),
listed_markets AS (
    SELECT snapshot_id, contest_id, taken_at, generate_subscripts(markets, 1)::INT AS market_no,
           unnest(markets, max_depth := 2)
    FROM snapshots
),
quotes AS (
    SELECT * EXCLUDE (contracts), generate_subscripts(contracts, 1)::INT AS contract_no,
           unnest(contracts, max_depth := 2)
    FROM listed_markets
)"""

FEED_UPDATES_CTE = """
updates AS (
    SELECT DISTINCT call_id, contest_id, replace(unit_code, '-', '') AS unit_code,
           timezone('UTC', called_at) AS called_at,
           CASE WHEN outcome IN (0, 1) THEN outcome END AS outcome
    FROM result_calls WHERE unit_code IS NOT NULL
)"""

LATEST_CALLS_CTE = f"""{FEED_UPDATES_CTE},
standing AS (
    SELECT contest_id, unit_code, call_id, called_at, outcome, CASE outcome WHEN 1 THEN 'a' WHEN 0 THEN 'b' END AS side
    FROM updates QUALIFY call_id = max(call_id) OVER (PARTITION BY contest_id, unit_code)
),
outcomes AS (
    SELECT u.contest_id, u.unit_code, call_id, called_at, outcome
    FROM contest_units u JOIN standing s ON s.contest_id = u.contest_id AND s.unit_code = replace(u.unit_code, '-', '')
    WHERE outcome IS NOT NULL
)"""

LIVE_CALLS_CTE = f"""{LATEST_CALLS_CTE},
calls AS (
    SELECT * FROM (SELECT contest_id, side, unit_code FROM standing UNION SELECT contest_id, side, unit_code
               FROM manual_calls)
    WHERE side IN ('a', 'b')
)"""

DRAWS_CTE = """
cells AS (SELECT contest_id, draw_id, replace(unit_name, '-0', '-') AS unit_name, lower(winner) AS winner
         FROM draw_cells),
wins AS (
    SELECT DISTINCT contest_id, draw_id, unit_code, weight
    FROM cells JOIN contest_units USING (contest_id, unit_name) WHERE winner = 'amber'
),
draws AS (
    SELECT contest_id, draw_id, coalesce(sum(weight), 0)::BIGINT AS weight_a,
           coalesce(string_agg(unit_code, ',' ORDER BY unit_code), '') AS codes_a
    FROM (SELECT DISTINCT contest_id, draw_id FROM cells) LEFT JOIN wins USING (contest_id, draw_id)
    GROUP BY contest_id, draw_id
)"""


def csv_records_cte(
    name: str, documents_query: str, key_cols: str, header_line: int = 1
) -> str:
    """Build CTEs that parse CSV documents into ``<name>_headers`` (header rows) and ``<name>`` (data rows).

    ``documents_query`` must return a ``body`` column and the ``key_cols`` that identify each document.
    Set ``header_line`` to 0 if there is no header.
    """
    return rf"""
{name}_lines AS (
    SELECT * EXCLUDE (body, lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT *, [line FOR line IN regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
                   IF trim(line, ' ') != ''] AS lines
        FROM ({documents_query})
    )
),
{name}_fields AS (
    SELECT * EXCLUDE (line),
           [trim(replace(regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1'), '""', '"'), ' ')
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM {name}_lines
),
{name}_headers
     AS (SELECT * EXCLUDE (line_no, fields), fields AS header FROM {name}_fields WHERE line_no = {header_line}),
{name} AS (
    SELECT f.* EXCLUDE (line_no, fields), (line_no - {header_line})::INT AS row_no, header,
           [CASE WHEN field NOT IN ('', 'NA') THEN field END FOR field IN fields] AS fields
    FROM {name}_fields f LEFT JOIN {name}_headers USING ({key_cols}) WHERE line_no > {header_line}
)"""


def field_by_header_sql(header: str) -> str:
    """Build a SQL expression that looks up a CSV record's field by header name."""
    return f"fields[list_position(header, '{header}')]"


def parse_decimal_sql(text_expr: str) -> str:
    """Build a SQL expression that casts a decimal string to a double, or yields NULL for any other string."""
    return rf"try_cast(regexp_extract({text_expr}, '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$') AS DOUBLE)"


def extract_first_number_sql(text_expr: str) -> str:
    """Build a SQL expression that extracts the first number in a string as a double."""
    return rf"try_cast(replace(regexp_extract({text_expr}, '-?(\d[\d,]*(\.\d+)?|\.\d+)([eE][-+]?\d+)?'), ',', '') AS DOUBLE)"


def files_by_kind_sql(kind: str) -> str:
    """Build a query that selects the landed text files of the given kind with a non-null body."""
    columns = "file_id, contest_id, timezone('UTC', landed_at) AS landed_at, body"
    return (
        f"SELECT {columns} FROM text_files WHERE kind = '{kind}' AND body IS NOT NULL"
    )


FORECAST_FILES_CTE = f"""{csv_records_cte("forecast_csv", files_by_kind_sql("forecast"), "file_id")},
dropped AS (
    SELECT file_id, contest_id, landed_at, row_no,
           {field_by_header_sql("source")} AS source, {field_by_header_sql("unit_name")} AS unit_name,
           {field_by_header_sql("unit_code")} AS unit_code,
           {field_by_header_sql("p_b")} AS text_b, {field_by_header_sql("p_a")} AS text_a,
           {parse_decimal_sql("text_b")} AS p_b, {parse_decimal_sql("text_a")} AS p_a
    FROM forecast_csv
)"""

RESULTS_CTE = rf"""{csv_records_cte("results_csv", files_by_kind_sql("results"), "file_id")},
results AS (
    SELECT file_id, contest_id, row_no, {field_by_header_sql("unit_name")} AS unit_name,
           {field_by_header_sql("unit_code")} AS unit_code,
           try_cast(regexp_extract({field_by_header_sql("outcome")}, '^(0|-?[1-9]\d*)$') AS INT) AS outcome
    FROM results_csv
)"""

FILE_CALLS_CTE = f"""{RESULTS_CTE},
calls AS (
    SELECT contest_id, CASE outcome WHEN 1 THEN 'a' ELSE 'b' END AS side, replace(unit_code, '-', '') AS unit_code
    FROM results
    WHERE file_id IN (SELECT max(file_id) FROM ({files_by_kind_sql("results")}) GROUP BY contest_id)
      AND outcome IN (0, 1) AND unit_code IS NOT NULL
    UNION
    SELECT contest_id, side, unit_code FROM manual_calls WHERE side IN ('a', 'b')
)"""

CODED_RECORDS_CTE = f"""{csv_records_cte("coded_csv", files_by_kind_sql("coded"), "file_id", header_line=0)},
coded AS (
    SELECT file_id, contest_id, row_no, {parse_decimal_sql("fields[1]")} AS "percent", fields[5] AS own_code,
           CASE WHEN own_code IN ('V1', 'V2') THEN 'VL-' || own_code[2]
                WHEN own_code IN ('O1', 'O2', 'O3') THEN 'OS-' || own_code[2] ELSE own_code END AS unit_code,
           "percent" / 100 AS p_a, 1 - p_a AS p_b
    FROM coded_csv
)"""

NESTED_RECORDS_CTE = rf"""
responses AS (SELECT * FROM ({files_by_kind_sql("nested")})
         WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END),
elements AS (
    SELECT file_id, contest_id, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS item
    FROM (SELECT *, json_extract(body, '$[*]') AS items FROM responses)
),
nested AS (
    SELECT file_id, contest_id, record_no, item ->> '$.date' AS written,
           CASE WHEN regexp_full_match(written, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime(written, '%Y-%m-%d')
                WHEN regexp_full_match(written, '\d{{8}}')
                     THEN try_strptime(written, '%Y%m%d') END::DATE AS forecast_date,
           try_cast(item ->> '$.election.raceId' AS BIGINT) AS race_id, item ->> '$.election.raceName' AS race_name,
           item ->> '$.election.fullState' AS full_state, item ->> '$.election.state' AS state_code,
           try_cast(item ->> '$.birchWinProbability' AS DOUBLE) AS p_b,
           try_cast(item ->> '$.amberWinProbability' AS DOUBLE) AS p_a
    FROM elements
),
newest_nested AS (SELECT * FROM nested QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY file_id))"""

_ODDS_SHEETS_QUERY = (
    "SELECT fetch_id, body FROM site_pages WHERE contains(url, '20Odds')"
)

ODDS_RECORDS_CTE = f"""{csv_records_cte("odds_csv", _ODDS_SHEETS_QUERY, "fetch_id", header_line=2)},
odds AS (
    SELECT fetch_id, row_no, fields[1] AS label, {field_by_header_sql("Birch Odds")} AS odds_b,
           {field_by_header_sql("Amber Odds")} AS odds_a
    FROM odds_csv
)"""
