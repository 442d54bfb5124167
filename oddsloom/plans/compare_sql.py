"""DuckDB SQL equivalents of the comparison jobs for manually entered filings."""

from oddsloom.plans.inputs_sql import CURRENT_FILINGS_CTE, FORECAST_FILES_CTE

COMPARISON_MATRIX = f"""WITH {CURRENT_FILINGS_CTE},
cells AS (
    SELECT contest_id, unit_name, unit_code, source, CASE WHEN count(DISTINCT p_a) = 1 THEN max(p_a) END AS p_a
    FROM current_filings GROUP BY contest_id, unit_name, unit_code, source
)
SELECT contest_id, unit_name, unit_code, weight,
       max(p_a) FILTER (source = '2021 Map') AS x2021_map,
       max(p_a) FILTER (source = 'Brindle & Voss') AS brindle_voss,
       max(p_a) FILTER (source = 'KestrelOdds') AS kestrel_odds,
       max(p_a) FILTER (source = 'Mirrow''s Almanac') AS mirrows_almanac,
       max(p_a) FILTER (source = 'QZR Desk') AS qzr_desk,
       max(p_a) FILTER (source = 'Röstvik Lab') AS rostvik_lab,
       max(p_a) FILTER (source = 'The Slow Tally') AS the_slow_tally,
       max(p_a) FILTER (source = 'Wrenfield') AS wrenfield
FROM cells FULL JOIN contest_units USING (contest_id, unit_name, unit_code)
GROUP BY ALL"""

STORE_FILED_FORECASTS = f"""WITH {CURRENT_FILINGS_CTE}
SELECT source, contest_id, filing_id AS edition_id, unit_name, unit_code, p_b, p_a FROM current_filings"""

PUBLISH_DROPPED_FORECASTS = f"""WITH {FORECAST_FILES_CTE},
usable AS (
    SELECT dropped.* FROM dropped JOIN forecast_csv_headers USING (file_id)
    WHERE list_has_all(header, ['source', 'unit_name', 'unit_code', 'p_b', 'p_a'])
      AND source IS NOT NULL AND coalesce(unit_name, unit_code) IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY dropped.contest_id, source)
),
cells AS (
    SELECT contest_id, source, unit_name, unit_code, file_id, count(DISTINCT p_a) AS n_values, max(p_a) AS p_a
    FROM usable GROUP BY ALL
)
SELECT contest_id, source, unit_name, unit_code, file_id, weight, CASE WHEN n_values = 1 THEN p_a END AS p_a,
       coalesce(n_values > 1, false) AS conflict
FROM cells FULL JOIN contest_units USING (contest_id, unit_name, unit_code)"""
