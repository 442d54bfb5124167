"""Intermediate results of the table feed adapters, for debugging how a forecast was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lower

from oddsloom.functions.text import apply_replacements, trim_white_space
from oddsloom.functions.times import parse_stamp
from oddsloom.operators import calls, comparison, filings
from oddsloom.operators.ranking import deduplicate_by_key, keep_latest
from oddsloom.operators.reshape import (
    collect_distinct_labels,
    pivot_unique,
    unpivot_non_key_columns,
    with_share,
)
from oddsloom.operators.sequences import scan_in_order
from oddsloom.operators.units import conform_to_units, tag_source
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import HISTORY, LEADING_SOURCES, LOG, MARKET
from oddsloom.schemas import FORECAST_FILE_TYPES
from oddsloom.sources import csv_text, markets


def history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model history with canonical column names."""
    return HISTORY.adapter.runs(InputTables(spark, data_dir).table(HISTORY.table))


def _count_rows_by_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        InputTables(spark, data_dir)
        .table(HISTORY.table)
        .groupBy("contest_id", "stamp")
        .agg(expr("count(*) AS n_rows"))
    )


def history_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's distinct timestamp strings with their parsed values, or null if unparseable."""
    return _count_rows_by_stamp(spark, data_dir).withColumn(
        "forecast_at", parse_stamp("stamp")
    )


def history_stamp_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each contest's distinct timestamp strings into time and date parts to show which part is malformed."""
    return _count_rows_by_stamp(spark, data_dir).selectExpr(
        "*", "substring(stamp, 1, 8) AS clock_part", "substring(stamp, 9) AS date_part"
    )


def newest_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model runs per unit name with their timestamps, including ties."""
    latest_runs = HISTORY.adapter.chances(
        HISTORY.decoded(spark, data_dir), InputTables(spark, data_dir).units
    )
    return latest_runs.drop("stamp")


def history_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join history names to units. Unmatched names have a null code and unmatched units a null count."""
    inputs = InputTables(spark, data_dir)
    name_counts = (
        inputs.table(HISTORY.table)
        .groupBy("contest_id", "unit_name")
        .agg(expr("count(*) AS n_rows"))
    )
    return name_counts.join(
        inputs.units.select("contest_id", "unit_name", "unit_code"),
        ["contest_id", "unit_name"],
        "full",
    )


def log_without_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the candidate log's dates, which are unreliable because corrections are appended with old dates."""
    return InputTables(spark, data_dir).table(LOG.table).drop("forecast_date")


def log_unit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines for individual named units, excluding contest-level lines."""
    return LOG.adapter.unit_lines(InputTables(spark, data_dir).table(LOG.table))


def log_line_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log line a 1-based row number within its contest, in file order."""
    lines = (
        InputTables(spark, data_dir).table(LOG.table).select("contest_id", "line_id")
    )
    return scan_in_order(lines, ["contest_id"], ["line_id"], totals={"row_no": "1"})


def log_candidate_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each log line's candidate to a side, or null for minor candidates."""
    return LOG.adapter.with_side(InputTables(spark, data_dir).table(LOG.table)).select(
        "line_id", "contest_id", "candidate", "side"
    )


def log_counted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit-level log lines that map to a side, with normalised unit names."""
    return LOG.decoded(spark, data_dir).select(
        "line_id", "contest_id", "unit_name", "side", "win"
    )


def log_line_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded log line's win percentage and the corresponding probability."""
    return LOG.decoded(spark, data_dir).select("line_id", "contest_id", "win", "chance")


def last_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log line per unit name and candidate, including candidates who were later replaced."""
    return deduplicate_by_key(
        InputTables(spark, data_dir).table(LOG.table),
        ["contest_id", "unit_name", "candidate"],
        "line_id",
    )


def newest_log_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines with the latest ``forecast_date`` across the entire log."""
    return keep_latest(
        InputTables(spark, data_dir).table(LOG.table), [], "forecast_date"
    )


def log_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest candidate for each side into one row per unit."""
    latest_lines = deduplicate_by_key(
        LOG.decoded(spark, data_dir), ["contest_id", "unit_name", "side"], "line_id"
    )
    return pivot_unique(
        latest_lines,
        ["contest_id", "unit_name"],
        "side",
        "candidate",
        {"a": "candidate_a", "b": "candidate_b"},
    )


def labelled_log_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's probabilities tagged with their source, before they are joined to the units."""
    return tag_source(
        LOG.adapter.chances(
            LOG.decoded(spark, data_dir), InputTables(spark, data_dir).units
        ),
        LOG.source,
    )


def unit_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets in each snapshot whose titles identify them as unit-level markets."""
    return MARKET.adapter.unit_markets(MARKET.decoded(spark, data_dir)).select(
        "snapshot_id", "contest_id", "market_no", "title"
    )


def market_title_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's distinct unit market titles with the unit name extracted from each."""
    titles = (
        MARKET.adapter.unit_markets(InputTables(spark, data_dir).table(MARKET.table))
        .select("contest_id", "title")
        .distinct()
    )
    return titles.withColumn(
        "unit_name", apply_replacements("title", MARKET.adapter.title_rules)
    )


def market_price_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's share of the sum of prices in its market, including minor contracts."""
    quotes = markets.read_quotes(InputTables(spark, data_dir).table(MARKET.table))
    shares = with_share(
        quotes, ["contest_id", "snapshot_id", "market_no"], "last_trade_price"
    )
    return shares.select(
        "snapshot_id",
        "market_no",
        "contract_no",
        "contract_name",
        "last_trade_price",
        "share",
    )


def draw_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count draw cells by raw unit name and winner, without normalising either."""
    return (
        InputTables(spark, data_dir)
        .table("draw_cells")
        .groupBy("contest_id", "unit_name", "winner")
        .agg(expr("count(*) AS n_cells"))
    )


def winner_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw winner values in each contest's draws with the lowercase form used for counting."""
    winner_counts = (
        InputTables(spark, data_dir)
        .table("draw_cells")
        .groupBy("contest_id", "winner")
        .agg(expr("count(*) AS n_cells"))
    )
    return winner_counts.withColumn("counted_as", lower("winner"))


def trimmed_filed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's distinct manually entered unit names with their trimmed form, to expose stray whitespace."""
    names = (
        InputTables(spark, data_dir).filed.select("contest_id", "unit_name").distinct()
    )
    return names.withColumn("trimmed_name", trim_white_space("unit_name"))


def pooled_hand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest filings per raw unit name and join to the units as an extra source in the common schema."""
    inputs = InputTables(spark, data_dir)
    valid_filings = filings.current_filings(inputs.filed).filter(
        "p_a BETWEEN 0 AND 1 AND p_b BETWEEN 0 AND 1"
    )
    pooled = valid_filings.groupBy("contest_id", "unit_name").agg(
        expr("avg(p_b) AS p_b"), expr("avg(p_a) AS p_a")
    )
    return tag_source(conform_to_units(pooled, inputs.units, "unit_name"), "Pooled")


def weighted_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest filings to unit weights on both name and code, keeping unmatched rows from either side."""
    inputs = InputTables(spark, data_dir)
    weighted = comparison.with_weights(
        filings.current_filings(inputs.filed), inputs.units
    )
    return weighted.select(*comparison.MATRIX_HEAD, "source", "p_a")


def stacked_hand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all manually entered forecasts. Rows from filings have a ``filing_id``; rows from CSV files a ``file_id``."""
    inputs = InputTables(spark, data_dir)
    csv_forecasts = csv_text.read_typed(
        csv_text.split_header(inputs.text_files("forecast")), FORECAST_FILE_TYPES
    )
    return inputs.filed.drop("filed_at").unionByName(
        csv_forecasts.select("file_id", "contest_id", *FORECAST_FILE_TYPES),
        allowMissingColumns=True,
    )


def matrix_of_found_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a preview of the comparison matrix with columns only for the sources present in the filings."""
    inputs = InputTables(spark, data_dir)
    return comparison.build_comparison_matrix(
        filings.current_filings(inputs.filed), inputs.units
    )


def matrix_in_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the published comparison matrix, with all sources, to one row per cell, including empty cells."""
    inputs = InputTables(spark, data_dir)
    sources = [*LEADING_SOURCES, *collect_distinct_labels(inputs.filed, "source")]
    matrix = comparison.build_comparison_matrix(
        filings.current_filings(inputs.filed), inputs.units, sources
    )
    return unpivot_non_key_columns(
        matrix, comparison.MATRIX_HEAD, "source_column", "p_a"
    )


def live_called_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unit codes called for each side, combining current live feed calls with manual calls."""
    inputs = InputTables(spark, data_dir)
    return calls.get_called_codes(inputs.standing_calls, inputs.table("manual_calls"))
