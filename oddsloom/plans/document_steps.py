"""Intermediate results of the file and site adapters, for debugging when a publisher changes its layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    split,
    try_element_at,
)

from oddsloom.functions.columns import explode_with_position
from oddsloom.functions.numbers import complement, digits_as_number, first_number
from oddsloom.functions.times import parse_date
from oddsloom.operators.units import inherit_from_parent
from oddsloom.plans import ingest
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import (
    CODED,
    LINKED,
    NESTED,
    PINNED_RANKED,
    RANKED,
    SCRIPT,
)

_FILE_ID_EXPR = "edition_id AS file_id"
_FETCH_ID_EXPR = "edition_id AS fetch_id"


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed text files into physical lines for searching. A trailing newline adds no extra line."""
    files = InputTables(spark, data_dir).table("text_files").filter("body != ''")
    lines = split(regexp_replace("body", r"\r?\n\z", ""), r"\r?\n")
    return explode_with_position(files, lines, "line_no", "line").select(
        "file_id", "kind", "line_no", "line"
    )


def topline_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive toplines with side B's probability, which the publisher omits, derived from side A's."""
    return ingest.topline_records(spark, data_dir).withColumn("p_b", complement("p_a"))


def topline_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive toplines with each parent unit's record copied to its districts."""
    return inherit_from_parent(
        ingest.topline_records(spark, data_dir), InputTables(spark, data_dir).units
    )


def _load_coded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return CODED.adapter.chances(
        CODED.decoded(spark, data_dir), InputTables(spark, data_dir).units
    )


def coded_unit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's code and the mapped unit code for each headerless CSV line."""
    return _load_coded_lines(spark, data_dir).selectExpr(
        _FILE_ID_EXPR, "row_no", "own_code", "unit_code"
    )


def coded_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage and the two probabilities derived from it for each headerless CSV line."""
    return _load_coded_lines(spark, data_dir).selectExpr(
        _FILE_ID_EXPR, "row_no", "percent", "p_a", "p_b"
    )


def _load_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return NESTED.adapter.nested_records(NESTED.decoded(spark, data_dir))


def nested_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested race struct of every JSON record into columns."""
    races = _load_nested_records(spark, data_dir).selectExpr(
        _FILE_ID_EXPR, "record_no", "record.election.*"
    )
    return races.toDF(
        "file_id", "record_no", "race_id", "race_name", "full_state", "state_code"
    )


def distinct_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct races across all JSON responses for each contest."""
    records = NESTED.adapter.records(NESTED.decoded(spark, data_dir))
    return records.select(
        "contest_id", "race_id", "race_name", "full_state", "state_code"
    ).distinct()


def nested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON response's raw date strings with their parsed dates and record counts."""
    dates = (
        _load_nested_records(spark, data_dir)
        .groupBy(expr(_FILE_ID_EXPR), expr("record.date AS written"))
        .agg(expr("count(*) AS n_records"))
    )
    return dates.withColumn("forecast_date", parse_date("written"))


def table_name_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every table row's cells at the ranked layout's name and percentage positions, null if out of range."""
    name, percent = (
        try_element_at("cells", lit(position))
        for position in (RANKED.adapter.name_cell, RANKED.adapter.percent_cell)
    )
    return (
        ingest.html_table_rows(spark, data_dir)
        .withColumns({"name_text": name, "percent_text": percent})
        .drop("cells")
    )


def _load_ranked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return RANKED.adapter.rows(RANKED.decoded(spark, data_dir))


def ranked_unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, percentage and total cells of the fixed row range that the pinned layout treats as units."""
    rows = PINNED_RANKED.adapter.rows(PINNED_RANKED.decoded(spark, data_dir))
    return rows.selectExpr(
        _FETCH_ID_EXPR, "row_no", "name_text", "percent_text", "total_text"
    )


def ranked_filled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranked row's stated and filled running totals, which differ for units with even odds."""
    return RANKED.adapter.with_totals(_load_ranked_rows(spark, data_dir)).selectExpr(
        _FETCH_ID_EXPR, "row_no", "chance", "stated_total", "total"
    )


def ranked_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the ranked rows where the running total increases, meaning that side A is the favourite."""
    totals = RANKED.adapter.with_totals(_load_ranked_rows(spark, data_dir))
    return RANKED.adapter.with_direction(totals).selectExpr(
        _FETCH_ID_EXPR, "row_no", "total", "favours_a"
    )


def main_script_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute URL of each script page's main bundle, or null if it has none."""
    return SCRIPT.adapter.script_links(
        InputTables(spark, data_dir).table(SCRIPT.table)
    ).selectExpr(_FETCH_ID_EXPR, "crawl_id", "target_url")


def first_script_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first flat object with a quoted key from each fetched script, to help locate data that has moved."""
    scripts = InputTables(spark, data_dir).scripts
    return scripts.select(
        "fetch_id",
        "url",
        regexp_substr("body", lit(r'\{"[^{}]*+\}')).alias("first_object"),
    )


def odds_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct odds sheet links on each page. A page without any yields one row with a null URL."""
    return LINKED.adapter.sheet_links(
        InputTables(spark, data_dir).table(LINKED.table)
    ).selectExpr(_FETCH_ID_EXPR, "crawl_id", "target_url")


def odds_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each odds sheet's raw odds strings with the first number extracted from each."""
    return ingest.odds_sheet_records(spark, data_dir).withColumns(
        {f"percent_{side}": first_number(f"odds_{side}") for side in "ba"}
    )


def odds_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse side A's odds from all digits in the cell. A mismatch with the first number means it holds several."""
    records = ingest.odds_sheet_records(spark, data_dir)
    return records.select(
        "fetch_id", "row_no", "odds_a", digits_as_number("odds_a").alias("all_digits")
    )
