"""Jobs for manually entered forecasts: templates, validation, upserts, version history and publishing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.operators import filings, units
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import CAPITAL_CODE, CAPITAL_NAME, DISTRICTS
from oddsloom.runtime import resolve_output_dir
from oddsloom.schemas import FORECAST_FILE_TYPES
from oddsloom.sources import csv_text
from oddsloom.sources.forecast_folder import add_templates
from oddsloom.sources.store import KeyedTable, StoredTable, write_error_report
from oddsloom.sources.tables import literal_table


def master_unit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regular units found in any contest, plus the capital and the districts, with their contest counts."""
    special_units = [
        (CAPITAL_NAME, CAPITAL_CODE),
        *((code, code) for code in DISTRICTS),
    ]
    special_units_df = literal_table(
        spark, special_units, "unit_name string, unit_code string"
    )
    return units.build_master_list(
        InputTables(spark, data_dir).units,
        special_units_df,
        unlisted_codes=[CAPITAL_CODE],
    )


def blank_template(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a blank forecast of every unit for each manual source, and write any missing ones to ``templates``."""
    inputs = InputTables(spark, data_dir)
    templates = units.build_blank_forecasts(inputs.units, inputs.table("hand_sources"))
    add_templates(templates, f"{resolve_output_dir(spark, out_dir)}/templates")
    return templates.drop("file_name")


def validate_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every filing against the known units and probability constraints, and return the errors.

    Each row goes to either the ``verdict=accepted`` or the ``verdict=quarantined`` partition of ``checked_forecasts``.
    Both partitions come from a single write, so together they always hold every row.
    """
    inputs = InputTables(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    errors = write_error_report(
        filings.validate_filings(inputs.filed, inputs.units), out_dir, "filings"
    )
    validated = filings.with_validation_verdict(inputs.filed, errors)
    StoredTable(spark, f"{out_dir}/checked_forecasts").replace(
        validated, partition_by=["verdict"]
    )
    return errors


def replace_source_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the landed forecast files into ``forecast_store``, replacing whole forecasts by contest and source.

    A new store is seeded from the latest filings. Only the replaced forecasts are written, in one atomic update.
    """
    inputs = InputTables(spark, data_dir)
    store = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/forecast_store",
        filings.FORECAST_KEY,
    )
    if not store.exists():
        store.replace(filings.build_initial_store(inputs.filed))
    incoming = csv_text.read_typed(
        csv_text.split_header(inputs.text_files("forecast")), FORECAST_FILE_TYPES
    )
    store.upsert(filings.get_forecasts_to_upsert(incoming, store.read()))
    return store.read().drop("file_id")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manual source's coverage of each contest as absent, blank, partial or complete."""
    inputs = InputTables(spark, data_dir)
    return filings.coverage(inputs.filed, inputs.units, inputs.table("hand_sources"))


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched unit names in the filings and the forecast history, each with the closest known name."""
    inputs = InputTables(spark, data_dir)
    filing_names, history_names = (
        df.selectExpr(f"'{feed}' AS feed", "contest_id", "unit_name")
        for feed, df in (
            ("filed", inputs.filed),
            ("history", inputs.table("forecast_history")),
        )
    )
    return units.suggest_names(filing_names.unionByName(history_names), inputs.units)


def forecast_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the validity interval of each filed probability to ``forecast_versions`` (SCD Type 2)."""
    history_table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/forecast_versions"
    )
    return history_table.replace(
        filings.build_value_history(InputTables(spark, data_dir).filed)
    )


def publishing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each source's current rows, ordered by contest and then by case-insensitive unit name."""
    return filings.assign_line_numbers(InputTables(spark, data_dir).filed)


def dictionary_order(
    spark: SparkSession, data_dir: str, locale: str = "UNICODE"
) -> DataFrame:
    """Number each source's current rows using the locale's collation, so accented letters sort with unaccented ones."""
    return filings.assign_line_numbers(InputTables(spark, data_dir).filed, locale)
