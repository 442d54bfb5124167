"""Harmonise each publisher into the forecast folder, ``<out_dir>/forecasts``.

Every job replaces only its own publisher's CSV files, lists the input that it could not read under
``<out_dir>/reports``, and returns the rows as stored. A unit without data has null chances, and a label that is no
unit has a null code or name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from oddsloom.adapters.base import DocumentAdapter
from oddsloom.operators.units import tag_source
from oddsloom.plans import publishers
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import Publisher
from oddsloom.runtime import cached, resolve_output_dir, run_concurrently
from oddsloom.sources.forecast_folder import ForecastFolder
from oddsloom.sources.store import write_error_report


def harmonise(
    publisher: Publisher,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    locale: str | None = None,
) -> DataFrame:
    """Normalise and store one publisher's forecasts. If ``locale`` is set, output files sort units by its collation.

    Documents are decoded once: writing the error report populates the cache that the forecast write then reads.
    A plain table is cheaper to scan twice than to cache, so its two outputs are written concurrently.
    """
    out_dir, adapter = resolve_output_dir(spark, out_dir), publisher.adapter
    decoded = publisher.decoded(spark, data_dir)

    def report_errors() -> None:
        if (errors := adapter.problems(decoded)) is not None:
            write_error_report(errors, out_dir, publisher.feed)

    def write_forecasts() -> DataFrame:
        units = InputTables(spark, data_dir).units
        forecasts = tag_source(
            adapter.forecasts(decoded, units, mark_superseded=True), publisher.source
        )
        folder = ForecastFolder(spark, f"{out_dir}/forecasts", locale)
        return folder.replace(
            publisher.feed, forecasts, gathered=publisher.edition is not None
        )

    if isinstance(adapter, DocumentAdapter):
        with cached(decoded):
            report_errors()
            stored = write_forecasts()
    else:
        _, stored = run_concurrently(spark, report_errors, write_forecasts)
    return (
        stored.withColumnRenamed("edition_id", publisher.edition)
        if publisher.edition
        else stored.drop("edition_id")
    )


def forecast_from_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest runs for each unit from a model's timestamped history, including ties."""
    return harmonise(publishers.HISTORY, spark, data_dir, out_dir)


def forecast_from_parents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the topline CSV from each ZIP archive, with districts inheriting their parent unit's forecast."""
    return harmonise(publishers.ARCHIVE, spark, data_dir, out_dir)


def forecast_from_market(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each market snapshot to probabilities by normalising the prices in each unit's market to sum to 1."""
    return harmonise(publishers.MARKET, spark, data_dir, out_dir)


def forecast_from_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate an append-only log of candidate percentages, keeping the last line per unit and side."""
    return harmonise(publishers.LOG, spark, data_dir, out_dir)


def forecast_from_workbook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each workbook of simulation draws into each side's win rate per unit."""
    return harmonise(publishers.WORKBOOK, spark, data_dir, out_dir)


def forecast_from_draws(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the long-format table of simulation draws into each side's share of a unit's cells."""
    return harmonise(publishers.DRAWS, spark, data_dir, out_dir)


def forecast_from_coded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read headerless CSV files by column position and map the publisher's district codes to unit codes."""
    return harmonise(publishers.CODED, spark, data_dir, out_dir)


def forecast_from_ranked_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape each ranked HTML table, using the running total to infer which side each row's percentage is for.

    Reads rows 3 to 58 and reports pages with units outside that range. ``harmonise(RANKED, ...)`` reads all rows.
    """
    return harmonise(publishers.PINNED_RANKED, spark, data_dir, out_dir)


def forecast_from_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each page's main script and extract the percentages embedded in the code.

    Reads the first 5,000 characters and reports data that extends past them. ``harmonise(SCRIPT, ...)`` has no limit.
    """
    return harmonise(publishers.PINNED_SCRIPT, spark, data_dir, out_dir)


def forecast_from_nested(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter each JSON response to its latest date, taking the unit from the nested record."""
    return harmonise(publishers.NESTED, spark, data_dir, out_dir)


def forecast_from_linked_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read both sides' percentages from the odds CSV files linked on each page, skipping their banner lines."""
    return harmonise(publishers.LINKED, spark, data_dir, out_dir)


def unreadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every publisher's unusable files and pages with the reason, as a dry run that writes nothing."""
    reports = [
        tag_source(
            publisher.adapter.problems(publisher.decoded(spark, data_dir)),
            publisher.source,
        )
        for publisher in publishers.COLLECTED_PUBLISHERS
        if isinstance(publisher.adapter, DocumentAdapter)
    ]
    return reduce(DataFrame.unionByName, reports)
