"""Publish the comparison matrix: one row per unit, with its weight and each source's forecast.

The matrix is stored in ``out_dir`` and registered in the Spark catalog, so ``SELECT * FROM comparison_matrix`` reads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from oddsloom.operators import comparison, filings, scoring
from oddsloom.operators.ranking import keep_latest
from oddsloom.operators.reshape import collect_distinct_labels
from oddsloom.operators.units import tag_source
from oddsloom.plans.collect import harmonise
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import (
    COLLECTED_PUBLISHERS,
    LEADING_SOURCES,
    MATRIX_PUBLISHERS,
    Publisher,
)
from oddsloom.runtime import cached, checkpointed, resolve_output_dir, run_concurrently
from oddsloom.sources.catalog import CatalogTable
from oddsloom.sources.forecast_folder import ForecastFolder, validate_forecast_files
from oddsloom.sources.store import StoredTable, write_error_report
from oddsloom.sources.tables import read_text_folder

MATRIX_TABLE = "comparison_matrix"
DROPPED_MATRIX_TABLE = "dropped_matrix"
FILED_FEED = "filed"

# Publisher probabilities are computed, so equal values may differ by floating-point error.
COMPUTED_TOLERANCE = 1e-9


def _write_matrix_and_conflicts(
    cells: DataFrame,
    units: DataFrame,
    sources: list[str],
    out_dir: str,
    table_name: str,
) -> DataFrame:
    """Overwrite the matrix table ``table_name`` and the report of its conflicting cells."""
    matrix = comparison.pivot_by_source(
        cells, units, comparison.build_source_column_map(sources)
    )
    published, _ = run_concurrently(
        cells.sparkSession,
        lambda: CatalogTable(
            cells.sparkSession, f"{out_dir}/{table_name}", table_name
        ).replace(matrix),
        lambda: write_error_report(
            comparison.find_conflicts(cells), out_dir, table_name
        ),
    )
    return published


def publish_filings(
    filings_df: DataFrame,
    units: DataFrame,
    out_dir: str,
    table_name: str = MATRIX_TABLE,
) -> DataFrame:
    """Publish the matrix from any DataFrame of filings. See ``publish_matrix``."""
    cells = comparison.aggregate_forecast_cells(filings.current_filings(filings_df))
    return _write_matrix_and_conflicts(
        cells,
        units,
        [*LEADING_SOURCES, *collect_distinct_labels(filings_df, "source")],
        out_dir,
        table_name,
    )


def republish_filings(
    filings_df: DataFrame,
    units: DataFrame,
    out_dir: str,
    table_name: str = MATRIX_TABLE,
) -> DataFrame:
    """Publish the matrix and its changed cells from any DataFrame of filings. See ``publish_matrix_changes``."""
    matrix_table, changes_table = (
        CatalogTable(filings_df.sparkSession, f"{out_dir}/{name}", name)
        for name in (table_name, f"{table_name}_changes")
    )
    previous_matrix = matrix_table.as_published()
    publish_filings(filings_df, units, out_dir, table_name)
    return changes_table.replace(
        comparison.diff_matrices(previous_matrix, matrix_table.as_published())
    )


def publish_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str = MATRIX_TABLE,
) -> DataFrame:
    """Overwrite ``comparison_matrix`` with side A's probability from the latest filings, pivoted by source.

    A cell with conflicting values is set to null and reported.
    """
    inputs = InputTables(spark, data_dir)
    return publish_filings(
        inputs.filed, inputs.units, resolve_output_dir(spark, out_dir), table_name
    )


def publish_matrix_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str = MATRIX_TABLE,
) -> DataFrame:
    """Publish the matrix and write its diff against the previous version to ``comparison_matrix_changes``.

    Both versions are read through the catalog. On the first publish to ``out_dir``, every cell is ``added``.
    """
    inputs = InputTables(spark, data_dir)
    return republish_filings(
        inputs.filed, inputs.units, resolve_output_dir(spark, out_dir), table_name
    )


def comparison_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the matrix and return it with only the leading sources, so that the result has a fixed schema."""
    return comparison.select_leading_columns(
        publish_matrix(spark, data_dir, out_dir), LEADING_SOURCES
    )


def publish_dropped_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Validate the manually edited forecast files, publish their matrix as ``dropped_matrix``, and return its cells.

    Reads the ``contest_id=N`` subfolders of ``csv_dir`` if given, otherwise the landed files of kind ``forecast``.
    The latest file with a valid record is used for each contest and source, so a rejected file replaces nothing.
    A unit missing from every file gets a cell with a null source. Rejected or misparsed input is reported as
    ``dropped_files``.
    """
    inputs, out_dir = InputTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    files = (
        read_text_folder(spark, csv_dir, "*.csv")
        if csv_dir
        else inputs.text_files("forecast")
    )
    records, errors = validate_forecast_files(files)
    all_cells, _ = run_concurrently(
        spark,
        lambda: checkpointed(
            comparison.aggregate_forecast_cells(records, by=["file_id"])
        ),
        lambda: write_error_report(errors, out_dir, "dropped_files"),
    )
    cells = checkpointed(keep_latest(all_cells, filings.FORECAST_KEY, "file_id"))
    _write_matrix_and_conflicts(
        cells,
        inputs.units,
        collect_distinct_labels(cells, "source"),
        out_dir,
        DROPPED_MATRIX_TABLE,
    )
    weighted = comparison.with_weights(cells, inputs.units).fillna({"conflict": False})
    return weighted.select(
        "contest_id",
        "source",
        "unit_name",
        "unit_code",
        "file_id",
        "weight",
        "p_a",
        "conflict",
    )


def store_filed_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the newest hand-entered filings, as typed, into the forecast folder beside the publishers."""
    current = filings.current_filings(
        InputTables(spark, data_dir).filed
    ).withColumnRenamed("filing_id", "edition_id")
    return ForecastFolder(
        spark, f"{resolve_output_dir(spark, out_dir)}/forecasts"
    ).replace(FILED_FEED, current)


def compare_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the matrix of the newest edition of everything in the forecast folder, and return its cells.

    What is wrong in files that were dropped there by hand is reported as ``forecast_folder``.
    """
    units, out_dir = InputTables(spark, data_dir).units, resolve_output_dir(
        spark, out_dir
    )
    folder = ForecastFolder(spark, f"{out_dir}/forecasts")
    cells_table = StoredTable(spark, f"{out_dir}/comparison_cells")
    cells, _ = run_concurrently(
        spark,
        lambda: cells_table.replace(
            comparison.get_latest_cells(
                folder.read(superseded=False), COMPUTED_TOLERANCE
            )
        ),
        lambda: write_error_report(folder.problems(), out_dir, "forecast_folder"),
    )
    _write_matrix_and_conflicts(
        cells,
        units,
        [*LEADING_SOURCES, *collect_distinct_labels(cells, "source")],
        out_dir,
        MATRIX_TABLE,
    )
    return cells.join(units, comparison.UNIT, "left").select(
        "contest_id", "source", "unit_name", "unit_code", "weight", "p_a", "conflict"
    )


def refresh_and_compare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    publishers: Sequence[Publisher] = MATRIX_PUBLISHERS,
) -> DataFrame:
    """Run the full pipeline: normalise all ten publishers, store the filings, then publish the folder's matrix.

    Sources run concurrently. Each is overwritten atomically, so an interrupted run is safe to retry.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    jobs = [partial(harmonise, publisher) for publisher in publishers] + [
        store_filed_forecasts
    ]
    run_concurrently(spark, *(partial(job, spark, data_dir, out_dir) for job in jobs))
    return compare_folder(spark, data_dir, out_dir)


def _load_current_forecasts(publisher: Publisher, inputs: InputTables) -> DataFrame:
    with cached(publisher.decoded(inputs.spark, inputs.data_dir)) as decoded:
        flagged = publisher.adapter.forecasts(
            decoded, inputs.units, mark_superseded=True
        )
        forecasts = tag_source(flagged, publisher.source)
        current = forecasts.filter("NOT superseded") if publisher.edition else forecasts
        return checkpointed(current.withColumn("feed", lit(publisher.feed)))


def collected_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the publishers and the manually entered sources against the outcomes of called units.

    Publisher documents are read in full. Nothing is stored or published.
    """
    inputs = InputTables(spark, data_dir)
    filings_df = filings.current_filings(inputs.filed).selectExpr(
        "*", "filing_id AS edition_id", f"'{FILED_FEED}' AS feed"
    )
    feeds = run_concurrently(
        spark,
        *(
            partial(_load_current_forecasts, publisher, inputs)
            for publisher in COLLECTED_PUBLISHERS
        ),
    )
    all_forecasts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds, filings_df
    )
    cells = comparison.get_latest_cells(all_forecasts, COMPUTED_TOLERANCE).join(
        inputs.units, comparison.UNIT
    )
    return scoring.score_sources(cells.filter("p_a BETWEEN 0 AND 1"), inputs.outcomes)
