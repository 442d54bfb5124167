"""Pivot forecasts into a comparison matrix with one row per unit and one column per source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from oddsloom.functions.naming import clean_names
from oddsloom.operators.ranking import keep_newest_in_one_pass
from oddsloom.operators.reshape import collect_distinct_labels

UNIT = ["contest_id", "unit_name", "unit_code"]
MATRIX_HEAD = [*UNIT, "weight"]


def get_min_max_forecasts(
    forecasts: DataFrame, *by: str, distinct: bool = False
) -> DataFrame:
    """Reduce each cell to two rows per ``by`` group: its minimum and its maximum ``p_a``.

    With ``distinct``, return a single row where the two are equal.
    """
    extremes = forecasts.groupBy(*by, "source", *UNIT).agg(
        expr("array(min(p_a), max(p_a)) AS p_a")
    )
    return extremes.withColumn(
        "p_a", explode(array_distinct("p_a") if distinct else "p_a")
    )


def aggregate_forecast_cells(
    forecasts: DataFrame, tolerance: float = 0.0, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per ``by`` group, contest, source, unit name and code, with ``p_low`` and ``p_high``.

    The cell is flagged as a ``conflict`` if those differ by more than ``tolerance``. Its ``p_a`` is then null, since
    picking either value would hide a data error.
    """
    cells = forecasts.groupBy(*by, "source", *UNIT).agg(
        expr("min(p_a) AS p_low"), expr("max(p_a) AS p_high")
    )
    within_tolerance = expr("p_low <=> p_high") | (expr("p_high - p_low") <= tolerance)
    return cells.withColumns(
        {"p_a": when(within_tolerance, col("p_high")), "conflict": ~within_tolerance}
    )


def get_latest_cells(forecast_history: DataFrame, tolerance: float) -> DataFrame:
    """Return the cells of each ``feed``'s latest edition.

    Duplicates are pre-aggregated before the shuffle, so they do not reach the ranking step.
    """
    editions = get_min_max_forecasts(forecast_history, "feed", "edition_id")
    return aggregate_forecast_cells(
        keep_newest_in_one_pass(
            editions, ["contest_id", "source", "feed"], "edition_id"
        ),
        tolerance,
    )


def find_conflicts(cells: DataFrame) -> DataFrame:
    """Return a report of the cells with conflicting values."""
    return cells.filter("conflict").selectExpr(
        "source", *UNIT, "p_low", "p_high", "'conflicting values' AS problem"
    )


def build_source_column_map(sources: Sequence[str]) -> dict[str, str]:
    """Map each source to a sanitised, unique column name that does not collide with the unit columns."""
    labels = list(dict.fromkeys(sources))
    return dict(
        zip(
            labels,
            clean_names([*MATRIX_HEAD, *labels])[len(MATRIX_HEAD) :],
            strict=True,
        )
    )


def pivot_by_source(
    cells: DataFrame, units: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per unit or unmatched label, with its ``weight`` and the ``p_a`` of each source in ``columns``.

    Units are unioned with the cells rather than joined to them, so a single aggregation performs both the pivot and
    the full outer join.
    """
    unioned = cells.select(*UNIT, "source", "p_a").unionByName(
        units.select(*MATRIX_HEAD), allowMissingColumns=True
    )
    source, p_a = col("source"), col("p_a")
    pivot_columns = [
        F.max(when(source == label, p_a)).alias(
            name, metadata={"source": label, "comment": label}
        )
        for label, name in columns.items()
    ]
    return unioned.groupBy(*UNIT).agg(expr("max(weight) AS weight"), *pivot_columns)


def get_source_labels(matrix: DataFrame) -> list[str]:
    """Return the original source labels from a matrix's column metadata. ``DESCRIBE`` also shows them."""
    return [
        field.metadata["source"]
        for field in matrix.schema
        if "source" in field.metadata
    ]


def select_leading_columns(
    matrix: DataFrame, leading_sources: Sequence[str]
) -> DataFrame:
    """Select the unit columns and those of ``leading_sources``, which must be the matrix's first sources."""
    return matrix.select(
        *MATRIX_HEAD, *build_source_column_map(leading_sources).values()
    )


def with_weights(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Add the ``weight`` of the unit that matches on both name and code, and append a row for each unmatched unit.

    This is a full outer join written as a left join plus an anti join, because Spark cannot split a skewed key in a
    full outer join.
    """
    weights = units.select(MATRIX_HEAD)
    unmatched = weights.join(rows.select(UNIT).distinct(), UNIT, "left_anti")
    return rows.join(weights, UNIT, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def build_comparison_matrix(
    forecasts: DataFrame, units: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Build the comparison matrix from current forecasts. ``sources`` defaults to every source in ``forecasts``."""
    sources = (
        collect_distinct_labels(forecasts, "source") if sources is None else sources
    )
    return pivot_by_source(
        aggregate_forecast_cells(forecasts), units, build_source_column_map(sources)
    )


def diff_matrices(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Return the cells that differ between two matrix editions, each marked ``added``, ``removed`` or ``changed``.

    Sources are matched by label, since a new source can take over another's column name. A cell missing from an
    edition is null there, and NaNs compare equal. Rows are joined before unpivoting, so a unit is shuffled only once.
    """
    editions = {"old": new.limit(0) if old is None else old, "new": new}
    labels = sorted(
        {label for edition in editions.values() for label in get_source_labels(edition)}
    )

    def pack_probabilities(name: str) -> DataFrame:
        columns = {
            field.metadata.get("source"): field.name for field in editions[name].schema
        }
        probs = array(*(columns.get(label, lit(None)) for label in labels)).cast(
            "array<double>"
        )
        return editions[name].select(
            struct(*UNIT).alias("unit"), probs.alias(f"{name}_p_a")
        )

    changed_rows = (
        pack_probabilities("old")
        .join(pack_probabilities("new"), "unit", "full")
        .filter("old_p_a IS DISTINCT FROM new_p_a")
    )
    non_null_arrays = {name: coalesce(name, array()) for name in ("old_p_a", "new_p_a")}
    labelled = changed_rows.withColumns(
        {"source": lit(labels).cast("array<string>"), **non_null_arrays}
    )
    cells = labelled.select(
        "unit.*", inline(arrays_zip("source", "old_p_a", "new_p_a"))
    )
    change_expr = "CASE WHEN old_p_a IS NULL THEN 'added' WHEN new_p_a IS NULL THEN 'removed' ELSE 'changed' END AS change"
    return cells.filter("old_p_a IS DISTINCT FROM new_p_a").selectExpr("*", change_expr)
