"""Operators for manually entered forecasts. A filing is one version of a source's full forecast for one contest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from oddsloom.functions.text import name_sort_keys
from oddsloom.operators.ranking import (
    keep_latest,
    keep_newest_in_one_pass,
    with_row_number,
)
from oddsloom.operators.reshape import build_lookup_table
from oddsloom.operators.sequences import scan_in_order, diff_versions
from oddsloom.operators.units import compute_contest_totals, cross_join_sources

FORECAST_KEY = ["contest_id", "source"]
_FILING_KEY = ["filing_id", *FORECAST_KEY]
_LABEL_COLUMNS = ["unit_name", "unit_code"]

# Row-level probability checks. p_a + p_b may differ from 1 by up to 0.005 because publishers round each side
# independently. The sum is scaled by 1e9 and rounded to remove floating-point noise.
_VALUE_CHECKS = {
    "missing_probability": "p_a IS NULL OR p_b IS NULL",
    "out_of_range": "p_a NOT BETWEEN 0 AND 1 OR p_b NOT BETWEEN 0 AND 1",
    "bad_sum": "p_a BETWEEN 0 AND 1 AND p_b BETWEEN 0 AND 1 AND abs(rint((p_a + p_b) * 1e9) - 1e9) > 5e6",
}
# Group-level checks on the rows of a filing that share a unit name and code.
_LABEL_CHECKS = {"unknown_unit": "is_unit IS NULL", "repeated_unit": "n_typed > 1"}


def current_filings(filing_rows: DataFrame) -> DataFrame:
    """Return the raw rows of the latest filing for each contest and source."""
    return keep_latest(filing_rows, FORECAST_KEY, "filing_id")


def get_current_forecasts(filing_rows: DataFrame, units: DataFrame) -> DataFrame:
    """Return one valid ``p_a`` per contest, source and known unit from the latest filings, with the unit's ``weight``.

    Values outside [0, 1] are dropped. Duplicate rows for a unit resolve to the maximum value.
    """
    valid_rows = current_filings(
        filing_rows.select(*_FILING_KEY, "unit_code", "p_a")
    ).filter("p_a BETWEEN 0 AND 1")
    forecasts = valid_rows.groupBy(*FORECAST_KEY, "unit_code").agg(
        expr("max(p_a) AS p_a")
    )
    return forecasts.join(
        units.select("contest_id", "unit_code", "weight"), ["contest_id", "unit_code"]
    )


def validate_filings(filing_rows: DataFrame, units: DataFrame) -> DataFrame:
    """Return one row per filing, unit name, unit code and ``problem``.

    ``n_rows`` is the number of affected rows, which is 0 for a missing unit.
    """
    row_counts = filing_rows.groupBy(*_FILING_KEY, *_LABEL_COLUMNS).agg(
        expr("count(*) AS n_typed"),
        *(
            expr(f"count_if({condition}) AS {problem}")
            for problem, condition in _VALUE_CHECKS.items()
        ),
    )
    expected_units = (
        filing_rows.select(*_FILING_KEY)
        .distinct()
        .join(
            units.selectExpr("contest_id", *_LABEL_COLUMNS, "true AS is_unit"),
            "contest_id",
        )
    )
    count_exprs = [
        "'missing_unit', if(n_typed IS NULL, 0L, NULL)",
        *(f"'{problem}', nullif({problem}, 0)" for problem in _VALUE_CHECKS),
        *(
            f"'{problem}', if({condition}, n_typed, NULL)"
            for problem, condition in _LABEL_CHECKS.items()
        ),
    ]
    unpivot_expr = (
        f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (problem, n_rows)"
    )
    return (
        row_counts.join(expected_units, [*_FILING_KEY, *_LABEL_COLUMNS], "full")
        .selectExpr(*_FILING_KEY, *_LABEL_COLUMNS, unpivot_expr)
        .filter("n_rows IS NOT NULL")
    )


def with_validation_verdict(filing_rows: DataFrame, problems: DataFrame) -> DataFrame:
    """Add a ``verdict`` (accepted or quarantined) and a comma-separated list of ``problems`` to each filing row."""
    join_key = struct(*_FILING_KEY, *_LABEL_COLUMNS)
    label_problems = problems.filter(
        col("problem").isin(list(_LABEL_CHECKS))
    ).withColumn("entry", join_key)
    problem_lookup = build_lookup_table(
        label_problems, ["entry"], expr("sort_array(collect_list(problem)) AS of_label")
    )
    value_problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in _VALUE_CHECKS.items()
    )
    return (
        filing_rows.withColumn("entry", join_key)
        .join(problem_lookup, "entry", "left")
        .selectExpr(
            *filing_rows.columns,
            f"nullif(concat_ws(',', of_label, {value_problems_sql}), '') AS problems",
        )
        .selectExpr("*", "if(problems IS NULL, 'accepted', 'quarantined') AS verdict")
    )


def coverage(
    filing_rows: DataFrame, units: DataFrame, manual_sources: DataFrame
) -> DataFrame:
    """Return the unit count and weight covered by the latest filing, for every contest and manual source."""
    filing_units = (
        current_filings(filing_rows.select(*_FILING_KEY, "unit_code", "p_a"))
        .groupBy(*_FILING_KEY, "unit_code")
        .agg(expr("bool_or(p_a BETWEEN 0 AND 1) AS usable"))
        .join(units, ["contest_id", "unit_code"], "left")
    )
    covered_totals = filing_units.groupBy(*_FILING_KEY).agg(
        expr("count(weight) FILTER (WHERE usable) AS n_covered"),
        expr("sum(weight) FILTER (WHERE usable) AS covered_weight"),
    )
    status_expr = """CASE WHEN filing_id IS NULL THEN 'absent' WHEN n_covered = 0 THEN 'blank'
                     WHEN n_covered = n_units THEN 'complete' ELSE 'partial' END AS status"""
    return (
        cross_join_sources(compute_contest_totals(units), manual_sources)
        .join(covered_totals, FORECAST_KEY, "left")
        .fillna(0, ["n_covered", "covered_weight"])
        .selectExpr(
            *FORECAST_KEY,
            "filing_id",
            "n_units",
            "total_weight",
            "n_covered",
            "covered_weight",
            status_expr,
        )
    )


def build_value_history(filing_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive filings in which a unit's value is unchanged.

    The current value has a null ``valid_to``.
    """
    filings = filing_rows.groupBy(*_FILING_KEY).agg(expr("min(filed_at) AS filed_at"))
    valid_rows = filing_rows.filter("unit_code IS NOT NULL AND p_a BETWEEN 0 AND 1")
    values = valid_rows.groupBy(*_FILING_KEY, "unit_code").agg(
        expr("max(p_a) AS value")
    )
    changes = diff_versions(filings, values, FORECAST_KEY, "filing_id", "unit_code")
    with_next_change = scan_in_order(
        changes,
        [*FORECAST_KEY, "unit_code"],
        ["~filing_id"],
        previous={"next_change": "struct(filing_id, filed_at)"},
    )
    return with_next_change.filter("new_value IS NOT NULL").selectExpr(
        *FORECAST_KEY,
        "unit_code",
        "filing_id AS from_filing_id",
        "next_change.filing_id AS to_filing_id",
        "filed_at AS valid_from",
        "next_change.filed_at AS valid_to",
        "new_value AS p_a",
    )


def assign_line_numbers(filing_rows: DataFrame, locale: str | None = None) -> DataFrame:
    """Number the latest filings' unit names in publishing order: ``line_no`` per source, ``unit_no`` per contest.

    Names are sorted only within each forecast. ``line_no`` is then offset by the cumulative row count of the
    source's preceding forecasts, so no task has to sort an entire source.
    """
    unit_names = (
        current_filings(filing_rows.select(*_FILING_KEY, "unit_name"))
        .select(*FORECAST_KEY, "unit_name")
        .distinct()
    )
    line_counts = unit_names.groupBy(*FORECAST_KEY).count()
    end_offsets = scan_in_order(
        line_counts, ["source"], ["contest_id"], totals={"last_line": "count"}
    )
    numbered = with_row_number(
        unit_names, FORECAST_KEY, name_sort_keys("unit_name", locale), "unit_no"
    )
    return numbered.join(end_offsets, FORECAST_KEY).selectExpr(
        "source",
        "last_line - count + unit_no AS line_no",
        "contest_id",
        "unit_no",
        "unit_name",
    )


def build_initial_store(filing_rows: DataFrame) -> DataFrame:
    """Convert the latest filings to the forecast store schema, which records each forecast's origin and timestamp."""
    return current_filings(filing_rows).selectExpr(
        "source",
        "contest_id",
        *_LABEL_COLUMNS,
        "p_b",
        "p_a",
        "'filed' AS origin",
        "filed_at AS version_at",
        "bigint(NULL) AS file_id",
    )


def get_forecasts_to_upsert(landed_rows: DataFrame, store: DataFrame) -> DataFrame:
    """Return the rows from landed files that should replace a source's entire forecast for a contest in the store.

    The file with the latest ``landed_at`` wins, with ties broken by the highest ``file_id``. A filing is replaced only
    by a file that landed strictly later. The upsert is therefore idempotent and independent of arrival order.
    """
    incoming = landed_rows.filter("source IS NOT NULL").selectExpr(
        "*",
        "'dropped' AS origin",
        "landed_at AS version_at",
        "struct(landed_at, file_id) AS arrival",
    )
    stored_versions = store.groupBy(*FORECAST_KEY).agg(
        expr("max(version_at) AS held_at"), expr("max(file_id) AS held_file_id")
    )
    return (
        keep_newest_in_one_pass(incoming, FORECAST_KEY, "arrival")
        .join(stored_versions, FORECAST_KEY, "left")
        .filter(
            "held_at IS NULL OR held_at < version_at OR (held_at = version_at AND held_file_id < file_id)"
        )
        .select(store.columns)
    )
