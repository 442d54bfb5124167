"""Results-night jobs: track unit calls and compute forecasts conditional on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.models.smoothing import condition_with_smoothing
from oddsloom.models.tilting import reweight
from oddsloom.operators import calls, conditioning
from oddsloom.operators.draws import pack_with_repeats, with_dense_ids
from oddsloom.plans.inputs import InputTables
from oddsloom.runtime import checkpointed, resolve_output_dir, run_concurrently
from oddsloom.schemas import RESULTS_FILE_TYPES
from oddsloom.sources import csv_text
from oddsloom.sources.store import write_error_report


def called_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the unit codes called for each side, from each contest's latest results file and the manual calls.

    Missing columns and non-integer outcomes are written to the ``results_files`` error report.
    """
    inputs = InputTables(spark, data_dir)
    file_cols = ["contest_id", "file_id", "file_path"]
    header_checks = inputs.results_files.select(
        *file_cols, csv_text.check_required_columns(RESULTS_FILE_TYPES).alias("problem")
    )
    outcome_checks = csv_text.read_typed(
        inputs.results_files, RESULTS_FILE_TYPES
    ).selectExpr(
        *file_cols,
        "row_no",
        "concat('outcome is not an integer: ', misfits.outcome) AS problem",
    )
    write_error_report(
        outcome_checks.unionByName(header_checks, allowMissingColumns=True),
        resolve_output_dir(spark, out_dir),
        "results_files",
    )
    return inputs.calls


def conditional_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A's win probability per unit over the draws consistent with the results files and manual calls."""
    inputs = InputTables(spark, data_dir)
    return compute_conditional_forecast(inputs.cells, inputs.calls, inputs.units)


def compute_conditional_forecast(
    cells: DataFrame, called_codes: DataFrame, units: DataFrame
) -> DataFrame:
    """Compute ``conditional_forecast`` for arbitrary draws and calls. Draw IDs need not be contiguous."""
    packed_draws, checkpointed_calls = run_concurrently(
        cells.sparkSession,
        lambda: pack_with_repeats(with_dense_ids(cells)),
        lambda: checkpointed(called_codes),
    )
    return conditioning.condition_on_calls(packed_draws, checkpointed_calls, units)


def smoothed_conditional_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A's conditional win probability per unit, smoothed to handle few or no draws matching all calls."""
    inputs = InputTables(spark, data_dir)
    return condition_with_smoothing(inputs.strips, inputs.calls, inputs.units)


def reweighted_conditional_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A's conditional win probability per unit after reweighting the draws towards the consensus."""
    inputs = InputTables(spark, data_dir)
    packed_draws = checkpointed(inputs.strips)
    weights = reweight(packed_draws, inputs.forecasts, inputs.units)
    return conditioning.condition_weighted(
        packed_draws, weights, inputs.calls, inputs.units
    )


def contest_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A's majority probability and mean weight per contest, before and after conditioning on the calls."""
    inputs = InputTables(spark, data_dir)
    return conditioning.compute_majority_probabilities(
        inputs.strips, inputs.calls, inputs.units
    )


def call_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose an empty conditional forecast: list calls that conflict, have an unknown code or match no draw."""
    inputs = InputTables(spark, data_dir)
    return conditioning.find_suspect_calls(inputs.cells, inputs.calls, inputs.units)


def results_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each results file to produce a change feed of outcomes."""
    versions = InputTables(spark, data_dir).results_saves
    return calls.diff_results_files(
        versions,
        csv_text.read_typed(csv_text.split_header(versions), RESULTS_FILE_TYPES),
    )


def call_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every call, reversal and retraction in the live feed, with the duration of the previous state."""
    return calls.get_call_revisions(InputTables(spark, data_dir).table("result_calls"))


def clinch_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the call that first gave a side a majority in each contest, and whether that majority lasted."""
    inputs = InputTables(spark, data_dir)
    return calls.find_clinching_updates(inputs.table("result_calls"), inputs.units)


def night_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the current calls in order, returning the remaining draw count and A's majority probability after each."""
    inputs = InputTables(spark, data_dir)
    return conditioning.replay_calls(inputs.strips, inputs.standing_calls, inputs.units)


def reconcile_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile results files and manual calls with the live feed, flagging matches, mismatches and missing calls."""
    inputs = InputTables(spark, data_dir)
    return calls.reconcile(inputs.calls, inputs.standing_calls, inputs.units)


def paths_to_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight each side still needs for a majority, its share of winning paths and its must-win units."""
    inputs = InputTables(spark, data_dir)
    return calls.compute_paths_to_majority(inputs.calls, inputs.units)
