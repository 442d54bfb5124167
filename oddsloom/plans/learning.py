"""Model-fitting jobs: source weighting, recalibration, stacking, imputation, and draw reweighting and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.models import blending, reliability, scenarios, tilting
from oddsloom.operators.reshape import collect_distinct_labels
from oddsloom.plans.inputs import InputTables
from oddsloom.runtime import checkpointed, resolve_output_dir
from oddsloom.sources.store import StoredTable


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's reliability from its distance to the weighted consensus, without using outcomes."""
    return reliability.estimate_source_reliability(
        checkpointed(InputTables(spark, data_dir).forecasts)
    )


def recalibrate_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each source's bias and overconfidence on called units, save the coefficients and recalibrate forecasts."""
    inputs = InputTables(spark, data_dir)
    forecasts = checkpointed(inputs.forecasts)
    coefficients = blending.fit_recalibration(forecasts, inputs.outcomes)
    StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/recalibration_coefficients"
    ).replace(coefficients.coalesce(1))
    return blending.recalibrate(forecasts, coefficients)


def stacked_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a stacked ensemble of all sources, save the coefficients and predict each contest out of sample."""
    inputs = InputTables(spark, data_dir)
    forecasts = checkpointed(inputs.forecasts)
    coefficients = blending.fit_stacking(forecasts, inputs.outcomes)
    StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/stack_coefficients"
    ).replace(coefficients.coalesce(1))
    return blending.predict_stacking(forecasts, inputs.units, coefficients)


def impute_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing forecasts in the comparison matrix for each manually entered source."""
    inputs = InputTables(spark, data_dir)
    return blending.impute_forecasts(
        inputs.forecasts,
        collect_distinct_labels(inputs.table("hand_sources"), "source"),
    )


def reweight_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each contest's draws towards the consensus, so that they reflect all sources rather than one."""
    inputs = InputTables(spark, data_dir)
    return tilting.reweight(inputs.strips, inputs.forecasts, inputs.units)


def draw_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each contest's draws into four representative scenarios."""
    inputs = InputTables(spark, data_dir)
    return scenarios.cluster_into_scenarios(inputs.strips, inputs.units)
