"""Jobs that aggregate the sources' current forecasts and score them against outcomes.

A current forecast is a value in [0, 1] for a known unit code in a source's latest filing for a contest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.operators import consensus, scoring
from oddsloom.operators.reshape import collect_distinct_labels
from oddsloom.plans.inputs import InputTables


def consensus_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecasts per unit: mean, median, range and the number of sources favouring each side."""
    inputs = InputTables(spark, data_dir)
    return consensus.compute_consensus(inputs.forecasts, inputs.units)


def outlier_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts more than 25 percentage points from the median of at least three other sources."""
    return consensus.find_outliers(InputTables(spark, data_dir).forecasts)


def expected_weight_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected weight won by A for each contest and source."""
    inputs = InputTables(spark, data_dir)
    return consensus.compute_expected_weight(inputs.forecasts, inputs.units)


def tipping_point_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's units by A's win probability in descending order, and flag the tipping-point unit."""
    inputs = InputTables(spark, data_dir)
    return consensus.rank_units_by_probability(inputs.forecasts, inputs.units)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement metrics between sources across all contests."""
    inputs = InputTables(spark, data_dir)
    return consensus.compute_pairwise_agreement(
        inputs.forecasts, collect_distinct_labels(inputs.filed, "source")
    )


def independent_weight_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of A's total weight from mean forecasts, assuming units are independent."""
    inputs = InputTables(spark, data_dir)
    return consensus.compute_independent_weight_distribution(
        inputs.forecasts, inputs.units
    )


def break_even_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the uniform multiplier on A's odds that would make each source's forecast of a contest a tie."""
    return consensus.compute_break_even_factors(InputTables(spark, data_dir).forecasts)


def source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source against the units currently called in the live feed."""
    inputs = InputTables(spark, data_dir)
    return scoring.score_sources(inputs.forecasts, inputs.outcomes)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A's observed win rate per source in ten equal-width bins of forecast probability."""
    inputs = InputTables(spark, data_dir)
    return scoring.compute_calibration(inputs.forecasts, inputs.outcomes)


def source_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of sources for a significant difference in Brier score on the called units both forecast."""
    inputs = InputTables(spark, data_dir)
    return scoring.compare_sources_pairwise(inputs.forecasts, inputs.outcomes)
