"""Time series jobs over the model history and market snapshots.

A reading is A's maximum valid probability (in [0, 1]) in the history for a known unit at one parseable timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsloom.operators import prices, readings, scoring
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import MARKET
from oddsloom.runtime import checkpoint_concurrently
from oddsloom.sources.markets import explode_markets


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each unit's latest reading is fresh, stale or missing."""
    inputs = InputTables(spark, data_dir)
    return readings.compute_freshness(inputs.readings, inputs.units)


def daily_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the readings to a forward-filled daily series per unit, with a seven-day rolling mean."""
    return readings.resample_daily(InputTables(spark, data_dir).runs)


def forecast_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contest's five largest changes between consecutive readings of a unit."""
    return readings.find_largest_moves(InputTables(spark, data_dir).readings)


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the readings by lead time, in days before the unit is called."""
    inputs = InputTables(spark, data_dir)
    return scoring.compute_accuracy_by_lead_time(inputs.readings, inputs.outcomes)


def market_vs_model_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each market probability to the unit's latest model reading at the time of the snapshot."""
    inputs = InputTables(spark, data_dir)
    market_probabilities = MARKET.adapter.chances(
        MARKET.decoded(spark, data_dir), inputs.units
    )
    quotes, model_readings = checkpoint_concurrently(
        readings.get_market_probabilities(market_probabilities, inputs.units),
        inputs.readings,
    )
    return readings.join_quotes_to_readings(quotes, model_readings)


def approx_overround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the overround, i.e. how far the sum of a market's prices deviates from 1."""
    return prices.compute_overround_quantiles(
        explode_markets(MARKET.decoded(spark, data_dir))
    )
