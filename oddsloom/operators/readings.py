"""Time series operators for a publisher's history. A reading is A's win probability for one unit at one timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    sequence,
)

from oddsloom.functions.numbers import round_float_noise
from oddsloom.functions.times import seconds_between, utc_day
from oddsloom.operators.ranking import keep_top_n
from oddsloom.operators.sequences import join_as_of, scan_in_order

_UNIT_KEY = ["contest_id", "unit_code"]


def filter_valid_runs(runs: DataFrame, units: DataFrame) -> DataFrame:
    """Return the model runs that have a known unit, a ``p_a`` in [0, 1] and a non-null ``forecast_at``."""
    valid_runs = runs.filter("forecast_at IS NOT NULL AND p_a BETWEEN 0 AND 1")
    return valid_runs.join(units, ["contest_id", "unit_name"]).select(
        *_UNIT_KEY, "forecast_at", "p_a"
    )


def readings(valid_runs: DataFrame) -> DataFrame:
    """Deduplicate valid runs to one reading per unit and timestamp, taking the maximum ``p_a``."""
    return valid_runs.groupBy(*_UNIT_KEY, "forecast_at").agg(expr("max(p_a) AS p_a"))


def _with_lag(readings_df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    return scan_in_order(
        readings_df, _UNIT_KEY, ["forecast_at"], previous={output_col: input_col}
    )


def compute_freshness(readings_df: DataFrame, units: DataFrame) -> DataFrame:
    """Return each unit's latest reading time, its lag behind the contest's latest reading, and its longest gap."""
    unit_stats_df = (
        _with_lag(readings_df.drop("p_a"), "forecast_at", "previous_at")
        .groupBy(*_UNIT_KEY)
        .agg(
            expr("count(*) AS n_readings"),
            expr("max(forecast_at) AS last_at"),
            F.max(seconds_between("previous_at", "forecast_at")).alias(
                "longest_gap_seconds"
            ),
        )
    )
    all_units_df = units.select(*_UNIT_KEY).join(unit_stats_df, _UNIT_KEY, "left")
    return (
        all_units_df.withColumn(
            "newest_at", F.max("last_at").over(Window.partitionBy("contest_id"))
        )
        .withColumn("seconds_behind", seconds_between("last_at", "newest_at"))
        .selectExpr(
            *_UNIT_KEY,
            "coalesce(n_readings, 0) AS n_readings",
            "last_at",
            "seconds_behind",
            "longest_gap_seconds",
            "CASE WHEN last_at IS NULL THEN 'missing' WHEN seconds_behind = 0 THEN 'fresh' ELSE 'stale' END AS status",
        )
    )


def resample_daily(valid_runs: DataFrame, window_days: int = 7) -> DataFrame:
    """Resample each unit to UTC daily closes, forward-filled through its contest's last day, with a moving average.

    Runs are first aggregated to one per day, so window sizes are bounded by the number of days, not the feed volume.
    """
    closes_df = valid_runs.groupBy(*_UNIT_KEY, utc_day("forecast_at").alias("day")).agg(
        expr("max(struct(forecast_at, p_a)).p_a AS p_a")
    )
    closes_df = closes_df.withColumn(
        "last_day", F.max("day").over(Window.partitionBy("contest_id"))
    )
    fill_until = coalesce(
        date_sub(lead("day").over(Window.partitionBy(*_UNIT_KEY).orderBy("day")), 1),
        "last_day",
    )
    filled_df = closes_df.withColumn("until", fill_until).withColumn(
        "forecast_date", explode(sequence("day", "until"))
    )
    rolling_window = (
        Window.partitionBy(*_UNIT_KEY)
        .orderBy("forecast_date")
        .rowsBetween(1 - window_days, 0)
    )
    return filled_df.select(
        *_UNIT_KEY,
        "forecast_date",
        "p_a",
        expr("forecast_date > day AS carried"),
        avg("p_a").over(rolling_window).alias("p_week"),
    )


def find_largest_moves(readings_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each contest's ``n`` largest changes between consecutive readings of a unit, flagging favourite flips."""
    moves_df = _with_lag(readings_df, "p_a", "p_before").withColumn(
        "size", round_float_noise(expr("abs(p_a - p_before)"))
    )
    top_moves_df = keep_top_n(
        moves_df.filter("size > 0"),
        ["contest_id"],
        [desc("size"), "forecast_at", "unit_code"],
        n,
    )
    return top_moves_df.selectExpr(
        "contest_id",
        "place",
        "unit_code",
        "forecast_at AS moved_at",
        "p_before",
        "p_a AS p_after",
        "least(p_before, p_a) < 0.5 AND greatest(p_before, p_a) > 0.5 AS flipped",
    )


def get_market_probabilities(market: DataFrame, units: DataFrame) -> DataFrame:
    """Return ``p_market`` per snapshot and known unit, taking the maximum if a unit is quoted under several titles."""
    return (
        market.filter("p_a IS NOT NULL")
        .groupBy("snapshot_id", "contest_id", "unit_name", "taken_at")
        .agg(expr("max(p_a) AS p_market"))
        .join(units, ["contest_id", "unit_name"])
        .select("snapshot_id", *_UNIT_KEY, "taken_at", "p_market")
    )


def join_quotes_to_readings(quotes: DataFrame, readings_df: DataFrame) -> DataFrame:
    """As-of join each market quote to its unit's latest reading at or before the snapshot time."""
    model_df = readings_df.selectExpr(
        *_UNIT_KEY, "p_a AS p_model", "forecast_at AS model_at"
    )
    joined_df = join_as_of(quotes, model_df, _UNIT_KEY, "taken_at", "model_at")
    return joined_df.withColumn("age_seconds", seconds_between("model_at", "taken_at"))
