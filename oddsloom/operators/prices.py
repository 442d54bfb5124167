"""Aggregations over prediction-market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, min_by, percentile_approx, struct

from oddsloom.functions.columns import with_column_no_pushdown
from oddsloom.functions.numbers import round_float_noise
from oddsloom.functions.times import utc_day


def aggregate_daily_ohlc(quotes: DataFrame) -> DataFrame:
    """Return open, high, low and close prices per contract and UTC day.

    This is a plain grouped aggregation, so it also works on streaming DataFrames.
    """
    valid_quotes = quotes.dropna(subset=["title", "contract_name", "last_trade_price"])
    sort_key = struct("taken_at", "snapshot_id", "market_no", "contract_no")
    return valid_quotes.groupBy(
        "contest_id", "title", "contract_name", utc_day("taken_at").alias("quote_date")
    ).agg(
        min_by("last_trade_price", sort_key).alias("open_price"),
        expr("max(last_trade_price) AS high_price"),
        expr("min(last_trade_price) AS low_price"),
        max_by("last_trade_price", sort_key).alias("close_price"),
        expr("count(*) AS n_quotes"),
    )


def compute_overround_quantiles(markets: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of each market's summed prices, per UTC day.

    Only fully priced markets are included. Uses a mergeable sketch with a relative rank error of at most
    ``1 / accuracy``.
    """
    total_price = round_float_noise(
        expr(
            "aggregate(contracts, 0D, (total, contract) -> total + contract.last_trade_price)"
        )
    )
    market_totals = with_column_no_pushdown(markets, "total", total_price).filter(
        "total > 0 AND total < double('inf')"
    )
    daily_quantiles = market_totals.groupBy(
        utc_day("taken_at").alias("quote_date")
    ).agg(
        expr("count(*) AS n_markets"),
        percentile_approx("total", [0.05, 0.5, 0.95], accuracy).alias("points"),
    )
    return daily_quantiles.selectExpr(
        "quote_date",
        "n_markets",
        "points[0] AS total_p05",
        "points[1] AS total_p50",
        "points[2] AS total_p95",
    )
