"""Flatten prediction market snapshots, each of which lists markets and their priced contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddsloom.functions.columns import explode_with_position


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same snapshot. Also works on streaming DataFrames."""
    return snapshots.dropDuplicates(["contest_id", "snapshot_id"])


def explode_markets(snapshots: DataFrame) -> DataFrame:
    """Return one row per listed market, with its 1-based ``market_no``, ``title`` and ``contracts``."""
    markets = explode_with_position(snapshots, "markets", "market_no", "market")
    return markets.select(
        "snapshot_id", "contest_id", "taken_at", "market_no", "market.*"
    )


def explode_contracts(markets: DataFrame) -> DataFrame:
    """Return one row per contract, with its 1-based ``contract_no``, ``contract_name`` and ``last_trade_price``."""
    contracts = explode_with_position(markets, "contracts", "contract_no", "contract")
    return contracts.select("*", "contract.*").drop("contracts", "contract")


def read_quotes(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and flatten them to one row per snapshot, market and contract."""
    return explode_contracts(explode_markets(deduplicate_snapshots(snapshots)))
