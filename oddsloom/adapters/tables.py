"""Adapters for tabular sources: model run history, candidate logs, market snapshots and simulation draws."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    expr,
    isnan,
    lit,
    lower,
    try_divide,
    when,
)

from oddsloom.adapters.base import Adapter
from oddsloom.functions.columns import with_column_no_pushdown
from oddsloom.functions.numbers import from_percent
from oddsloom.functions.text import Rules, classify, matches_filters, apply_replacements
from oddsloom.functions.times import parse_stamp
from oddsloom.operators.ranking import keep_latest_salted
from oddsloom.schemas import Sides
from oddsloom.sources import markets


@dataclass(frozen=True)
class ModelHistoryAdapter(Adapter):
    """Reads timestamped model runs, keeping the latest per unit. ``columns`` names the two probability columns."""

    repeats_labels: ClassVar[bool] = True
    columns: Sides

    def runs(self, history: DataFrame) -> DataFrame:
        """Select the run history using the standard column names."""
        return history.select(
            "contest_id",
            "unit_name",
            col(self.columns.b).alias("p_b"),
            col(self.columns.a).alias("p_a"),
            "stamp",
        )

    def decode(self, raw: DataFrame) -> DataFrame:
        return with_column_no_pushdown(
            self.runs(raw), "forecast_at", parse_stamp("stamp")
        )

    def problems(self, decoded: DataFrame) -> DataFrame:
        return (
            decoded.filter("forecast_at IS NULL")
            .drop("forecast_at")
            .withColumn("problem", lit("unreadable stamp"))
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        return keep_latest_salted(
            decoded.filter("forecast_at IS NOT NULL"),
            ["contest_id", "unit_name"],
            "forecast_at",
        )


@dataclass(frozen=True)
class CandidateLogAdapter(Adapter):
    """Reads an append-only log of percentages per candidate.

    The latest value is chosen by ``line_id`` rather than by date, because corrections keep their original date.
    """

    sides: Sides
    whole_contest: str
    name_rules: Rules = ()

    def unit_lines(self, log: DataFrame) -> DataFrame:
        """Filter out contest-level lines and lines with a null unit name."""
        return log.filter(col("unit_name") != self.whole_contest)

    def with_side(self, lines: DataFrame) -> DataFrame:
        """Add the ``side`` matched in the ``candidate`` text. A joint ticket matching both sides is assigned to B."""
        return lines.withColumn(
            "side", classify("candidate", [(self.sides.b, "b"), (self.sides.a, "a")])
        )

    def decode(self, raw: DataFrame) -> DataFrame:
        lines = self.with_side(self.unit_lines(raw)).filter("side IS NOT NULL")
        return lines.withColumns(
            {
                "unit_name": apply_replacements("unit_name", self.name_rules),
                "chance": from_percent("win"),
            }
        )

    def last_lines(self, decoded: DataFrame) -> DataFrame:
        """Return the latest probabilities per unit name, with their source line ids as ``line_b`` and ``line_a``."""
        probabilities = [
            expr(f"max_by(chance, line_id) FILTER (WHERE side = '{side}') AS p_{side}")
            for side in "ba"
        ]
        line_ids = [
            expr(f"max(line_id) FILTER (WHERE side = '{side}') AS line_{side}")
            for side in "ba"
        ]
        return decoded.groupBy("contest_id", "unit_name").agg(*probabilities, *line_ids)

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        return self.last_lines(decoded).drop("line_b", "line_a")


@dataclass(frozen=True)
class PredictionMarketAdapter(Adapter):
    """Reads prediction market snapshots. Market titles are used to select unit markets and derive their unit names."""

    sides: Sides
    include: Sequence[str]
    exclude: Sequence[str] = ()
    title_rules: Rules = ()

    def decode(self, raw: DataFrame) -> DataFrame:
        return markets.deduplicate_snapshots(raw)

    def editions(self, decoded: DataFrame) -> DataFrame:
        return decoded.selectExpr("contest_id", "snapshot_id AS edition_id")

    def unit_markets(self, snapshots: DataFrame) -> DataFrame:
        """Return the unit-winner markets, selected by the ``include`` and ``exclude`` title filters."""
        return markets.explode_markets(snapshots).filter(
            matches_filters("title", self.include, self.exclude)
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        """Compute each side's share of the total price per title. Any null or NaN price makes both shares null."""
        quotes = markets.explode_contracts(self.unit_markets(decoded))
        price = col("last_trade_price")
        total = when(bool_and(price.isNotNull() & ~isnan(price)), F.sum(price))
        p_a, p_b = (
            try_divide(F.sum(when(col("contract_name") == side, price)), total)
            for side in self.sides
        )
        probabilities = quotes.groupBy(
            "contest_id", "snapshot_id", "taken_at", "title"
        ).agg(p_b.alias("p_b"), p_a.alias("p_a"))
        return probabilities.withColumns(
            {
                "edition_id": col("snapshot_id"),
                "unit_name": apply_replacements("title", self.title_rules),
            }
        )


@dataclass(frozen=True)
class SimulationDrawAdapter(Adapter):
    """Reads simulation draws in long format. A side's probability is the fraction of a unit's draws that it wins."""

    sides: Sides
    name_rules: Rules = ()

    def decode(self, raw: DataFrame) -> DataFrame:
        """Normalise ``unit_name`` and derive ``side`` from a case-insensitive match on ``winner``."""
        side = when(lower("winner") == self.sides.a.lower(), "a").when(
            lower("winner") == self.sides.b.lower(), "b"
        )
        return raw.withColumns(
            {
                "unit_name": apply_replacements("unit_name", self.name_rules),
                "side": side,
            }
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        win_rates = [
            expr(f"count_if(side = '{side}') / count(*) AS p_{side}") for side in "ba"
        ]
        return decoded.groupBy("contest_id", "unit_name").agg(*win_rates)
