"""Adapters for file-based sources: ZIP archives, workbooks, headerless CSV and nested JSON."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from oddsloom.adapters.base import DocumentAdapter
from oddsloom.adapters.tables import SimulationDrawAdapter
from oddsloom.functions.columns import with_column_no_pushdown
from oddsloom.functions.numbers import complement, from_percent, parse_decimal
from oddsloom.functions.text import Rules, recode, apply_replacements
from oddsloom.functions.times import parse_date
from oddsloom.operators.ranking import keep_newest_in_one_pass
from oddsloom.operators.units import inherit_from_parent
from oddsloom.schemas import Sides
from oddsloom.sources import archives, csv_text, json_text, workbooks


def _select_documents(files: DataFrame, kind: str, content_col: str) -> DataFrame:
    return files.filter(col("kind") == kind).selectExpr(
        "contest_id", "file_id AS edition_id", "file_path AS location", content_col
    )


@dataclass(frozen=True)
class ToplineArchiveAdapter(DocumentAdapter):
    """Reads ZIP archives with a CSV of A's probability per unit code.

    Districts are not modelled and inherit their parent's probability.
    """

    match_on: ClassVar[str] = "unit_code"
    long_editions: ClassVar[bool] = True
    kind: str
    member: str
    code_column: str
    chance_column: str

    def decode(self, raw: DataFrame) -> DataFrame:
        toplines = archives.read_csv_member(
            _select_documents(raw, self.kind, "content"), self.member
        )
        missing_columns_error = csv_text.check_required_columns(
            [self.code_column, self.chance_column]
        )
        validated = toplines.withColumn(
            "problem", coalesce("problem", missing_columns_error)
        )
        return validated.filter("problem IS NULL OR coalesce(rows_before, 0) = 0")

    def toplines(self, decoded: DataFrame) -> DataFrame:
        """Return ``row_no``, ``unit_code`` and ``p_a`` for each record in the valid archives."""
        rows = csv_text.read_columns(
            self.readable(decoded),
            {"unit_code": self.code_column, "p_a": self.chance_column},
        )
        return rows.withColumn("p_a", parse_decimal("p_a"))

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        return inherit_from_parent(self.toplines(decoded), units).withColumn(
            "p_b", complement("p_a")
        )


@dataclass(frozen=True)
class SimulationWorkbookAdapter(DocumentAdapter):
    """Reads workbooks with one column per unit and one row per draw. Blank cells count only in the denominator."""

    kind: str
    column_range: str
    draws: SimulationDrawAdapter

    def decode(self, raw: DataFrame) -> DataFrame:
        return workbooks.read_range(
            _select_documents(raw, self.kind, "content"), self.column_range
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        cells = workbooks.explode_columns(self.readable(decoded)).selectExpr(
            "contest_id",
            "edition_id",
            "header AS unit_name",
            "posexplode_outer(cells) AS (draw_no, winner)",
        )
        win_rates = [
            expr(f"try_divide(count_if(side = '{side}'), count(draw_no)) AS p_{side}")
            for side in "ba"
        ]
        return (
            self.draws.decode(cells)
            .groupBy("contest_id", "edition_id", "unit_name")
            .agg(*win_rates)
        )


@dataclass(frozen=True)
class HeaderlessCsvAdapter(DocumentAdapter):
    """Reads headerless CSV files with A's percentage and the publisher's unit code at fixed positions."""

    match_on: ClassVar[str] = "unit_code"
    kind: str
    percent_field: int
    code_field: int
    codes: Mapping[str, str] = field(default_factory=dict)

    def decode(self, raw: DataFrame) -> DataFrame:
        documents = _select_documents(raw, self.kind, "body")
        return csv_text.split_headerless(
            documents.withColumn("problem", when(isnull("body"), "no body"))
        )

    def lines(self, decoded: DataFrame) -> DataFrame:
        """Return ``row_no``, ``percent`` and ``own_code`` for each line in the valid files."""
        rows = csv_text.read_columns(
            self.readable(decoded),
            {"percent": self.percent_field, "own_code": self.code_field},
        )
        return rows.withColumn("percent", parse_decimal("percent"))

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        rows = self.lines(decoded).withColumns(
            {
                "unit_code": recode("own_code", self.codes),
                "p_a": from_percent("percent"),
            }
        )
        return rows.withColumn("p_b", complement("p_a"))


@dataclass(frozen=True)
class NestedJsonAdapter(DocumentAdapter):
    """Reads JSON arrays of dated records that identify their unit in a nested ``election`` object.

    ``fields`` names the two probability fields. Only the latest date in each response is used, so a unit that the
    publisher stopped updating gets null probabilities.
    """

    kind: str
    fields: Sides
    name_rules: Rules = ()

    def decode(self, raw: DataFrame) -> DataFrame:
        return json_text.split_array(_select_documents(raw, self.kind, "body"))

    def nested_records(self, decoded: DataFrame) -> DataFrame:
        """Parse each ``record`` in the valid responses, reading only the fields we need."""
        schema = (
            f"date string, `{self.fields.b}` double, `{self.fields.a}` double, "
            "election struct<raceId: bigint, raceName: string, fullState: string, state: string>"
        )
        return json_text.read_records(self.readable(decoded), schema)

    def records(self, decoded: DataFrame) -> DataFrame:
        """Flatten the records for all dates into typed columns."""
        return with_column_no_pushdown(
            self.nested_records(decoded), "forecast_date", parse_date("record.date")
        ).selectExpr(
            "edition_id",
            "contest_id",
            "record_no",
            "forecast_date",
            "record.election.raceId AS race_id",
            "record.election.raceName AS race_name",
            "record.election.fullState AS full_state",
            "record.election.state AS state_code",
            f"record.`{self.fields.b}` AS p_b",
            f"record.`{self.fields.a}` AS p_a",
        )

    def newest_records(self, decoded: DataFrame) -> DataFrame:
        """Return the records with the latest valid date in each response."""
        dated_records = self.records(decoded).filter("forecast_date IS NOT NULL")
        return keep_newest_in_one_pass(
            dated_records, ["contest_id", "edition_id"], "forecast_date"
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        return self.newest_records(decoded).withColumn(
            "unit_name", apply_replacements("race_name", self.name_rules)
        )
