"""Input tables in a data directory, and the cleaned views of them shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from oddsloom.operators import calls, filings, readings
from oddsloom.operators.draws import pack_strips
from oddsloom.operators.ranking import keep_newest_in_one_pass
from oddsloom.plans.publishers import DRAWS, HISTORY
from oddsloom.schemas import RESULTS_FILE_TYPES
from oddsloom.sources import csv_text
from oddsloom.sources.tables import read_documents_by_kind, read_table


@dataclass(frozen=True)
class InputTables:
    """Lazy DataFrames over ``data_dir``. Nothing is read until a job runs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def text_files(self, kind: str) -> DataFrame:
        """Read the landed text files of the given kind."""
        return read_documents_by_kind(self.spark, self.data_dir, "text_files", kind)

    @cached_property
    def units(self) -> DataFrame:
        """Every contest's units with their weights."""
        return self.table("contest_units")

    @cached_property
    def filed(self) -> DataFrame:
        """All manually entered filings, including superseded ones."""
        return self.table("filed_forecasts")

    @cached_property
    def forecasts(self) -> DataFrame:
        """Current valid forecasts, with one ``p_a`` per contest, source and unit."""
        return filings.get_current_forecasts(self.filed, self.units)

    @cached_property
    def runs(self) -> DataFrame:
        """Model runs with a known unit, a valid probability and a parseable timestamp."""
        return readings.filter_valid_runs(
            HISTORY.decoded(self.spark, self.data_dir), self.units
        )

    @cached_property
    def readings(self) -> DataFrame:
        """The model history, deduplicated to one ``p_a`` per unit and timestamp."""
        return readings.readings(self.runs)

    @cached_property
    def cells(self) -> DataFrame:
        """Draw cells with canonical unit names and the winning ``side`` of each cell."""
        return DRAWS.decoded(self.spark, self.data_dir)

    @cached_property
    def strips(self) -> DataFrame:
        """The draws in packed form."""
        return pack_strips(self.cells)

    @cached_property
    def entry_pages(self) -> DataFrame:
        """Fetched pages that were crawl entry points."""
        return self.table("site_pages").filter("kind != 'asset' AND body IS NOT NULL")

    @cached_property
    def scripts(self) -> DataFrame:
        """JavaScript assets fetched from entry pages."""
        return self.table("site_pages").filter(
            "kind = 'asset' AND endswith(url, '.js') AND body IS NOT NULL"
        )

    @cached_property
    def results_saves(self) -> DataFrame:
        """All saved versions of each contest's results file."""
        return self.text_files("results").filter("body IS NOT NULL")

    @cached_property
    def results_files(self) -> DataFrame:
        """Each contest's latest results file, split into header and records."""
        return csv_text.split_header(
            keep_newest_in_one_pass(self.results_saves, ["contest_id"], "file_id")
        )

    @cached_property
    def calls(self) -> DataFrame:
        """Unit codes called for each side, from the latest results files and the manual calls."""
        return calls.get_called_codes(
            csv_text.read_typed(self.results_files, RESULTS_FILE_TYPES),
            self.table("manual_calls"),
        )

    @cached_property
    def standing_calls(self) -> DataFrame:
        """The latest live feed update for each unit code."""
        return calls.standing_calls(self.table("result_calls"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Units that are currently called in the live feed."""
        return calls.get_called_units(self.standing_calls, self.units)
