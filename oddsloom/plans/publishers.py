"""Publisher definitions and their source-specific formats. Supporting another race only requires changes here."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from oddsloom.adapters.base import Adapter
from oddsloom.adapters.files import (
    HeaderlessCsvAdapter,
    SimulationWorkbookAdapter,
    NestedJsonAdapter,
    ToplineArchiveAdapter,
)
from oddsloom.adapters.sites import (
    LinkedCsvAdapter,
    RankedTableAdapter,
    ScriptBundleAdapter,
)
from oddsloom.adapters.tables import (
    CandidateLogAdapter,
    SimulationDrawAdapter,
    PredictionMarketAdapter,
    ModelHistoryAdapter,
)
from oddsloom.schemas import Sides
from oddsloom.sources.tables import repartition_small_scan, read_table

SIDES = Sides(a="Amber", b="Birch")
CAPITAL_NAME, CAPITAL_CODE = "Crown Quarter", "CQ"
DISTRICTS = ("VL-1", "VL-2", "OS-1", "OS-2", "OS-3")

# Manually entered sources that always appear first in the comparison matrix, in this order.
LEADING_SOURCES = (
    "2021 Map",
    "Brindle & Voss",
    "KestrelOdds",
    "Mirrow's Almanac",
    "QZR Desk",
    "Röstvik Lab",
    "The Slow Tally",
    "Wrenfield",
)

# Rules that normalise district names, e.g. "VL-01", "Velmor CD-1", "Velmor 1" and "Velmor 1st" to "VL-1".
PADDED_DISTRICT_RULES = (("-0", "-"),)
CD_DISTRICT_RULES = (("Velmor CD", "VL"), ("Ostrane CD", "OS"))
SPACED_DISTRICT_RULES = (("Velmor ", "VL-"), ("Ostrane ", "OS-"))
ORDINAL_RULES = (("1st", "1"), ("2nd", "2"), ("3rd", "3"))


@dataclass(frozen=True)
class Publisher[A: Adapter]:
    """Configuration for one source: its label, its input table and the adapter that parses it.

    ``edition`` is the input's ID column when each row is a separate forecast. ``packed`` marks input that is small
    in bytes but expensive to decode, so it is repartitioned first.
    """

    source: str
    table: str
    adapter: A
    edition: str | None = None
    packed: bool = False

    @property
    def feed(self) -> str:
        """The name of its subfolder in the forecast folder, and of its report."""
        return self.source.lower()

    def decoded(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the publisher's input table and decode it with the adapter."""
        raw_df = read_table(spark, data_dir, self.table)
        return self.adapter.decode(
            repartition_small_scan(raw_df) if self.packed else raw_df
        )


# Per-publisher parsing configuration: column names, positions, patterns and name normalisation rules.
HISTORY = Publisher(
    "History",
    "forecast_history",
    ModelHistoryAdapter(columns=Sides(a="winstate_chal", b="winstate_inc")),
)

LOG = Publisher(
    "Log",
    "forecast_log",
    CandidateLogAdapter(SIDES, whole_contest="ALL", name_rules=CD_DISTRICT_RULES),
)

DRAWS = Publisher(
    "Draws",
    "draw_cells",
    SimulationDrawAdapter(SIDES, name_rules=PADDED_DISTRICT_RULES),
)

MARKET = Publisher(
    "Market",
    "market_snapshots",
    PredictionMarketAdapter(
        SIDES,
        include=("in the 2025 general", "in the  2025 general"),
        exclude=("Grand Tally", "overall vote"),
        title_rules=(
            ("Which side will carry ", ""),
            (re.compile("(?s) in the .*"), ""),
            *PADDED_DISTRICT_RULES,
            (CAPITAL_CODE, CAPITAL_NAME),
        ),
    ),
    edition="snapshot_id",
)

ARCHIVE = Publisher(
    "Archive",
    "packed_files",
    ToplineArchiveAdapter(
        "archive",
        member="output/site_data//topline.csv",
        code_column="state",
        chance_column="projected_win_prob",
    ),
    edition="file_id",
)

WORKBOOK = Publisher(
    "Workbook",
    "packed_files",
    SimulationWorkbookAdapter("workbook", column_range="K:BN", draws=DRAWS.adapter),
    edition="file_id",
    packed=True,
)

CODED = Publisher(
    "Coded",
    "text_files",
    HeaderlessCsvAdapter(
        "coded",
        percent_field=1,
        code_field=5,
        codes={"V1": "VL-1", "V2": "VL-2", "O1": "OS-1", "O2": "OS-2", "O3": "OS-3"},
    ),
    edition="file_id",
)

NESTED = Publisher(
    "Nested",
    "text_files",
    NestedJsonAdapter(
        "nested",
        fields=Sides(a="amberWinProbability", b="birchWinProbability"),
        name_rules=SPACED_DISTRICT_RULES,
    ),
    edition="file_id",
)

RANKED = Publisher(
    "Ranked",
    "site_pages",
    RankedTableAdapter(
        "ranked",
        name_cell=2,
        percent_cell=8,
        total_cell=9,
        name_rules=(
            (re.compile(r"(?s) \(.*\)"), ""),
            *CD_DISTRICT_RULES,
            ("Tipping Point", ""),
        ),
    ),
    edition="fetch_id",
    packed=True,
)

SCRIPT = Publisher(
    "Script",
    "site_pages",
    ScriptBundleAdapter(
        "script",
        script_path=r"/static/js/main\..*\.js",
        whole_contest="National",
        name_rules=CD_DISTRICT_RULES,
    ),
    edition="fetch_id",
)

LINKED = Publisher(
    "Linked",
    "site_pages",
    LinkedCsvAdapter(
        "linked",
        link_pattern="20Odds",
        banner_lines=1,
        columns=Sides(a="Amber Odds", b="Birch Odds"),
        name_rules=(*SPACED_DISTRICT_RULES, *ORDINAL_RULES),
        whole_names={"Halvenn CQ": CAPITAL_NAME},
    ),
    edition="fetch_id",
)

# Publishers ingested by a collection run. DRAWS is excluded: its long-format table is an input to the results-night jobs.
COLLECTED_PUBLISHERS = (
    HISTORY,
    ARCHIVE,
    MARKET,
    LOG,
    WORKBOOK,
    CODED,
    RANKED,
    SCRIPT,
    NESTED,
    LINKED,
)

# The published forecasts parse two sites at fixed positions and report any page whose units do not fit those positions.
PINNED_RANKED = replace(RANKED, adapter=replace(RANKED.adapter, unit_rows=(3, 58)))
PINNED_SCRIPT = replace(
    SCRIPT,
    adapter=replace(SCRIPT.adapter, module_chars=5000, data_pattern=r'(?s)\{".*\)\}'),
)
MATRIX_PUBLISHERS = (
    HISTORY,
    ARCHIVE,
    MARKET,
    LOG,
    WORKBOOK,
    CODED,
    PINNED_RANKED,
    PINNED_SCRIPT,
    NESTED,
    LINKED,
)
