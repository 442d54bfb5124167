"""Adapters for scraped sources: ranked HTML tables, data embedded in scripts, and linked CSV files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    get,
    isnotnull,
    lit,
    regexp_substr,
    replace,
    size,
    split,
    substring,
    when,
)

from oddsloom.adapters.base import DocumentAdapter
from oddsloom.functions import markup, urls
from oddsloom.functions.columns import explode_with_position, with_column_no_pushdown
from oddsloom.functions.numbers import (
    complement,
    digits_as_number,
    first_number,
    from_percent,
)
from oddsloom.functions.text import (
    Pattern,
    Rules,
    filter_matching,
    contains_pattern,
    recode,
    apply_replacements,
    trim_white_space,
)
from oddsloom.schemas import Sides
from oddsloom.sources import csv_text, web

_ROW_ORDER_WINDOW = "OVER (PARTITION BY contest_id, edition_id ORDER BY row_no)"
_FLAT_JSON_OBJECT_PATTERN = r'\{(?=")(?:"[^"]*+"|[^"{}]++)*+\}'


def _select_entry_pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(col("kind") == kind).selectExpr(
        "contest_id",
        "fetch_id AS edition_id",
        "crawl_id",
        "url AS location",
        "body",
        "body IS NOT NULL AS has_body",
    )


@dataclass(frozen=True)
class RankedTableAdapter(DocumentAdapter):
    """Reads pages whose first table ranks the units from safest for A to safest for B.

    Each row gives only the favourite's percentage. The favourite is inferred from a running total, which increases
    over A's units and decreases over B's. Any row with an integer in its ``rank_cell`` is treated as a unit row.
    Cell positions are 1-based.

    Set ``unit_rows`` to read a fixed, inclusive row range instead. Pages with units outside it get a warning.
    """

    kind: str
    name_cell: int
    percent_cell: int
    total_cell: int
    name_rules: Rules = ()
    rank_cell: int = 1
    unit_rows: tuple[int, int] | None = None

    def _is_ranked(self, cells: Column) -> Column:
        return get(cells, self.rank_cell - 1).rlike(r"^\d+\.?$")

    def decode(self, raw: DataFrame) -> DataFrame:
        pages = with_column_no_pushdown(
            _select_entry_pages(raw, self.kind), "tables", markup.page_tables("body")
        )
        problem = f"""CASE WHEN NOT has_body THEN 'no body' WHEN tables IS NULL THEN '{web.OVERSIZED_SPAN_ERROR}'
                           WHEN size(tables) = 0 THEN 'no table' END AS problem"""
        pages = pages.selectExpr(
            "contest_id", "edition_id", "location", problem, "get(tables, 0) AS grid"
        )
        if self.unit_rows is None:
            return pages
        first, last = self.unit_rows
        excluded_rows = F.filter(
            "grid",
            lambda cells, i: ~(i + 1).between(first, last) & self._is_ranked(cells),
        )
        return pages.withColumn(
            "warning",
            when(
                size(excluded_rows) > 0,
                f"units left out: not in rows {first} to {last}",
            ),
        )

    def rows(self, decoded: DataFrame) -> DataFrame:
        """Return the unit rows with their cell values as ``name_text``, ``percent_text`` and ``total_text``."""
        is_unit = (
            col("row_no").between(*self.unit_rows)
            if self.unit_rows
            else self._is_ranked(col("cells"))
        )
        rows = explode_with_position(
            self.readable(decoded), "grid", "row_no", "cells"
        ).filter(is_unit)
        positions = {
            "name_text": self.name_cell,
            "percent_text": self.percent_cell,
            "total_text": self.total_cell,
        }
        return rows.withColumns(
            {name: get("cells", pos - 1) for name, pos in positions.items()}
        ).drop("grid", "cells")

    def with_totals(self, rows: DataFrame) -> DataFrame:
        """Add the favourite's ``chance``, the published ``stated_total`` and the effective ``total``.

        A 50/50 unit has no published total. It is imputed as the previous row's ``stated_total`` plus one, which
        assigns the unit to A.
        """
        parsed = rows.withColumns(
            {
                "chance": from_percent(first_number("percent_text")),
                "stated_total": first_number("total_text"),
            }
        )
        return parsed.selectExpr(
            "*",
            f"coalesce(stated_total, if(chance = 0.5, lag(stated_total) {_ROW_ORDER_WINDOW} + 1, NULL)) AS total",
        )

    def with_direction(self, totals: DataFrame) -> DataFrame:
        """Add ``favours_a``, null if the current or previous total is null. The first row is compared with 1."""
        return totals.selectExpr(
            "*", f"total > lag(total, 1, 1D) {_ROW_ORDER_WINDOW} AS favours_a"
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        rows = self.with_direction(self.with_totals(self.rows(decoded)))
        favours_a = col("favours_a")
        p_favourite = col("chance")
        return rows.withColumns(
            {
                "unit_name": trim_white_space(
                    apply_replacements("name_text", self.name_rules)
                ),
                "p_a": when(favours_a, p_favourite).when(
                    ~favours_a, complement(p_favourite)
                ),
                "p_b": when(favours_a, complement(p_favourite)).when(
                    ~favours_a, p_favourite
                ),
            }
        )


@dataclass(frozen=True)
class ScriptBundleAdapter(DocumentAdapter):
    """Reads pages whose main script embeds an object that maps unit names to A's percentages.

    ``script_path`` is a regex for the script's path. The object is the first match of ``data_pattern``, which by
    default matches a flat object starting with a quoted key, anywhere in the script.

    ``module_chars`` limits the search to that many leading characters. Pages whose object extends past the limit are
    reported.
    """

    kind: str
    script_path: str
    whole_contest: str
    name_rules: Rules = ()
    data_pattern: str = _FLAT_JSON_OBJECT_PATTERN
    module_chars: int | None = None

    def script_links(self, pages: DataFrame) -> DataFrame:
        """Return each entry page with the ``target_url`` of its main script, or null if it has none."""
        entry_pages = with_column_no_pushdown(
            _select_entry_pages(pages, self.kind),
            "sources",
            markup.extract_script_elements("body"),
        )
        entry_pages = entry_pages.withColumn(
            "sources", markup.extract_attribute_values("sources", "src")
        )
        path = get(
            filter_matching("sources", re.compile(f"^(?:{self.script_path})$")), 0
        )
        return entry_pages.withColumn(
            "target_url", concat(urls.site_root("location"), path)
        ).drop("body", "sources")

    def data_objects(self, pages: DataFrame) -> DataFrame:
        """Extract each fetched main script's ``data`` object, if any. ``is_cut`` flags truncation by the limit."""
        scripts = pages.filter(
            isnotnull("body") & contains_pattern(re.compile(self.script_path), "url")
        )
        search_text, is_truncated = col("body"), lit(False)
        if self.module_chars is not None:
            search_text = substring("body", 1, self.module_chars)
            truncation_checks = [
                ~search_text.rlike(pattern) & col("body").rlike(pattern)
                for pattern in (_FLAT_JSON_OBJECT_PATTERN, self.data_pattern)
            ]
            is_truncated = truncation_checks[0] | truncation_checks[1]
        data = regexp_substr(search_text, lit(self.data_pattern))
        return scripts.select(
            "crawl_id",
            "url",
            "fetch_id",
            data.alias("data"),
            is_truncated.alias("is_cut"),
        )

    def decode(self, raw: DataFrame) -> DataFrame:
        truncation_warning = (
            f"if(is_cut, 'units left out: past character {self.module_chars}', NULL)"
        )
        problem = f"""CASE WHEN NOT has_body THEN 'no body' WHEN target_url IS NULL THEN 'no main script'
                           WHEN target_fetch_id IS NULL THEN 'script not fetched'
                           WHEN data IS NULL THEN coalesce({truncation_warning}, 'no data in script') END AS problem"""
        joined = web.join_link_targets(self.script_links(raw), self.data_objects(raw))
        location = "coalesce(target_url, location) AS location"
        return joined.selectExpr(
            "contest_id",
            "edition_id",
            location,
            problem,
            f"{truncation_warning} AS warning",
            "data",
        )

    def entries(self, decoded: DataFrame) -> DataFrame:
        """Split each data object on commas and extract each entry's ``label`` and ``value_text``, null if absent."""
        raw_entries = self.readable(decoded).selectExpr(
            "contest_id", "edition_id", "explode(split(data, ',')) AS piece"
        )
        label = replace(regexp_substr("piece", lit('(?s)".*"')), lit('"'))
        return raw_entries.withColumns(
            {"label": label, "value_text": get(split("piece", ":"), 1)}
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        entries = self.entries(decoded).filter(col("label") != self.whole_contest)
        parsed = entries.withColumns(
            {
                "unit_name": apply_replacements("label", self.name_rules),
                "p_a": from_percent(digits_as_number("value_text")),
            }
        )
        return parsed.withColumn("p_b", complement("p_a"))


@dataclass(frozen=True)
class LinkedCsvAdapter(DocumentAdapter):
    """Reads linked CSV files with banner lines, the unit name in column 1 and each side's percentage in ``columns``.

    The two percentages are parsed independently and need not sum to 100. Files linked from the same page are unioned.
    """

    kind: str
    link_pattern: Pattern
    banner_lines: int
    columns: Sides
    name_rules: Rules = ()
    whole_names: Mapping[str, str] = field(default_factory=dict)

    def sheet_links(self, pages: DataFrame) -> DataFrame:
        """Return one row per entry page and distinct CSV ``target_url``, or one null URL if the page has none."""
        entry_pages = with_column_no_pushdown(
            _select_entry_pages(pages, self.kind),
            "hrefs",
            markup.extract_anchor_tags("body"),
        )
        entry_pages = entry_pages.withColumn(
            "hrefs", markup.extract_attribute_values("hrefs", "href")
        )
        sheet_urls = array_distinct(filter_matching("hrefs", self.link_pattern))
        return entry_pages.withColumn("target_url", explode_outer(sheet_urls)).drop(
            "body", "hrefs"
        )

    def fetched_sheets(self, pages: DataFrame) -> DataFrame:
        """Return the successfully fetched CSV files."""
        return pages.filter(
            isnotnull("body") & contains_pattern(self.link_pattern, "url")
        ).select("crawl_id", "url", "fetch_id", "body")

    def decode(self, raw: DataFrame) -> DataFrame:
        sheets = csv_text.split_header(
            web.join_link_targets(self.sheet_links(raw), self.fetched_sheets(raw)),
            self.banner_lines,
        )
        fetch_error = expr(
            """CASE WHEN NOT has_body THEN 'no body' WHEN target_url IS NULL THEN 'no odds link'
                    WHEN target_fetch_id IS NULL THEN 'dead link' END"""
        )
        return sheets.withColumn(
            "problem",
            coalesce(fetch_error, csv_text.check_required_columns(self.columns)),
        ).selectExpr(
            "contest_id",
            "edition_id",
            "coalesce(target_url, location) AS location",
            "problem",
            "header",
            "records",
        )

    def lines(self, sheets: DataFrame) -> DataFrame:
        """Return ``row_no``, ``label`` and the unparsed ``odds_b`` and ``odds_a`` for each decoded CSV record."""
        return csv_text.read_columns(
            sheets, {"label": 1, "odds_b": self.columns.b, "odds_a": self.columns.a}
        )

    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        return self.lines(self.readable(decoded)).withColumns(
            {
                "unit_name": recode(
                    apply_replacements("label", self.name_rules), self.whole_names
                ),
                "p_b": from_percent(first_number("odds_b")),
                "p_a": from_percent(first_number("odds_a")),
            }
        )
