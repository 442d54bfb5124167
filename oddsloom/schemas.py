"""Input table schemas and the common forecast schema.

A *contest* between sides A and B is decided in weighted *units*. A *source* publishes each side's probability of
winning each unit. An *edition* is one complete forecast of one contest: a file, a page, a market snapshot or a filing.
"""

from typing import NamedTuple

TABLE_SCHEMAS = {
    "contest_units": "contest_id bigint, unit_code string, unit_name string, parent_code string, weight int",
    "hand_sources": "source string, file_name string",
    "filed_forecasts": (
        "filing_id bigint, contest_id bigint, source string, filed_at timestamp, "
        "unit_name string, unit_code string, p_b double, p_a double"
    ),
    "forecast_history": "contest_id bigint, unit_name string, winstate_inc double, winstate_chal double, stamp string",
    "forecast_log": (
        "line_id bigint, contest_id bigint, forecast_date date, unit_name string, candidate string, win double"
    ),
    "market_snapshots": (
        "snapshot_id bigint, contest_id bigint, taken_at timestamp, markets array<struct<title: string, "
        "contracts: array<struct<contract_name: string, last_trade_price: double>>>>"
    ),
    "draw_cells": "contest_id bigint, draw_id bigint, unit_name string, winner string",
    "result_calls": "call_id bigint, contest_id bigint, called_at timestamp, unit_code string, outcome int",
    "manual_calls": "contest_id bigint, side string, unit_code string",
    "packed_files": (
        "file_id bigint, contest_id bigint, kind string, file_path string, landed_at timestamp, content binary"
    ),
    "text_files": "file_id bigint, contest_id bigint, kind string, file_path string, landed_at timestamp, body string",
    "site_pages": (
        "fetch_id bigint, crawl_id bigint, contest_id bigint, kind string, url string, "
        "fetched_at timestamp, body string"
    ),
    "pages": "page_id bigint, url string, html string",
}

# Common forecast schema. A higher edition_id is newer; it is null for sources that only ever have one edition.
FORECAST_SCHEMA = "source string, contest_id bigint, edition_id bigint, unit_name string, unit_code string, p_b double, p_a double"
FORECAST_COLUMNS = (
    "source",
    "contest_id",
    "edition_id",
    "unit_name",
    "unit_code",
    "p_b",
    "p_a",
)

# Column types for manually edited CSV files. Columns are matched by header name.
FORECAST_FILE_TYPES = {
    "source": "string",
    "unit_name": "string",
    "unit_code": "string",
    "p_b": "double",
    "p_a": "double",
}
RESULTS_FILE_TYPES = {"unit_name": "string", "unit_code": "string", "outcome": "int"}

# Column types for the two feeds published as single CSV files. The log has no ID column and relies on file order.
HISTORY_FILE_TYPES = {
    "contest_id": "bigint",
    "unit_name": "string",
    "winstate_inc": "double",
    "winstate_chal": "double",
    "stamp": "string",
}
LOG_FILE_TYPES = {
    "contest_id": "bigint",
    "forecast_date": "date",
    "unit_name": "string",
    "candidate": "string",
    "win": "double",
}


class Sides(NamedTuple):
    """A publisher's labels for the two sides, or the names of the two columns that hold their values."""

    a: str
    b: str
