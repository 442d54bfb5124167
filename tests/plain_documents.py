"""Reference implementations of the document jobs, parsing one document at a time with the standard library."""

import csv
import io
import re
import zipfile
from collections import Counter
from html.parser import HTMLParser
from xml.dom import minidom

from tests.support import read_input_rows


class ParsedPage(HTMLParser):
    """Parse HTML into ``text``, anchor ``links``, ``scripts`` as [markup without end tag, src] and ``tables``."""

    def __init__(self, body):
        super().__init__()
        self.text = ""
        self.links = []
        self.scripts = []
        self._tables = []
        self._cell = None
        self.feed(body)
        if self.cdata_elem:
            self.handle_data(self.rawdata)
        else:
            self.close()

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if tag == "a":
            self.links.append(attributes.get("href"))
        elif tag == "script":
            self.scripts.append([self.get_starttag_text(), attributes.get("src")])
        elif tag == "table":
            self._tables.append([])
        elif tag == "tr":
            self._cell = None
            self._tables[-1].append([])
        elif tag in ("td", "th"):
            self._cell = []
            self._tables[-1][-1] += [self._cell] * int(attributes.get("colspan", 1))

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self._cell = None

    def handle_data(self, data):
        self.text += data
        if self.cdata_elem == "script":
            self.scripts[-1][0] += data
        elif self._cell is not None and not self.cdata_elem:
            self._cell.append(data)

    @property
    def tables(self):
        return [
            [
                ["".join(cell).strip() for cell in row]
                + [None] * (max(map(len, rows)) - len(row))
                for row in rows
            ]
            for rows in self._tables
        ]


def parse_csv_rows(text):
    rows = [
        [field.strip(" ") for field in row]
        for row in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline=""))
    ]
    return [row for row in rows if row not in ([], [""])]


def field(row, index):
    return row[index] if index < len(row) and row[index] not in ("", "NA") else None


def number(text):
    return (
        float(text)
        if re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", text or "")
        else None
    )


def extract_first_number(text):
    match = re.search(r"-?\.?\d[\d.]*(e-?\d+)?", (text or "").replace(",", ""))
    return match and float(match[0])


def percent_to_fraction(value):
    return None if value is None else value / 100


def complement_probability(probability):
    return None if probability is None else 1 - probability


def apply_replacements(text, *replacements):
    for old, new in replacements:
        text = text and text.replace(old, new)
    return text


def join_to_units(units, source, contest_id, edition_id, rows, join_key="unit_name"):
    """Full outer join ``(key, p_b, p_a)`` rows to the contest's units and return them in the common forecast schema."""
    units_by_key = {
        unit[join_key]: unit for unit in units if unit["contest_id"] == contest_id
    }
    rows = rows + [
        (key, None, None) for key in units_by_key if key not in [row[0] for row in rows]
    ]
    joined_rows = [
        (units_by_key.get(key, {join_key: key}), p_b, p_a) for key, p_b, p_a in rows
    ]
    return [
        (
            source,
            contest_id,
            edition_id,
            unit.get("unit_name"),
            unit.get("unit_code"),
            p_b,
            p_a,
        )
        for unit, p_b, p_a in joined_rows
    ]


def filter_latest_editions(rows):
    rows, latest_editions = list(rows), {}
    for source, contest_id, edition_id, *_ in rows:
        latest_editions[source, contest_id] = max(
            edition_id, latest_editions.get((source, contest_id), edition_id)
        )
    return [row for row in rows if row[2] == latest_editions[row[:2]]]


def _read_archive_members(data_dir, kind, member):
    for file in read_input_rows(data_dir, "packed_files"):
        if file["kind"] == kind and zipfile.is_zipfile(io.BytesIO(file["content"])):
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            if member in archive.namelist():
                yield file, archive


def toplines(data_dir):
    """Yield each readable archive with its ``(code, p_a)`` records."""
    member = "output/site_data//topline.csv"
    for file, archive in _read_archive_members(data_dir, "archive", member):
        header, *records = parse_csv_rows(archive.read(member).decode()) or [[]]
        if "state" in header and "projected_win_prob" in header:
            yield file, [
                (
                    field(row, header.index("state")),
                    number(field(row, header.index("projected_win_prob"))),
                )
                for row in records
            ]


def archive_forecasts(data_dir):
    units = read_input_rows(data_dir, "contest_units")
    for file, records in toplines(data_dir):
        districts = [
            unit
            for unit in units
            if unit["contest_id"] == file["contest_id"] and unit["parent_code"]
        ]
        district_records = [
            (unit["unit_code"], p_a)
            for code, p_a in records
            for unit in districts
            if unit["parent_code"] == code
        ]
        rows = [
            (code, complement_probability(p_a), p_a)
            for code, p_a in records + district_records
        ]
        yield from join_to_units(
            units, "Archive", file["contest_id"], file["file_id"], rows, "unit_code"
        )


def read_workbook_columns(data_dir):
    """Yield each readable workbook with its columns as ``(column_letters, header, cells)``."""

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    for file, archive in _read_archive_members(data_dir, "workbook", "xl/workbook.xml"):

        def find_elements(member, tag, archive=archive):
            return (
                minidom.parseString(archive.read(member)).getElementsByTagName(tag)
                if member in archive.namelist()
                else []
            )

        relationship_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
            "r:id"
        )
        targets = {
            item.getAttribute("Id"): item.getAttribute("Target")
            for item in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        }
        shared_strings = [
            get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
        ]
        cells = {}
        for cell in find_elements(
            "xl/" + targets[relationship_id].removeprefix("/xl/"), "c"
        ):
            column_letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            text = (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "t") + get_text(cell, "v")
            )
            if " K" <= column_letters.rjust(2) <= "BN" and text.strip():
                cells[column_letters, int(row_no)] = text.strip()
        draw_row_numbers = range(2, max((row_no for _, row_no in cells), default=0) + 1)
        yield file, [
            (
                column_letters,
                header,
                [cells.get((column_letters, n)) for n in draw_row_numbers],
            )
            for (column_letters, row_no), header in cells.items()
            if row_no == 1
        ]


def workbook_forecasts(data_dir):
    units = read_input_rows(data_dir, "contest_units")
    for file, columns in read_workbook_columns(data_dir):
        counts_by_unit = {}
        for _, header, cells in columns:
            counts_by_unit.setdefault(header.replace("-0", "-"), Counter()).update(
                (cell or "").lower() for cell in cells
            )
        rows = [
            (
                name,
                *(
                    counts[side] / counts.total() if counts else None
                    for side in ("birch", "amber")
                ),
            )
            for name, counts in counts_by_unit.items()
        ]
        yield from join_to_units(
            units, "Workbook", file["contest_id"], file["file_id"], rows
        )


def entry_pages(data_dir, kind=None):
    for page in read_input_rows(data_dir, "site_pages"):
        if page["body"] is not None and (
            page["kind"] == kind if kind else page["kind"] != "asset"
        ):
            yield page, ParsedPage(page["body"])


def get_latest_fetches(data_dir):
    pages = sorted(
        read_input_rows(data_dir, "site_pages"), key=lambda page: page["fetch_id"]
    )
    return {
        (page["crawl_id"], page["url"]): page
        for page in pages
        if page["body"] is not None
    }


def parse_ranked_rows(data_dir, use_fixed_range=True):
    """Yield each ranked page that has a table, with its unit rows and their derived fields."""
    for page, parsed in entry_pages(data_dir, "ranked"):
        if parsed.tables:
            rows, prev_row = [], {"stated": None, "total": 1}
            for row_no, cells in enumerate(parsed.tables[0], 1):
                if not (
                    3 <= row_no <= 58
                    if use_fixed_range
                    else cells and (cells[0] or "").isdigit()
                ):
                    continue
                texts = tuple((cells + [None] * 9)[index] for index in (1, 7, 8))
                row = {
                    "row_no": row_no,
                    "texts": texts,
                    "chance": percent_to_fraction(extract_first_number(texts[1])),
                    "stated": extract_first_number(texts[2]),
                }
                should_impute = (
                    row["stated"] is None
                    and row["chance"] == 0.5
                    and prev_row["stated"] is not None
                )
                row["total"] = (
                    prev_row["stated"] + 1 if should_impute else row["stated"]
                )
                row["rises"] = (
                    None
                    if None in (row["total"], prev_row["total"])
                    else row["total"] > prev_row["total"]
                )
                rows.append(prev_row := row)
            yield page, rows


def ranked_forecasts(data_dir):
    units = read_input_rows(data_dir, "contest_units")
    for page, table in parse_ranked_rows(data_dir):
        rows = []
        for row in table:
            name = row["texts"][0] and re.sub(r" \(.*\)", "", row["texts"][0])
            name = (
                name
                and apply_replacements(
                    name,
                    ("Velmor CD", "VL"),
                    ("Ostrane CD", "OS"),
                    ("Tipping Point", ""),
                ).strip()
            )
            probabilities = (complement_probability(row["chance"]), row["chance"])
            rows.append(
                (
                    name,
                    *{
                        True: probabilities,
                        False: probabilities[::-1],
                        None: (None, None),
                    }[row["rises"]],
                )
            )
        yield from join_to_units(
            units, "Ranked", page["contest_id"], page["fetch_id"], rows
        )


def get_main_script_url(page, parsed):
    paths = [
        src
        for _, src in parsed.scripts
        if src and src.startswith("/static/js/main.") and src.endswith(".js")
    ]
    return "/".join(page["url"].split("/")[:3]) + paths[0] if paths else None


def script_forecasts(data_dir):
    units = read_input_rows(data_dir, "contest_units")
    latest_fetches = get_latest_fetches(data_dir)
    for page, parsed in entry_pages(data_dir, "script"):
        script_prefix = latest_fetches.get(
            (page["crawl_id"], get_main_script_url(page, parsed)), {"body": ""}
        )["body"][:5000]
        if 0 <= script_prefix.find('{"') < script_prefix.rfind(")}"):
            rows = []
            for entry in script_prefix[
                script_prefix.find('{"') : script_prefix.rfind(")}") + 2
            ].split(","):
                name = "".join(entry.split('"')[1:-1])
                p_a = percent_to_fraction(
                    number(re.sub("[^0-9.]", "", (entry + ":").split(":")[1]))
                )
                if entry.count('"') > 1 and name != "National":
                    rows.append(
                        (
                            apply_replacements(
                                name, ("Velmor CD", "VL"), ("Ostrane CD", "OS")
                            ),
                            complement_probability(p_a),
                            p_a,
                        )
                    )
            yield from join_to_units(
                units, "Script", page["contest_id"], page["fetch_id"], rows
            )


def linked_forecasts(data_dir):
    units = read_input_rows(data_dir, "contest_units")
    latest_fetches = get_latest_fetches(data_dir)
    for page, parsed in entry_pages(data_dir, "linked"):
        fetch_keys = {
            (page["crawl_id"], href)
            for href in parsed.links
            if href and "20Odds" in href
        }
        sheets = [
            parse_csv_rows(latest_fetches[key]["body"])[1:]
            for key in fetch_keys
            if key in latest_fetches
        ]
        sheets = [
            sheet
            for sheet in sheets
            if sheet and "Amber Odds" in sheet[0] and "Birch Odds" in sheet[0]
        ]
        rows = []
        for header, *records in sheets:
            for record in records:
                name = apply_replacements(
                    field(record, 0),
                    ("Velmor ", "VL-"),
                    ("Ostrane ", "OS-"),
                    ("1st", "1"),
                    ("2nd", "2"),
                    ("3rd", "3"),
                )
                probabilities = (
                    percent_to_fraction(
                        extract_first_number(
                            field(record, header.index(f"{side} Odds"))
                        )
                    )
                    for side in ("Birch", "Amber")
                )
                rows.append(
                    ("Crown Quarter" if name == "Halvenn CQ" else name, *probabilities)
                )
        if sheets:
            yield from join_to_units(
                units, "Linked", page["contest_id"], page["fetch_id"], rows
            )
