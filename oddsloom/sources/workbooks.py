"""Read a range of columns from the first sheet of each XLSX workbook in a binary column.

Sheets are read in chunks of rows, so memory use does not grow with sheet length. Shared strings stay compressed.
"""

from __future__ import annotations

import posixpath
import string
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from oddsloom.functions.columns import explode_with_position
from oddsloom.sources.archives import unpack_archives

# Row limit of the XLSX format.
_MAX_SHEET_ROWS = 1_048_576
_CHUNK_BYTES = 1 << 16
_STRINGS_PER_PAGE = 256
_MAX_CACHED_PAGES = 64
CELLS_PER_CHUNK = 1 << 16


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + string.ascii_uppercase[
        remainder
    ]


def _read_relationships(book: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's target paths, keyed by both relationship ID and the last segment of the relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        book.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _extract_string_text(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    plain_text = item.findtext(f"{namespace}t")
    return plain_text or "".join(
        run.findtext(f"{namespace}t", "") for run in item.findall(f"{namespace}r")
    )


def _build_string_lookup(texts: Iterable[str]) -> Callable[[int], str]:
    """Build an index-to-string lookup backed by compressed pages, which use about as much memory as the archive.

    NUL is a safe delimiter because XML cannot contain it.
    """
    pages = [
        zlib.compress("\0".join(page).encode())
        for page in batched(texts, _STRINGS_PER_PAGE)
    ]
    load_page = lru_cache(_MAX_CACHED_PAGES)(
        lambda page_no: zlib.decompress(pages[page_no]).decode().split("\0")
    )
    return lambda index: load_page(index // _STRINGS_PER_PAGE)[
        index % _STRINGS_PER_PAGE
    ]


def _load_first_sheet(book: zipfile.ZipFile) -> tuple[str, Callable[[int], str]]:
    """Return the archive path of the first sheet, which may not be stored first, and a shared string lookup."""
    main_part = (
        _read_relationships(book, "")["officeDocument"]
        if "_rels/.rels" in book.namelist()
        else "xl/workbook.xml"
    )
    parts = _read_relationships(book, main_part)
    sheet = ElementTree.fromstring(book.read(main_part)).findall("{*}sheets/{*}sheet")[
        0
    ]
    rel_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    string_items = (
        _iter_child_elements(book, parts["sharedStrings"], "*")
        if "sharedStrings" in parts
        else ()
    )
    return parts[rel_id], _build_string_lookup(map(_extract_string_text, string_items))


def _iter_child_elements(
    book: zipfile.ZipFile, member: str, parent_path: str
) -> Iterator[Element]:
    """Yield the children of the element at ``parent_path``, parsing incrementally and releasing them once yielded."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with book.open(member) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _iter_non_blank_cells(
    book: zipfile.ZipFile, columns: range
) -> Iterator[tuple[int, int, str]]:
    """Yield the row number, column number and trimmed text of each non-blank cell in ``columns``."""
    sheet_path, get_shared_string = _load_first_sheet(book)
    column_numbers: dict[str, int] = {}
    row_no = 0
    for row in _iter_child_elements(book, sheet_path, "*/{*}sheetData"):
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("v", "is")
        )
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        if row_no > _MAX_SHEET_ROWS:
            raise ValueError(f"row {row_no} lies outside the sheet")
        for cell in row:
            letters = cell.get("r", "").rstrip(string.digits)
            if letters not in column_numbers:
                column_numbers[letters] = _column_number(letters)
            column_no = column_numbers[letters] or column_no + 1
            if column_no not in columns:
                continue
            inline = cell.find(inline_tag)
            text = (
                cell.findtext(value_tag, "")
                if inline is None
                else _extract_string_text(inline)
            )
            if text and cell.get("t") == "s":
                text = get_shared_string(int(text))
            if text := text.strip():
                yield row_no, column_no, text


def sheet_bands(
    book: zipfile.ZipFile, columns: range, band_cells: int = CELLS_PER_CHUNK
) -> Iterator[dict]:
    """Yield the first sheet's ``columns`` in chunks of about ``band_cells`` cells, each with a ``rows_before`` offset.

    Columns without a header are skipped.
    """
    rows_per_chunk = max(band_cells // len(columns), 1)
    buffer: dict[int, dict[int, str]] = {column_no: {} for column_no in columns}
    rows_before = last_row = 1

    def flush_chunk(end_row: int) -> dict:
        rows = range(rows_before + 1, end_row + 1)
        cells = {
            number: [column.pop(row_no, None) for row_no in rows]
            for number, column in buffer.items()
            if column
        }
        named_columns = [
            (_column_letters(number), buffer[number][1], cells[number])
            for number in cells
            if 1 in buffer[number]
        ]
        return {"rows_before": rows_before, "columns": named_columns}

    for row_no, column_no, text in _iter_non_blank_cells(book, columns):
        if row_no != last_row:
            if row_no < last_row:
                raise ValueError(f"row {row_no} comes after row {last_row}")
            while row_no > rows_before + rows_per_chunk:
                yield flush_chunk(rows_before + rows_per_chunk)
                rows_before += rows_per_chunk
            last_row = row_no
        buffer[column_no][row_no] = text
    yield flush_chunk(last_row)


def read_range(
    files_df: DataFrame, letters: str, band_cells: int = CELLS_PER_CHUNK
) -> DataFrame:
    """Replace each workbook's ``content`` with chunks of the ``columns`` in a range like ``K:BN``, or a ``problem``.

    Row 1 holds the headers, and columns without one are skipped. Each column has a cell (null if blank) for every
    row from 2 to the last row with a value anywhere in the range. Rows must be in order, as the XLSX format requires.
    """
    first, last = map(_column_number, letters.split(":"))
    schema = "rows_before int, columns array<struct<column_ref: string, header: string, cells: array<string>>>"
    return unpack_archives(
        files_df,
        partial(sheet_bands, columns=range(first, last + 1), band_cells=band_cells),
        schema,
    )


def explode_columns(workbooks_df: DataFrame) -> DataFrame:
    """Explode parsed workbooks to one row per column and chunk, with ``column_ref``, ``header`` and ``cells``."""
    return workbooks_df.select("*", F.inline("columns")).drop("columns")


def explode_cells(workbooks_df: DataFrame) -> DataFrame:
    """Explode parsed workbooks to one row per ``cell``, including blanks, with its ``row_no`` in the sheet."""
    cells_df = explode_with_position(
        explode_columns(workbooks_df), "cells", "row_no", "cell"
    ).drop("cells")
    return cells_df.withColumn("row_no", expr("rows_before + row_no")).drop(
        "rows_before"
    )
