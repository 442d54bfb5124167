"""Extract anchors, scripts, text and tables from real-world, possibly malformed HTML.

A single regex tokenises all markup from left to right, so content inside a comment, script or quoted attribute is
never mistaken for a tag. Its quantifiers are possessive, which keeps matching linear in page size and stack depth
constant. Anchors and scripts are extracted in the JVM. Text, table cells and attribute values containing ``&`` go
through Python UDFs, since Spark has no built-in function for decoding HTML entities.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

from oddsloom.functions.columns import ColumnOrName
from oddsloom.functions.text import WHITE_SPACE

# These patterns behave the same in Java and Python. Unclosed constructs extend to the end of the page.
_PAGE_END = r"(?!.)"
# An attribute value: double-quoted, single-quoted or unquoted.
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
# Everything between a tag's name and its ">". Quotes are only significant after an "=".
_ATTRIBUTES = rf"(?=[\s/>])(?:[^>=]++|=\s*+{_VALUE})*+"
_COMMENT = rf"<!--(?:-?>|.*?(?:--!?>|{_PAGE_END}))"
# Any start or end tag, or a doctype, processing instruction or malformed end tag.
_OTHER_MARKUP = rf"</?[a-z][^\s/>]*+(?:{_ATTRIBUTES})?+>?|<[!?/][^>]*+>?"

# A huge colspan can expand a few bytes into billions of cells. A page is rejected if its expanded tables would exceed
# its own size by more than this many bytes, counting eight bytes per cell.
MAX_EXPANSION_BYTES = 2**26


def _raw_text_element_pattern(name: str) -> str:
    """Build a regex for a raw text element, whose content is not markup. Group 1 captures the content."""
    return rf"<{name}{_ATTRIBUTES}>((?:[^<]++|<(?!/{name}[\s/>]))*+)(?:<[^>]*+>?)?"


def _attribute_pattern(name: str) -> str:
    """Build a regex for a start tag up to its first ``name`` attribute. Group 1 captures the value with its quotes."""
    other_attribute = (
        rf"[\s/]*+(?!{name}[\s/=>])[^\s/>][^\s/=>]*+(?:\s*+=\s*+{_VALUE})?+"
    )
    return rf"(?is)\A<[^\s/>]++(?:{other_attribute})*+[\s/]*+{name}(?:\s*+=\s*+({_VALUE}))?"


_SCRIPT = _raw_text_element_pattern("script")
_MARKUP = f"{_COMMENT}|{_SCRIPT}|{_raw_text_element_pattern('style')}|{_OTHER_MARKUP}"
_ANY_MARKUP = re.compile(f"(?ais){_MARKUP}")
_TABLE_MARKUP = re.compile(
    rf"(?ais)<(/?(?:table|thead|tbody|tfoot|tr|td|th))({_ATTRIBUTES})>|{_MARKUP}"
)
_COLSPAN = re.compile(_attribute_pattern("colspan"), re.ASCII)
_COLSPAN_DIGITS = re.compile(r"""["']?\s*\+?0*([1-9]\d{0,17})""", re.ASCII)
_ENTITY = re.compile(r"&(#\w++;?|[a-zA-Z0-9]++(?:;|(?!=)))", re.ASCII)


def _extract_elements(page: ColumnOrName, pattern: str) -> Column:
    return array_remove(
        regexp_extract_all(page, lit(f"(?is)[^<]*+(?:({pattern})|{_MARKUP}|<?)"), 1), ""
    )


def extract_anchor_tags(page: ColumnOrName) -> Column:
    """Extract a page's anchor start tags in document order."""
    return _extract_elements(page, f"<a{_ATTRIBUTES}>")


def extract_script_elements(page: ColumnOrName) -> Column:
    """Extract a page's script elements verbatim, each through its end tag or, if unclosed, the end of the page."""
    return _extract_elements(page, _SCRIPT)


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric references over Python's integer digit limit are invalid and become U+FFFD."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


def _decode_attribute_entity(entity: re.Match) -> str:
    return (
        _decode_entities(entity[0])
        if entity[1].startswith("#")
        else html5.get(entity[1], entity[0])
    )


@arrow_udf(ArrayType(StringType()))
def _decode_attributes(pages: pa.Array) -> pa.Array:
    values = pages.values
    decoded = [
        _ENTITY.sub(_decode_attribute_entity, value)
        for value in values.drop_null().to_pylist()
    ]
    replaced = pc.replace_with_mask(
        values, values.is_valid(), pa.array(decoded, values.type)
    )
    return pa.ListArray.from_arrays(pages.offsets, replaced)


def extract_attribute_values(tags: ColumnOrName, name: str) -> Column:
    """Extract the value of the first ``name`` attribute from each start tag in an array, or null if it is absent.

    Entities are decoded. As in browsers, ``&copy=1`` in a query string is not treated as an entity.
    """

    def extract_unquoted_value(tag: Column) -> Column:
        value = get(regexp_extract_all(tag, lit(_attribute_pattern(name)), 1), 0)
        return regexp_replace(value, r"""\A(?:"([^"]*+)"?|'([^']*+)'?)""", "$1$2")

    values = transform(tags, extract_unquoted_value)
    decoded = _decode_attributes(
        transform(values, lambda value: when(value.contains("&"), value))
    )
    return zip_with(
        values, decoded, lambda value, decoded_value: coalesce(decoded_value, value)
    )


def _extract_text(page: str) -> str:
    parts = _ANY_MARKUP.split(page)
    stride = _ANY_MARKUP.groups + 1
    parts[::stride] = map(_decode_entities, parts[::stride])
    return "".join(filter(None, parts))


@arrow_udf(StringType())
def page_text(pages: pa.Array) -> pa.Array:
    """Extract all text from a page. Script and style content is kept verbatim; elsewhere entities are decoded once."""
    return pa.array(
        [page and _extract_text(page) for page in pages.to_pylist()], pa.string()
    )


class _TableBuilder:
    """Accumulates a table during parsing. Each cell is stored as its colspan and a list of text fragments."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, list[str]]]] = []
        self.in_row = False
        self.cell: list[str] | None = None

    def meet(self, tag: str, attributes: str) -> None:
        """Handle the next structural tag. Any such tag closes the open cell; a cell outside a row starts a new row."""
        self.cell = None
        if tag == "tr" or (tag in ("td", "th") and not self.in_row):
            self.rows.append([])
            self.in_row = True
        if tag in ("td", "th"):
            self.cell = []
            self.rows[-1].append(
                (_parse_colspan(attributes) if attributes else 1, self.cell)
            )
        elif tag not in ("tr", "/td", "/th"):
            self.in_row = False

    def expanded_bytes(self) -> int:
        """Estimate the size of the expanded grid in bytes."""
        width = max((sum(span for span, _ in row) for row in self.rows), default=0)
        return 8 * width * len(self.rows) + sum(
            span * sum(map(len, text)) for row in self.rows for span, text in row
        )

    def grid(self) -> list[list[str | None]]:
        """Return the rows with colspans expanded and short rows padded with None."""
        rows = [
            [
                text
                for span, parts in row
                for text in ["".join(parts).strip(WHITE_SPACE)] * span
            ]
            for row in self.rows
        ]
        width = max(map(len, rows), default=0)
        return [row + [None] * (width - len(row)) for row in rows]


def _parse_colspan(attributes: str) -> int:
    attribute = _COLSPAN.match(f"<td{attributes}>")
    digits = attribute and _COLSPAN_DIGITS.match(attribute[1] or "")
    return int(digits[1]) if digits else 1


def _parse_tables(page: str) -> list[list[list[str | None]]] | None:
    tables: list[_TableBuilder] = []
    open_tables: list[_TableBuilder] = []
    parts = _TABLE_MARKUP.split(page)
    stride = _TABLE_MARKUP.groups + 1
    for tag, attributes, text in zip(
        parts[1::stride], parts[2::stride], parts[stride::stride], strict=True
    ):
        tag = tag and tag.lower()
        if tag == "table":
            tables.append(_TableBuilder())
            open_tables.append(tables[-1])
        elif tag == "/table":
            del open_tables[-1:]
        elif tag and open_tables:
            open_tables[-1].meet(tag, attributes)
        for table in open_tables if text else ():
            if table.cell is not None:
                table.cell.append(_decode_entities(text))
    if (
        sum(table.expanded_bytes() for table in tables)
        > 8 * len(page) + MAX_EXPANSION_BYTES
    ):
        return None
    return [table.grid() for table in tables]


@arrow_udf(ArrayType(ArrayType(ArrayType(StringType()))))
def page_tables(pages: pa.Array) -> pa.Array:
    """Extract a page's tables, each as a list of rows of trimmed cell text. Nested tables are also returned separately.

    Returns null if the page is null or its colspans are too large to expand.
    """
    grids = [
        None if page is None else _parse_tables(page) for page in pages.to_pylist()
    ]
    return pa.array(grids, pa.list_(pa.list_(pa.list_(pa.string()))))
