"""Column functions for cleaning and matching labels."""

from __future__ import annotations

import operator
import re
import unicodedata
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    collate,
    contains,
    create_map,
    isnull,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from oddsloom.functions.columns import ColumnOrName, as_column

# A string is matched literally; a compiled pattern is matched as a regex.
Pattern = str | re.Pattern
# (pattern, replacement) pairs.
Rules = Sequence[tuple[Pattern, str]]

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def contains_pattern(pattern: Pattern, text: ColumnOrName) -> Column:
    """Check whether the pattern matches anywhere in the text."""
    return (
        contains(text, lit(pattern))
        if isinstance(pattern, str)
        else rlike(text, lit(pattern.pattern))
    )


def apply_replacements(text: ColumnOrName, rules: Rules) -> Column:
    """Apply the replacement rules in order, replacing all matches of each."""
    for pattern, replacement in rules:
        if isinstance(pattern, str):
            text = replace(text, lit(pattern), lit(replacement))
        else:
            text = regexp_replace(text, pattern.pattern, replacement)
    return as_column(text)


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving all others unchanged."""
    if not mapping:
        return as_column(text)
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup, text), text)


def classify(text: ColumnOrName, labels: Sequence[tuple[Pattern, str]]) -> Column:
    """Return the label of the first ``(pattern, label)`` pair that matches the text, or null if none does."""
    return coalesce(
        *(when(contains_pattern(pattern, text), label) for pattern, label in labels)
    )


def matches_filters(
    text: ColumnOrName, include: Sequence[Pattern], exclude: Sequence[Pattern] = ()
) -> Column:
    """Check whether the text matches at least one ``include`` pattern and no ``exclude`` pattern."""
    is_included = reduce(
        operator.or_, (contains_pattern(pattern, text) for pattern in include)
    )
    return reduce(
        operator.and_,
        (~contains_pattern(pattern, text) for pattern in exclude),
        is_included,
    )


def filter_matching(texts: ColumnOrName, pattern: Pattern) -> Column:
    """Filter an array to the elements that contain the pattern, preserving order."""
    return F.filter(texts, lambda text: contains_pattern(pattern, text))


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace. Spark's built-in ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove_hyphens(code: ColumnOrName) -> Column:
    """Remove hyphens from a unit code to match the format used in calls: ``VL-1`` becomes ``VL1``."""
    return apply_replacements(code, [("-", "")])


def sort_key(name: ColumnOrName, locale: str | None = None) -> Column:
    """Return a name's sort key: collated by ``locale`` if given, otherwise lowercased and compared by code point.

    ``locale`` is one of Spark's ICU collations. ``UNICODE`` sorts O-umlaut next to O, while ``sv`` sorts it after Z.
    """
    return collate(name, locale) if locale else lower(name)


def name_sort_keys(name: ColumnOrName, locale: str | None = None) -> list[Column]:
    """Return sort keys for names: nulls last, then by ``sort_key``, with the exact text as a tiebreaker."""
    return [isnull(name), sort_key(name, locale), as_column(name)]


@arrow_udf(StringType())
def _normalize_nfc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
        pa.string(),
    )


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, lowercase it and trim whitespace."""
    return trim_white_space(lower(_normalize_nfc(name)))
