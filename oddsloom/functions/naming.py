"""Unique snake_case column names from free-form headers and source labels."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

_SYMBOL_REPLACEMENTS = str.maketrans(
    {"'": "", '"': "", "%": "_percent_", "#": "_number_"}
)


def _is_word_start(prev_char: str, char: str, next_char: str) -> bool:
    return char.isupper() and (
        prev_char.islower() or (prev_char.isupper() and next_char.islower())
    )


def snake_case(label: str | None) -> str:
    """Convert a label to snake_case.

    For example, ``QZRIndex`` becomes ``qzr_index``, ``Win %`` becomes ``win_percent`` and ``2021 Map`` becomes
    ``x2021_map``.
    """
    decomposed = unicodedata.normalize(
        "NFD", (label or "").translate(_SYMBOL_REPLACEMENTS)
    )
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    trigrams = zip(f" {unaccented}", unaccented, f"{unaccented[1:]} ")
    delimited = "".join(
        f"_{char}" if _is_word_start(prev_char, char, next_char) else char
        for prev_char, char, next_char in trigrams
    )
    name = re.sub("[^a-z0-9]+", "_", delimited.lower()).strip("_")
    return name if name[:1].isalpha() else f"x{name}"


def clean_names(labels: Iterable[str | None]) -> list[str]:
    """Convert labels to unique snake_case names. Duplicates get the first unused suffix: ``_2``, ``_3`` and so on."""
    last_suffix: dict[str, int] = {}
    for label in labels:
        name = base_name = snake_case(label)
        while name in last_suffix:
            last_suffix[base_name] += 1
            name = f"{base_name}_{last_suffix[base_name]}"
        last_suffix[name] = 1
    return list(last_suffix)


@arrow_udf(ArrayType(StringType()))
def clean_header(headers: pa.Array) -> pa.Array:
    """Apply ``clean_names`` to a column of header arrays.

    Publishers reuse their headers, so each distinct header is cleaned only once per batch.
    """
    keys = [tuple(header or ()) for header in headers.to_pylist()]
    cleaned = {key: clean_names(key) for key in set(keys)}
    return pa.array([cleaned[key] for key in keys], pa.list_(pa.string()))
