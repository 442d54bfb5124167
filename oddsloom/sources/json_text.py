"""Parse JSON arrays, and JSON-like key-value pairs embedded in code, from a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    isnull,
    lit,
    md5,
    regexp_extract_all,
    split_part,
    substring_index,
    when,
)

from oddsloom.functions.columns import explode_with_position, with_column_no_pushdown

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KEY_VALUE_PATTERN = r'"[^"]++":-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?'


def split_array(documents: DataFrame) -> DataFrame:
    """Replace each document's ``body`` with its array ``elements`` as JSON strings, and a ``problem`` column.

    Anything other than one complete, valid array is reported as a problem. On its own, ``from_json`` accepts a single
    object as an array and ignores content after the closing bracket. The body is therefore wrapped as the first item of
    a two-item array. The second is a sentinel holding the body's hash, which a body that closes the array early cannot
    forge.
    """
    wrapped = concat(lit("["), "body", lit(',["whole","'), md5("body"), lit('"]]'))
    parsed = with_column_no_pushdown(
        documents,
        "_json",
        from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS),
    )
    elements = expr(
        "if(array_size(_json) = 2 AND get(get(_json, 1), 1) = md5(body), get(_json, 0), NULL)"
    )
    problem = when(isnull("body"), "no body").when(
        elements.isNull(), "not a whole JSON array"
    )
    return parsed.withColumns({"elements": elements, "problem": problem}).drop(
        "_json", "body"
    )


def read_records(documents: DataFrame, schema: str) -> DataFrame:
    """Explode split arrays to one row per element, with a 1-based ``record_no`` and a ``record`` parsed by ``schema``.

    Fields not in the schema are ignored. A value of the wrong type becomes null without affecting other values.
    """
    elements = explode_with_position(documents, "elements", "record_no", "element")
    return with_column_no_pushdown(
        elements, "record", from_json("element", schema, _STRICT_JSON_OPTIONS)
    ).drop("elements", "element")


def explode_pairs(documents: DataFrame) -> DataFrame:
    """Return one row per ``"key":number`` match in ``body``, in order: ``pair_no``, ``pair_key``, ``pair_value``."""
    pairs = explode_with_position(
        documents,
        regexp_extract_all("body", lit(_KEY_VALUE_PATTERN), 0),
        "pair_no",
        "pair",
    )
    return pairs.withColumns(
        {
            "pair_key": split_part("pair", lit('"'), lit(2)),
            "pair_value": substring_index("pair", ":", -1).cast("double"),
        }
    ).drop("body", "pair")
