"""Parse CSV documents stored in a text column.

Spark's CSV reader applies one schema to all files by position and does not preserve line order. Hand-edited files
reorder columns, and publishers add banners, so each document is split in place and parsed using its own header.

Quoted fields may contain commas, doubled quotes and line breaks. Line endings are LF or CRLF. A byte order mark,
blank lines and spaces around a field are ignored. Empty fields and ``NA`` are read as null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from oddsloom.functions.columns import explode_with_position, with_column_no_pushdown
from oddsloom.functions.naming import clean_header
from oddsloom.functions.numbers import is_decimal, parse_decimal, parse_integer
from oddsloom.functions.times import is_iso_date, parse_date

_FIELD_PATTERN = r' *+(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_QUOTED_FIELD_PATTERN = r'\A *+"((?:[^"]++|"")*+)"?'
# Matches an optional record and its trailing line endings. Behaves the same in Java and Python.
RECORD_PATTERN = rf" *+((?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)?[\r\n]*+"

_PARSERS = {
    "boolean": lambda text: expr(
        f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    ),
    "double": parse_decimal,
    "int": parse_integer,
    "bigint": lambda text: parse_integer(text, "bigint"),
    "date": parse_date,
}


def _split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most records have no quotes and skip the regex."""
    unquoted = f"""replace(regexp_replace(field, r'{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"')"""
    fields = f"regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})', 1)"
    quote_aware = f"""transform({fields}, field -> if(startswith(ltrim(field), '"'), {unquoted}, field))"""
    return f"""if(contains({record}, '"'), {quote_aware}, split({record}, ','))"""


def _field_at_sql(position: str | int) -> str:
    """Build SQL for the field at a 1-based position, which is null if absent, empty or ``NA``."""
    text = f"trim(get(fields, {position} - 1))"
    return f"if({text} IN ('', 'NA'), NULL, {text})"


def header_names_sql(record: str) -> str:
    """Build SQL that extracts the column names from a header record."""
    return f"transform({_split_fields_sql(record)}, name -> trim(name))"


def split_headerless(documents: DataFrame) -> DataFrame:
    """Replace each document's ``body`` with an array of its ``records``."""
    records = f"array_remove(regexp_extract_all(trim(LEADING '\ufeff' FROM body), r'{RECORD_PATTERN}', 1), '')"
    return with_column_no_pushdown(documents, "records", expr(records)).drop("body")


def split_header(documents: DataFrame, banner_lines: int = 0) -> DataFrame:
    """Replace each document's ``body`` with its ``header`` names (null if it has none) and its data ``records``."""
    return split_headerless(documents).selectExpr(
        "* EXCEPT (records)",
        f"{header_names_sql(f'get(records, {banner_lines})')} AS header",
        f"slice(records, {banner_lines + 2}, array_size(records)) AS records",
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return with_column_no_pushdown(records, "fields", expr(_split_fields_sql("record")))


def resolve_column_positions(
    df: DataFrame, columns: Mapping[str, str | int]
) -> DataFrame:
    """Replace ``header`` with the position of each entry of ``columns``, given as a header name or 1-based position."""
    positions = {
        f"_{name}_at": (
            array_position("header", name_or_position)
            if isinstance(name_or_position, str)
            else lit(name_or_position)
        )
        for name, name_or_position in columns.items()
    }
    return df.withColumns(positions).drop("header")


def extract_columns(records: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace each ``record`` and its positions from ``resolve_column_positions`` with the fields found at them."""
    field_exprs = {
        name: f"{_field_at_sql(f'int(_{name}_at)')} AS {name}" for name in names
    }
    passthrough_columns = records.drop(
        "record", *field_exprs, *(f"_{name}_at" for name in field_exprs)
    ).columns
    return _with_fields(records).selectExpr(*passthrough_columns, *field_exprs.values())


def read_columns(documents: DataFrame, columns: Mapping[str, str | int]) -> DataFrame:
    """Explode split documents to one row per record, with a 1-based ``row_no`` and ``columns`` as strings.

    Each entry of ``columns`` is a header name or a 1-based position. Names are resolved once per document, not once per
    record. A column missing from a document is null. A document may be chunked, with a ``rows_before`` offset per chunk.
    """
    records = explode_with_position(
        resolve_column_positions(documents, columns), "records", "row_no", "record"
    ).drop("records")
    if "rows_before" in documents.columns:
        records = records.withColumn("row_no", expr("rows_before + row_no")).drop(
            "rows_before"
        )
    return extract_columns(records, columns)


def apply_types(
    df: DataFrame, types: Mapping[str, str], **parser_overrides: Callable[[str], Column]
) -> DataFrame:
    """Parse string columns into their declared types. ``parser_overrides`` replaces a type's default strict parser.

    Values that fail to parse become null, and ``misfits`` maps each such column to its raw text.
    """
    parsers = _PARSERS | parser_overrides
    parsed_columns = {
        name: parsers[type_name](name)
        for name, type_name in types.items()
        if type_name != "string"
    }
    unparsed_entries = ", ".join(
        f"'{name}', if({name} IS NULL, _{name}_text, NULL)" for name in parsed_columns
    )
    typed_df = df.withColumns(
        {**parsed_columns, **{f"_{name}_text": expr(name) for name in parsed_columns}}
    )
    return typed_df.selectExpr(
        *df.columns,
        f"map_filter(CAST(map({unparsed_entries}) AS map<string, string>), (name, text) -> text IS NOT NULL) AS misfits",
    )


def read_typed(documents: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Explode split documents to one row per record, with typed columns resolved by header name, and ``misfits``."""
    return apply_types(read_columns(documents, {name: name for name in types}), types)


def check_required_columns(names: Iterable[str]) -> Column:
    """Return an error message if a split document's header lacks any of ``names``, otherwise null."""
    missing_columns = array_except(lit(list(names)), "header")
    return when(isnull("header"), "no header").when(
        array_size(missing_columns) > 0,
        concat(lit("missing columns: "), array_join(missing_columns, ", ")),
    )


def check_exact_header(names: Iterable[str]) -> Column:
    """Return an error message if a split document's header is not exactly ``names`` in order, otherwise null."""
    return when(isnull("header"), "no header").when(
        col("header") != lit(list(names)),
        concat(lit("unexpected header: "), array_join("header", ",")),
    )


def clean_headers(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per header field of split documents, with a ``clean_name`` that is unique in its document."""
    headers = documents.select(
        *keys, "header", clean_header("header").alias("clean_name")
    )
    columns = explode_with_position(
        headers, arrays_zip("header", "clean_name"), "column_no", "field"
    )
    return columns.selectExpr(
        *keys, "column_no", "nullif(field.header, '') AS header", "field.clean_name"
    )


def _infer_narrowest_type(all_agg: Callable[[Column], Column]) -> Column:
    """Return the first type that matches every ``text`` value of a column. ``all_agg`` ANDs a predicate over it."""
    type_checks = {
        "boolean": expr("lower(text) IN ('true', 'false')"),
        "double": is_decimal("text"),
        "date": is_iso_date("text"),
    }
    null_safe_checks = {
        name: isnull("text") | check.eqNullSafe(True)
        for name, check in type_checks.items()
    }
    return coalesce(
        *(when(all_agg(check), name) for name, check in null_safe_checks.items()),
        lit("string"),
    )


def infer_types(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per header field of split documents, with the narrowest type that matches all its values.

    Types are tried in the order boolean, double, date, string, and are inferred independently for each document.
    """
    records = _with_fields(
        documents.selectExpr(*keys, "header", "explode_outer(records) AS record")
    )
    cells = explode_with_position(records, "header", "column_no", "name").selectExpr(
        *keys,
        "column_no",
        "name",
        "record IS NOT NULL AS is_record",
        f"{_field_at_sql('column_no')} AS text",
    )
    return cells.groupBy(
        *keys, "column_no", expr("nullif(name, '')").alias("header")
    ).agg(
        _infer_narrowest_type(bool_and).alias("column_type"),
        expr("count(text) AS n_values"),
        (count_if("is_record") - count("text")).alias("n_missing"),
    )


def read_inferred(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record and header field of split documents, parsed as the type ``infer_types`` would infer.

    The value is in ``boolean_value``, ``double_value``, ``date_value`` or ``string_value``; all are null if it is
    missing. Inference uses a window per document and column, so no schema is collected to the driver.
    """
    named_documents = documents.select(
        *keys, "records", clean_header("header").alias("names")
    )
    records = _with_fields(
        explode_with_position(named_documents, "records", "row_no", "record")
    )
    cell_keys = [*keys, "row_no", "column_no", "column_name"]
    cells = explode_with_position(
        records, "names", "column_no", "column_name"
    ).selectExpr(*cell_keys, f"{_field_at_sql('column_no')} AS text")
    column_window = Window.partitionBy(*keys, "column_no")
    typed_cells = cells.withColumn(
        "column_type",
        _infer_narrowest_type(lambda check: bool_and(check).over(column_window)),
    )
    values_by_type = {
        name: _PARSERS[name]("text") for name in ("boolean", "double", "date")
    } | {"string": col("text")}
    value_columns = [
        when(col("column_type") == name, value).alias(f"{name}_value")
        for name, value in values_by_type.items()
    ]
    return typed_cells.select(*cell_keys, "column_type", *value_columns)
