"""Detect and decode files with no declared charset. Spreadsheets export CSV as UTF-8, UTF-16 or Windows-1252."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    decode,
    encode,
    first,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    substring,
    translate,
    when,
)

from oddsloom.functions.columns import with_column_no_pushdown

UTF_8, WESTERN = "UTF-8", "windows-1252"
CHARSETS = (UTF_8, "UTF-16LE", "UTF-16BE", WESTERN)
CHARSET_FALLBACK_WARNING = f"not {UTF_8}: read as {WESTERN}"

# Latin-1 maps each byte to the code point of the same value, which lets regexes match raw bytes.
_LATIN_1 = "ISO-8859-1"
_UTF_8_MULTIBYTE_PATTERN = (
    r"[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}"
)
_UTF_16_PREFIX_PATTERNS = {
    "UTF-16LE": r"\A(?:\xff\xfe|(?:[^\x00]\x00){2})",
    "UTF-16BE": r"\A(?:\xfe\xff|(?:\x00[^\x00]){2})",
}

# Windows-1252 differs from ISO-8859-1 only in these bytes.
_C1_CONTROL_BYTES = bytes(range(0x80, 0xA0))


def _decode_latin_1(content: Column) -> Column:
    return decode(content, _LATIN_1)


def _has_charset_prefix(content: Column, charset: str) -> Column:
    return _decode_latin_1(substring(content, 1, 4)).rlike(
        _UTF_16_PREFIX_PATTERNS[charset]
    )


def detect_charset(content: Column) -> Column:
    """``UTF-16LE``, ``UTF-16BE``, ``UTF-8`` or ``windows-1252``. Null for null.

    UTF-16 shows in its byte order mark, or else in the zero bytes of its first two characters. Bytes that are not valid
    UTF-8 are still taken for it if they hold one of its longer sequences, since other text all but never does.
    """
    return (
        when(_has_charset_prefix(content, "UTF-16LE"), "UTF-16LE")
        .when(_has_charset_prefix(content, "UTF-16BE"), "UTF-16BE")
        .when(
            is_valid_utf8(content.cast("string"))
            | _decode_latin_1(content).rlike(_UTF_8_MULTIBYTE_PATTERN),
            UTF_8,
        )
        .when(content.isNotNull(), WESTERN)
    )


def detect_charset_of_lines(line: Column, in_first_split: Column) -> Column:
    """Aggregate version of ``detect_charset`` over a file's lines, for files too large to load as a single value.

    Must be applied directly to the scan, where a single task reads the first split's lines in order.
    """

    def first_line_has_prefix(charset: str) -> Column:
        return first(
            when(in_first_split, _has_charset_prefix(line, charset)), ignorenulls=True
        )

    text = line.cast("string")
    is_valid = is_valid_utf8(text)
    has_multibyte = when(is_valid, length(text) < length(line)).otherwise(
        _decode_latin_1(line).rlike(_UTF_8_MULTIBYTE_PATTERN)
    )
    return (
        when(first_line_has_prefix("UTF-16LE"), "UTF-16LE")
        .when(first_line_has_prefix("UTF-16BE"), "UTF-16BE")
        .when(bool_and(is_valid) | bool_or(has_multibyte), UTF_8)
        .otherwise(WESTERN)
    )


def _repair_utf_16(content: Column, charset: str) -> Column:
    """Replace unpaired surrogates and an odd trailing byte with U+FFFD, since Spark raises when decoding them."""

    def code_unit(high: str, low: str = ".") -> str:
        return high + low if charset.endswith("BE") else low + high

    valid_char_pattern = (
        code_unit(r"[^\xd8-\xdf]")
        + "|"
        + code_unit(r"[\xd8-\xdb]")
        + code_unit(r"[\xdc-\xdf]")
    )
    repaired = regexp_replace(
        _decode_latin_1(content),
        rf"(?s)\G((?:{valid_char_pattern})*+)..?",
        "$1" + code_unit("\xff", "\xfd"),
    )
    return encode(repaired, _LATIN_1)


def decode_bytes(content: Column, charset: Column) -> Column:
    """Decode bytes in the given charset into a struct of the ``body`` text and an ``is_certain`` flag."""

    def build_result(body: Column, is_certain: Column) -> Column:
        return struct(body.alias("body"), is_certain.alias("is_certain"))

    as_utf_8 = content.cast("string")
    as_cp1252 = translate(
        _decode_latin_1(content),
        _C1_CONTROL_BYTES.decode("latin-1"),
        _C1_CONTROL_BYTES.decode("cp1252", "replace"),
    )
    case_expr = when(
        charset == UTF_8,
        build_result(make_valid_utf8(as_utf_8), is_valid_utf8(as_utf_8)),
    )
    for encoding in _UTF_16_PREFIX_PATTERNS:
        repaired = _repair_utf_16(content, encoding)
        case_expr = case_expr.when(
            charset == encoding,
            build_result(decode(repaired, encoding), repaired == content),
        )
    return case_expr.when(charset == WESTERN, build_result(as_cp1252, lit(False)))


def decode_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its detected ``charset`` and decoded ``body``. Never fails on invalid bytes.

    Sets a ``warning`` if bytes were replaced, or if the file was decoded as Windows-1252, which is only a guess.
    """
    with_charset = with_column_no_pushdown(
        files, "charset", detect_charset(col("content"))
    )
    decoded = with_column_no_pushdown(
        with_charset, "_decoded", decode_bytes(col("content"), col("charset"))
    )
    warning = f"""CASE WHEN charset = '{WESTERN}' THEN '{CHARSET_FALLBACK_WARNING}'
                       WHEN NOT _decoded.is_certain THEN concat('damaged ', charset, ': bytes replaced') END"""
    return decoded.selectExpr(
        "* EXCEPT (content, _decoded)", "_decoded.body", f"{warning} AS warning"
    )
