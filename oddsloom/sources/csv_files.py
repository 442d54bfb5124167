"""Read CSV files of any size in parallel, numbering the records in file order.

Spark's CSV reader can split a file or honour quoted line breaks, but not both, and it does not preserve record order.
A task cannot tell whether its split begins inside a quoted field, so it speculatively numbers its lines for both
cases, and the results are persisted. A prefix scan over one summary row per split then resolves each split's actual
starting state and record offset. The file is read once, and only the lines of multiline records are shuffled.

The dialect is that of ``csv_text``. As in a standard CSV reader, a quote opens a field only at the field's start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lit, ltrim, when

from oddsloom.functions import charsets
from oddsloom.functions.columns import with_column_no_pushdown
from oddsloom.functions.numbers import parse_double
from oddsloom.runtime import broadcast_if_small, checkpointed, resolve_output_dir
from oddsloom.sources import csv_text
from oddsloom.sources.store import StoredTable

MAX_RECORD_BYTES = 2**26

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?: *+(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+ *+"{_QUOTED_CONTENT_PATTERN}\z'

# A line's parse state for one assumed starting state: the number of records started in its split so far, and whether
# the line starts and ends inside quotes.
_PARSE_STATE_SCHEMA = (
    "struct<records: bigint, starts_open: boolean, ends_open: boolean>"
)
_LINES_SCHEMA = f"""file_path string, split bigint, line string, warning string,
             line_no bigint, if_closed {_PARSE_STATE_SCHEMA}, if_open {_PARSE_STATE_SCHEMA}"""
_RECORD_KEY = ["file_path", "record_no"]


def _read_raw_lines(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """Read lines as bytes, delimited by the charset's line feed, with the file and split in which each begins."""
    scan = spark.read.option("encoding", charset).text(path, lineSep="\n")
    return scan.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "binary(value) AS content",
    )


def detect_file_charsets(spark: SparkSession, path: str) -> DataFrame:
    """Detect the ``charset`` of each non-empty ``file_path`` by scanning all of its bytes in parallel."""
    detected_charset = charsets.detect_charset_of_lines(
        col("content"), col("split") == 0
    )
    return (
        _read_raw_lines(spark, path, charsets.UTF_8)
        .groupBy("file_path")
        .agg(detected_charset.alias("charset"))
    )


def _read_decoded_lines(
    spark: SparkSession, path: str, charset: str, is_detected: bool = False
) -> DataFrame:
    is_utf16 = charset.startswith("UTF-16")
    raw_lines = _read_raw_lines(spark, path, charset if is_utf16 else charsets.UTF_8)
    decoded = with_column_no_pushdown(
        raw_lines, "text", charsets.decode_bytes(col("content"), lit(charset))
    )
    if charset == charsets.WESTERN:
        warning = when(
            lit(is_detected) & expr("binary(text.body) != content"),
            charsets.CHARSET_FALLBACK_WARNING,
        )
    else:
        warning = when(~col("text.is_certain"), f"not {charset}")
    # Spark's text reader only strips the UTF-8 byte order mark.
    line = ltrim("text.body", lit("﻿")) if is_utf16 else col("text.body")
    return decoded.select(
        "file_path", "split", line.alias("line"), warning.alias("warning")
    )


def _lines(spark: SparkSession, path: str, charset: str | None) -> DataFrame:
    """Read every ``line`` as text, with any decoding ``warning``. Each charset's scan opens only its own files."""
    if charset:
        return _read_decoded_lines(spark, path, charset)
    # Safe to collect: Spark has just listed these same paths on the driver.
    charset_groups = (
        detect_file_charsets(spark, path)
        .groupBy("charset")
        .agg(collect_list("file_path"))
        .collect()
    )
    scans = [
        _read_decoded_lines(spark, path, file_charset, True).filter(
            col("file_path").isin(paths)
        )
        for file_charset, paths in charset_groups
    ]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else _read_decoded_lines(spark, path, charsets.UTF_8)
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Flag whether each line is blank, and whether it ends inside quotes when starting outside or inside them."""
    return lines.selectExpr(
        "*",
        r"trim(line) IN ('', '\r') AS is_blank",
        f"""contains(line, '"') AND line RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS opens""",
        f"""NOT contains(line, '"') OR '"' || line RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS stays_open""",
    )


class _SpeculativeQuoteTracker:
    """Tracks the quote state through one split, given an assumed starting state."""

    def __init__(self, is_open: bool) -> None:
        self._is_open, self._records = is_open, 0

    def advance(
        self, is_blank: np.ndarray, opens: np.ndarray, stays_open: np.ndarray
    ) -> pa.StructArray:
        """Advance over a batch of lines and return the parse state of each.

        A line preserves, toggles or resets the quote state, so it is enough to count toggles since the last reset.
        """
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset_index = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(1, len(opens) + 1), 0)
        )
        ends_open = (
            np.append(self._is_open, opens ^ toggle_parity)[last_reset_index]
            ^ toggle_parity
        )
        starts_open = np.append(self._is_open, ends_open[:-1])
        record_counts = self._records + np.cumsum(~starts_open & ~is_blank)
        self._is_open, self._records = ends_open[-1], record_counts[-1]
        return pa.StructArray.from_arrays(
            [record_counts, starts_open, ends_open],
            ["records", "starts_open", "ends_open"],
        )


def _number_records_speculatively(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Number the lines and records of each split for both possible starting quote states.

    Relies on a task reading its splits sequentially, and the lines of each split in order.
    """
    current_split, n_lines, trackers = None, 0, {}
    for batch in batches:
        split_ends = {
            end
            for name in ("file_path", "split")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(split_ends)]):
            lines = batch.slice(start, stop - start)
            if (
                split_key := (lines["file_path"][0].as_py(), lines["split"][0].as_py())
            ) != current_split:
                current_split, n_lines, trackers = (
                    split_key,
                    0,
                    {
                        "if_closed": _SpeculativeQuoteTracker(False),
                        "if_open": _SpeculativeQuoteTracker(True),
                    },
                )
            flags = [
                lines[name].to_numpy(zero_copy_only=False)
                for name in ("is_blank", "opens", "stays_open")
            ]
            columns = {
                name: lines[name] for name in ("file_path", "split", "line", "warning")
            }
            columns["line_no"] = n_lines + np.arange(len(lines))
            yield pa.record_batch(
                columns
                | {name: tracker.advance(*flags) for name, tracker in trackers.items()}
            )
            n_lines += len(lines)


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's actual starting state (``starts_in_quotes``) and record offset (``records_before``)."""
    summaries = lines.groupBy("file_path", "split").agg(
        expr("max_by(if_closed.ends_open, line_no) AS opens"),
        expr("max_by(if_open.ends_open, line_no) AS stays_open"),
        expr("max(if_closed.records) AS records_if_closed"),
        expr("max(if_open.records) AS records_if_open"),
    )
    running_window = "OVER (PARTITION BY file_path ORDER BY split)"
    last_reset_state = f"coalesce(last(if(opens = stays_open, opens != flipped, NULL), true) {running_window}, false)"
    record_count = "if(starts_in_quotes, records_if_open, records_if_closed)"
    return (
        summaries.selectExpr(
            "*",
            f"count_if(opens AND NOT stays_open) {running_window} % 2 = 1 AS flipped",
        )
        .selectExpr("*", f"{last_reset_state} != flipped AS ends_open")
        .selectExpr(
            "*", f"lag(ends_open, 1, false) {running_window} AS starts_in_quotes"
        )
        .selectExpr(
            "file_path",
            "split",
            "starts_in_quotes",
            f"sum({record_count}) {running_window} - {record_count} AS records_before",
        )
    )


def _assign_record_numbers(lines: DataFrame, split_states: DataFrame) -> DataFrame:
    """Assign each line its ``record_no`` from the resolved split states. ``is_part`` flags multiline records."""
    actual_state = expr("if(starts_in_quotes, if_open, if_closed)")
    resolved_lines = lines.join(split_states, ["file_path", "split"]).withColumn(
        "truth", actual_state
    )
    return resolved_lines.selectExpr(
        "file_path",
        "records_before + truth.records AS record_no",
        "truth.starts_open OR truth.ends_open AS is_part",
        "split",
        "line_no",
        "truth.ends_open",
        "line",
        "warning",
    )


def _merge_multiline_records(
    numbered_lines: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Reassemble multiline records. Sizes are checked first, as an unclosed quote can make one arbitrarily large."""
    lines_by_record = checkpointed(numbered_lines.filter("is_part")).groupBy(
        *_RECORD_KEY
    )
    sizes = lines_by_record.agg(expr("sum(octet_length(line) + 1) AS size"))
    if oversized := sizes.filter(col("size") > max_record_bytes).first():
        raise ValueError(
            f"Record {oversized.record_no} of {oversized.file_path}, counting the header, has {oversized.size} bytes. "
            "Either it lacks a closing quote, or max_record_bytes is too low."
        )
    sorted_parts = expr(
        "sort_array(collect_list(struct(split, line_no, ends_open, line))) AS parts"
    )
    return lines_by_record.agg(
        sorted_parts, F.max("warning").alias("warning")
    ).selectExpr(
        *_RECORD_KEY,
        "element_at(parts, -1).ends_open AS ends_open",
        r"array_join(parts.line, '\n') AS line",
        "warning",
    )


def _records(numbered_lines: DataFrame, multiline_records: DataFrame) -> DataFrame:
    single_line_records = numbered_lines.filter(
        r"NOT is_part AND trim(line) NOT IN ('', '\r')"
    ).select(multiline_records.columns)
    return single_line_records.union(multiline_records).selectExpr(
        "file_path",
        "record_no - 1 AS row_no",
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record",
        "if(ends_open, 'unclosed quote', warning) AS problem",
    )


def read_csv_files(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    max_record_bytes: int = MAX_RECORD_BYTES,
    charset: str | None = charsets.UTF_8,
) -> DataFrame:
    """Read every data record from a CSV file, folder or glob pattern. Triggers Spark jobs.

    Each row has its ``file_path``, a 1-based ``row_no`` in file order, and the declared columns, resolved against its
    own file's header. Values that fail to parse become null, and their raw text is kept in ``misfits``. A record with
    bytes invalid in ``charset``, or an unclosed quote at end of file, is parsed best-effort and has a ``problem``.

    If ``charset`` is None, an extra scan detects each file's charset. Windows-1252 is then only a fallback, so records
    that depend on it also have a ``problem``. UTF-16 is split on the two bytes of a line feed regardless of alignment.
    Those bytes also occur between a Gurmukhi or Gujarati letter and a character such as U+4E00, which produces two
    flagged records.

    Raises ValueError if there is no header at all, a header lacks a declared column, or a multiline record exceeds
    ``max_record_bytes``. A gzipped file is read by a single task, but is still streamed line by line.
    """
    if charset not in (None, *charsets.CHARSETS):
        raise ValueError(
            f"The charset must be None or one of {', '.join(charsets.CHARSETS)}, not {charset}."
        )
    staging_table = StoredTable(spark, f"{resolve_output_dir(spark, None)}/csv_lines")
    lines = staging_table.replace(
        _with_quote_states(_lines(spark, path, charset)).mapInArrow(
            _number_records_speculatively, _LINES_SCHEMA
        )
    )
    split_states = broadcast_if_small(checkpointed(_resolve_split_states(lines)))
    multiline_records = _merge_multiline_records(
        _assign_record_numbers(lines, split_states), max_record_bytes
    )

    # A file's first record is also the first of a split, so this filter lets the scan skip nearly all other pages.
    header_candidates = _assign_record_numbers(
        lines.filter("if_closed.records <= 1"), split_states
    )
    headers = _records(header_candidates, multiline_records).filter("row_no = 0")
    headers = checkpointed(
        headers.selectExpr(
            "file_path", f"{csv_text.header_names_sql('record')} AS header"
        )
    )
    header_check = (
        headers.withColumn("problem", csv_text.check_required_columns(types))
        .orderBy(desc("problem"))
        .first()
    )
    if not header_check or header_check.problem:
        raise ValueError(
            f"{header_check.file_path} has {header_check.problem}."
            if header_check
            else f"{path} has no header."
        )

    positions = broadcast_if_small(
        csv_text.resolve_column_positions(headers, {name: name for name in types})
    )
    records = (
        _records(_assign_record_numbers(lines, split_states), multiline_records)
        .filter("row_no > 0")
        .join(positions, "file_path")
    )
    return csv_text.apply_types(
        csv_text.extract_columns(records, types), types, double=parse_double
    )
