"""Test reading large CSV files in input splits against a reference parser. The corrupt files are synthetic."""

import csv
import gzip
import io
import math
import random
import shutil

import pytest

from oddsloom.plans import collect_sql, served
from oddsloom.schemas import FORECAST_SCHEMA, HISTORY_FILE_TYPES, LOG_FILE_TYPES
from oddsloom.sources.csv_files import detect_file_charsets, read_csv_files
from oddsloom.sources.forecast_folder import ForecastFolder
from oddsloom.sources.store import get_error_report_table
from oddsloom.sources.tables import literal_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    read_input_rows,
)

STRING_SCHEMA = {"a": "string", "b": "string"}


def parse_reference_rows(text):
    """Parse CSV with the standard library, yielding numbered rows with trimmed fields and None for missing values."""
    records = csv.reader(
        io.StringIO(text.removeprefix("﻿"), newline=""), skipinitialspace=True
    )
    header, *rows = (record for record in records if record not in ([], [""]))
    for row_no, row in enumerate(rows, 1):
        fields = dict(zip(header, (field.strip(" ") for field in row)))
        yield row_no, *(
            None if fields.get(name, "") in ("", "NA") else fields[name]
            for name in STRING_SCHEMA
        )


def generate_edge_case_csv(seed):
    rng = random.Random(seed)

    def generate_field():
        if rng.random() < 0.5:
            return rng.choice(
                ["plain", "é", "", "NA", ' 5" nail', 'odd "" pair', " padded "]
            )
        quoted_content = "".join(
            rng.choices(
                ["x", ",", '""', "\n", "\r\n", "\n\n", " ", "ü", "1,2\n"],
                k=rng.randrange(9),
            )
        )
        return f'{" " * rng.randrange(2)}"{quoted_content}"'

    records = [f"{generate_field()},{generate_field()}" for _ in range(150)]
    records[70] = 'long,"' + "looks,like a record\n" * 100 + '"'
    lines = ["", "  ", rng.choice(["a,b", "b,a", 'a,b,"two\nlines"']), *records]
    line_endings = ["\n", "\r\n", "\n\n", "\r\n \r\n"]
    return (
        "﻿" * (seed % 2)
        + "".join(line + rng.choice(line_endings) for line in lines)
        + "last,line"
    )


def test_matches_reference_parser_across_split_boundaries(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "61",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.maxPartitionNum": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    expected = []
    for seed in range(6):
        path = tmp_path / (f"{seed}.csv" if seed else "packed.csv.gz")
        path.write_bytes(
            (bytes if seed else gzip.compress)(generate_edge_case_csv(seed).encode())
        )
        expected += [
            (path.name, *row, None)
            for row in parse_reference_rows(generate_edge_case_csv(seed))
        ]
    records_df = read_csv_files(spark, str(tmp_path), STRING_SCHEMA)
    assert_same_rows(
        records_df.selectExpr(
            "split_part(file_path, '/', -1)", "row_no", *STRING_SCHEMA, "problem"
        ),
        expected,
    )


def test_splits_and_decodes_each_file_with_detected_charset(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "151",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    # In UTF-16 these characters contain a line feed byte, a null byte next to a line feed, and a surrogate pair.
    utf16_edge_cases = "\n上一,𝄞一\n一,Ċ\n"
    late_non_ascii_csv = "a,b\n" + "only,ascii\n" * 200 + 'café,"5 €\nor so"\n'
    files = {
        "marked le.csv": (generate_edge_case_csv(1) + utf16_edge_cases, "UTF-16LE"),
        "marked [be].csv": (generate_edge_case_csv(3) + utf16_edge_cases, "UTF-16BE"),
        "bare.csv": ("a,b" + utf16_edge_cases * 20, "UTF-16LE"),
        "packed.csv.gz": ("a,b" + utf16_edge_cases, "UTF-16BE"),
        "western.csv": (late_non_ascii_csv, "windows-1252"),
        "usual.csv": (late_non_ascii_csv, "UTF-8"),
    }
    for name, (text, charset) in files.items():
        (tmp_path / name).write_bytes(
            (gzip.compress if name.endswith(".gz") else bytes)(text.encode(charset))
        )
    name = "url_decode(split_part(file_path, '/', -1))"
    charsets_df = detect_file_charsets(spark, str(tmp_path)).selectExpr(name, "charset")
    assert_same_rows(
        charsets_df, [(name, charset) for name, (_, charset) in files.items()]
    )

    records_df = read_csv_files(spark, str(tmp_path), STRING_SCHEMA, charset=None)
    expected = [
        (name, *row)
        for name, (text, _) in files.items()
        for row in parse_reference_rows(text)
    ]
    assert_same_rows(records_df.selectExpr(name, "row_no", *STRING_SCHEMA), expected)
    flagged_df = records_df.filter("problem IS NOT NULL").selectExpr(
        name, "row_no", "problem"
    )
    assert collect_rows(flagged_df) == [
        ("western.csv", 201, "not UTF-8: read as windows-1252")
    ]


@pytest.mark.parametrize(
    ("charset", "content", "expected"),
    [
        ("windows-1252", b"a,b\ncaf\xe9,\x80", [("café", "€", None)]),
        (
            "UTF-16LE",
            "a,b\n\ud800,x\n1,2".encode("utf-16-le", "surrogatepass"),
            [("�", "x", "not UTF-16LE"), ("1", "2", None)],
        ),
    ],
    ids=["sound", "damaged"],
)
def test_explicit_charset_flags_only_corrupt_records(
    spark, tmp_path, charset, content, expected
):
    (tmp_path / "f.csv").write_bytes(content)
    assert_same_rows(
        read_csv_files(spark, str(tmp_path), STRING_SCHEMA, charset=charset).select(
            *STRING_SCHEMA, "problem"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="charset must be"):
        read_csv_files(spark, str(tmp_path), STRING_SCHEMA, charset="EBCDIC")


def test_reads_one_file_in_parallel_without_shuffling_single_line_records(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    (tmp_path / "log.csv").write_text(
        "﻿n,note\n" + "".join(f'{n},"a,b"\n' for n in range(1, 60_001))
    )
    records_df = read_csv_files(spark, str(tmp_path / "log.csv"), {"n": "bigint"})
    assert len(records_df.inputFiles()) >= 10
    assert collect_rows(records_df.selectExpr("count(*)", "count_if(n = row_no)")) == [
        (60_000, 60_000)
    ]
    assert (
        get_physical_plan(records_df).count("Exchange hashpartitioning")
        == get_physical_plan(records_df).count("partial_collect_list")
        == 1
    )


def test_malformed_records_are_flagged_and_keep_row_numbers(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes(
        b'x,name\n1e-3,ok\ntbd,bad\xff\nNaN\n-Infinity,a,extra\n7,"never\n8,closed\n'
    )
    records_df = read_csv_files(
        spark, str(tmp_path / "f.csv"), {"x": "double", "name": "string"}
    )
    assert_same_rows(
        records_df.select("row_no", "x", "name", "misfits.x", "problem"),
        [
            (1, 0.001, "ok", None, None),
            (2, None, "bad�", "tbd", "not UTF-8"),
            (3, math.nan, None, None, None),
            (4, -math.inf, "a", None, None),
            (5, 7.0, "never\n8,closed", None, "unclosed quote"),
        ],
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "no header"),
        ("a,c\n1,2", "missing columns: b"),
        ('a,b\n1,2\n3,"' + "\n4,5" * 50, "Record 3 of .*quote"),
    ],
    ids=["empty", "other columns", "runaway quote"],
)
def test_invalid_file_raises_value_error(spark, tmp_path, text, message):
    (tmp_path / "f.csv").write_text(text)
    with pytest.raises(ValueError, match=message):
        read_csv_files(
            spark, str(tmp_path / "f.csv"), STRING_SCHEMA, max_record_bytes=100
        )


def test_served_csv_feeds_match_forecasts_from_input_tables(
    spark, sample_dir, tmp_path, settings
):
    log_rows = sorted(
        read_input_rows(sample_dir, "forecast_log"), key=lambda row: row["line_id"]
    )
    history_rows = read_input_rows(sample_dir, "forecast_history")
    for name, header, rows in (
        ("forecast_log", LOG_FILE_TYPES, log_rows),
        ("forecast_history", HISTORY_FILE_TYPES, history_rows),
    ):
        with (tmp_path / f"{name}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(file, sorted(header), extrasaction="ignore")
            writer.writeheader()
            writer.writerows(
                [
                    *rows,
                    {**rows[0], "contest_id": "tbd", "stamp": "00:00:00 1 Jan 2030"},
                ]
            )
    shutil.copy(f"{sample_dir}/contest_units.parquet", tmp_path)
    out_dir = str(tmp_path / "out")
    folder = ForecastFolder(spark, f"{out_dir}/forecasts")
    existing_row = ("Other", 1, None, "Velmor", "VL", 0.5, 0.5)
    for feed in ("other", "log"):
        folder.replace(feed, literal_table(spark, [existing_row], FORECAST_SCHEMA))

    settings({"spark.sql.files.maxPartitionBytes": "128k"})
    actual = served.harmonise_served_feeds(spark, str(tmp_path), out_dir).collect()
    normalized_from_clause = "FROM (SELECT * REPLACE (nullif(nullif(trim(unit_name, ' '), ''), 'NA') AS unit_name) FROM {0})"
    expected = [
        row
        for table, sql in (
            ("history", collect_sql.FORECAST_FROM_HISTORY),
            ("log", collect_sql.FORECAST_FROM_LOG),
        )
        for name in [f"forecast_{table}"]
        for row in collect_rows(
            run_sql(
                sample_dir,
                sql.replace(f"FROM {name}", normalized_from_clause.format(name)),
            )
        )
    ]
    assert_same_rows([row[:6] for row in actual], expected, tolerance=0)
    assert_same_rows(
        folder.read().drop("edition_id", "feed"),
        [*expected, (*existing_row[:2], *existing_row[3:])],
    )

    lineage_pairs = [
        (row, log_rows[row.record_a - 1])
        for row in actual
        if row.source == "Log" and row.p_a is not None
    ]
    assert lineage_pairs and all(
        (row.contest_id, row.p_a) == (log_row["contest_id"], log_row["win"] / 100)
        for row, log_row in lineage_pairs
    )
    assert {
        (row.record_b, row.record_a) for row in actual if row.source == "History"
    } == {(None, None)}
    error_reports = {
        feed: get_error_report_table(spark, out_dir, feed).read().collect()
        for feed in ("history", "log")
    }
    assert {
        (row.row_no - len(log_rows), row.problem) for row in error_reports["log"]
    } == {
        (1, "no contest"),
        (1, "unreadable contest_id: tbd"),
    }
    null_timestamp_row_nos = {
        row_no
        for row_no, history_row in enumerate(history_rows, 1)
        if history_row["stamp"] is None
    }
    assert null_timestamp_row_nos and null_timestamp_row_nos < {
        row.row_no
        for row in error_reports["history"]
        if row.problem == "unreadable stamp"
    }
