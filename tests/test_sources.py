"""Test the source readers on hand-built documents. The malformed inputs are synthetic."""

import csv
import io
import os
import random

from pyspark.sql.functions import length, lit

from oddsloom.plans import ingest
from oddsloom.plans.publishers import ARCHIVE
from oddsloom.sources import archives, csv_text, json_text, workbooks
from oddsloom.sources.store import get_error_report_table
from oddsloom.sources.tables import literal_table, read_binary_folder
from tests.containers import workbook, workbook_from_xml, make_zip
from tests.support import assert_same_rows, collect_rows, table


def documents(spark, contents, column_ddl="body string"):
    return literal_table(spark, list(enumerate(contents)), f"id int, {column_ddl}")


def test_parses_csv_written_by_standard_library(spark):
    rng, bodies, expected = random.Random(3), [], []
    for document_id in range(60):
        records = [
            ["".join(rng.choices('ab,"\n\r é', k=rng.randrange(6))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(records)
        bodies.append(buffer.getvalue())
        expected += [
            (document_id, row_no, *(text.strip(" ") or None for text in record))
            for row_no, record in enumerate(records, 1)
        ]
    split_df = csv_text.split_headerless(documents(spark, bodies))
    assert_same_rows(
        csv_text.read_columns(split_df, {"x": 1, "y": 2, "z": 3}), expected
    )


def test_unbalanced_quote_affects_only_its_own_field(spark):
    split_df = csv_text.split_header(
        documents(spark, ['x,y\n5" wide, "a,b" \nc,"never closed\nd'])
    )
    assert_same_rows(
        csv_text.read_columns(split_df, {"x": "x", "y": "y"}),
        [(0, 1, '5" wide', "a,b"), (0, 2, "c", "never closed\nd")],
    )


def test_parses_large_fields_and_wide_records(spark):
    split_df = csv_text.split_headerless(
        documents(spark, ['"' + 'a""' * 200_000 + '"' + "," * 100_000 + "z"])
    )
    fields_df = csv_text.read_columns(split_df, {"first": 1, "last": 100_001})
    assert collect_rows(fields_df.select(length("first"), "last")) == [(400_000, "z")]


def test_read_typed_keeps_raw_text_of_failed_casts(spark):
    split_df = csv_text.split_header(documents(spark, ["n,p\nyes,0.5\nNA,tbd"]))
    typed_df = csv_text.read_typed(
        split_df, {"p": "double", "n": "int", "absent": "string"}
    )
    assert_same_rows(
        typed_df,
        [
            (0, 1, 0.5, None, None, [("n", "yes")]),
            (0, 2, None, None, None, [("p", "tbd")]),
        ],
    )
    assert_same_rows(
        csv_text.read_typed(split_df, {"n": "string"}),
        [(0, 1, "yes", []), (0, 2, None, [])],
    )


def test_ingests_folder_of_forecast_files(spark, odd_dir, tmp_path):
    files = {
        "contest_id=7/one.csv": "source,unit_name,unit_code,p_b,p_a\r\nOne,Velmor,VL,2e-4,NA",
        "contest_id=8/two.csv": "source,unit_name,unit_code,p_a,p_b\nTwo,Velmor,VL,0.9,tbd\n",
        "contest_id=8/notes.txt": "not a forecast",
    }
    for name, body in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(body)
    records_df = ingest.forecast_file_records(
        spark, odd_dir, f"{tmp_path}/out", csv_dir=f"{tmp_path}/in"
    )
    assert_same_rows(
        records_df.drop("file_id"),
        [
            (7, 1, "One", "Velmor", "VL", 0.0002, None, False),
            (8, 1, "Two", "Velmor", "VL", None, 0.9, True),
        ],
    )
    errors_df = get_error_report_table(
        spark, f"{tmp_path}/out", "forecast_files"
    ).read()
    assert collect_rows(errors_df.select("contest_id", "problem")) == [
        (8, "unexpected header: source,unit_name,unit_code,p_a,p_b")
    ]


def test_archive_folder_editions_are_ordered_by_modification_time(spark, tmp_path):
    for name, p_a, mtime in (
        ("z.zip", 0.25, 1_700_000_000),
        ("a.zip", 0.75, 1_700_000_001),
    ):
        (tmp_path / name).write_bytes(
            make_zip({ARCHIVE.adapter.member: f"state,projected_win_prob\nVL,{p_a}"})
        )
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = read_binary_folder(
        spark, str(tmp_path), "*.zip", contest_id=1
    ).withColumn("kind", lit("archive"))
    forecasts_df = ARCHIVE.adapter.forecasts(
        ARCHIVE.adapter.decode(files_df),
        table(spark, "contest_units", [(1, "VL", "Velmor", None, 2)]),
    )
    assert collect_rows(
        forecasts_df.orderBy("edition_id").select("unit_name", "p_a")
    ) == [("Velmor", 0.25), ("Velmor", 0.75)]


def test_corrupt_zip_files_do_not_fail_the_job(spark):
    rng = random.Random(5)
    valid_bytes = workbook({1: {"K": "Velmor"}, 2: {"K": "Amber"}})
    corrupted = [
        valid_bytes[:offset] + rng.randbytes(2) + valid_bytes[offset + 2 :]
        for offset in range(len(valid_bytes) - 2)
    ]
    files_df = documents(spark, corrupted, "content binary")
    for result_df in (
        workbooks.read_range(files_df, "K:BN"),
        archives.read_csv_member(files_df, "xl/workbook.xml"),
    ):
        assert all(
            (content is None) != (problem is None)
            for *_, content, problem in collect_rows(result_df)
        )


def test_reads_mixed_workbook_cell_types(spark):
    shared_strings_xml = (
        "<si><r><t>Vel</t></r><r><t>mor</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>Total</v></c></row>'
        '<row r="3"><c r="A3" t="s"/><c><v>1.5</v></c></row>'
    )
    sheets_df = workbooks.read_range(
        documents(
            spark,
            [
                workbook_from_xml(rows_xml, shared_strings_xml),
                workbook_from_xml("<row>"),
            ],
            "content binary",
        ),
        "A:B",
    )
    cells_df = workbooks.explode_cells(sheets_df).select(
        "column_ref", "header", "row_no", "cell"
    )
    assert_same_rows(
        cells_df,
        [
            ("A", "Velmor", 2, None),
            ("A", "Velmor", 3, None),
            ("B", "Total", 2, None),
            ("B", "Total", 3, "1.5"),
        ],
    )
    assert sheets_df.filter("id = 1").first().problem.startswith("ParseError")


def test_reads_all_rows_of_large_sheet(spark):
    workbook_bytes = workbook(
        {row_no: {"K": f"draw {row_no}"} for row_no in range(1, 5001)}, shared=False
    )
    cells_df = workbooks.explode_cells(
        workbooks.read_range(
            documents(spark, [workbook_bytes], "content binary"), "K:K"
        )
    )
    assert_same_rows(
        cells_df.select("row_no", "cell"),
        [(row_no, f"draw {row_no}") for row_no in range(2, 5001)],
    )


def test_accepts_only_well_formed_json_arrays(spark):
    bodies = [
        '[{"n": 1}, 7, {"n": "x"}, null]',
        "[]",
        '{"n": 1}',
        "[1] [2]",
        "[1]}",
        "[1,",
        "[{'n': 1}]",
        "null",
        "",
        None,
    ]
    split_df = json_text.split_array(documents(spark, bodies))
    assert_same_rows(split_df.filter("problem IS NULL").select("id"), [(0,), (1,)])
    assert_same_rows(
        json_text.read_records(split_df, "n int").select("record_no", "record.n"),
        [(1, 1), (2, None), (3, None), (4, None)],
    )


def test_explode_pairs_preserves_signs_and_exponents(spark):
    pairs_df = json_text.explode_pairs(
        documents(spark, ['{"a,b:c":-1e-2,bare:3,"d": 4,"e":5.,"e":6E+1x}'])
    )
    assert_same_rows(
        pairs_df, [(0, 1, "a,b:c", -0.01), (0, 2, "e", 5.0), (0, 3, "e", 60.0)]
    )
