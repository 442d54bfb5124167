"""Check that reading archive members and worksheets in chunks preserves the rows and keeps memory bounded."""

import random
import tracemalloc
import zipfile
from functools import partial
from io import BytesIO

import pytest

from oddsloom.plans.publishers import ARCHIVE, WORKBOOK
from oddsloom.sources import archives, csv_text, workbooks
from tests.containers import workbook, workbook_from_xml, make_zip
from tests.support import assert_same_rows, get_physical_plan, table, utc
from tests.test_csv_files import (
    STRING_SCHEMA,
    generate_edge_case_csv,
    parse_reference_rows,
)
from tests.test_sources import documents

UNITS = [
    (1, "VL", "Velmor", None, 2),
    (1, "VL-1", "VL-1", "VL", 1),
    (1, "CQ", "Crown Quarter", None, 3),
]


def landed(spark, kind, *contents):
    rows = [
        (file_id, 1, kind, "landed", utc(2025, 9, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return table(spark, "packed_files", rows)


def long_archive(n_rows):
    return make_zip({"m.csv": "a,b\n" + "some text,0.5\n" * (5 * n_rows)})


def long_workbook(n_rows):
    return workbook_from_xml(
        '<row><c t="inlineStr"><is><t>Amber</t></is></c></row>' * n_rows
    )


def long_note(number):
    return f"{number} {'and so on ' * 40}end"


def make_shared_strings_workbook(indices):
    """Build a workbook with one row per index, each referencing the shared string at that index."""
    rows = "".join(f'<row><c t="s"><v>{index}</v></c></row>' for index in indices)
    return workbook_from_xml(
        rows,
        "".join(f"<si><t>{long_note(index)}</t></si>" for index in range(len(indices))),
    )


def measure_peak_memory(content, read):
    tracemalloc.start()
    assert not any(
        "problem" in chunk for chunk in archives.read_archive_chunks(content, read)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak_bytes


@pytest.mark.parametrize(
    ("build", "read"),
    [
        (long_archive, partial(archives.csv_pieces, member="m.csv")),
        (long_workbook, partial(workbooks.sheet_bands, columns=range(1, 57))),
    ],
    ids=["archive", "workbook"],
)
def test_memory_is_bounded_as_member_grows(build, read):
    assert measure_peak_memory(build(50_000), read) < 1.2 * measure_peak_memory(
        build(5000), read
    )


def test_memory_is_bounded_as_shared_strings_grow():
    read = partial(workbooks.sheet_bands, columns=range(1, 57))
    assert measure_peak_memory(
        make_shared_strings_workbook(range(80_000)), read
    ) < 1.2 * measure_peak_memory(make_shared_strings_workbook(range(20_000)), read)


def test_shared_strings_resolve_in_any_order_and_missing_index_reports_error():
    indices = random.Random(2).sample(range(20_000), 20_000)
    read = partial(workbooks.sheet_bands, columns=range(1, 2))
    [chunk] = archives.read_archive_chunks(make_shared_strings_workbook(indices), read)
    assert chunk["columns"] == [
        ("A", long_note(indices[0]), list(map(long_note, indices[1:])))
    ]
    [error_chunk] = archives.read_archive_chunks(
        make_shared_strings_workbook([0, 2]), read
    )
    assert error_chunk["problem"].startswith("IndexError")


@pytest.mark.parametrize("piece_chars", [1, 50])
def test_csv_chunks_end_on_record_boundaries_for_any_chunk_size(spark, piece_chars):
    texts = [generate_edge_case_csv(seed) for seed in range(4)] + ["a,b", "a,b\n\n\n"]
    files = documents(
        spark, [make_zip({"m.csv": text}) for text in texts], "content binary"
    )
    parsed_df = csv_text.read_typed(
        archives.read_csv_member(files, "m.csv", piece_chars), STRING_SCHEMA
    )
    expected = [
        (file_id, *row)
        for file_id, text in enumerate(texts)
        for row in parse_reference_rows(text)
    ]
    assert_same_rows(parsed_df.select("id", "row_no", *STRING_SCHEMA), expected)


def test_sheet_chunks_preserve_blank_rows_and_row_numbers(spark):
    rng = random.Random(1)
    rows = {1: {"K": "One", "M": "Two"}}
    rows |= {
        row_no: {rng.choice("KLM"): f"r{row_no}"} for row_no in (2, 3, 4, 5, 17, 19)
    }
    out_of_order_workbook = workbook({1: {"K": "One"}, 3: {"K": "x"}, 2: {"K": "y"}})
    chunks_df = workbooks.read_range(
        documents(spark, [workbook(rows), out_of_order_workbook], "content binary"),
        "K:M",
        band_cells=9,
    )
    expected = [
        (ref, row_no, rows.get(row_no, {}).get(ref))
        for ref in "KM"
        for row_no in range(2, 20)
    ]
    assert_same_rows(
        workbooks.explode_cells(chunks_df).select("column_ref", "row_no", "cell"),
        expected,
    )
    chunk_counts = chunks_df.groupBy("id", "problem").count()
    assert_same_rows(
        chunk_counts, [(0, None, 6), (1, "ValueError: row 2 comes after row 3", 1)]
    )


def test_large_archive_is_one_edition_and_trailing_corruption_rejects_entire_file(
    spark,
):
    adapter = ARCHIVE.adapter
    lines = "VL,0.25\n" * 30_000 + "??,0.5\n"
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(adapter.member, f"state,projected_win_prob\n{lines}")
    # Corrupt the last record of the second archive in a way that only the checksum can detect.
    contents = (
        buffer.getvalue(),
        buffer.getvalue().replace(b"??,0.5", b"??,0.6"),
        make_zip({adapter.member: lines}),
    )
    decoded = adapter.decode(landed(spark, "archive", *contents))
    forecasts = adapter.forecasts(decoded, table(spark, "contest_units", UNITS))
    assert_same_rows(
        forecasts.groupBy("edition_id", "unit_name", "p_a").count(),
        [
            (0, "Velmor", 0.25, 30_000),
            (0, "VL-1", 0.25, 30_000),
            (0, None, 0.5, 1),
            (0, "Crown Quarter", None, 1),
        ],
    )
    assert not any(
        "collect_list" in node and "p_a" in node
        for node in get_physical_plan(forecasts).splitlines()
    )
    errors = adapter.problems(decoded).selectExpr(
        "edition_id", "split_part(problem, ':', 1)"
    )
    assert_same_rows(errors, [(1, "BadZipFile"), (2, "missing columns")])


def test_win_probability_aggregates_draws_across_all_chunks(spark):
    draws = {
        row_no: {"K": "Amber" if row_no < 1002 else "Birch"}
        for row_no in range(2, 4002)
    }
    decoded = WORKBOOK.adapter.decode(
        landed(spark, "workbook", workbook({1: {"K": "Velmor"}} | draws))
    )
    forecasts = WORKBOOK.adapter.forecasts(
        decoded, table(spark, "contest_units", UNITS[:1])
    )
    assert decoded.count() == 4
    assert_same_rows(forecasts.select("unit_code", "p_b", "p_a"), [("VL", 0.75, 0.25)])
