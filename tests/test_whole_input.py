"""Test that documents are parsed in full and skipped or malformed data is reported. All documents are synthetic."""

import datetime as dt

import pytest

from oddsloom.plans import compare, document_steps, ingest
from oddsloom.plans.publishers import PINNED_RANKED, PINNED_SCRIPT, RANKED, SCRIPT
from oddsloom.sources.store import StoredTable, get_error_report_table
from tests.support import assert_same_rows, collect_rows, table, utc

NOON = utc(2025, 10, 4, 12)
CSV_HEADER = "source,unit_name,unit_code,p_b,p_a\n"


def write_input_files(spark, folder, kind, bodies):
    rows = [
        (file_id, 1, kind, f"{file_id}", NOON, body)
        for file_id, body in enumerate(bodies)
    ]
    table(spark, "text_files", rows).write.parquet(f"{folder}/text_files.parquet")
    return str(folder)


def run_publisher_adapter(spark, publisher, pages):
    """Run a publisher's adapter on the pages and return the non-null probability count and the reported errors."""
    adapter = publisher.adapter
    units_df = table(spark, "contest_units", [])
    decoded_df = adapter.decode(table(spark, "site_pages", pages))
    n_probabilities = (
        adapter.chances(decoded_df, units_df).filter("p_a IS NOT NULL").count()
    )
    return n_probabilities, [
        row.problem for row in adapter.problems(decoded_df).collect()
    ]


def test_long_table_is_fully_parsed_or_truncation_is_reported(spark):
    rows_html = "".join(
        f"<tr><td>{rank}<td colspan=6>Unit {rank}<td>60%<td>{rank + 1}"
        for rank in range(1, 71)
    )
    pages = [
        (
            1,
            1,
            1,
            "ranked",
            "u",
            NOON,
            f"<table><tr><th>Title<tr><th>No{rows_html}<tr><td colspan=9>Rounded to 1 place",
        )
    ]
    assert run_publisher_adapter(spark, RANKED, pages) == (70, [])
    assert run_publisher_adapter(spark, PINNED_RANKED, pages) == (
        56,
        ["units left out: not in rows 3 to 58"],
    )


def test_long_script_object_is_fully_parsed_or_truncation_is_reported(spark):
    json_entries = ",".join(f'"Unit}} {i}":50.5' for i in range(600))
    pages = [
        (
            1,
            1,
            1,
            "script",
            "https://s.example/",
            NOON,
            '<script src="/static/js/main.1.js"></script>',
        ),
        (
            2,
            1,
            1,
            "asset",
            "https://s.example/static/js/main.1.js",
            NOON,
            f'f(`{{{json_entries}}}`)}};g({{"old":1}})}}',
        ),
    ]
    assert run_publisher_adapter(spark, SCRIPT, pages) == (600, [])
    assert run_publisher_adapter(spark, PINNED_SCRIPT, pages) == (
        0,
        ["units left out: past character 5000"],
    )


def test_large_colspan_is_expanded_and_oversized_colspan_is_reported(spark, tmp_path):
    colspans = {1: 1500, 2: 200_000, 3: 10**30}
    pages = [
        (fetch_id, 1, 1, "ranked", "u", NOON, f"<table><td colspan={span}>x")
        for fetch_id, span in colspans.items()
    ]
    table(spark, "site_pages", pages).write.parquet(f"{tmp_path}/site_pages.parquet")
    rows_df = ingest.html_table_rows(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        rows_df.selectExpr("fetch_id", "size(cells)"), [(1, 1500), (2, 200_000)]
    )
    errors_df = get_error_report_table(spark, str(tmp_path), "html_tables").read()
    assert collect_rows(errors_df) == [(3, "column spans too large to expand")]


def test_json_array_with_trailing_text_is_rejected_and_reported(spark, tmp_path):
    json_array = '[{"date":"2025-09-03"}]'
    suffixes = [
        ',"x":1',
        ',"whole":true} junk',
        f",{json_array}",
        ',["whole","x"]]',
        "]",
        ",",
        " x",
    ]
    bodies = [
        f" {json_array}\n",
        "[]",
        f'[1],"elements":{json_array}',
        "null",
        "",
        *(json_array + suffix for suffix in suffixes),
    ]
    records_df = ingest.nested_json_records(
        spark, write_input_files(spark, tmp_path, "nested", bodies), str(tmp_path)
    )
    assert collect_rows(records_df.select("file_id", "forecast_date")) == [
        (0, dt.date(2025, 9, 3))
    ]
    errors_df = (
        get_error_report_table(spark, str(tmp_path), "nested")
        .read()
        .select("edition_id", "problem")
    )
    assert_same_rows(
        errors_df,
        [
            (edition_id, "not a whole JSON array")
            for edition_id in range(2, len(bodies))
        ],
    )


def test_trailing_newline_does_not_add_empty_line(spark, tmp_path):
    folder = write_input_files(
        spark, tmp_path, "export", ["a\n", "", None, "\n", "a\r\n\r\nb", "a\n\n"]
    )
    assert_same_rows(
        document_steps.text_file_lines(spark, folder).drop("kind"),
        [
            (0, 1, "a"),
            (3, 1, ""),
            (4, 1, "a"),
            (4, 2, ""),
            (4, 3, "b"),
            (5, 1, "a"),
            (5, 2, ""),
        ],
    )


def test_column_types_are_inferred_per_export(spark, tmp_path):
    bodies = [
        'isOn,Win %,,Day\nTRUE,1e-2,007,2025-09-03\n\nfalse,NA,"a\nb"',
        "isOn\n1",
        "only,header",
        None,
    ]
    cells_df = ingest.export_cells(
        spark, write_input_files(spark, tmp_path, "export", bodies)
    )
    assert_same_rows(
        cells_df.drop("contest_id"),
        [
            (0, 1, 1, "is_on", "boolean", True, None, None, None),
            (0, 1, 2, "win_percent", "double", None, 0.01, None, None),
            (0, 1, 3, "x", "string", None, None, None, "007"),
            (0, 1, 4, "day", "date", None, None, dt.date(2025, 9, 3), None),
            (0, 2, 1, "is_on", "boolean", False, None, None, None),
            (0, 2, 2, "win_percent", "double", None, None, None, None),
            (0, 2, 3, "x", "string", None, None, None, "a\nb"),
            (0, 2, 4, "day", "date", None, None, None, None),
            (1, 1, 1, "is_on", "double", None, 1.0, None, None),
        ],
    )


def test_export_cells_preserve_non_null_value_counts(spark, data_dir):
    value_expr = "coalesce(string(boolean_value), string(double_value), string(date_value), string_value)"
    cells_df = ingest.export_cells(spark, data_dir).selectExpr(
        "*", f"int({value_expr} IS NOT NULL) AS n"
    )
    group_cols = ["file_id", "column_no", "column_type"]
    inferred_types_df = ingest.export_column_types(spark, data_dir).filter(
        "n_values + n_missing > 0"
    )
    assert_same_rows(
        cells_df.groupBy(group_cols).sum("n"),
        inferred_types_df.select(*group_cols, "n_values"),
    )


@pytest.mark.parametrize(
    "in_collection", [True, False], ids=["forecast folder", "folder of its own"]
)
def test_csv_files_get_contest_from_partition_folder_and_invalid_input_is_rejected(
    spark, odd_dir, tmp_path, in_collection
):
    files = {
        "contest_id=1/owl.csv": f"{CSV_HEADER}Night Owl,Velmor,VL,tbd,0.7\n,Velmor,VL,0,1\nNight Owl,,,0,1\n",
        "contest_id=1/stray.csv": "a,b\n1,2\n",
        "contest_id=1/blank.csv": "\n",
        "homeless.csv": f"{CSV_HEADER}Lost,Velmor,VL,0.5,0.5\n",
    }
    (tmp_path / "forecasts" / "contest_id=1").mkdir(parents=True)
    for relative_path, body in files.items():
        (tmp_path / "forecasts" / relative_path).write_text(body)
    if in_collection:
        cells_df = compare.compare_folder(spark, odd_dir, str(tmp_path))
    else:
        cells_df = compare.publish_dropped_forecasts(
            spark, odd_dir, str(tmp_path), f"{tmp_path}/forecasts"
        )
        cells_df = cells_df.filter("file_id IS NOT NULL").drop("file_id")
    assert collect_rows(cells_df) == [(1, "Night Owl", "Velmor", "VL", 2, 0.7, False)]

    matrix_name, report_name = (
        ("comparison_matrix", "forecast_folder")
        if in_collection
        else ("dropped_matrix", "dropped_files")
    )
    published_df = StoredTable(spark, f"{tmp_path}/{matrix_name}").read()
    assert collect_rows(
        published_df.filter("night_owl > 0 OR weight IS NULL").select(
            "unit_code", "night_owl"
        )
    ) == [("VL", 0.7)]
    errors_df = get_error_report_table(spark, str(tmp_path), report_name).read()
    assert_same_rows(
        errors_df.selectExpr("split_part(file_path, '/', -1)", "row_no", "problem"),
        [
            ("owl.csv", 1, "not a number: p_b is tbd"),
            ("owl.csv", 2, "no source"),
            ("owl.csv", 3, "no unit"),
            (
                "stray.csv",
                None,
                "missing columns: source, unit_name, unit_code, p_b, p_a",
            ),
            ("blank.csv", None, "no header"),
            ("homeless.csv", None, "no contest"),
        ],
    )
