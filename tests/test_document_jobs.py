"""Check the archive, workbook and HTML jobs against a plain Python reference that parses each document separately."""

import re
import unicodedata
from collections import Counter, defaultdict
from urllib.parse import urldefrag, urljoin

from oddsloom.functions.naming import clean_names
from oddsloom.plans import (
    collect,
    collect_sql,
    compare,
    compare_sql,
    document_steps,
    hand_entry,
    ingest,
    live,
)
from tests import plain_documents as plain
from tests.support import assert_same_rows, collect_rows, run_sql, read_input_rows


def test_archives(spark, data_dir):
    assert_same_rows(
        collect.forecast_from_parents(spark, data_dir),
        plain.archive_forecasts(data_dir),
    )


def test_archive_steps(spark, data_dir):
    records = [
        (file["file_id"], file["contest_id"], row_no, code, p_a)
        for file, rows in plain.toplines(data_dir)
        for row_no, (code, p_a) in enumerate(rows, 1)
    ]
    districts = [
        unit
        for unit in read_input_rows(data_dir, "contest_units")
        if unit["parent_code"]
    ]
    district_records = [
        (file_id, contest, row_no, unit["unit_code"], p_a)
        for file_id, contest, row_no, code, p_a in records
        for unit in districts
        if (unit["contest_id"], unit["parent_code"]) == (contest, code)
    ]
    assert_same_rows(ingest.topline_records(spark, data_dir), records)
    assert_same_rows(
        document_steps.topline_both_sides(spark, data_dir),
        [(*row, plain.complement_probability(row[-1])) for row in records],
    )
    assert_same_rows(
        document_steps.topline_with_districts(spark, data_dir),
        records + district_records,
    )


def test_streamed_archives_keep_latest_edition_per_contest(spark, data_dir):
    assert_same_rows(
        live.stream_source_refresh(spark, data_dir),
        plain.filter_latest_editions(plain.archive_forecasts(data_dir)),
    )


def test_workbooks(spark, data_dir):
    assert_same_rows(
        collect.forecast_from_workbook(spark, data_dir),
        plain.workbook_forecasts(data_dir),
    )
    cells = [
        (file["file_id"], file["contest_id"], row_no, column_ref, header, cell)
        for file, columns in plain.read_workbook_columns(data_dir)
        for column_ref, header, column in columns
        for row_no, cell in enumerate(column, 2)
    ]
    assert_same_rows(ingest.workbook_cells(spark, data_dir), cells)


def test_ranked_tables(spark, data_dir):
    assert_same_rows(
        collect.forecast_from_ranked_table(spark, data_dir),
        plain.ranked_forecasts(data_dir),
    )


def test_ranked_table_steps(spark, data_dir):
    pinned_rows, rows = (
        [
            ((page["fetch_id"], row["row_no"]), row)
            for page, page_rows in plain.parse_ranked_rows(data_dir, pinned)
            for row in page_rows
        ]
        for pinned in (True, False)
    )
    assert_same_rows(
        document_steps.ranked_unit_rows(spark, data_dir),
        [(*key, *row["texts"]) for key, row in pinned_rows],
    )
    assert_same_rows(
        document_steps.ranked_filled_totals(spark, data_dir),
        [(*key, row["chance"], row["stated"], row["total"]) for key, row in rows],
    )
    assert_same_rows(
        document_steps.ranked_favourites(spark, data_dir),
        [(*key, row["total"], row["rises"]) for key, row in rows],
    )


def test_script_bundles(spark, data_dir):
    assert_same_rows(
        collect.forecast_from_script(spark, data_dir), plain.script_forecasts(data_dir)
    )
    pages = [
        page
        for page in read_input_rows(data_dir, "site_pages")
        if page["kind"] == "script"
    ]
    urls = [
        (
            page["fetch_id"],
            page["crawl_id"],
            plain.get_main_script_url(page, plain.ParsedPage(page["body"] or "")),
        )
        for page in pages
    ]
    assert_same_rows(document_steps.main_script_urls(spark, data_dir), urls)


def test_linked_sheets(spark, data_dir):
    assert_same_rows(
        collect.forecast_from_linked_csv(spark, data_dir),
        plain.linked_forecasts(data_dir),
    )
    links = [
        (page["fetch_id"], page["crawl_id"], href)
        for page in read_input_rows(data_dir, "site_pages")
        if page["kind"] == "linked"
        for href in {
            href
            for href in plain.ParsedPage(page["body"] or "").links
            if href and "20Odds" in href
        }
        or [None]
    ]
    assert_same_rows(document_steps.odds_links(spark, data_dir), links)


def test_table_rows(spark, data_dir):
    rows = [
        (page["fetch_id"], table_no, row_no, cells)
        for page, parsed in plain.entry_pages(data_dir)
        for table_no, table in enumerate(parsed.tables, 1)
        for row_no, cells in enumerate(table, 1)
    ]
    assert_same_rows(ingest.html_table_rows(spark, data_dir), rows)
    name_cells = [
        (*key, *((cells + [None] * 8)[index] for index in (1, 7)))
        for *key, cells in rows
    ]
    assert_same_rows(document_steps.table_name_cells(spark, data_dir), name_cells)


def test_scripts(spark, data_dir):
    expected = [
        (
            page["fetch_id"],
            script_no,
            markup,
            src,
            bool(re.search(r"main\..*\.js", markup)),
        )
        for page, parsed in plain.entry_pages(data_dir)
        for script_no, (markup, src) in enumerate(parsed.scripts, 1)
    ]
    actual = collect_rows(ingest.html_scripts(spark, data_dir))
    assert_same_rows(
        [
            (*row[:2], re.sub(r"(?i)</script\s*>$", "", row[2]), *row[3:])
            for row in actual
        ],
        expected,
    )


def test_links_and_text(spark, data_dir):
    pages = {
        page["page_id"]: page["html"] for page in read_input_rows(data_dir, "pages")
    }
    links = [
        (page_id, *link)
        for page_id, body in pages.items()
        for link in enumerate(plain.ParsedPage(body or "").links, 1)
    ]
    assert_same_rows(ingest.html_links(spark, data_dir), links)
    assert_same_rows(
        ingest.html_text(spark, data_dir),
        [
            (page_id, body and plain.ParsedPage(body).text)
            for page_id, body in pages.items()
        ],
    )


def test_follow_links(spark, data_dir):
    latest_fetches = plain.get_latest_fetches(data_dir)
    expected = []
    for page, parsed in plain.entry_pages(data_dir):
        url_counts = Counter(
            urldefrag(urljoin(page["url"], href)).url.replace("/./", "/")
            for href in parsed.links
            if href is not None
        )
        for url, count in url_counts.items():
            target = latest_fetches.get((page["crawl_id"], url))
            expected.append(
                (
                    page["fetch_id"],
                    url,
                    count,
                    target and target["fetch_id"],
                    target and len(target["body"]),
                )
            )
    assert_same_rows(ingest.follow_links(spark, data_dir), expected)


def test_export_column_names(spark, data_dir):
    expected = [
        (file["file_id"], column_no, header or None, name)
        for file in read_input_rows(data_dir, "text_files")
        if file["kind"] == "export"
        for headers in plain.parse_csv_rows(file["body"] or "")[:1]
        for column_no, (header, name) in enumerate(
            zip(headers, clean_names(headers)), 1
        )
    ]
    assert_same_rows(ingest.export_column_names(spark, data_dir), expected)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_name_suggestions(spark, data_dir):
    def normalize_name(name):
        return unicodedata.normalize("NFC", name).lower().strip()

    known_units = defaultdict(dict)
    for unit in read_input_rows(data_dir, "contest_units"):
        known_units[unit["contest_id"]][unit["unit_name"]] = unit["unit_code"]
    feeds = {"filed": "filed_forecasts", "history": "forecast_history"}
    name_counts = Counter(
        (feed, row["contest_id"], row["unit_name"])
        for feed, name in feeds.items()
        for row in read_input_rows(data_dir, name)
    )
    expected = []
    for (feed, contest, name), count in name_counts.items():
        if name is not None and name not in known_units[contest]:
            candidates = sorted(
                (
                    edit_distance(normalize_name(name), normalize_name(known_name)),
                    code,
                    known_name,
                )
                for known_name, code in known_units[contest].items()
            )
            expected.append(
                (
                    feed,
                    contest,
                    name,
                    count,
                    *(
                        candidates[0][::-1]
                        if candidates and candidates[0][0] <= 2
                        else [None] * 3
                    ),
                )
            )
    assert_same_rows(hand_entry.unmatched_name_suggestions(spark, data_dir), expected)


def test_collection_run_end_to_end(spark, data_dir, tmp_path):
    def query_rows(statement):
        return collect_rows(run_sql(data_dir, statement))

    feeds = [
        read(data_dir)
        for read in (
            plain.archive_forecasts,
            plain.workbook_forecasts,
            plain.ranked_forecasts,
            plain.script_forecasts,
            plain.linked_forecasts,
        )
    ]
    feeds += map(
        query_rows,
        (
            collect_sql.FORECAST_FROM_MARKET,
            collect_sql.FORECAST_FROM_CODED,
            collect_sql.FORECAST_FROM_NESTED,
            compare_sql.STORE_FILED_FORECASTS,
        ),
    )
    forecasts = [row for feed in feeds for row in plain.filter_latest_editions(feed)]
    forecasts += query_rows(collect_sql.FORECAST_FROM_HISTORY) + query_rows(
        collect_sql.FORECAST_FROM_LOG
    )
    probabilities_by_key = defaultdict(list)
    for source, contest, *_, name, code, _, p_a in forecasts:
        probabilities_by_key[contest, source, name, code] += (
            [] if p_a is None else [p_a]
        )
    weights = {
        (unit["contest_id"], unit["unit_name"], unit["unit_code"]): unit["weight"]
        for unit in read_input_rows(data_dir, "contest_units")
    }
    expected = []
    for (contest, source, name, code), values in probabilities_by_key.items():
        has_conflict = any(
            repr(x) != repr(y) and not abs(x - y) <= 1e-9
            for x in values
            for y in values
        )
        expected.append(
            (
                contest,
                source,
                name,
                code,
                weights.get((contest, name, code)),
                values[0] if values and not has_conflict else None,
                has_conflict,
            )
        )
    assert_same_rows(
        compare.refresh_and_compare(spark, data_dir, str(tmp_path)), expected
    )
