"""Unit tests for column expressions, using hand-picked inputs."""

import datetime as dt
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, size, timestamp_micros

from oddsloom.functions import markup, numbers, text, times, urls
from oddsloom.functions.naming import clean_names, snake_case
from oddsloom.sources.tables import literal_table
from tests.support import apply_column_function, collect_rows, utc


def assert_maps_values(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_first_number(spark, any_mode):
    cases = {
        ">99.9%": 99.9,
        "<.5%": 0.5,
        "$1,234.5": 1234.5,
        "-3 pts": -3,
        "+12": 12,
        "12 of 30": 12,
        "2e-4": 0.0002,
    }
    assert_maps_values(
        spark, numbers.first_number, {**cases, "n/a": None, "": None, None: None}
    )


def test_digits_as_number(spark, any_mode):
    assert_maps_values(
        spark,
        numbers.digits_as_number,
        {"25}')}": 25, "1e-5": 15, "-4.5": 4.5, "1.2.3": None, "null": None, ".": None},
    )


def test_decimal_and_integer_parsing_is_stricter_than_cast(spark, any_mode):
    assert_maps_values(
        spark,
        numbers.parse_decimal,
        {
            "-1.5E2": -150,
            "+.5": 0.5,
            "5.": 5,
            **dict.fromkeys(["NaN", "inf", "1d", "0x1p3", "1\n"]),
        },
    )
    assert_maps_values(
        spark,
        numbers.parse_integer,
        {"0": 0, "-12": -12, **dict.fromkeys(["1.0", "01", "yes", "99999999999"])},
    )


def test_timestamps_are_parsed_as_utc(spark, any_mode):
    valid = ["09:05:01 3 Sep 2025", "09:05:01 03 SEP 2025", " 09:05:01  3 sep 2025 "]
    invalid = [
        "24:00:00 3 Sep 2025",
        "09:05:60 3 Sep 2025",
        "09:05:01 29 Feb 2025",
        "09:05:01 3 Sept 2025",
        "2025-09-03 09:05:01",
        None,
    ]
    assert_maps_values(
        spark,
        times.parse_stamp,
        {**dict.fromkeys(valid, utc(2025, 9, 3, 9, 5, 1)), **dict.fromkeys(invalid)},
    )


def test_parse_date(spark, any_mode):
    valid = ["2025-09-03", "2025-9-3", "20250903"]
    invalid = [
        "2025-09-31",
        "2025-09",
        "2025",
        "2025-09-03T10",
        "250903",
        "soon",
    ]
    assert_maps_values(
        spark,
        times.parse_date,
        {**dict.fromkeys(valid, dt.date(2025, 9, 3)), **dict.fromkeys(invalid)},
    )


def test_days_and_seconds_are_rounded_down(spark):
    days = {
        utc(2025, 9, 3, 23, 59, 59): dt.date(2025, 9, 3),
        utc(1969, 12, 31, 23): dt.date(1969, 12, 31),
    }
    assert_maps_values(spark, times.utc_day, days, "timestamp")
    seconds = {
        utc(1970, 1, 1, 0, 0, 1, 900_000): 1,
        utc(1969, 12, 31, 23, 59, 59, 900_000): -1,
    }
    assert_maps_values(
        spark,
        lambda end: times.seconds_between(timestamp_micros(lit(0)), end),
        seconds,
        "timestamp",
    )


def test_replacements_apply_in_order_and_match_strings_literally(spark):
    rules = [("a.", "$1"), (re.compile(r"\$(\d)"), "<$1>")]
    assert_maps_values(
        spark,
        lambda value: text.apply_replacements(value, rules),
        {"a. ab a.": "<1> ab <1>", None: None},
    )


def test_recode_replaces_exact_matches_only(spark):
    assert_maps_values(
        spark,
        lambda value: text.recode(value, {"V1": "VL-1"}),
        {"V1": "VL-1", "V11": "V11", "v1": "v1", None: None},
    )


def test_classify_returns_first_matching_label(spark):
    labels = [("Birch", "b"), (re.compile("Am+ber"), "a")]
    assert_maps_values(
        spark,
        lambda value: text.classify(value, labels),
        {"Amber-Birch": "b", "Ammber": "a", "amber": None, None: None},
    )


def test_trim_strips_unicode_whitespace(spark):
    assert_maps_values(
        spark, text.trim_white_space, {"\t\xa0 a b\u3000\n": "a b", " ": ""}
    )


def test_name_sort_order(spark):
    names = ["van Orlet", "Vastrel", "VELMOR", "Velmor", "VL-1", "Élsmarra", None]
    df = literal_table(spark, [(name,) for name in reversed(names)], "name string")
    assert [
        name for (name,) in collect_rows(df.orderBy(*text.name_sort_keys("name")))
    ] == names


@pytest.mark.parametrize(
    ("label", "name"),
    [
        ("QZRIndex", "qzr_index"),
        ("isTossUp", "is_toss_up"),
        ("2021 margin", "x2021_margin"),
        ("Editor's résumé", "editors_resume"),
        ("Win %", "win_percent"),
        ("# polls", "number_polls"),
        ("Brindle & Voss", "brindle_voss"),
        ("__", "x"),
        (None, "x"),
    ],
)
def test_snake_case(label, name):
    assert snake_case(label) == name


def test_duplicate_name_gets_first_unused_suffix():
    assert clean_names(["a", "a_3", "A", "a", "a_2", "", None]) == [
        "a",
        "a_3",
        "a_2",
        "a_4",
        "a_2_2",
        "x",
        "x_2",
    ]


@given(st.lists(st.text(max_size=5) | st.sampled_from(["a", "a_2", "A 2"])))
def test_clean_names_are_unique_snake_case_identifiers(labels):
    names = clean_names(labels)
    assert len(set(names)) == len(labels)
    assert all(re.fullmatch("[a-z][a-z0-9_]*", name) for name in names)


def test_resolve_url_matches_rfc_3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y",
        "#s": "http://a/b/c/d;p?q",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../g": "http://a/b/g",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    unnormalized_cases = {
        "?": "http://a/b/c/d;p?",
        "x//y/../z": "http://a/b/c/x//z",
        "x//../z": "http://a/b/c/x/z",
        "HTTP://A/%7e/../%7E": "HTTP://A/%7E",
    }
    assert_maps_values(
        spark,
        lambda link: urls.resolve_url(lit("http://a/b/c/d;p?q#f"), link),
        {**cases, **unnormalized_cases},
    )
    assert_maps_values(
        spark,
        lambda link: urls.resolve_url(lit("http://a"), link),
        {"g": "http://a/g", "": "http://a"},
    )


def test_page_text_handles_malformed_html(spark):
    cases = {
        'a<b title="x > y">b<a href="cut': "ab",
        "a<!-- never closed <b>": "a",
        f"&#{'9' * 5000};&amp;": "\ufffd&",
        "a<!-->b<?xml ?>c</>d": "abcd",
        "a<script>b &amp; </scripts>": "ab &amp; </scripts>",
        "<scripted>&lt;b&gt; it's <i x=it's>fine <": "<b> it's fine <",
    }
    assert_maps_values(spark, markup.page_text, cases)


def test_attribute_values(spark):
    cases = {
        '<a href="?a=1&copy=2&amp;b=&#65;&lt">': ["?a=1&copy=2&b=A<"],
        "<a hreflang=en href><a/href='x'>": ["", "x"],
        '<img alt="<a href=no>"><a href="cut': [],
    }
    assert_maps_values(
        spark,
        lambda page: markup.extract_attribute_values(
            markup.extract_anchor_tags(page), "href"
        ),
        cases,
    )


def test_tables_with_colspans_missing_cells_and_nesting(spark):
    cases = {
        "<table><td colspan='2'>a<td colspan=0>b<tr><th data-colspan=3></table>": [
            [["a", "a", "b"], ["", None, None]]
        ],
        "<table><tr><td>a<table><tr><td>b</table>c<td>d<tr><td>e</td>stray</table>": [
            [["abc", "d"], ["e", None]],
            [["b"]],
        ],
        "<tr><td>no table</table>": [],
    }
    assert_maps_values(spark, markup.page_tables, cases)


def test_pathological_html_parses_in_linear_time_without_stack_overflow(spark):
    pages = [
        fragment * 200_000
        for fragment in ("<a ", "<script>x<", "<!-- -", "<p a='b' ", "<", "<a href=x>")
    ]
    assert apply_column_function(
        spark, lambda page: size(markup.extract_anchor_tags(page)), pages
    ) == [0, 0, 0, 0, 0, 200_000]
    assert apply_column_function(
        spark, lambda page: length(markup.page_text(page)), pages
    ) == [0, 1_999_992, 0, 0, 200_000, 0]
