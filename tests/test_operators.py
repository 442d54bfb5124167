"""Test the generic operators on small inputs whose results can be verified by hand or with a Python loop."""

import random
from itertools import accumulate

import pytest

from oddsloom import runtime
from oddsloom.operators import comparison, reshape
from oddsloom.operators.conditioning import condition_on_calls
from oddsloom.operators.draws import pack_with_repeats, unpack_draws
from oddsloom.operators.sequences import split_hot_keys, join_as_of, scan_in_order
from oddsloom.operators.vectors import sum_vectors
from oddsloom.plans import collect, compare, table_steps
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import DRAWS, MARKET, RANKED
from oddsloom.sources.tables import literal_table
from tests.support import assert_same_rows, get_physical_plan, table, utc

TWO_UNITS = [(1, "X-1", "X-1", None, 3), (1, "Y", "Y", None, 2)]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("window_rows", [8, 35, 1000])
def test_chunked_scan_matches_single_pass_for_any_chunk_size(
    spark, window_rows, descending
):
    rng = random.Random(window_rows)
    rows = [
        (
            rng.choice(["p", "p", "q", None, None]),
            position,
            rng.choice([None, None, 1, 2, 3]),
        )
        for position in rng.sample(range(-150, 150), 120)
    ]
    expected = []
    for key in ("p", "q", None):
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: row[1],
            reverse=descending,
        )
        forward_filled = accumulate(
            (row[2] for row in key_rows), lambda previous, value: value or previous
        )
        expected += [
            (*row, previous, total)
            for row, previous, total in zip(
                key_rows,
                [None, *forward_filled],
                accumulate(row[1] for row in key_rows),
            )
        ]
    scanned_df = scan_in_order(
        literal_table(spark, rows, "key string, at bigint, value int"),
        ["key"],
        ["~at" if descending else "at"],
        previous={"before": "value"},
        totals={"total": "at"},
        window_rows=window_rows,
    )
    assert_same_rows(scanned_df, expected)


@pytest.mark.parametrize("spacing", [1, 10**8])
def test_hot_key_is_split_into_bounded_chunks_for_any_id_spacing(spark, spacing):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", f"id * {spacing} AS at"
    )
    chunk_counts = (
        split_hot_keys(skewed_df, ["key"], ["at"], window_rows=1000)
        .groupBy("key", "_chunk")
        .count()
        .collect()
    )
    assert (
        sum(size for *_, size in chunk_counts) == 30_000
        and max(size for *_, size in chunk_counts) <= 1000
    )
    assert sum(key == -1 for key, *_ in chunk_counts) == 20
    assert {chunk for key, chunk, _ in chunk_counts if key != -1} == {None}


def test_scan_without_hot_keys_uses_one_shuffle_and_one_window(spark):
    scanned_df = scan_in_order(
        spark.range(100).selectExpr("id % 7 AS key", "id"),
        ["key"],
        ["id"],
        totals={"total": "id"},
    )
    assert (
        get_physical_plan(scanned_df).count("Exchange")
        == get_physical_plan(scanned_df).count("Window ")
        == 1
    )


def test_as_of_join_has_unbounded_lookback_and_no_lookahead(spark):
    events_df = literal_table(
        spark,
        [(1, utc(2020, 1, 1), 0.1), (1, utc(2025, 1, 1, 12), None)],
        "key int, at timestamp, value double",
    )
    probes = [
        (1, utc(2019, 1, 1)),
        (1, utc(2025, 1, 1, 11, 59, 59)),
        (1, utc(2025, 1, 1, 12)),
        (2, utc(2026, 1, 1)),
    ]
    expected_events = [
        (None, None),
        (utc(2020, 1, 1), 0.1),
        (utc(2025, 1, 1, 12), None),
        (None, None),
    ]
    joined_df = join_as_of(
        literal_table(spark, probes * 2, "key int, asked timestamp"),
        events_df,
        ["key"],
        "asked",
        "at",
    )
    assert_same_rows(
        joined_df, [probe + event for probe, event in zip(probes, expected_events)] * 2
    )


def test_sums_vectors_of_different_lengths(spark):
    df = literal_table(
        spark,
        [(1, [1]), (1, [1, 2, 3]), (1, []), (2, [5])] * 4,
        "key int, terms array<bigint>",
    )
    assert_same_rows(
        sum_vectors(df.repartition(5), ["key"], "terms"), [(1, [8, 8, 12]), (2, [20])]
    )


def test_unpivot_and_pivot_round_trip(spark):
    wide_df = literal_table(
        spark, [(1, 0.25, None), (None, None, None)], "key int, a double, b double"
    )
    long_df = reshape.unpivot_non_key_columns(wide_df, ["key"], "side", "chance")
    assert long_df.count() == 4
    assert_same_rows(
        reshape.pivot_unique(long_df, ["key"], "side", "chance", {"a": "a", "b": "b"}),
        wide_df,
    )
    with pytest.raises(Exception, match="Several rows have the same key"):
        reshape.pivot_unique(
            long_df.union(long_df), ["key"], "side", "chance", {"a": "a"}
        ).collect()


def test_too_many_pivot_labels_raises_instead_of_truncating(spark, settings):
    settings({"spark.sql.pivotMaxValues": "3"})
    assert reshape.collect_distinct_labels(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3"):
        reshape.collect_distinct_labels(spark.range(4), "id")


def test_matrix_keeps_unmatched_labels_and_units_without_forecasts(spark):
    forecasts = [
        ("B", "X-1", "X-1", 0.5),
        ("B", "X-1", "X-1", 0.5),
        ("b", "X-1", "X-1", 0.1),
        ("b", "X-1", "X-1", 0.2),
        ("b", "Z", None, 7.0),
    ]
    forecasts_df = literal_table(
        spark,
        [(1, *row) for row in forecasts],
        "contest_id bigint, source string, unit_name string, unit_code string, p_a double",
    )
    matrix_df = comparison.build_comparison_matrix(
        forecasts_df, table(spark, "contest_units", TWO_UNITS)
    )
    assert matrix_df.columns[4:] == ["b", "b_2"]
    assert_same_rows(
        matrix_df,
        [
            (1, "X-1", "X-1", 3, 0.5, None),
            (1, "Y", "Y", 2, None, None),
            (1, "Z", None, None, None, 7.0),
        ],
    )


def test_preview_matrix_has_only_sources_present_in_data(spark, odd_dir):
    expected_columns = "x2021_map coded kestrel_odds na qzr_desk rostvik_lab weight_2 wrenfield wrenfield_2"
    preview_df = table_steps.matrix_of_found_sources(spark, odd_dir)
    assert preview_df.columns[4:] == expected_columns.split()
    assert_same_rows(
        preview_df, compare.publish_matrix(spark, odd_dir).select(preview_df.columns)
    )


def test_minor_contract_lowers_both_probabilities_and_missing_price_nulls_both(spark):
    def make_market(name, *prices):
        return f"Which side will carry {name} in the 2025 general ballot?", list(
            zip(["Amber", "Birch", "Cobalt"], prices)
        )

    markets = [
        make_market("X-01", 0.48, 0.59),
        make_market("Y", 0.5, 0.25, 0.5),
        make_market("CQ", 0.5, 0.5, None),
    ]
    snapshots_df = table(
        spark, "market_snapshots", [(9, 1, utc(2025, 1, 1), markets)] * 2
    )
    forecasts_df = MARKET.adapter.forecasts(
        MARKET.adapter.decode(snapshots_df), table(spark, "contest_units", TWO_UNITS)
    )
    expected = [
        ("X-1", "X-1", 0.59 / 1.07, 0.48 / 1.07),
        ("Y", "Y", 0.2, 0.4),
        ("Crown Quarter", None, None, None),
    ]
    assert_same_rows(forecasts_df, [(1, 9, *row) for row in expected])


def test_running_total_determines_side_of_each_percentage(spark):
    ranked_rows = [
        ("100%", 3),
        ("75%", 20),
        ("50%", ""),
        ("75%", 12),
        ("75%", 12),
        ("90%", ""),
        ("100%", 4),
    ]
    page = "<table><tr><tr>" + "".join(
        f"<tr><td colspan=7>1<td>{percent}<td>{total}" for percent, total in ranked_rows
    )
    decoded_df = RANKED.adapter.decode(
        table(spark, "site_pages", [(1, 1, 1, "ranked", "u", utc(2025, 1, 1), page)])
    )
    probs_df = RANKED.adapter.chances(
        decoded_df, table(spark, "contest_units", [])
    ).orderBy("row_no")
    assert [row.p_a for row in probs_df.collect()] == [
        1.0,
        0.75,
        0.5,
        0.25,
        0.25,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("calls", "expected"),
    [
        ([], [("X-1", 0.5, 4), ("Y", 0.25, 4)]),
        ([("a", "X1")], [("X-1", 1.0, 2), ("Y", 0.5, 2)]),
        ([("a", "X-1"), ("b", "y")], [("X-1", 0.5, 4), ("Y", 0.25, 4)]),
        ([("a", "X1"), ("b", "X1")], [("X-1", None, 0), ("Y", None, 0)]),
    ],
)
def test_conditioning_keeps_only_draws_matching_calls(spark, calls, expected):
    side_names = {"A": "Amber", "B": "Birch"}
    cells = [
        (1, draw_id, unit, side_names[side])
        for draw_id, sides in enumerate(["AA", "AB", "BB", "BB"])
        for unit, side in zip(["X-01", "Y"], sides)
    ]
    strips_df = pack_with_repeats(
        DRAWS.adapter.decode(table(spark, "draw_cells", cells))
    )
    calls_df = table(spark, "manual_calls", [(1, *call) for call in calls])
    assert_same_rows(
        condition_on_calls(
            strips_df, calls_df, table(spark, "contest_units", TWO_UNITS)
        ),
        [(1, *row) for row in expected],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_conditioning_without_calls_matches_unconditional_forecast(
    spark, odd_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    inputs = InputTables(spark, odd_dir)
    conditional_df = condition_on_calls(
        pack_with_repeats(inputs.cells), table(spark, "manual_calls", []), inputs.units
    )
    unconditional_df = collect.forecast_from_draws(spark, odd_dir).filter(
        "unit_code IS NOT NULL"
    )
    assert_same_rows(
        conditional_df.drop("n_draws"),
        unconditional_df.select("contest_id", "unit_code", "p_a"),
    )


def test_unpack_draws_returns_one_row_per_set_bit(spark):
    bitmasks = [0, 1, 2**62, -(2**63), -1, 2**63 - 1, 1 - 2**63, 0b101000]
    blocks_df = literal_table(spark, [(mask,) for mask in bitmasks], "drawn bigint")
    assert_same_rows(
        unpack_draws(blocks_df),
        [(mask, bit) for mask in bitmasks for bit in range(64) if mask >> bit & 1],
    )
