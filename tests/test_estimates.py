"""Check that approximate aggregates and samples stay within their error bounds."""

from collections import Counter, defaultdict

import numpy as np

from oddsloom.operators import draws
from oddsloom.plans import simulations, trends
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.inputs_sql import DRAWS_CTE
from oddsloom.sources.store import StoredTable
from tests.support import assert_same_rows, collect_rows, run_sql, read_input_rows


def get_draws_by_contest(data_dir, column):
    return dict(
        collect_rows(
            run_sql(
                data_dir,
                f"WITH {DRAWS_CTE} SELECT contest_id, list({column}) FROM draws GROUP BY ALL",
            )
        )
    )


def assert_quantiles(result, values_by_key):
    rows = collect_rows(result)
    assert sorted(row[0] for row in rows) == sorted(values_by_key)
    for key, count, *quantiles in rows:
        values = np.array(values_by_key[key])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert (
                np.mean(values < quantile) <= probability + 0.01
                and np.mean(values <= quantile) >= probability - 0.01
            )


def test_weight_quantiles(spark, data_dir):
    assert_quantiles(
        simulations.approx_weight_quantiles(spark, data_dir),
        get_draws_by_contest(data_dir, "weight_a"),
    )


def test_overround_quantiles(spark, data_dir):
    totals_by_day = defaultdict(list)
    for snapshot in {
        row["snapshot_id"]: row for row in read_input_rows(data_dir, "market_snapshots")
    }.values():
        for market in filter(None, snapshot["markets"] or ()):
            prices = [
                contract and contract["last_trade_price"]
                for contract in market["contracts"] or ()
            ]
            if None not in prices and round(sum(prices), 9) > 0:
                totals_by_day[snapshot["taken_at"].date()].append(round(sum(prices), 9))
    assert_quantiles(trends.approx_overround_quantiles(spark, data_dir), totals_by_day)


def test_distinct_maps(spark, data_dir):
    maps = get_draws_by_contest(data_dir, "codes_a")
    rows = collect_rows(simulations.approx_distinct_maps(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (contest, len(contest_maps)) for contest, contest_maps in maps.items()
    )
    for contest, n_draws, n_maps in rows:
        exact_count = len(set(maps[contest]))
        assert 1 <= n_maps <= n_draws and abs(n_maps - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_sample_contains_complete_draws_and_is_representative(
    spark, data_dir, tmp_path
):
    cells = [tuple(row.values()) for row in read_input_rows(data_dir, "draw_cells")]
    cell_counts = Counter(cell[:2] for cell in cells)
    sampled_rows = collect_rows(
        simulations.sample_draws(spark, data_dir, str(tmp_path))
    )
    for contest, draw_ids in get_draws_by_contest(data_dir, "draw_id").items():
        contest_sample = {row[1]: row[2:] for row in sampled_rows if row[0] == contest}
        assert len(contest_sample) == min(100, len(draw_ids))
        assert contest_sample == {
            draw_id: (
                cell_counts[contest, draw_id],
                len(draw_ids) / len(contest_sample),
            )
            for draw_id in contest_sample
        }
        sample_cdf = np.cumsum(
            [draw_id in contest_sample for draw_id in sorted(draw_ids)]
        ) / len(contest_sample)
        assert (
            np.abs(sample_cdf - np.arange(1, len(draw_ids) + 1) / len(draw_ids)).max()
            <= 0.25
        )
    sampled_keys = {row[:2] for row in sampled_rows}
    assert len(sampled_keys) == len(sampled_rows)
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/sampled_cells").read(),
        [cell for cell in cells if cell[:2] in sampled_keys],
    )


def test_sample_does_not_depend_on_row_order(spark, odd_dir):
    cells = InputTables(spark, odd_dir).table("draw_cells")
    assert_same_rows(
        draws.sample(cells.repartition(5, "winner"), 10), draws.sample(cells, 10)
    )
