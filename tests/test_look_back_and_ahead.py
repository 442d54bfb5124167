"""Check the backfill against point-in-time collection runs, and paths to a majority against brute-force enumeration."""

import datetime as dt
import math
import random
from functools import partial
from itertools import combinations, product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from oddsloom.functions.times import parse_stamp, utc_day
from oddsloom.operators.calls import compute_paths_to_majority
from oddsloom.operators.daily import expand_to_run_days
from oddsloom.plans import backfill, compare
from oddsloom.plans.publishers import COLLECTED_PUBLISHERS
from oddsloom.runtime import run_concurrently
from oddsloom.schemas import TABLE_SCHEMAS
from oddsloom.sources.store import StoredTable, get_error_report_table
from oddsloom.sources.tables import literal_table, read_table
from tests.support import assert_same_rows, count_shuffled_rows, table, utc


def write_input_tables(spark, data_dir, **tables):
    """Write all input tables as Parquet, leaving those not given in ``tables`` empty."""

    def write_table(name):
        table(spark, name, tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    run_concurrently(spark, *(partial(write_table, name) for name in TABLE_SCHEMAS))
    return str(data_dir)


def test_backfilled_day_matches_point_in_time_collection_run(
    spark, sample_dir, tmp_path
):
    day = dt.date(2025, 10, 1)
    arrival_day_by_table = {
        "contest_units": lit(day),
        "forecast_history": utc_day(parse_stamp("stamp")),
        "forecast_log": col("forecast_date"),
        "market_snapshots": utc_day("taken_at"),
        "filed_forecasts": utc_day("filed_at"),
        "packed_files": utc_day("landed_at"),
        "text_files": utc_day("landed_at"),
        "site_pages": when(col("kind") == "asset", day).otherwise(
            utc_day("fetched_at")
        ),
    }

    def make_snapshot_writer(name):
        snapshot_df = read_table(spark, sample_dir, name).filter(
            arrival_day_by_table[name] <= day
        )
        return lambda: snapshot_df.write.parquet(f"{tmp_path}/{name}.parquet")

    run_concurrently(spark, *map(make_snapshot_writer, arrival_day_by_table))
    valid_df = compare.refresh_and_compare(spark, str(tmp_path)).filter(
        "weight IS NOT NULL AND p_a BETWEEN 0 AND 1"
    )
    expected = valid_df.groupBy("contest_id", "source").agg(
        count("*"), F.sum("weight"), expr("sum(weight * p_a)")
    )

    actual = backfill.backfill_daily_forecasts(
        spark, sample_dir, f"{tmp_path}/out"
    ).filter(col("run_day") == day)
    assert_same_rows(
        actual.drop("run_day"), expected.join(actual, "contest_id", "left_semi")
    )
    assert (
        actual.select("source").distinct().count() >= 18
        and actual.select("contest_id").distinct().count() >= 50
    )
    undated_df = read_table(spark, sample_dir, "forecast_log").filter(
        "forecast_date IS NULL"
    )
    assert (
        get_error_report_table(spark, f"{tmp_path}/out", "log").read().count()
        == undated_df.count()
    )


def test_backfill_truncates_long_pages_like_collection_run_unless_overridden(
    spark, tmp_path
):
    # Synthetic test pages.
    noon, ranks = utc(2025, 10, 1, 12), range(1, 71)
    html_rows = "".join(
        f"<tr><td>{rank}<td colspan=6>Unit {rank}<td>75%<td>{rank + 1}"
        for rank in ranks
    )
    json_pairs = ",".join(f'"Unit {rank}":50' for rank in ranks)
    input_rows = {
        "contest_units": [(1, f"U{rank}", f"Unit {rank}", None, 2) for rank in ranks],
        "site_pages": [
            (
                1,
                1,
                1,
                "ranked",
                "u",
                noon,
                f"<table><tr><th>Title<tr><th>No{html_rows}",
            ),
            (
                2,
                2,
                1,
                "script",
                "https://s.example/",
                noon,
                '<script src="/static/js/main.1.js"></script>',
            ),
            (
                3,
                2,
                1,
                "asset",
                "https://s.example/static/js/main.1.js",
                noon,
                f"{';' * 5000}f(`{{{json_pairs}}}`)}}",
            ),
        ],
    }
    empty_tables = (
        "forecast_history",
        "forecast_log",
        "market_snapshots",
        "filed_forecasts",
        "packed_files",
        "text_files",
    )
    for name in (*input_rows, *empty_tables):
        table(spark, name, input_rows.get(name, [])).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    truncated_df = backfill.backfill_daily_forecasts(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert_same_rows(
        truncated_df.drop("contest_id", "run_day"), [("Ranked", 56, 112, 84.0)]
    )
    assert [
        get_error_report_table(spark, f"{tmp_path}/out", feed).read().count()
        for feed in ("ranked", "script")
    ] == [1, 1]
    full_df = backfill.backfill_daily_forecasts(
        spark, str(tmp_path), f"{tmp_path}/out", COLLECTED_PUBLISHERS
    )
    assert_same_rows(
        full_df.drop("contest_id", "run_day"),
        [("Ranked", 70, 140, 105.0), ("Script", 70, 140, 70.0)],
    )


def test_stale_version_is_ignored_and_late_row_applies_from_arrival_day(spark):
    versions = literal_table(
        spark,
        [
            (1, 5, 2, "first"),
            (1, 5, 4, "late row"),
            (1, 3, 3, "stale"),
            (1, 9, 6, "newest"),
        ],
        "contest_id bigint, version bigint, day int, value string",
    )
    days = literal_table(
        spark,
        [(1, day) for day in (1, 2, 3, 3, 4, 6, 8, None)],
        "contest_id bigint, day int",
    )
    assert_same_rows(
        expand_to_run_days(versions, ["contest_id"], days).select("run_day", "value"),
        [
            (2, "first"),
            (3, "first"),
            (4, "first"),
            (4, "late row"),
            (6, "newest"),
            (8, "newest"),
        ],
    )


def test_forecast_valid_for_many_days_is_not_shuffled_once_per_day(
    spark, tmp_path, monkeypatch
):
    start_time = utc(2025, 1, 1)
    codes = [f"U{i}" for i in range(50)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        contest_units=[(1, code, code, None, 2) for code in codes],
        filed_forecasts=[
            (1, 1, "Desk", start_time, code, code, 0.75, 0.25) for code in codes
        ],
        forecast_log=[
            (day, 1, start_time.date() + dt.timedelta(day), "ALL", "Amber", 50.0)
            for day in range(200)
        ],
    )
    original_replace = StoredTable.replace
    written_by_path = {}

    def spy_replace(stored_table, df):
        written_by_path[stored_table.path] = df
        return original_replace(stored_table, df)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    actual = backfill.backfill_daily_forecasts(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        actual,
        [
            (1, start_time.date() + dt.timedelta(day), "Desk", 50, 100, 25.0)
            for day in range(200)
        ],
    )
    assert (
        0
        < count_shuffled_rows(written_by_path[f"{tmp_path}/out/daily_forecasts"])
        < 50 * 200 / 10
    )


def test_daily_forecasts_match_replay_when_filings_share_publisher_label(
    spark, tmp_path
):
    rng = random.Random(3)
    contests = range(30)
    codes = ["X", "Y", "unknown"]
    probabilities = [0.25, 0.25, 0.25, 0.25 + 1e-10, 0.5, 7.0, None, math.nan]
    filing_ids = [-(2**63), -1, 0, 1, 2**63 - 1]
    filed_rows, history_rows = (
        [
            tuple(
                map(rng.choice, (contests, range(1, 9), versions, codes, probabilities))
            )
            for _ in range(600)
        ]
        for versions in (filing_ids, (10, 11))
    )
    history_rows = [
        (contest, day, (day, hour), code, p_a)
        for contest, day, hour, code, p_a in history_rows
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        contest_units=[
            (contest, code, code, None, 3) for contest, code in product(contests, "XY")
        ],
        filed_forecasts=[
            (version, contest, "History", utc(2025, 9, day), code, code, None, p_a)
            for contest, day, version, code, p_a in filed_rows
        ],
        forecast_history=[
            (contest, code, None, p_a, f"{hour}:00:00 {day} Sep 2025")
            for contest, _, (day, hour), code, p_a in history_rows
        ],
    )

    def filter_latest_version(rows):
        return [row for row in rows if row[2] == max(other[2] for other in rows)]

    expected = []
    for (contest, day), code in product(
        {row[:2] for row in filed_rows + history_rows}, "XY"
    ):
        filings, history = (
            [row for row in rows if row[0] == contest and row[1] <= day]
            for rows in (filed_rows, history_rows)
        )
        current_rows = filter_latest_version(filings) + filter_latest_version(
            [row for row in history if row[3] == code]
        )
        values = [
            p_a
            for *_, row_code, p_a in current_rows
            if row_code == code and p_a is not None
        ]
        if (
            values
            and all(0 <= p_a <= 1 for p_a in values)
            and max(values) - min(values) <= 1e-9
        ):
            expected.append(
                (dt.date(2025, 9, day), "History", contest, code, code, 3, max(values))
            )
    backfill.backfill_daily_forecasts(spark, data_dir, f"{tmp_path}/out")
    assert len(expected) > 100
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/out/daily_forecasts").read(),
        expected,
        tolerance=0,
    )


def test_paths_to_majority_match_brute_force_enumeration(spark):
    rng = random.Random(1)
    units = []
    calls = [(0, "a", "nowhere")]
    expected = []
    for contest in range(40):
        weights = {f"U-{i}": rng.randint(1, 9) for i in range(rng.randint(1, 8))}
        called_sides = {code: rng.choice(["", "", "a", "b", "ab"]) for code in weights}
        units += [
            (contest, code, code, None, weight) for code, weight in weights.items()
        ]
        calls += [
            (contest, side, code.replace("-", ""))
            for code, sides in called_sides.items()
            for side in sides
        ]
        undecided = [code for code in weights if len(called_sides[code]) != 1]
        for side in "ab":
            weight_needed = max(
                sum(weights.values()) // 2
                + 1
                - sum(weights[c] for c in weights if called_sides[c] == side),
                0,
            )
            subsets = [
                set(subset)
                for size in range(len(undecided) + 1)
                for subset in combinations(undecided, size)
            ]
            paths = [
                subset
                for subset in subsets
                if sum(map(weights.get, subset)) >= weight_needed
            ]
            summary = (
                (len(paths[0]), sorted(set.intersection(*paths)))
                if paths
                else (None, None)
            )
            expected.append(
                (
                    contest,
                    side,
                    len(undecided),
                    weight_needed,
                    len(paths) / len(subsets),
                    *summary,
                )
            )
    actual = compute_paths_to_majority(
        table(spark, "manual_calls", calls), table(spark, "contest_units", units)
    )
    assert_same_rows(actual, expected)
