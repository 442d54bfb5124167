"""Test that streaming jobs recover to the same tables after a crash and process each batch incrementally."""

from hashlib import md5

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from oddsloom.operators.draws import pack_strips
from oddsloom.plans import live, live_sql
from oddsloom.plans.inputs_sql import MODEL_RUNS_CTE
from oddsloom.plans.publishers import DRAWS
from oddsloom.sources.store import KeyedTable
from oddsloom.streaming import forecasts, results
from oddsloom.streaming.running import (
    replay_table,
    run_available_now,
    build_changed_contest_filter,
    read_folder_stream,
)
from tests import plain_documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    table,
    utc,
)

NOON = utc(2025, 10, 4, 12)
UNITS = [(1, "X-1", "X-1", None, 3), (1, "Y", "Y", None, 2), (2, "Z", "Z", None, 1)]


def inject_crash_once(monkeypatch, job, *args):
    """Run the job and fail it right after the first upsert of its second batch, before Spark commits that batch."""
    original_upsert = KeyedTable.upsert
    written_paths = []

    def upsert_then_crash(self, df):
        result = original_upsert(self, df)
        written_paths.append(self.path)
        if written_paths.count(self.path) == 2:
            raise RuntimeError("stopped on purpose")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        job(*args)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (live.stream_live_outcomes, live_sql.STREAM_LIVE_OUTCOMES),
        (live.stream_called_weight, live_sql.STREAM_CALLED_WEIGHT),
        (live.stream_conditional_forecast, live_sql.STREAM_CONDITIONAL_FORECAST),
        (live.stream_market_bars, live_sql.STREAM_MARKET_BARS),
        (live.stream_comparison_matrix, live_sql.STREAM_COMPARISON_MATRIX),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, job, statement
):
    inject_crash_once(monkeypatch, job, spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, statement)


def test_dropped_runs_are_reported_once_across_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    inject_crash_once(
        monkeypatch, live.stream_latest_forecast, spark, odd_dir, str(tmp_path)
    )
    assert_matches_sql(
        live.stream_latest_forecast(spark, odd_dir, str(tmp_path)),
        odd_dir,
        live_sql.STREAM_LATEST_FORECAST,
    )
    invalid_runs_sql = (
        f"WITH {MODEL_RUNS_CTE} SELECT * EXCLUDE (forecast_at) FROM runs "
        "WHERE unit_name IS NULL OR forecast_at IS NULL"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/live_latest_forecast/dropped").drop("problem"),
        run_sql(odd_dir, invalid_runs_sql),
    )


def test_unreadable_archives_are_quarantined_once_across_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    inject_crash_once(
        monkeypatch, live.stream_source_refresh, spark, odd_dir, str(tmp_path)
    )
    expected = plain_documents.filter_latest_editions(
        plain_documents.archive_forecasts(odd_dir)
    )
    assert_same_rows(
        live.stream_source_refresh(spark, odd_dir, str(tmp_path)), expected
    )
    quarantine_df = KeyedTable(
        spark, f"{tmp_path}/live_archive_forecast/quarantine", ["edition_id"]
    ).read()
    assert_same_rows(
        quarantine_df.select("edition_id"), [(20,), (30,), (50,), (60,), (70,)]
    )


@pytest.mark.parametrize("n_files", [1, 2, 3])
def test_file_added_between_runs_is_processed_exactly_once(spark, tmp_path, n_files):
    def append_call(call_id):
        call_df = table(spark, "result_calls", [(call_id, 1, NOON, f"U{call_id}", 1)])
        call_df.write.parquet(f"{tmp_path}/result_calls.parquet", mode="append")

    for call_id in range(n_files):
        append_call(call_id)
    assert (
        live.stream_live_outcomes(spark, str(tmp_path), str(tmp_path)).count()
        == n_files
    )
    append_call(n_files)
    expected_ids = [(call_id,) for call_id in range(n_files + 1)]
    for _ in range(2):
        assert_same_rows(
            live.stream_live_outcomes(spark, str(tmp_path), str(tmp_path)).select(
                "call_id"
            ),
            expected_ids,
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/live_outcomes/outcomes/*").select("call_id"),
        expected_ids,
    )


def test_replay_splits_large_file_across_tasks(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    calls = table(
        spark,
        "result_calls",
        [(call_id, 1, NOON, f"U{call_id}", 1) for call_id in range(10_000)],
    ).toArrow()
    pq.write_table(calls, tmp_path / "result_calls.parquet", row_group_size=500)
    replay_table(spark, str(tmp_path), "result_calls", str(tmp_path / "work"))
    deliveries_df = spark.read.parquet(f"{tmp_path}/work/deliveries")
    assert deliveries_df.count() == 10_000 and len(deliveries_df.inputFiles()) > 10


def test_larger_input_increases_batch_count_not_batch_size(spark, tmp_path, settings):
    settings({"spark.oddsloom.batchBytes": "100000"})

    def collect_batch_sizes(n_calls):
        folder, sizes = tmp_path / str(n_calls), []
        folder.mkdir()
        calls = [
            (call_id, 1, NOON, md5(bytes(str(call_id), "ascii")).hexdigest(), 1)
            for call_id in range(n_calls)
        ]
        pq.write_table(
            table(spark, "result_calls", calls).toArrow(),
            folder / "result_calls.parquet",
        )
        stream = replay_table(spark, str(folder), "result_calls", str(folder))
        run_available_now(
            {
                "sizes": stream.writeStream.foreachBatch(
                    lambda df, _: sizes.append(df.count())
                )
            },
            str(folder),
        )
        assert sum(sizes) == n_calls
        return sizes

    small_run_sizes = collect_batch_sizes(7000)
    large_run_sizes = collect_batch_sizes(70_000)
    assert len(large_run_sizes) >= 7 * len(small_run_sizes) and max(
        large_run_sizes
    ) <= 1.2 * max(small_run_sizes)


def test_small_replay_limits_state_partitions_and_preserves_session_config(
    spark, odd_dir, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "2000"})
    assert_matches_sql(
        live.stream_latest_forecast(spark, odd_dir, str(tmp_path)),
        odd_dir,
        live_sql.STREAM_LATEST_FORECAST,
    )
    partition_dirs = list(
        (
            tmp_path / "live_latest_forecast" / "progress" / "latest" / "state" / "0"
        ).glob("[0-9]*")
    )
    assert len(partition_dirs) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


@pytest.mark.parametrize("most_listed", [0, 10])
def test_changed_contest_filter_returns_same_rows_with_predicate_or_join(
    spark, most_listed
):
    units_df = table(spark, "contest_units", UNITS)
    assert_same_rows(
        build_changed_contest_filter(units_df.filter("weight > 1"), most_listed)(
            units_df
        ),
        UNITS[:2],
    )
    assert build_changed_contest_filter(units_df.limit(0), most_listed)(
        units_df
    ).isEmpty()


def test_retraction_restores_draws_without_rewriting_other_contests(spark, tmp_path):
    cells = [
        (1, 0, "X-01", "Amber"),
        (1, 0, "Y", "Amber"),
        (1, 1, "X-01", "Birch"),
        (1, 1, "Y", "Birch"),
    ]
    strips_df = pack_strips(DRAWS.adapter.decode(table(spark, "draw_cells", cells)))
    outcomes_table = KeyedTable(
        spark, f"{tmp_path}/outcomes", ["contest_id", "unit_code"]
    )
    lists_table, chances_table = (
        KeyedTable(spark, f"{tmp_path}/{name}", ["contest_id"])
        for name in ("lists", "chances")
    )

    def process_call(call_id, outcome):
        table(
            spark, "result_calls", [(call_id, 1, NOON, "X-1", outcome)]
        ).write.parquet(f"{tmp_path}/feed", mode="append")
        calls_stream = read_folder_stream(spark, f"{tmp_path}/feed", "result_calls")
        static_dfs = (
            table(spark, "manual_calls", []),
            strips_df,
            table(spark, "contest_units", UNITS),
        )
        run_available_now(
            {
                "chances": results.track_conditional_forecast(
                    calls_stream,
                    *static_dfs,
                    outcomes_table,
                    lists_table,
                    chances_table,
                )
            },
            str(tmp_path),
        )

    process_call(5, 1)
    assert collect_rows(lists_table.read()) == [(1, "a", "X1")]
    assert_same_rows(
        chances_table.read(), [(1, "X-1", 1.0, 1), (1, "Y", 1.0, 1), (2, "Z", None, 0)]
    )
    process_call(6, None)
    assert collect_rows(lists_table.read()) == [(1, None, None)]
    assert_same_rows(
        chances_table.read(), [(1, "X-1", 0.5, 2), (1, "Y", 0.5, 2), (2, "Z", None, 0)]
    )
    assert (
        spark.read.parquet(chances_table.current_folders()[-1])
        .filter("contest_id = 2")
        .isEmpty()
    )


def test_newer_filing_replaces_rows_and_late_older_filing_is_ignored(spark, tmp_path):
    current_table, matrix_table = (
        KeyedTable(spark, f"{tmp_path}/{name}", ["contest_id"])
        for name in ("current", "matrix")
    )

    def process_filing(filing_id, unit_name, p_a):
        table(
            spark,
            "filed_forecasts",
            [(filing_id, 1, "S", NOON, unit_name, unit_name, None, p_a)],
        ).write.parquet(f"{tmp_path}/feed", mode="append")
        filings_stream = read_folder_stream(
            spark, f"{tmp_path}/feed", "filed_forecasts"
        )
        run_available_now(
            {
                "matrix": forecasts.track_matrix(
                    filings_stream,
                    table(spark, "contest_units", UNITS),
                    ["S"],
                    current_table,
                    matrix_table,
                )
            },
            str(tmp_path),
        )
        return dict(collect_rows(matrix_table.read().select("unit_name", "s")))

    process_filing(2, "Typo", 0.1)
    assert process_filing(2, "Y", 0.2) == {
        "X-1": None,
        "Y": 0.2,
        "Z": None,
        "Typo": 0.1,
    }
    assert (
        process_filing(3, "X-1", 0.3)
        == process_filing(1, "Y", 0.4)
        == {"X-1": 0.3, "Y": None, "Z": None}
    )


def test_new_source_in_later_run_adds_column_to_stored_matrix(spark, tmp_path):
    table(spark, "contest_units", UNITS).write.parquet(
        f"{tmp_path}/contest_units.parquet"
    )
    for filing in (1, 1, "guest", NOON, "Y", "Y", None, 0.1), (
        2,
        2,
        "Guest",
        NOON,
        "Z",
        "Z",
        None,
        0.2,
    ):
        table(spark, "filed_forecasts", [filing]).write.parquet(
            f"{tmp_path}/filed_forecasts.parquet", mode="append"
        )
        result_df = live.stream_comparison_matrix(spark, str(tmp_path), str(tmp_path))
    stored_df = KeyedTable(
        spark, f"{tmp_path}/live_comparison/comparison_matrix", ["contest_id"]
    ).read()
    assert stored_df.columns == [*result_df.columns, "guest", "guest_2"]
    assert_same_rows(
        stored_df.select("unit_code", "guest", "guest_2"),
        [("X-1", None, None), ("Y", None, 0.1), ("Z", 0.2, None)],
    )
