"""Check the physical plan properties needed to scale, and that jobs are portable across Spark deployments."""

import os
import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

import oddsloom
from oddsloom import runtime
from oddsloom.operators import comparison
from oddsloom.operators.draws import pack_blocks, pack_strips
from oddsloom.operators.ranking import keep_latest, keep_latest_per_partition
from oddsloom.operators.units import conform_editions, inherit_from_parent, tag_source
from oddsloom.plans import compare, publishers
from oddsloom.plans.inputs import InputTables
from oddsloom.sources.forecast_folder import ForecastFolder
from tests.support import get_physical_plan, table


def test_current_forecasts_avoid_window_and_prune_unused_columns(spark, sample_dir):
    assert not re.search(
        "Window|unit_name|filed_at",
        get_physical_plan(InputTables(spark, sample_dir).forecasts),
    )


def test_timestamps_are_parsed_once_and_older_runs_are_dropped_before_shuffle(
    spark, sample_dir
):
    runs = publishers.HISTORY.decoded(spark, sample_dir).filter(
        "forecast_at IS NOT NULL"
    )
    plan = get_physical_plan(
        keep_latest_per_partition(runs, ["contest_id", "unit_name"], "forecast_at")
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("try_to_timestamp") == 1 and "Python" not in plan


def test_duplicate_rows_are_preserved_and_spread_across_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history = table(
        spark,
        "forecast_history",
        [(1, "Velmor", 0.25, 0.75, "09:05:01 3 Sep 2025")] * 4000,
    ).repartition(16)
    adapter = publishers.HISTORY.adapter
    folder = ForecastFolder(spark, str(tmp_path))
    forecasts = adapter.forecasts(
        adapter.decode(history),
        table(spark, "contest_units", [(1, "VL", "Velmor", None, 2)]),
    )
    folder.replace("history", tag_source(forecasts, "History"))
    files = folder.feed_table("history").read().select("_metadata.file_name")
    for row_counts in (
        forecasts.groupBy(spark_partition_id()).count(),
        files.groupBy("file_name").count(),
    ):
        sizes = [size for _, size in row_counts.collect()]
        assert sum(sizes) == 4000 and max(sizes) <= 2000


def test_folder_rows_are_deduplicated_before_ranking(
    spark, odd_dir, tmp_path, monkeypatch
):
    duplicates = spark.range(4000).selectExpr(
        "'History' AS source",
        "1L AS contest_id",
        "'Velmor' AS unit_name",
        "'VL' AS unit_code",
        "0D p_b",
        "1D p_a",
    )
    ForecastFolder(spark, f"{tmp_path}/forecasts").replace("history", duplicates)
    original_rank = comparison.keep_newest_in_one_pass
    rank_inputs = []

    def spy_rank(df, *args):
        rank_inputs.append(df)
        return original_rank(df, *args)

    monkeypatch.setattr(comparison, "keep_newest_in_one_pass", spy_rank)
    assert [
        row.p_a
        for row in compare.compare_folder(spark, odd_dir, str(tmp_path)).collect()
    ] == [1.0]
    assert (
        rank_inputs[0].count() == 2
        and "partial_min" in get_physical_plan(rank_inputs[0]).rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, units: conform_editions(df, units, "unit_code", editions=df),
        inherit_from_parent,
        lambda df, units: keep_latest(df, ["contest_id"], "filing_id"),
        lambda df, units: pack_blocks(pack_strips(df), units, ["weight"]),
        comparison.with_weights,
    ],
    ids=["editions", "districts", "newest", "draws", "weights"],
)
def test_aqe_splits_skewed_contest_in_non_broadcast_joins(spark, settings, operator):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id % 400, 1) AS contest_id",
        "id AS edition_id",
        "id * 64 AS draw_id",
        "if(id < 0, 0, 1) AS filing_id",
        "if(id < 0, '', 'VL') AS unit_code",
        "if(id < 0, '', 'Velmor') AS unit_name",
        "'a' AS side",
        "0.5D AS p_b",
        "id / 40000 AS p_a",
    )
    units = table(
        spark,
        "contest_units",
        [(1, "VL", "Velmor", None, 2), (1, "VL-1", "VL-1", "VL", 1)],
    )
    result = operator(skewed_df, units)
    result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_draws_are_packed_before_any_shuffle_or_join(spark, sample_dir):
    plan_nodes = re.findall(
        r"(?m)^[ +:-]*(\w+)", get_physical_plan(InputTables(spark, sample_dir).strips)
    )
    assert [node for node in plan_nodes if node != "Project"] == [
        "AdaptiveSparkPlan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "FileScan",
    ]


@pytest.mark.parametrize(
    ("publisher", "parser"),
    [(publishers.CODED, "array_remove"), (publishers.NESTED, '"whole"')],
)
def test_text_is_parsed_once_and_inside_the_jvm(spark, sample_dir, publisher, parser):
    plan = get_physical_plan(
        publisher.adapter.chances(
            publisher.decoded(spark, sample_dir), InputTables(spark, sample_dir).units
        )
    )
    assert plan.count(parser) == 1 and "Python" not in plan


def test_document_kind_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(kind,workbook)" in get_physical_plan(
        publishers.WORKBOOK.decoded(spark, sample_dir)
    )


def test_cluster_mode_never_uses_local_directory():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert runtime.resolve_output_dir(
        make_fake_session("hdfs:///shared/"), None
    ).startswith("hdfs:///shared/oddsloom-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session(None))


def test_cli_runs_job_when_package_is_not_on_worker_path(odd_dir, tmp_path):
    bootstrap_code = (
        f"import sys; sys.path.insert(0, {str(Path(oddsloom.__file__).parents[1])!r}); "
        "from oddsloom.cli import main; main()"
    )
    command = [
        sys.executable,
        "-c",
        bootstrap_code,
        "forecast_from_workbook",
        odd_dir,
        "--out",
        str(tmp_path),
        "--master",
        "local[2]",
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0 and "Workbook" in result.stdout, result.stderr
    assert (
        tmp_path / "results" / "forecast_from_workbook" / "whole-000001" / "_SUCCESS"
    ).exists()
