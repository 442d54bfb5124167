"""Contest-level statistics over simulation draws: total weight, decisive units and outcome maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    try_divide,
    xxhash64,
)

from oddsloom.operators.draws import (
    count_draws,
    pack_blocks,
    units_won,
    unpack_draws,
    weight_won,
)
from oddsloom.operators.ranking import keep_top_n
from oddsloom.operators.units import number_units


def _compute_weight_won_per_draw(strips: DataFrame, units: DataFrame) -> DataFrame:
    return unpack_draws(pack_blocks(strips, units, ["weight"])).select(
        "contest_id", weight_won().alias("weight_a")
    )


def compute_weight_distribution(strips: DataFrame, units: DataFrame) -> DataFrame:
    """Return, for each observed total weight of A, the share of draws with exactly and with at least that total."""
    histogram = (
        _compute_weight_won_per_draw(strips, units)
        .groupBy("contest_id", "weight_a")
        .agg(expr("count(*) AS n_draws"))
    )
    contest_window = Window.partitionBy("contest_id")
    total_draws = F.sum("n_draws").over(contest_window)
    cumulative_draws = F.sum("n_draws").over(contest_window.orderBy(desc("weight_a")))
    return histogram.withColumns(
        {
            "share": col("n_draws") / total_draws,
            "share_at_least": cumulative_draws / total_draws,
        }
    )


def compute_weight_quantiles(
    strips: DataFrame, units: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of A's total weight per contest.

    Uses a mergeable sketch with a relative rank error of ``1 / accuracy``.
    """
    quantiles = (
        _compute_weight_won_per_draw(strips, units)
        .groupBy("contest_id")
        .agg(
            expr("count(*) AS n_draws"),
            percentile_approx("weight_a", [0.05, 0.5, 0.95], accuracy).alias("points"),
        )
    )
    return quantiles.selectExpr(
        "contest_id",
        "n_draws",
        "points[0] AS weight_p05",
        "points[1] AS weight_p50",
        "points[2] AS weight_p95",
    )


def _is_decisive_expr(other_weight: str) -> str:
    """Return SQL that is 1 if a unit decides the majority given ``other_weight`` from A's other units, else 0."""
    return f"int(2 * ({other_weight}) <= total_weight AND 2 * ({other_weight} + weight) > total_weight)"


def compute_decisive_shares(strips: DataFrame, units: DataFrame) -> DataFrame:
    """Return the share of draws in which each unit alone decides whether A has a majority, whoever wins it.

    A baseline count assumes that A never wins the unit, which needs only the histogram of A's totals. It is then
    corrected for the draws in which A does win it. This avoids generating rows for draws with no cell for the unit.
    """
    units = number_units(units)
    blocks = pack_blocks(strips, units, ["unit_code", "weight", "total_weight"])
    draws = unpack_draws(blocks).withColumn("weight_a", weight_won())
    baseline_counts = (
        units.join(
            draws.groupBy("contest_id", "weight_a").count(), "contest_id", "left"
        )
        .groupBy("contest_id", "unit_code")
        .agg(
            expr("sum(count) AS n_draws"),
            expr(f"sum(count * {_is_decisive_expr('weight_a')}) AS n_if_never_won"),
        )
    )
    corrections = (
        draws.selectExpr("contest_id", "weight_a", "lane", "inline_outer(strips)")
        .filter("getbit(won, lane) = 1")
        .groupBy("contest_id", "unit_code")
        .agg(
            expr(
                f"sum({_is_decisive_expr('weight_a - weight')} - {_is_decisive_expr('weight_a')}) AS correction"
            )
        )
    )
    decisive_counts = baseline_counts.join(
        corrections, ["contest_id", "unit_code"], "left"
    ).selectExpr(
        "contest_id",
        "unit_code",
        "coalesce(n_draws, 0) AS n_draws",
        "coalesce(n_if_never_won, 0) + coalesce(correction, 0) AS n_decisive",
    )
    return decisive_counts.withColumn(
        "decisive_share", try_divide("n_decisive", "n_draws")
    )


def find_most_frequent_maps(
    strips: DataFrame, units: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most frequent outcome maps per contest.

    A map is identified by the sorted, comma-separated codes of the units that A wins.
    """
    blocks = pack_blocks(strips, units, ["unit_code", "weight"])
    map_counts = (
        unpack_draws(blocks)
        .groupBy(
            "contest_id", array_join(units_won()["unit_code"], ",").alias("codes_a")
        )
        .agg(F.max(weight_won()).alias("weight_a"), expr("count(*) AS n_draws"))
    )
    return (
        keep_top_n(map_counts, ["contest_id"], [desc("n_draws"), "codes_a"], top_n)
        .join(count_draws(blocks, "all_draws"), "contest_id")
        .selectExpr(
            "contest_id",
            "place",
            "codes_a",
            "weight_a",
            "n_draws",
            "n_draws / all_draws AS share",
        )
    )


def approx_count_distinct_maps(
    strips: DataFrame, units: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct maps per contest with a HyperLogLog sketch of ``2**precision`` buckets."""
    draws = unpack_draws(pack_blocks(strips, units, ["unit_code"]))
    estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(units_won()["unit_code"]), precision)
    )
    return draws.groupBy("contest_id").agg(
        expr("count(*) AS n_draws"), least(estimate, count("*")).alias("n_maps")
    )
