"""Condition forecasts on called results by filtering to the simulation draws consistent with every call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    isnotnull,
    row_number,
    when,
)

from oddsloom.operators.calls import get_call_flags, join_calls_to_units
from oddsloom.operators.draws import pack_blocks, pack_weights, unpack_draws, weight_won
from oddsloom.operators.units import compute_contest_totals, number_units


def with_call_flags(units: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``called_a`` and ``called_b`` to each unit. Both are null for uncalled units."""
    return join_calls_to_units(get_call_flags(calls), units, "right")


def _eliminated_draws_mask() -> Column:
    """Return an aggregate bitmask of the draws in a block that contradict a call.

    A blank or minor-party winner contradicts a call for either side.
    """
    return expr("bit_or(if(called_a, not_a, 0) | if(called_b, not_b, 0)) AS ruled_out")


def _sum_per_unit(
    terms: DataFrame,
    units: DataFrame,
    unit_cols: Sequence[str],
    contest_cols: Sequence[str],
) -> DataFrame:
    """Return every unit with unit-level sums of ``unit_cols`` and contest-level sums of ``contest_cols``.

    A block's contest-level terms are stored on its first strip, or on a row with a null unit if it has no strips.
    This allows both levels to be aggregated in a single pass over the blocks.
    """
    unit_sums = (
        terms.unionByName(
            units.select("contest_id", "unit_code"), allowMissingColumns=True
        )
        .groupBy("contest_id", "unit_code")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*unit_cols, *contest_cols)
            )
        )
    )
    contest_sum_exprs = [
        f"sum({name}) OVER (PARTITION BY contest_id) AS {name}" for name in contest_cols
    ]
    return unit_sums.selectExpr(
        "contest_id", "unit_code", *unit_cols, *contest_sum_exprs
    ).filter("unit_code IS NOT NULL")


def condition_on_calls(
    strips: DataFrame, calls: DataFrame, units: DataFrame
) -> DataFrame:
    """Return, per unit, the share of its cells won by A in the surviving draws and the number of those draws.

    Each call reduces the sample size, so interpret ``p_a`` together with ``n_draws``. Duplicate cells are counted
    individually if ``strips`` has a ``repeats`` column, and once otherwise.
    """
    fields = ["unit_code", "won | not_a AS seen"]
    cells_expr = "bit_count(seen & alive)"
    wins_expr = "bit_count(won & alive)"
    if "repeats" in strips.columns:
        repeats_template = " + coalesce(aggregate(repeats, 0L, (total, each) -> total + each.{} * bit_count(each.word & alive)), 0)"
        fields = [*fields, "repeats"]
        cells_expr = cells_expr + repeats_template.format("cells")
        wins_expr = wins_expr + repeats_template.format("wins")
    surviving_counts = (
        pack_blocks(
            strips, with_call_flags(units, calls), fields, _eliminated_draws_mask()
        )
        .withColumn("alive", expr("drawn & ~ruled_out"))
        .filter("alive != 0")
        .selectExpr("contest_id", "alive", "posexplode_outer(strips) AS (at, strip)")
        .selectExpr(
            "contest_id", "alive", "strip.*", "if(at > 0, 0, bit_count(alive)) AS draws"
        )
        .selectExpr(
            "contest_id",
            "unit_code",
            "draws",
            f"{cells_expr} AS cells",
            f"{wins_expr} AS wins",
        )
    )
    unit_sums = _sum_per_unit(surviving_counts, units, ["wins", "cells"], ["draws"])
    return unit_sums.selectExpr(
        "contest_id", "unit_code", "try_divide(wins, cells) AS p_a", "draws AS n_draws"
    )


def condition_weighted(
    strips: DataFrame, weights: DataFrame, calls: DataFrame, units: DataFrame
) -> DataFrame:
    """Return, per unit, the share of surviving draws in which A wins it, weighted by ``draw_weight``.

    ``effective_draws`` is Kish's effective sample size: the number of equally weighted draws that would be as
    informative as the ``n_draws`` surviving draws.
    """

    def sum_over_draws(term: str) -> str:
        return f"aggregate(weights, 0D, (total, draw) -> total + {term})"

    blocks = pack_blocks(
        strips, with_call_flags(units, calls), ["unit_code"], _eliminated_draws_mask()
    )
    surviving_weights = (
        blocks.join(pack_weights(weights), ["contest_id", "block"])
        .selectExpr(
            "contest_id",
            "strips",
            "filter(weights, draw -> (draw.bit & ruled_out) = 0) AS weights",
        )
        .selectExpr("contest_id", "weights", "posexplode_outer(strips) AS (at, strip)")
        .selectExpr(
            "contest_id",
            "strip.unit_code",
            f"{sum_over_draws('draw.draw_weight * bit_count(draw.bit & strip.won)')} AS won",
            "if(at > 0, 0, size(weights)) AS draws",
            f"if(at > 0, 0, {sum_over_draws('draw.draw_weight')}) AS mass",
            f"if(at > 0, 0, {sum_over_draws('draw.draw_weight * draw.draw_weight')}) AS squares",
        )
    )
    return _sum_per_unit(
        surviving_weights, units, ["won"], ["draws", "mass", "squares"]
    ).selectExpr(
        "contest_id",
        "unit_code",
        "try_divide(least(won, mass), mass) AS p_a",
        "draws AS n_draws",
        "try_divide(mass * mass, squares) AS effective_draws",
    )


def compute_majority_probabilities(
    strips: DataFrame, calls: DataFrame, units: DataFrame
) -> DataFrame:
    """Return A's majority probability and mean weight per contest, before and after conditioning on calls."""
    draws = unpack_draws(
        pack_blocks(
            strips, with_call_flags(units, calls), ["weight"], _eliminated_draws_mask()
        )
    )
    histogram = draws.groupBy("contest_id", weight_won().alias("weight_a")).agg(
        expr("count(*) AS before"),
        expr("count_if(getbit(ruled_out, lane) = 0) AS after"),
    )
    agg_exprs = [
        expr(agg_sql)
        for count_alias, phase in (("n_draws", "before"), ("n_surviving", "after"))
        for agg_sql in (
            f"coalesce(sum({phase}), 0) AS {count_alias}",
            f"try_divide(sum(if(2 * weight_a > total_weight, {phase}, 0)), sum({phase})) AS p_{phase}",
            f"try_divide(sum(weight_a * {phase}), sum({phase})) AS weight_{phase}",
        )
    ]
    return (
        compute_contest_totals(units)
        .join(histogram, "contest_id", "left")
        .groupBy("contest_id", "total_weight")
        .agg(*agg_exprs)
    )


def replay_calls(
    strips: DataFrame, active_calls: DataFrame, units: DataFrame
) -> DataFrame:
    """Apply the active calls in order, returning the surviving draw count and A's majority probability per step.

    Draws are scanned once rather than once per call, by counting each under the step that eliminates it.
    """
    call_order_window = Window.partitionBy("contest_id").orderBy(
        asc_nulls_last("call_id")
    )
    units = number_units(
        join_calls_to_units(active_calls.filter("outcome IS NOT NULL"), units, "right")
    )
    units = units.withColumn(
        "step", when(isnotnull("call_id"), row_number().over(call_order_window))
    )
    conflict_mask_expr = (
        "CASE outcome WHEN 1 THEN not_a WHEN 0 THEN not_b ELSE 0 END AS against"
    )
    blocks = pack_blocks(
        strips,
        units,
        ["step", "weight", conflict_mask_expr],
        expr("max(total_weight) AS total_weight"),
    )
    eliminations = (
        unpack_draws(blocks)
        .groupBy(
            "contest_id",
            expr(
                "array_min(filter(strips, strip -> getbit(strip.against, lane) = 1).step) AS at"
            ),
        )
        .agg(
            expr("count(*) AS draws"),
            count_if(2 * weight_won() > col("total_weight")).alias("majorities"),
        )
        .groupBy("contest_id")
        .agg(expr("collect_list(struct(at, draws, majorities)) AS exits"))
    )
    steps = units.groupBy("contest_id").agg(
        expr(
            "collect_list(struct(step, call_id, unit_code)) FILTER (WHERE step IS NOT NULL) AS steps"
        )
    )

    def sum_surviving(field: str) -> str:
        return f"aggregate(exits, 0L, (total, exit) -> total + if(exit.at <= step, 0, exit.{field}))"

    initial_step = (
        "struct(0 AS step, bigint(NULL) AS call_id, string(NULL) AS unit_code)"
    )
    return (
        steps.join(eliminations, "contest_id", "left")
        .selectExpr(
            "contest_id", "exits", f"inline(concat(array({initial_step}), steps))"
        )
        .selectExpr(
            "* EXCEPT (exits)",
            f"coalesce({sum_surviving('draws')}, 0) AS n_draws",
            f"try_divide({sum_surviving('majorities')}, {sum_surviving('draws')}) AS p_majority",
        )
    )


def find_suspect_calls(
    cells: DataFrame, calls: DataFrame, units: DataFrame
) -> DataFrame:
    """Return calls made for both sides, for an unknown unit code, or for a side that wins the unit in no draw."""
    win_flags = cells.groupBy("contest_id", "unit_name").agg(
        expr("bool_or(side <=> 'a') AS ever_a"), expr("bool_or(side <=> 'b') AS ever_b")
    )
    enriched_calls = join_calls_to_units(
        get_call_flags(calls),
        units.join(win_flags, ["contest_id", "unit_name"], "left"),
        "left",
    )
    calls_by_side = enriched_calls.selectExpr(
        "*",
        "stack(2, 'a', called_a, ever_a, 'b', called_b, ever_b) AS (side, called, ever_wins)",
    )
    checks = """stack(3, 'both_sides', called_a AND called_b,
                         'unknown_code', unit_code IS NULL,
                         'no_draw', NOT ever_wins)"""
    return (
        calls_by_side.filter("called")
        .selectExpr("contest_id", "side", "call_code", f"{checks} AS (problem, found)")
        .filter("found")
        .selectExpr("contest_id", "side", "call_code AS unit_code", "problem")
    )
