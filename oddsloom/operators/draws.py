"""Bit-packing for simulation draws, by far the largest input. Draw operators start from this packed format.

The long-format table has one row (*cell*) per draw and unit. Before any shuffle or join, each map task packs its
cells into *strips*: 64-bit bitmasks with one bit per draw, covering one unit and one *block* of 64 consecutive draw
ids. This reduces the row count by up to 64x, deduplicates cells, and avoids skew from large contests because work is
partitioned by block rather than by contest. A contest may have any number of units and arbitrary draw ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    expr,
    least,
    lit,
    xxhash64,
)

from oddsloom.operators.ranking import keep_top_n
from oddsloom.runtime import broadcast_if_small, checkpointed, fits_broadcast

BLOCK_SIZE = 64
_BLOCK_EXPR = "shiftright(draw_id, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(draw_id & 63))"
_STRIP_KEY = ["contest_id", "block", "unit_name"]
_BLOCK_KEY_BYTES = 24

# Number of consecutive blocks kept in the same partition, so that a small contest is aggregated by a single task.
_BLOCKS_PER_RUN = 256
# Renumbering sorts a contest's cells, which is only worthwhile if it reduces the strip count by at least 4x.
_MIN_PACKING_GAIN = 4


def with_dense_ids(
    cells: DataFrame, shard_draws: int = _BLOCKS_PER_RUN * BLOCK_SIZE // 2
) -> DataFrame:
    """Renumber draws in contests whose ids are too sparse to pack efficiently, such as seeds. Triggers a Spark job.

    The mapping is one-to-one within a contest, so use this wherever the ids themselves are not returned.
    Draws are hashed into shards of about ``shard_draws`` draws and each shard is numbered independently, so no global
    id mapping is built or joined. Cells of other contests are not shuffled.
    """
    contest_sizes = cells.groupBy("contest_id").agg(
        expr("approx_count_distinct(draw_id, 0.15) AS draws"),
        expr(f"approx_count_distinct({_BLOCK_EXPR}, 0.15) AS blocks"),
    )
    sparse_contests = contest_sizes.filter(
        f"blocks >= {_MIN_PACKING_GAIN} * ceil(draws / {BLOCK_SIZE})"
    )
    if sparse_contests.isEmpty():
        return cells
    shard_count_expr = f"ceil(draws / {shard_draws}) AS shards"
    shard_counts = broadcast_if_small(
        checkpointed(sparse_contests.selectExpr("contest_id", shard_count_expr))
    )
    sharded = cells.join(shard_counts, "contest_id").selectExpr(
        "*", "pmod(xxhash64(draw_id), shards) AS shard"
    )
    dense_id_expr = "shiftleft(shard, 32) + dense_rank() OVER (PARTITION BY contest_id, shard ORDER BY draw_id) - 1"
    renumbered = sharded.withColumn("draw_id", expr(dense_id_expr)).select(
        cells.columns
    )
    return renumbered.unionByName(cells.join(shard_counts, "contest_id", "left_anti"))


def pack_strips(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pack cells into one row of bitmasks per contest, block and unit name. ``side`` must be ``a``, ``b`` or null.

    The bitmasks mark the draws with a cell for A (``won``), a cell not for A (``not_a``) and a cell not for B
    (``not_b``). ``extra_aggs`` are additional aggregates over the cells.
    """
    return (
        cells.withColumn("block", expr(_BLOCK_EXPR))
        .groupBy(*_STRIP_KEY)
        .agg(
            expr(f"bit_or(if(side = 'a', {_BIT_MASK_EXPR}, 0)) AS won"),
            expr(f"bit_or(if(side = 'a', 0, {_BIT_MASK_EXPR})) AS not_a"),
            expr(f"bit_or(if(side = 'b', 0, {_BIT_MASK_EXPR})) AS not_b"),
            *extra_aggs,
        )
    )


def _count_repeated_cells(cells: DataFrame, blocks: DataFrame) -> DataFrame:
    return (
        cells.withColumn("block", expr(_BLOCK_EXPR))
        .join(blocks, ["contest_id", "block"], "left_semi")
        .groupBy(*_STRIP_KEY, expr(f"{_BIT_MASK_EXPR} AS word"))
        .agg(
            expr("count(*) - 1 AS cells"),
            expr("greatest(count_if(side = 'a') - 1, 0) AS wins"),
        )
        .filter("cells > 0")
        .groupBy(*_STRIP_KEY)
        .agg(expr("collect_list(struct(word, cells, wins)) AS recounted"))
    )


def pack_with_repeats(cells: DataFrame) -> DataFrame:
    """Pack cells into strips with duplicate counts, for shares that must count every cell. Triggers Spark jobs.

    Each entry in ``repeats`` has a bitmask of draws (``word``) and the number of extra ``cells`` and ``wins`` each of
    those draws has beyond its single bit. XOR parity detects cells that occur twice, and the strip's cell count
    verifies that none occurs more often. Only the rare blocks that fail this check are recounted in a second pass.
    """
    parity_aggs = expr(f"bit_xor({_BIT_MASK_EXPR}) AS odd_cells"), expr(
        f"bit_xor(if(side = 'a', {_BIT_MASK_EXPR}, 0)) AS odd_wins"
    )
    duplicate_mask = "(won | not_a) & ~odd_cells"
    strips = checkpointed(
        pack_strips(cells, expr("count(*) AS n_cells"), *parity_aggs).selectExpr(
            "* EXCEPT (n_cells, odd_cells, odd_wins)",
            f"n_cells = bit_count(won | not_a) + bit_count({duplicate_mask}) AS proven",
            f"""if({duplicate_mask} = 0, NULL, array(struct({duplicate_mask} AS word, 1L AS cells, 0L AS wins),
                                             struct(won & ~odd_wins AS word, 0L AS cells, 1L AS wins))) AS repeats""",
        )
    )
    blocks_to_recount = strips.filter("NOT proven").select("contest_id", "block")
    if size_bytes := blocks_to_recount.count() * _BLOCK_KEY_BYTES:
        recounted = _count_repeated_cells(
            cells,
            (
                broadcast(blocks_to_recount)
                if fits_broadcast(size_bytes)
                else blocks_to_recount
            ),
        )
        strips = strips.join(recounted, _STRIP_KEY, "left").withColumn(
            "repeats", coalesce("recounted", "repeats")
        )
    return strips.drop("proven", "recounted")


def pack_blocks(
    strips: DataFrame, units: DataFrame, fields: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per contest and block, with a ``drawn`` bitmask of its draws and a ``strips`` array of its units.

    Each array entry has the unit's ``won`` bitmask and the SQL expressions in ``fields``, which may reference columns
    of ``strips`` and ``units``. ``extra_aggs`` are additional aggregates over those columns. Names that match no unit
    are left out of the array but still contribute to ``drawn``.
    """
    entries = f"collect_list(struct({', '.join(fields)}, won)) FILTER (WHERE unit_code IS NOT NULL)"
    return (
        strips.join(units, ["contest_id", "unit_name"], "left")
        .withColumn("run", expr(f"block div {_BLOCKS_PER_RUN}"))
        .repartition("contest_id", "run")
        .groupBy("contest_id", "run", "block")
        .agg(
            expr("bit_or(won | not_a) AS drawn"),
            expr(f"sort_array({entries}) AS strips"),
            *extra_aggs,
        )
        .drop("run")
    )


def pack_weights(weights: DataFrame) -> DataFrame:
    """Return one row per contest and block, with a ``weights`` array of each draw's ``bit`` and ``draw_weight``."""
    entries = expr(
        f"sort_array(collect_list(struct({_BIT_MASK_EXPR} AS bit, draw_weight))) AS weights"
    )
    return weights.groupBy("contest_id", expr(f"{_BLOCK_EXPR} AS block")).agg(entries)


def unpack_draws(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per draw, adding ``lane``, the draw's bit position in each bitmask.

    Only positions from the lowest to the highest set bit are generated, so sparse ids cost one row each instead of 64.
    """
    trailing_zeros = "bit_count(~drawn & coalesce(try_subtract(drawn, 1), ~drawn))"
    bit_positions = f"sequence({trailing_zeros} % {BLOCK_SIZE}, length(bin(drawn)) - 1)"
    return blocks.withColumn("lane", expr(f"explode({bit_positions})")).filter(
        "getbit(drawn, lane) = 1"
    )


def units_won() -> Column:
    """Return the ``strips`` entries for the units that A wins in an unpacked draw."""
    return expr("filter(strips, strip -> getbit(strip.won, lane) = 1)")


def weight_won() -> Column:
    """Return the total weight that A wins in an unpacked draw. The ``strips`` entries must have a ``weight`` field."""
    return expr(
        "aggregate(strips, 0L, (total, strip) -> if(getbit(strip.won, lane) = 1, total + strip.weight, total))"
    )


def count_draws(blocks: DataFrame, output_col: str) -> DataFrame:
    """Count the draws in each contest."""
    return blocks.groupBy("contest_id").agg(F.sum(bit_count("drawn")).alias(output_col))


def unpack_bitmasks(bitmasks: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit mask along a new last axis, least significant bit first."""
    return np.unpackbits(
        bitmasks.astype("<i8")[..., None].view(np.uint8), axis=-1, bitorder="little"
    )


def sample(cells: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` draws per contest uniformly without replacement, with an inverse-probability ``sample_weight``.

    The draws with the smallest hashes are selected, so the sample is deterministic across reruns, retries and row order.
    """
    draws = cells.groupBy("contest_id", "draw_id").agg(expr("count(*) AS n_cells"))
    sampled = keep_top_n(
        draws,
        ["contest_id"],
        [xxhash64("contest_id", "draw_id", lit(seed)), "draw_id"],
        size,
    )
    total_draws = expr("count_if(n_cells > 0)")
    weights = draws.groupBy("contest_id").agg(
        (total_draws / least(total_draws, lit(size))).alias("sample_weight")
    )
    return sampled.drop("place").join(weights, "contest_id")
