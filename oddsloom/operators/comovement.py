"""Joint win counts, conditional probabilities and correlations between units across draws."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr
from pyspark.sql.types import ArrayType, IntegerType

from oddsloom.operators.draws import pack_blocks
from oddsloom.operators.units import number_units, build_rosters
from oddsloom.operators.vectors import group_indices_by_key, sum_vectors


def build_win_bitmask_matrix(blocks: pa.Array, n_units: int) -> np.ndarray:
    """Return the ``won`` bitmasks as a matrix with one row per block and one column per ``unit_no``."""
    entries = blocks.flatten()
    bitmasks = np.zeros((len(blocks), n_units), np.int64)
    block_indices = np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
    bitmasks[block_indices, entries.field("unit_no").to_numpy()] = entries.field(
        "won"
    ).to_numpy()
    return bitmasks


def _count_joint_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contest_ids = batch["contest_id"].to_numpy()
        unit_counts = batch["n_units"].to_numpy()
        draw_counts = np.bitwise_count(batch["drawn"].to_numpy().view(np.uint64))
        group_keys, counts = [], []
        for indices in group_indices_by_key(contest_ids):
            bitmasks = build_win_bitmask_matrix(
                batch["strips"].take(indices), unit_counts[indices].max()
            ).view(np.uint64)
            joint_wins = np.zeros((bitmasks.shape[1],) * 2, np.int64)
            for block in bitmasks:
                joint_wins += np.bitwise_count(block[:, None] & block)
            group_keys.append(contest_ids[indices[0]])
            counts.append(
                np.append(draw_counts[indices].sum(dtype=np.int64), joint_wins)
            )
        yield pa.record_batch(
            {
                "contest_id": pa.array(group_keys, pa.int64()),
                "counts": pa.array(counts, pa.list_(pa.int64())),
            }
        )


def compute_joint_wins(packed_draws: DataFrame, units: DataFrame) -> DataFrame:
    """Return one row per contest with draws: ``n_draws`` and A's joint win count for each unit pair, ``both_won``.

    ``both_won`` is a row-major square matrix over the units in code order; its diagonal holds per-unit win counts. It
    is empty if no cell matches a unit. Each task counts the shared bits in its own blocks and only the small partial
    matrices are summed, which avoids exploding to one row per draw and unit pair.
    """
    blocks = pack_blocks(
        packed_draws,
        number_units(units),
        ["unit_no"],
        expr("coalesce(max(n_units), 0) AS n_units"),
    )
    partial_counts = blocks.mapInArrow(
        _count_joint_wins, "contest_id bigint, counts array<bigint>"
    )
    return sum_vectors(partial_counts, ["contest_id"], "counts").selectExpr(
        "contest_id",
        "counts[0] AS n_draws",
        "slice(counts, 2, size(counts)) AS both_won",
    )


def compute_pairwise_conditionals(
    packed_draws: DataFrame, units: DataFrame
) -> DataFrame:
    """For each ordered pair of units, return A's win probability in the second if it wins the first and if not."""

    def joint_wins_expr(row_index: str, col_index: str) -> str:
        return f"coalesce(get(both_won, {row_index} * size(roster) + {col_index}), 0)"

    contests = build_rosters(units).join(
        compute_joint_wins(packed_draws, units), "contest_id"
    )
    given_units = contests.selectExpr(
        "*", "posexplode(roster.unit_code) AS (given_no, given_code)"
    )
    pairs = given_units.selectExpr(
        "*", "posexplode(roster.unit_code) AS (unit_no, unit_code)"
    ).filter("given_no != unit_no")
    given_won = joint_wins_expr("given_no", "given_no")
    other_won = joint_wins_expr("unit_no", "unit_no")
    both_won = joint_wins_expr("given_no", "unit_no")
    return pairs.selectExpr(
        "contest_id",
        "given_code",
        "unit_code",
        f"{given_won} AS n_won",
        f"n_draws - {given_won} AS n_not_won",
        f"try_divide({both_won}, {given_won}) AS p_if_won",
        f"try_divide({other_won} - {both_won}, n_draws - {given_won}) AS p_if_not_won",
    )


def _label_connected_components(
    n_draws: int, both_won: np.ndarray, min_correlation: float
) -> np.ndarray:
    """Label each unit with the lowest unit index in its connected component of the thresholded correlation graph."""
    n_units = math.isqrt(len(both_won))
    joint_wins = both_won.reshape(n_units, n_units).astype(float)
    covariance = n_draws * joint_wins - np.outer(
        joint_wins.diagonal(), joint_wins.diagonal()
    )
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    adjacency = (
        np.divide(
            covariance, scale, out=np.full_like(scale, -np.inf), where=scale > 0
        ).round(9)
        >= min_correlation
    )
    labels = np.arange(n_units)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=n_units
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def find_correlated_blocs(
    packed_draws: DataFrame, units: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Assign each unit to a bloc: a connected component of units linked by correlations >= ``min_correlation``."""

    @arrow_udf(ArrayType(IntegerType()))
    def label_components(n_draws: pa.Array, both_won: pa.Array) -> pa.Array:
        labels = [
            (
                _label_connected_components(
                    draw_count.as_py(), counts.values.to_numpy(), min_correlation
                ).tolist()
                if counts.is_valid
                else None
            )
            for draw_count, counts in zip(n_draws, both_won)
        ]
        return pa.array(labels, pa.list_(pa.int32()))

    members = (
        build_rosters(units, "weight")
        .join(compute_joint_wins(packed_draws, units), "contest_id", "left")
        .select(
            "contest_id",
            "roster",
            label_components("n_draws", "both_won").alias("leaders"),
        )
        .selectExpr("*", "posexplode(roster) AS (unit_no, unit)")
        .selectExpr(
            "contest_id",
            "unit.*",
            "roster[coalesce(get(leaders, unit_no), unit_no)].unit_code AS bloc_code",
        )
    )
    bloc_window = Window.partitionBy("contest_id", "bloc_code")
    return members.withColumns(
        {
            "bloc_size": count("*").over(bloc_window),
            "bloc_weight": F.sum("weight").over(bloc_window),
        }
    ).drop("weight")
