"""Fit one iterative model per contest, for any number of draws.

Contest sizes are computed first. A contest whose packed draws fit in one shard is fitted entirely within one task.
Larger contests are split into shards, and each iteration computes per-shard statistics in parallel and sums them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    StructField,
    StructType,
)

from oddsloom.operators.comovement import build_win_bitmask_matrix
from oddsloom.operators.draws import BLOCK_SIZE, pack_blocks, unpack_bitmasks
from oddsloom.operators.units import number_units, build_rosters
from oddsloom.operators.vectors import sum_vectors
from oddsloom.runtime import (
    checkpointed,
    fits_broadcast,
    resolve_output_dir,
    repartition_for_compute,
)
from oddsloom.sources.store import StoredTable

# Approximate number of cells (draws x units) per shard: 128 MB once unpacked.
MAX_SHARD_CELLS = 2**24


class DrawModel(ABC):
    """Base class for per-contest models. ``wins`` is a draws-by-units matrix, 1 where A wins and 0 otherwise."""

    columns: ClassVar[str]
    done: bool

    @abstractmethod
    def __init__(self, roster: list[dict]) -> None:
        """Initialise the model from the contest's units, given in column order."""

    @abstractmethod
    def measure(self, wins: np.ndarray) -> np.ndarray:
        """Return a vector of partial sums over a subset of the draws."""

    @abstractmethod
    def update(self, totals: np.ndarray) -> None:
        """Run one iteration using the sums over all draws, and set ``done`` when fitting is complete."""

    @abstractmethod
    def describe(self, wins: np.ndarray) -> dict[str, np.ndarray]:
        """Return the fitted model's output ``columns`` for a subset of the draws."""


def _unpack_shard(
    blocks: pa.ListScalar, roster: pa.ListScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a shard into its draw ids and ``wins`` matrix."""
    block_ids, draw_bitmasks, strips = blocks.values.flatten()
    is_present = unpack_bitmasks(draw_bitmasks.to_numpy()).astype(bool)
    draw_ids = block_ids.to_numpy()[:, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE)
    wins = unpack_bitmasks(build_win_bitmask_matrix(strips, len(roster))).transpose(
        0, 2, 1
    )
    return draw_ids[is_present], wins[is_present].astype(float)


def _build_output_batch(
    contest_id: pa.Scalar, model: DrawModel, draw_ids: np.ndarray, wins: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "contest_id": np.full(len(draw_ids), contest_id.as_py()),
            "draw_id": draw_ids,
            **model.describe(wins),
        }
    )


def _collect_blocks(blocks: DataFrame, *keys: str) -> DataFrame:
    return (
        repartition_for_compute(blocks, *keys)
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(block, drawn, strips))) AS blocks"))
    )


def _with_roster(df: DataFrame, contests: DataFrame) -> DataFrame:
    return df.join(contests, "contest_id", "left").withColumn(
        "roster", expr("coalesce(roster, array())")
    )


def _fit_unsharded(
    blocks: DataFrame, contests: DataFrame, model_cls: type[DrawModel], schema: str
) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contest_id, shard, roster in zip(
                batch["contest_id"], batch["blocks"], batch["roster"]
            ):
                model, (draw_ids, wins) = model_cls(roster.as_py()), _unpack_shard(
                    shard, roster
                )
                while not model.done:
                    model.update(model.measure(wins))
                yield _build_output_batch(contest_id, model, draw_ids, wins)

    return _with_roster(_collect_blocks(blocks, "contest_id"), contests).mapInArrow(
        fit_partition, schema
    )


@arrow_udf(ArrayType(DoubleType()))
def _compute_shard_stats(
    models: pa.Array, shards: pa.Array, contests: pa.Array
) -> pa.Array:
    partial_sums = [
        cloudpickle.loads(model.as_py()).measure(_unpack_shard(shard, roster)[1])
        for model, shard, roster in zip(models, shards, contests)
    ]
    return pa.array(partial_sums, pa.list_(pa.float64()))


@arrow_udf(
    StructType([StructField("model", BinaryType()), StructField("done", BooleanType())])
)
def _update_models(models: pa.Array, totals: pa.Array) -> pa.Array:
    states = []
    for pickled_model, sums in zip(models, totals):
        model = cloudpickle.loads(pickled_model.as_py())
        if not model.done:
            model.update(sums.values.to_numpy())
        states.append((cloudpickle.dumps(model), model.done))
    return pa.array(states, pa.struct({"model": pa.binary(), "done": pa.bool_()}))


def _join_models_to_shards(states: DataFrame, shards: DataFrame) -> DataFrame:
    """Join each shard to its contest's model. Models are broadcast if they fit, else replicated per shard and shuffled."""
    if fits_broadcast(
        states.agg(expr("sum(length(model) + length(to_json(roster)))")).first()[0]
    ):
        joined = shards.join(broadcast(states), "contest_id")
    else:
        replicated_states = states.withColumn(
            "shard", expr("explode(sequence(0, n_shards - 1))")
        )
        joined = shards.join(replicated_states.hint("merge"), ["contest_id", "shard"])
    return joined.select("contest_id", "model", "blocks", "roster")


def _fit_sharded(
    blocks: DataFrame,
    large_contests: DataFrame,
    contests: DataFrame,
    model_cls: type[DrawModel],
    schema: str,
) -> DataFrame:
    @arrow_udf(BinaryType())
    def init_models(rosters: pa.Array) -> pa.Array:
        return pa.array(
            [cloudpickle.dumps(model_cls(roster)) for roster in rosters.to_pylist()],
            pa.binary(),
        )

    def apply_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contest_id, model, shard, roster in zip(*batch.columns):
                yield _build_output_batch(
                    contest_id,
                    cloudpickle.loads(model.as_py()),
                    *_unpack_shard(shard, roster),
                )

    sharded_blocks = blocks.join(large_contests, "contest_id").withColumn(
        "shard", expr("pmod(xxhash64(block), n_shards)")
    )
    shards = checkpointed(_collect_blocks(sharded_blocks, "contest_id", "shard"))

    state_table = StoredTable(
        blocks.sparkSession, resolve_output_dir(blocks.sparkSession, None)
    )
    states = state_table.replace(
        _with_roster(large_contests, contests).withColumns(
            {"model": init_models("roster"), "done": lit(False)}
        )
    )
    while not (unconverged := states.filter("NOT done")).isEmpty():
        shard_stats = _join_models_to_shards(unconverged, shards).withColumn(
            "totals", _compute_shard_stats("model", "blocks", "roster")
        )
        next_states = states.join(
            sum_vectors(shard_stats, ["contest_id"], "totals"), "contest_id", "left"
        )
        next_states = next_states.withColumn("next", _update_models("model", "totals"))
        states = state_table.replace(
            next_states.select("contest_id", "n_shards", "roster", "next.*")
        )
    return _join_models_to_shards(states, shards).mapInArrow(apply_models, schema)


def fit_per_contest(
    strips: DataFrame,
    units: DataFrame,
    model_cls: type[DrawModel],
    *unit_columns: str,
    shard_cells: int = MAX_SHARD_CELLS,
) -> DataFrame:
    """Fit a model per contest and return one row per draw with its ``columns``. Rosters include ``unit_columns``."""
    schema = f"contest_id bigint, draw_id bigint, {model_cls.columns}"
    contests = build_rosters(units, *unit_columns)
    blocks = checkpointed(
        pack_blocks(
            strips, number_units(units), ["unit_no"], expr("max(n_units) AS n_units")
        )
    )
    n_shards_expr = f"ceil(count(*) * {BLOCK_SIZE} * coalesce(max(n_units), 1) / {shard_cells}) AS n_shards"
    large_contests = (
        blocks.groupBy("contest_id").agg(expr(n_shards_expr)).filter("n_shards > 1")
    )
    if large_contests.isEmpty():
        return _fit_unsharded(blocks, contests, model_cls, schema)
    large_contests = checkpointed(large_contests)
    unsharded_results = _fit_unsharded(
        blocks.join(large_contests, "contest_id", "left_anti"),
        contests,
        model_cls,
        schema,
    )
    return unsharded_results.unionByName(
        _fit_sharded(blocks, large_contests, contests, model_cls, schema)
    )
