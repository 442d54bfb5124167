"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., Algorithmica 1996).

The mixture is a sequence of slots, each holding one block of one source. Block k of a source with weight w is released
at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned the released block with the
earliest deadline. After any t slots, each source's block count differs from w * t by less than one, regardless of its
size or the number of sources. Sorting by deadline alone is not enough, since a high-weight source could run ahead.

Sources of equal weight are scheduled round-robin as one stream with their combined weight, whose scheduling windows
fall within those of the individual sources. The number of pending blocks is therefore bounded by the number of
distinct weights, even with millions of hosts. Everything runs in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from oddsloom.llm.deadlines import earliest_deadline_first
from oddsloom.operators.sequences import scan_in_order
from oddsloom.runtime import broadcast_if_small, checkpointed, repartition_for_compute

# Wildcard source name. Its weight is split among all unlisted sources in proportion to their size.
OTHER_SOURCES = "*"

_SOURCE_EXPR = "coalesce(source, '') AS source"
_ROWS_PER_BUCKET = 500_000
_MIN_BUCKET_BITS = 8
_BLOCKS_PER_BATCH = 2**14
# Weights are scaled to integer ``units`` summing to about 2**61, so releases and deadlines use exact arithmetic.
_UNIT_BITS = 61


@dataclass(frozen=True)
class MixtureConfig:
    """Mixing options. Each block holds ``block_size`` documents from one source, shuffled using ``seed``.

    Larger blocks mean fewer blocks to schedule, but a source smaller than one block underfills its only slot.

    If ``size_column`` is set (e.g. a token count), block sizes and weights are measured in its units instead, and a
    block should fit at least one typical document. Sizes that are null or below 1 count as 1. Documents are never
    split: each is assigned to the block it starts in, and its source skips any further blocks it fills, so a source
    may deviate from its target by one block plus one document.

    Documents are never repeated. The mixture ends once sources holding more than ``dry_share`` of the total weight
    have run out of full blocks, so a tiny source cannot end it early. Until then, slots may be underfilled or empty.
    """

    block_size: int = 1
    dry_share: float = 0.01
    seed: int = 0
    size_column: str | None = None


def _size_column(column: str | None) -> Column:
    return (
        (greatest(col(column), lit(1)) if column else lit(1))
        .cast("bigint")
        .alias("size")
    )


def fixed_weights(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    """Build a weights DataFrame from a mapping such as ``{"web": 0.7, "books": 0.3}``. Only the ratios matter."""
    weight_map = create_map(
        *(lit(value) for entry in weights.items() for value in entry)
    )
    return spark.range(1).select(explode(weight_map).alias("source", "weight"))


def compute_tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    max_boost: float = 1.25,
    size_column: str | None = None,
) -> DataFrame:
    """Weight each source by its share after raising all sizes to ``exponent``. Empty input returns no rows.

    Weights are capped at ``max_boost`` times the source's original share so that small sources are not exhausted
    immediately. Sizes are document counts, or units of ``size_column`` as in ``MixtureConfig``. Sources of equal size
    get equal weights, so a corpus of size n has at most sqrt(2 n) distinct weights.
    """
    sizes = checkpointed(
        docs.groupBy(expr(_SOURCE_EXPR)).agg(
            F.sum(_size_column(size_column)).alias("count")
        )
    )
    tempered_size = F.pow("count", exponent)
    # Decimal sums are order-independent, which keeps the weights deterministic across runs.
    total_size, tempered_total = sizes.agg(
        F.sum("count"), F.sum(tempered_size.cast("decimal(38, 10)")).cast("double")
    ).first()
    weight = least(
        tempered_size / lit(tempered_total), max_boost * col("count") / lit(total_size)
    )
    return sizes.select("source", weight.alias("weight"))


def _join_source_weights(source_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the sources with a positive weight, with that weight as integer ``units``.

    ``alike`` is the number of sources with the same weight, and ``turn`` is the source's round-robin rank among them.
    """
    listed_weights = checkpointed(
        weights.groupBy(expr(_SOURCE_EXPR)).agg(
            expr("coalesce(double(sum(weight)), 0) AS weight")
        )
    )
    is_wildcard = col("source") == OTHER_SOURCES
    sources = checkpointed(
        source_sizes.join(listed_weights.filter(~is_wildcard), "source", "left")
    )
    if (
        wildcard_weight := listed_weights.filter(is_wildcard)
        .agg(F.max("weight"))
        .first()[0]
    ):
        unlisted_size = sources.filter("weight IS NULL").agg(F.sum("supply")).first()[0]
        sources = sources.withColumn(
            "weight",
            coalesce("weight", wildcard_weight * col("supply") / lit(unlisted_size)),
        )
    sources = sources.filter("weight > 0")
    total_weight = sources.agg(F.sum("weight")).first()[0] or 1
    if not math.isfinite(total_weight):
        raise ValueError("Weights must be finite.")

    scale = 2.0 ** (_UNIT_BITS - round(math.log2(total_weight)))
    sources = sources.select(
        "source", "supply", ceil(col("weight") * scale).alias("units")
    )
    streams = broadcast_if_small(
        checkpointed(sources.groupBy("units").agg(count("*").alias("alike")))
    )
    return checkpointed(
        scan_in_order(sources, ["units"], ["source"], totals={"turn": "1"}).join(
            streams, "units"
        )
    )


@dataclass(frozen=True)
class _PacingSql:
    """Build SQL for the release and deadline slots of a block count, for a stream of weight ``units / total``."""

    total: int

    def release(self, blocks: str, units: str = "units") -> str:
        return f"CAST({blocks} AS decimal(18, 0)) * {self.total}BD div ({units})"

    def deadline(self, blocks: str, units: str = "units") -> str:
        return (
            f"(CAST({blocks} AS decimal(18, 0)) * {self.total}BD - 1) div ({units}) + 1"
        )


def _assign_slots(sources: DataFrame, pacing: _PacingSql, block_size: int) -> DataFrame:
    """Assign a ``slot`` to each source's blocks, up to the first one it cannot fill, which is flagged ``is_dry``."""
    sources = sources.withColumn(
        "n_blocks", expr(f"greatest(supply div {block_size}, 1) + 1")
    )
    horizon = sources.agg(F.max(expr(pacing.deadline("n_blocks")))).first()[0] or 0
    batch_starts = repartition_for_compute(
        sources.selectExpr(
            "*", f"explode(sequence(0L, n_blocks - 1, {_BLOCKS_PER_BATCH}L)) AS first"
        )
    )
    blocks = batch_starts.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_BLOCKS_PER_BATCH}, n_blocks) - 1)) block",
    )
    blocks = blocks.selectExpr(
        "source",
        "block",
        "units",
        "block = n_blocks - 1 AS is_dry",
        f"{pacing.release('block * alike + turn - 1', 'units * alike')} AS release",
        f"{pacing.deadline('block * alike + turn', 'units * alike')} AS deadline",
        f"{pacing.deadline('block + 1')} AS own_deadline",
    )
    return earliest_deadline_first(blocks, ["own_deadline", "source"], horizon)


def _find_end_slot(slots: DataFrame, max_exhausted_units: float) -> int | None:
    """Return the first slot excluded from the mixture, or None if the mixture runs to the last document."""
    exhausted = scan_in_order(
        slots.filter("is_dry"), ["is_dry"], ["slot"], totals={"dry": "units"}
    )
    return (
        exhausted.filter(col("dry") > max_exhausted_units).agg(F.min("slot")).first()[0]
    )


def _with_shuffled_offsets(
    rows: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Add ``offset``, the cumulative size of the preceding rows of the same source in seeded hash order.

    Rows are bucketed by the top bits of the hash, which keeps window partitions small even for the largest source.
    Rows with the same id are tie-broken by ``version``, so offsets are deterministic across task retries.
    """
    bucket_bits = max(
        _MIN_BUCKET_BITS, (max_source_rows // _ROWS_PER_BUCKET).bit_length()
    )
    rows = rows.withColumn("lot", xxhash64(lit(seed), "doc_id")).withColumn(
        "pile", shiftright("lot", 64 - bucket_bits)
    )
    bucket_offset_sql = (
        "sum(size) OVER (PARTITION BY source ORDER BY pile) - size AS before"
    )
    buckets = (
        rows.groupBy("source", "pile")
        .agg(F.sum("size").alias("size"))
        .selectExpr("source", "pile", bucket_offset_sql)
    )
    running_size_sql = "sum(size) OVER (PARTITION BY source, pile ORDER BY lot, doc_id, size, version ROWS UNBOUNDED PRECEDING)"
    return rows.join(buckets, ["source", "pile"]).withColumn(
        "offset", expr(f"before + {running_size_sql} - size")
    )


def _build_schedule(
    docs: DataFrame, version: Column, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    rows = checkpointed(
        docs.select(
            "doc_id",
            expr(_SOURCE_EXPR),
            _size_column(config.size_column),
            version.alias("version"),
        )
    )
    source_sizes = checkpointed(
        rows.groupBy("source").agg(
            count("*").alias("n_docs"), F.sum("size").alias("supply")
        )
    )
    sources = _join_source_weights(source_sizes, weights)
    pacing = _PacingSql(sources.agg(F.sum("units")).first()[0] or 1)
    slots = checkpointed(_assign_slots(sources, pacing, config.block_size))
    end_slot = _find_end_slot(slots, config.dry_share * pacing.total)
    is_selected = coalesce(col("slot") < lit(end_slot), col("slot").isNotNull())

    rows = _with_shuffled_offsets(
        rows, source_sizes.agg(F.max("n_docs")).first()[0] or 0, config.seed
    )
    rows = rows.withColumn("block", expr(f"offset div {config.block_size}"))
    scheduled = rows.join(slots, ["source", "block"], "left")
    return scheduled.withColumn("selected", is_selected).selectExpr(
        "doc_id",
        "version",
        f"coalesce(units / {pacing.total}L, 0) AS target_share",
        "block",
        f"{pacing.release('block')} AS release",
        "own_deadline AS deadline",
        "slot",
        f"slot * {config.block_size} + offset % {config.block_size} AS position",
        "selected",
    )


def schedule_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the position in the mixture of each input row (``doc_id``, ``source``).

    ``weights`` must have a ``source`` and a finite ``weight``. The result contains the source's ``target_share``, the
    document's ``block`` with its ``release``, ``deadline`` and ``slot``, a unique ``position`` to sort by, and
    ``selected``, which is true if the slot comes before the end of the mixture.

    A null source is treated as "". Sources without a positive weight get no slot, and weights without documents are
    ignored. Deadline ties are broken by source name. Duplicate rows and rows with a null id each get their own
    position. Text of any length and all other columns are ignored, and empty input returns no rows.
    """
    return _build_schedule(docs, col("source"), weights, config).withColumnRenamed(
        "version", "source"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, with all their columns, sorted in mixture order.

    The schedule identifies rows only by a 128-bit content hash. Text is shuffled twice: for the join and for the sort.
    """
    row = struct("*")
    row_hash = struct(xxhash64(to_json(row)), xxhash64(row.cast("string")))
    positions = (
        _build_schedule(docs, row_hash, weights, config)
        .filter("selected")
        .select("version", "position")
    )
    rows = docs.select(row_hash.alias("version"), row.alias("row")).dropDuplicates(
        ["version"]
    )
    return (
        rows.join(positions.hint("merge"), "version")
        .orderBy("position")
        .select("row.*")
    )
