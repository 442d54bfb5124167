"""Near-duplicate detection using min-max hashing, with every edge verified against the full shingle sets.

1. Signatures are computed without a shuffle. Texts with identical shingle sets are deduplicated.
2. Texts that match in an LSH band share a bucket. Each bucket is assigned to its best-connected member, the *hub*, so
   a text is shuffled once per hub rather than once per band. A hub and all members of its buckets form a
   *candidate group*.
3. Each group is split into blocks of bounded size. Each block is compared internally and with the hub, and emits one
   edge per member rather than all pairs. This resolves small groups, and large groups of close copies, in linear time.
4. In a multi-block group, members that were not linked to the hub are *unlinked* (the ``loose`` column). They are
   compared block by block with the rest of the group so that no edge is missed. If there are many, this work is pruned
   first. Members connected to the hub through other groups no longer count as unlinked. Overlapping groups, such as
   those from one page template, are merged. Members with too few shared shingles to match anything are filtered out,
   which resolves groups that only share a passage.
5. Connected components over the edges give the duplicate groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    nvl,
    struct,
)

from oddsloom.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    offsets_to_segment_ids,
    text_or_empty,
)
from oddsloom.llm.components import connected_components
from oddsloom.llm.exclusion import bloom_anti_join
from oddsloom.llm.shingles import (
    SimilarityConfig,
    band_keys,
    cluster_by_similarity,
    min_max_signatures,
    shingle_sets,
)
from oddsloom.operators.ranking import keep_top_n
from oddsloom.runtime import broadcast_if_small, checkpointed


@dataclass(frozen=True)
class BlockingConfig:
    """Size limits for a comparison block: about ``documents`` texts, or fewer if they exceed ``shingles`` shingles.

    Candidate groups are regrouped if the average member would be compared with more than ``regroup_above`` blocks of
    unlinked members. Groups whose unlinked members fill more than ``screen_above`` blocks are prefiltered. These
    settings do not affect the result.
    """

    documents: int = 256
    shingles: int = 2**19
    screen_above: int = 16
    regroup_above: float = 2

    def needed(self, condition: Column | None = None) -> Column:
        """Return an aggregate for the number of blocks needed for a group's members, or those meeting ``condition``."""
        cost = greatest(col("n_shingles"), lit(self.shingles // self.documents))
        cost = least(cost, lit(self.shingles // 2))
        return ceil(
            F.sum(cost if condition is None else cost * condition.cast("int"))
            / self.shingles
        )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], similarity.words)
        keys = band_keys(
            min_max_signatures(sets, similarity.permutations), similarity.band_rows
        )
        return [
            batch["doc_id"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            list(keys),
        ]

    return map_text_batches(
        texts,
        hash_batch,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )


def _exact_duplicate_edges(signatures: DataFrame) -> DataFrame:
    fingerprint_groups = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("linked_id"), count("*").alias("size")
    )
    duplicates = broadcast_if_small(checkpointed(fingerprint_groups.filter("size > 1")))
    return signatures.join(duplicates, "fingerprint").select("doc_id", "linked_id")


def _build_candidate_groups(
    signatures: DataFrame, blocking: BlockingConfig
) -> DataFrame:
    """Return one row per ``hub`` and member, including the hub itself, with the group's ``n_blocks``."""
    distinct_signatures = signatures.groupBy(
        "fingerprint", "n_shingles", "buckets"
    ).agg(F.min("doc_id").alias("doc_id"))
    doc_buckets = distinct_signatures.select(
        "doc_id", "n_shingles", explode_outer("buckets").alias("bucket")
    )
    shared_buckets = checkpointed(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    doc_buckets = checkpointed(doc_buckets.join(shared_buckets, "bucket"))

    ranks = doc_buckets.groupBy("doc_id").agg(
        F.sum("count").alias("rank"), collect_list("bucket").alias("buckets")
    )
    hub_candidates = ranks.select("doc_id", "rank", explode("buckets").alias("bucket"))
    hubs = checkpointed(
        hub_candidates.groupBy("bucket").agg(
            expr("max_by(doc_id, (rank, ~doc_id)) AS hub")
        )
    )
    members = checkpointed(
        doc_buckets.join(hubs, "bucket")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )
    return members.join(
        _aggregate_by_hub(members, blocking.needed().alias("n_blocks")), "hub"
    )


def _aggregate_by_hub(members: DataFrame, *aggregates: Column) -> DataFrame:
    return broadcast_if_small(checkpointed(members.groupBy("hub").agg(*aggregates)))


def _select_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(checkpointed(members.select("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )


def _compare(
    members: DataFrame, texts: DataFrame, tiles: str, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each member to its ``tiles`` within the group, and link it to the first member of its cluster in each.

    The hub sorts first in any tile that contains it.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        hub = tile["hub"].to_numpy()
        order = np.lexsort([ids, ids != hub])
        ids = ids[order]
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.words)
        linked_ids = ids[
            cluster_by_similarity([sets[i] for i in order], similarity.percent)
        ]
        is_linked = linked_ids != ids
        return pa.table({"doc_id": ids[is_linked], "linked_id": linked_ids[is_linked]})

    tiled_texts = members.join(texts, "doc_id").selectExpr(
        "hub", f"explode({tiles}) AS tile", "doc_id", "text"
    )
    return tiled_texts.groupBy("hub", "tile").applyInArrow(
        find_edges, "doc_id bigint, linked_id bigint"
    )


def _find_unmatchable_docs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of texts with too many unique shingles to meet the similarity threshold with any other text."""

    def explode_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], similarity.words)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        row_indices = offsets_to_segment_ids(lengths_to_offsets(sizes))
        return [
            batch["doc_id"].take(row_indices),
            sizes[row_indices],
            np.concatenate(sets).astype(np.int64),
        ]

    text_counts = texts.groupBy("doc_id").count()
    shingles = map_text_batches(
        texts, explode_shingles, "doc_id bigint, n_shingles bigint, shingle bigint"
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unique_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("doc_id", "n_shingles")
        .agg(count("*").alias("n_private"))
    )
    unmatchable = unique_counts.filter(
        f"100 * (n_shingles - n_private) < {similarity.percent} * n_shingles"
    )
    return unmatchable.join(text_counts.filter("count = 1"), "doc_id").select("doc_id")


def _flag_unlinked_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the non-hub members, flagged ``loose`` if they have no direct edge to their hub."""
    direct_edges = edges.selectExpr(
        "linked_id AS hub", "doc_id", "true AS reached"
    ).distinct()
    joined = members.filter("doc_id != hub").join(
        direct_edges, ["hub", "doc_id"], "left"
    )
    return checkpointed(
        joined.selectExpr("hub", "doc_id", "n_shingles", "reached IS NULL AS loose")
    )


def _avg_unlinked_blocks(members: DataFrame, blocking: BlockingConfig) -> float:
    """Return the average number of blocks of unlinked members per group, weighted by group size."""
    group_stats = members.groupBy("hub").agg(
        count("*").alias("size"), blocking.needed(col("loose")).alias("n_loose")
    )
    return (
        group_stats.agg(expr("sum(double(size) * n_loose) / sum(size)")).first()[0]
        or 0.0
    )


def _filter_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the groups with members outside their hub's component, and flag only those members as ``loose``."""
    hub_components = (
        members.select("hub")
        .distinct()
        .join(components.toDF("hub", "home"), "hub", "left")
    )
    hub_lookup = broadcast_if_small(checkpointed(hub_components))
    member_components = members.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    unlinked_sql = "coalesce(component, doc_id) != coalesce(home, hub) AS loose"
    members = checkpointed(
        member_components.join(hub_lookup, "hub").selectExpr(
            "hub", "doc_id", "n_shingles", unlinked_sql
        )
    )
    return members.join(
        _aggregate_by_hub(members.filter("loose"), count("*").alias("n_loose")),
        "hub",
        "left_semi",
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge groups that share members when doing so reduces the number of pairs to compare."""
    min_hubs = members.groupBy("doc_id").agg(F.min("hub").alias("first"))
    overlaps = connected_components(
        members.join(min_hubs, "doc_id").select("hub", "first")
    ).toDF("hub", "family")
    members = members.join(broadcast_if_small(overlaps), "hub", "left").withColumn(
        "family", nvl("family", "hub")
    )
    merged = checkpointed(
        members.groupBy("family", "doc_id", "n_shingles").agg(
            bool_or("loose").alias("loose")
        )
    )

    pair_count = expr("double(count_if(loose)) * count(*)")
    unmerged_costs = (
        members.groupBy("family", "hub").agg(pair_count.alias("saved")).drop("hub")
    )
    savings = (
        unmerged_costs.union(merged.groupBy("family").agg(-pair_count))
        .groupBy("family")
        .agg(F.sum("saved").alias("saved"))
    )
    to_merge = broadcast_if_small(checkpointed(savings.filter("saved > 0")))
    merged_members = merged.join(to_merge, "family", "left_semi").withColumnRenamed(
        "family", "hub"
    )
    return checkpointed(
        members.join(to_merge, "family", "left_anti")
        .drop("family")
        .unionByName(merged_members)
    )


def _compare_unlinked_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
) -> DataFrame:
    """Compare each block of unlinked members with every block in its group. Unlinked blocks are numbered first."""
    block_counts = blocking.needed(col("loose")).alias("n_loose"), blocking.needed(
        ~col("loose")
    ).alias("n_reached")

    with_counts = members.join(_aggregate_by_hub(members, *block_counts), "hub")
    large_groups = with_counts.filter(col("n_loose") > blocking.screen_above)
    if not large_groups.isEmpty():
        unmatchable = large_groups.join(
            _find_unmatchable_docs(
                _select_member_texts(large_groups, texts), similarity
            ),
            "doc_id",
        )
        members = checkpointed(
            members.join(unmatchable, ["hub", "doc_id"], "left_anti")
        )
        with_counts = members.join(_aggregate_by_hub(members, *block_counts), "hub")

    block_sql = "if(loose, pmod(xxhash64(doc_id), n_loose), n_loose + pmod(xxhash64(doc_id), n_reached))"
    tiles = """transform(sequence(0, n_loose + if(loose, n_reached, 0) - 1),
                         other -> greatest(block, other) * n_loose + least(block, other))"""
    return _compare(
        with_counts.filter("n_loose > 0").withColumn("block", expr(block_sql)),
        texts,
        tiles,
        similarity,
    )


def _near_duplicate_edges(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
) -> DataFrame:
    members = _build_candidate_groups(signatures, blocking)
    texts = checkpointed(_select_member_texts(members, texts).distinct())
    tiles = "if(doc_id = hub, sequence(0, n_blocks - 1), array(pmod(xxhash64(doc_id), n_blocks)))"
    edges = checkpointed(_compare(members, texts, tiles, similarity))
    multi_block_groups = members.filter("n_blocks > 1")
    if multi_block_groups.isEmpty():
        return edges
    multi_block_groups = _flag_unlinked_members(multi_block_groups, edges)
    if (
        avg_blocks := _avg_unlinked_blocks(multi_block_groups, blocking)
    ) <= blocking.regroup_above:
        return (
            edges.union(
                _compare_unlinked_members(
                    multi_block_groups, texts, similarity, blocking
                )
            )
            if avg_blocks
            else edges
        )
    components = connected_components(edges)
    unresolved = _filter_unresolved_groups(multi_block_groups, components)
    if unresolved.isEmpty():
        return components
    return components.union(
        _compare_unlinked_members(
            _merge_overlapping_groups(unresolved), texts, similarity, blocking
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest connected id), ``kept`` and ``n_rows`` per ``doc_id``.

    A ``text`` that is null or has no words matches nothing. Rows with the same id are treated as one document, with
    the edges of all their texts and the largest shingle count. Rows with a null id are dropped.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), text_or_empty()
    )
    signatures = checkpointed(_compute_signatures(texts, similarity))
    non_empty = signatures.filter("n_shingles > 0")
    edges = _exact_duplicate_edges(non_empty).union(
        _near_duplicate_edges(non_empty, texts, similarity, blocking)
    )
    return (
        signatures.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows"))
        .join(connected_components(edges), col("doc_id") == col("node"), "left")
        .withColumn("component_id", coalesce("component", "doc_id"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per duplicate group, with all its columns: the first when ordered by id, then text.

    Remaining ties are broken by the other columns, so the result does not depend on input order.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = checkpointed(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    unique_rows = bloom_anti_join(rows, duplicate_ids, "doc_id")
    repeated_id_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter("kept")), "doc_id", "left_semi"
    )
    deduplicated_rows = keep_top_n(
        repeated_id_rows, ["doc_id"], ["row.text", col("row").cast("string")], 1
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))
