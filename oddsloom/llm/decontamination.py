"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units.

Documents and benchmark items are converted to templates, split into n-grams and joined on the n-gram hashes. A
bounded-size Bloom filter of the benchmark n-grams discards nearly all non-matching n-grams before the shuffle. N-grams
that match at the same offset form one occurrence of an item. An occurrence is valid only if its slots are filled
consistently: values that are equal in the item must be equal in the document, and distinct values must stay distinct.

Thousands of items may share an instruction or a whole template. Such *boilerplate* n-grams are joined against one
representative per group of items with the same boilerplate, and against another member only where one of its
non-boilerplate n-grams has matched. Group members are counted by length, so the result equals that of a full join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    crc32,
    expr,
    flatten,
    least,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from oddsloom.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    cache_per_worker,
    text_or_empty,
    rolling_hashes,
)
from oddsloom.llm.exclusion import bloom_anti_join
from oddsloom.llm.templates import VIEWS, Template, build_template, token_reader
from oddsloom.runtime import broadcast_if_small, checkpointed

# The Bloom filter uses one 64-bit word per benchmark n-gram, clamped to these powers of two: 512 kB to 16 MB.
_BLOOM_WORDS_LOG2 = (16, 21)
_BLOOM_NUM_HASHES = 4

_NGRAM_SCHEMA = "view int, hash bigint, size int, place int, n_tokens int, slots array<bigint>, slot_places array<int>"
_NGRAM_JOIN_KEY = ["view", "hash", "size"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark items against documents.

    N-grams have ``window`` tokens; a shorter item is a single n-gram. The n-grams of one occurrence must cover at least
    ``min_words`` non-slot tokens, so that a bare sequence of numbers never matches. Items with fewer tokens than that
    would match by chance, so they must appear verbatim as a standalone phrase or, if a single token, be the whole text.

    A document contains an item if it matches ``min_tokens`` of its tokens verbatim, or all of a shorter item. A match
    with substituted slot values must also cover ``min_template_share`` of the item and reach ``min_consistency``.
    Consistency is the smaller of the two sides' distinct value counts divided by the number of distinct value pairs,
    which is 1 for a one-to-one mapping.

    An n-gram is boilerplate if it occurs in more than ``stock_above`` items.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_template_share: float = 0.5
    min_consistency: float = 0.85
    stock_above: int = 16


def _extract_ngrams(
    df: DataFrame,
    sizes: Sequence[int],
    select_starts: Callable[[Template, np.ndarray, int], np.ndarray],
    config: MatchConfig,
    max_item_tokens: int = 2**31,
) -> DataFrame:
    """Extract n-grams from each ``key``'s ``text`` at the positions returned by ``select_starts(view, hashes, size)``.

    An n-gram is dropped only if the n-grams within one item length of it have too few words to form an occurrence.
    """
    get_reader = cache_per_worker(df.sparkSession, token_reader)

    def extract_batch(batch: pa.RecordBatch) -> list:
        tokens, bounds = get_reader()(batch["text"])
        chunks = []
        for view_idx, slot_kinds in enumerate(VIEWS):
            view = build_template(tokens, bounds, slot_kinds)
            for size in (
                size for size in sizes if size >= config.min_words or not slot_kinds
            ):
                hashes = rolling_hashes(view.symbols, size)
                starts = select_starts(view, hashes, size)
                row_idx = np.searchsorted(view.bounds, starts, "right") - 1
                in_bounds = starts + size <= view.bounds[row_idx + 1]
                starts = starts[in_bounds]
                row_idx = row_idx[in_bounds]
                spans = starts[:, None] + np.arange(size)
                word_positions = np.unique(spans[~view.is_slot[spans]])
                first = np.searchsorted(
                    word_positions,
                    np.maximum(starts + size - max_item_tokens, view.bounds[row_idx]),
                )
                last = np.searchsorted(
                    word_positions,
                    np.minimum(starts + max_item_tokens, view.bounds[row_idx + 1]),
                )
                is_valid = last - first >= config.min_words
                if size < config.min_words:
                    is_phrase = view.breaks[starts] & view.breaks[starts + size]
                    is_valid = (
                        is_phrase if size > 1 else np.diff(view.bounds)[row_idx] == 1
                    )
                starts = starts[is_valid]
                row_idx = row_idx[is_valid]
                spans = spans[is_valid]
                is_slot = view.is_slot[spans]
                slot_offsets = lengths_to_offsets(is_slot.sum(axis=1))
                chunks.append(
                    [
                        batch["key"].take(row_idx),
                        np.full(len(starts), view_idx),
                        hashes[starts].view(np.int64),
                        np.full(len(starts), size),
                        starts - view.bounds[row_idx],
                        np.diff(view.bounds)[row_idx],
                        pa.ListArray.from_arrays(
                            slot_offsets, view.values[spans[is_slot]].view(np.int64)
                        ),
                        pa.ListArray.from_arrays(
                            slot_offsets, (spans - view.bounds[row_idx, None])[is_slot]
                        ),
                    ]
                )
        return [pa.chunked_array(column).combine_chunks() for column in zip(*chunks)]

    return map_text_batches(
        df, extract_batch, f"key {dict(df.dtypes)['key']}, {_NGRAM_SCHEMA}"
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def select_starts(view: Template, hashes: np.ndarray, size: int) -> np.ndarray:
        return (
            np.arange(len(hashes))
            if size == config.window
            else view.bounds[:-1][np.diff(view.bounds) == size]
        )

    unique_items = benchmark.groupBy(text_or_empty()).agg(F.min("item_id").alias("key"))
    return _extract_ngrams(
        unique_items, range(1, config.window + 1), select_starts, config
    )


def _build_bloom_filter(ngrams: DataFrame, n_ngrams: int) -> np.ndarray:
    """Build a blocked Bloom filter: a hash's high bits select the word, and its low bits select the bits to set."""
    log2_words = int(np.clip(n_ngrams.bit_length(), *_BLOOM_WORDS_LOG2))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {6 * probe}) & 63))"
        for probe in range(_BLOOM_NUM_HASHES)
    )
    word_masks = (
        ngrams.groupBy(shiftrightunsigned("hash", 64 - log2_words))
        .agg(expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    words = np.zeros(2**log2_words, np.int64)
    words[word_masks.column(0).to_numpy()] = word_masks.column(1).to_numpy()
    return words.view(np.uint64)


def _text_hash_key() -> Column:
    """Return a 96-bit hash of ``text``. With 64 bits, collisions among billions of texts would flag some clean ones."""
    return struct(xxhash64("text").alias("high"), crc32("text").alias("low")).alias(
        "key"
    )


def _extract_candidate_ngrams(
    docs: DataFrame, item_ngrams: DataFrame, config: MatchConfig
) -> DataFrame:
    n_ngrams, sizes, max_item_tokens = item_ngrams.agg(
        count("*"), collect_set("size"), F.max("n_tokens")
    ).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_ngrams, n_ngrams)
    )

    def select_starts(view: Template, hashes: np.ndarray, size: int) -> np.ndarray:
        words = bloom.value[
            (hashes >> (65 - len(bloom.value).bit_length())).view(np.int64)
        ]
        starts = np.flatnonzero(words)
        for probe in range(_BLOOM_NUM_HASHES):
            starts = starts[
                words[starts] >> (hashes[starts] >> 6 * probe & 63) & 1 == 1
            ]
        return starts

    texts = docs.select(_text_hash_key(), text_or_empty())
    return _extract_ngrams(
        texts, sizes or [config.window], select_starts, config, max_item_tokens or 0
    )


def _group_boilerplate_items(boilerplate: DataFrame) -> DataFrame:
    """Map each ``item`` to its representative (``leader``) and its group (``kind``).

    The representative is the shortest item with the same boilerplate n-grams, relative offsets and pattern of repeated
    slot values. The ``n_alike`` items with the same representative and length in every view form a group, which is
    identified by its smallest item id.
    """
    ngrams_by_item = boilerplate.groupBy("item").agg(
        expr("sort_array(collect_list((item_place, hash, item_slots))) AS windows")
    )
    signatures = checkpointed(
        ngrams_by_item.withColumn("fills", flatten("windows.item_slots")).selectExpr(
            "item",
            "item.view",
            "transform(windows, own -> (own.item_place - windows[0].item_place, own.hash)) AS wording",
            "transform(fills, fill -> array_position(fills, fill)) AS repeats",
        )
    )
    signature_cols = ["view", "wording", "repeats"]
    with_leader = signatures.join(
        signatures.groupBy(signature_cols).agg(F.min("item").alias("leader")),
        signature_cols,
    )
    item_shapes = with_leader.groupBy("item.item_id").agg(
        expr("sort_array(collect_list((leader, item.n_tokens))) AS shape"),
        expr("collect_list((item, leader)) AS views"),
    )
    groups = item_shapes.groupBy("shape").agg(
        F.min(struct("item_id")).alias("kind"), count("*").alias("n_alike")
    )
    return item_shapes.join(groups, "shape").selectExpr(
        "inline(views)", "kind", "n_alike"
    )


def _compute_coverage(matched_ngrams: DataFrame, config: MatchConfig) -> DataFrame:
    """Count the tokens ``covered`` by valid occurrences, possibly 0, for each text and ``item`` sharing an n-gram."""
    # The collected arrays are bounded by the length of one item.
    occurrences = matched_ngrams.groupBy(
        "key", "item", "size", expr("place - item_place")
    ).agg(
        expr("collect_set(item_place) AS starts"),
        expr(
            "array_distinct(flatten(collect_set(arrays_zip(item_slots, slots)))) AS fills"
        ),
        expr("size(array_distinct(flatten(collect_set(slot_places)))) AS n_slots"),
    )
    min_distinct = least(
        F.size(array_distinct("fills.item_slots")),
        F.size(array_distinct("fills.slots")),
    )
    positions_sql = "array_distinct(flatten(transform(starts, start -> sequence(start, start + size - 1))))"
    has_enough_words = expr(f"size({positions_sql}) - n_slots") >= least(
        "size", lit(config.min_words)
    )
    return (
        occurrences.withColumn(
            "counts",
            has_enough_words
            & (min_distinct >= config.min_consistency * F.size("fills")),
        )
        .groupBy("key", "item")
        .agg(
            expr(
                f"size(array_distinct(flatten(collect_set(if(counts, {positions_sql}, NULL))))) AS covered"
            ),
            expr(
                "bool_or(counts AND exists(fills, fill -> fill.item_slots != fill.slots)) AS refilled"
            ),
        )
    )


def _meets_match_threshold(config: MatchConfig) -> Column:
    return (col("covered") >= least(lit(config.min_tokens), "item.n_tokens")) & (
        (col("item.view") == 0)
        | (expr("covered / item.n_tokens") >= config.min_template_share)
    )


def _match_benchmark_items(
    candidates: DataFrame, item_ngrams: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the items found in each text, per view. A row with ``n_alike`` represents its whole group (``kind``)."""
    item_counts = item_ngrams.groupBy(*_NGRAM_JOIN_KEY).agg(
        count_distinct("item").alias("n_holders")
    )
    boilerplate = checkpointed(
        item_ngrams.join(
            item_counts.filter(col("n_holders") > config.stock_above),
            _NGRAM_JOIN_KEY,
            "left_semi",
        )
    )
    singleton_group = struct("item.item_id")
    is_match = _meets_match_threshold(config)
    if boilerplate.isEmpty():
        item_coverage = _compute_coverage(
            candidates.join(broadcast_if_small(item_ngrams), _NGRAM_JOIN_KEY), config
        )
        return item_coverage.filter(is_match).withColumns(
            {"kind": singleton_group, "n_alike": lit(1)}
        )

    members = checkpointed(_group_boilerplate_items(boilerplate))
    candidates = checkpointed(candidates.distinct())
    direct_matches = candidates.join(
        broadcast_if_small(
            checkpointed(item_ngrams.join(boilerplate, _NGRAM_JOIN_KEY, "left_anti"))
        ),
        _NGRAM_JOIN_KEY,
    )
    lookup_ngrams = (
        direct_matches.select("key", "item")
        .distinct()
        .join(broadcast_if_small(boilerplate), "item")
    )
    item_coverage = _compute_coverage(
        direct_matches.unionByName(
            lookup_ngrams.join(candidates, ["key", *_NGRAM_JOIN_KEY])
        ),
        config,
    )
    item_coverage = item_coverage.join(
        broadcast_if_small(members.select("item", "kind")), "item", "left"
    )
    item_coverage = checkpointed(
        item_coverage.withColumn("kind", coalesce("kind", singleton_group))
    )

    leader_ngrams = checkpointed(
        boilerplate.join(members.filter("item = leader"), "item", "left_semi")
    )
    group_coverage = _compute_coverage(
        candidates.join(broadcast_if_small(leader_ngrams), _NGRAM_JOIN_KEY), config
    )
    groups = broadcast_if_small(members.filter("item.item_id <=> kind.item_id"))
    group_coverage = checkpointed(
        group_coverage.withColumnRenamed("item", "leader")
        .join(groups, "leader")
        .filter(is_match)
        .drop("leader")
    )

    # An item's non-boilerplate n-grams can reveal inconsistent slot values. Only then is its group expanded into items.
    inconsistent_groups = (
        item_coverage.selectExpr("key", "kind", "item.view", "covered AS own")
        .join(
            group_coverage.selectExpr("key", "kind", "item.view", "covered"),
            ["key", "kind", "view"],
        )
        .filter("own < covered")
        .select("key", "kind")
    )
    expanded_matches = (
        group_coverage.join(inconsistent_groups, ["key", "kind"], "left_semi")
        .select("key", "kind", "item.view", "covered", "refilled")
        .join(members.select("item", "kind", "item.view"), ["kind", "view"])
        .drop("view")
        .join(item_coverage.select("key", "item"), ["key", "item"], "left_anti")
    )
    group_matches = group_coverage.join(
        inconsistent_groups, ["key", "kind"], "left_anti"
    )
    return group_matches.unionByName(
        item_coverage.filter(is_match).unionByName(expanded_matches),
        allowMissingColumns=True,
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per contaminated text, keyed by its hash (``key``) so that duplicates share a result."""
    item_ngrams = checkpointed(_extract_benchmark_ngrams(benchmark, config))
    candidates = _extract_candidate_ngrams(docs, item_ngrams, config).drop(
        "n_tokens", "slot_places"
    )
    item_sql = "struct(n_tokens, key AS item_id, view) AS item"
    item_ngrams = item_ngrams.selectExpr(
        *_NGRAM_JOIN_KEY,
        item_sql,
        "place AS item_place",
        "slots AS item_slots",
        "slot_places",
    )

    matches = _match_benchmark_items(candidates, item_ngrams, config).selectExpr(
        "*", "item.*", "covered / item.n_tokens AS coverage"
    )
    by_group = matches.groupBy("key", "kind").agg(
        expr("greatest(max(n_alike), count(DISTINCT struct(item_id))) AS n_items"),
        expr(
            "min(struct(-coverage AS rank, view, struct(item_id, coverage, refilled) AS best)) AS ranked"
        ),
    )
    contaminated = by_group.groupBy("key").agg(
        expr("sum(n_items) AS n_items"), expr("min(ranked).best AS best")
    )
    return checkpointed(contaminated)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report for each (``doc_id``, ``text``) row whether it is ``contaminated`` and how many items it matches.

    ``item_id`` is the best-covered item, ``coverage`` is the fraction of it that matched, and ``refilled`` is true if
    slot values were substituted. Ties go to the more literal match, then to the smaller id. Items with identical text
    are deduplicated to the smallest id.

    Null and empty texts never match on either side, and long texts are not truncated. Null ids and duplicate rows pass
    through, and other columns are ignored. Empty ``docs`` yields no rows; an empty ``benchmark`` flags no documents.
    """
    return (
        docs.select("doc_id", _text_hash_key())
        .join(
            broadcast_if_small(_find_contaminated_texts(docs, benchmark, config)),
            "key",
            "left",
        )
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    keyed_docs = docs.select(_text_hash_key(), struct("*").alias("row"))
    return bloom_anti_join(
        keyed_docs, _find_contaminated_texts(docs, benchmark, config), "key"
    ).select("row.*")
