"""The schedule follows earliest-deadline-first (EDF) and keeps each source within one block of its target share."""

import random
import re
from collections import Counter

import pytest

from oddsloom.llm.deadlines import earliest_deadline_first
from oddsloom.llm.mixing import (
    OTHER_SOURCES,
    MixtureConfig,
    fixed_weights,
    mix_sources,
    schedule_sources,
    compute_tempered_weights,
)
from oddsloom.runtime import checkpointed
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_physical_plan


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(i * 7919, None, None, source) for i, source in enumerate(sources)]
    )


def naive_schedule(weights, n_slots):
    total = sum(weights.values())
    counts = Counter()
    order = []
    for slot in range(n_slots):
        released = [
            source
            for source in sorted(weights)
            if counts[source] * total // weights[source] <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: -(-(counts[source] + 1) * total // weights[source]),
            )
        )
        counts[order[-1]] += 1
    return order


def naive_tempered_shares(sizes, max_boost=1.25):
    total_size = sum(sizes.values())
    tempered_total = sum(size**0.5 for size in sizes.values())
    weights = {
        source: min(size**0.5 / tempered_total, max_boost * size / total_size)
        for source, size in sizes.items()
    }
    total_weight = sum(weights.values())
    return {source: weight / total_weight for source, weight in weights.items()}


def assert_shares_within_one_document(shares, rows):
    """Check each source where its deviation peaks: just before and after each of its slots, and at the end."""
    counts = Counter()
    selected = [row for row in rows if row.selected]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(abs(row.target_share / shares[row.source] - 1) < 1e-9 for row in rows)
    for row in selected:
        target_count = row.slot * shares[row.source]
        assert target_count - 1 < counts[row.source] < target_count + shares[row.source]
        counts[row.source] += 1
    assert all(
        abs(counts[source] - (selected[-1].slot + 1) * share) < 1
        for source, share in shares.items()
    )
    return counts


def test_edf_with_small_buckets_and_idle_slots_matches_sequential_reference(spark):
    rng = random.Random(0)
    feasible_slots = rng.sample(range(88), 80)
    windows = [
        (max(slot - rng.choice([0, 2, 9, 70]), 0), slot + rng.choice([1, 3, 40]))
        for slot in feasible_slots
    ]
    jobs = [(*window, job_id) for job_id, window in enumerate(windows)]
    pending, expected = set(jobs), []
    for slot in range(128):
        if released := [job for job in pending if job[0] <= slot]:
            expected.append((*min(released, key=lambda job: job[1:]), slot))
            pending.remove(expected[-1][:3])
    jobs_df = literal_table(
        spark, jobs, "release bigint, deadline bigint, number bigint"
    )
    assert_same_rows(
        earliest_deadline_first(jobs_df, ["number"], 128, pile_bits=3), expected
    )


@pytest.mark.parametrize(
    "weights",
    [
        {"hot": 10, **dict.fromkeys("abcdefghij", 1)},
        {"hot": 37, "a": 29, "b": 23, "c": 7, "d": 5},
    ],
)
def test_schedule_follows_edf_and_keeps_sources_within_one_block_of_target(
    spark, weights
):
    docs = make_corpus(spark, {**dict.fromkeys(weights, 300), "hot": 2500})
    scheduled = schedule_sources(
        docs, fixed_weights(spark, weights), MixtureConfig(block_size=3, dry_share=0)
    )
    rows = sorted(scheduled.collect(), key=lambda row: row.position)
    assert len({row.position for row in rows}) == docs.count() and not re.search(
        "Python|Arrow", get_physical_plan(scheduled)
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    selected = [row for row in rows if row.selected]
    order = [row.source for row in selected[::3]]
    *expected, exhausted_source = naive_schedule(weights, len(order) + 1)
    assert [row.position for row in selected] == list(
        range(len(selected))
    ) and order == expected
    assert (
        sum(not row.selected for row in rows if row.source == exhausted_source)
        == sum(row.source == exhausted_source for row in rows) % 3
    )
    counts = Counter()
    for n_slots, source in enumerate(order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - n_slots * weight / sum(weights.values())) < 1
            for name, weight in weights.items()
        )


def test_handles_nulls_duplicates_and_zero_weight_sources(spark):
    docs = documents(
        spark,
        [(1, "x", "en", None)] * 3
        + [(None, "y", "en", "a")] * 3
        + [(2, "z", "en", "muted")],
    )
    weights = fixed_weights(spark, {"": 1, "a": 1, "muted": 0, "absent": 5})
    mixed = mix_sources(docs, weights, MixtureConfig(block_size=1))
    assert (
        mixed.dtypes == docs.dtypes
        and [row.source for row in mixed.collect()] == [None, "a"] * 3
    )


def test_tempering_downsamples_dominant_source_and_continues_after_tiny_source_is_exhausted(
    spark,
):
    docs = make_corpus(spark, {"hot": 1600, "a": 400, "b": 400, "tiny": 1})
    mixed = mix_sources(
        docs, compute_tempered_weights(docs, max_boost=2), MixtureConfig(block_size=1)
    )
    counts = Counter(row.source for row in mixed.collect())
    assert (
        counts["tiny"] == 1
        and counts["a"] == 400
        and counts["hot"] == pytest.approx(800, abs=8)
    )


def test_long_tail_sources_are_sampled_at_their_combined_weight(spark):
    source_expr = "CASE id % 6 WHEN 0 THEN 'hot' WHEN 1 THEN 'hot' WHEN 2 THEN 'a' ELSE concat('host', id) END AS source"
    docs = spark.range(60_000).selectExpr("id AS doc_id", source_expr)
    rows = (
        schedule_sources(
            docs, compute_tempered_weights(docs), MixtureConfig(block_size=1)
        )
        .orderBy("position")
        .collect()
    )
    assert (
        len({row.position for row in rows}) == 60_000
        and len({row.source for row in rows}) == 30_002
    )
    counts = assert_shares_within_one_document(
        naive_tempered_shares(Counter(row.source for row in rows)), rows
    )
    assert len(counts) == 30_002 and counts["hot"] / counts["a"] == pytest.approx(
        2**0.5, rel=0.01
    )


def test_mixture_is_similar_for_600_and_700_small_sources(spark):
    for n_small in (600, 700):
        source_expr = (
            f"if(id % 3 = 0, 'hot', concat('small', id div 3 % {n_small})) AS source"
        )
        docs = spark.range(63_000).selectExpr("id AS doc_id", source_expr)
        counts = Counter(
            row.source == "hot"
            for row in mix_sources(docs, compute_tempered_weights(docs)).collect()
        )
        assert (
            counts[True] / counts.total() == pytest.approx(0.0315, abs=0.002)
            and counts[False] > 0.97 * 42_000
        )


def test_many_unequal_sources_each_match_their_unrounded_weight(spark):
    sizes = {"hot": 5000, **{f"small{i}": 10 + i % 33 for i in range(40)}}
    docs = make_corpus(spark, sizes)
    scheduled = schedule_sources(
        docs, compute_tempered_weights(docs, max_boost=100), MixtureConfig(dry_share=0)
    )
    counts = assert_shares_within_one_document(
        naive_tempered_shares(sizes, 100), scheduled.orderBy("position").collect()
    )
    assert counts["small0"] == sizes["small0"]


def test_very_small_weights_preserve_their_ratio(spark):
    shares = {"large": 0.0027, "small": 0.00054, "rest": 0.99676}
    docs = make_corpus(spark, {"large": 100, "small": 100, "rest": 11_080})
    rows = (
        schedule_sources(docs, fixed_weights(spark, shares))
        .orderBy("position")
        .collect()
    )
    assert assert_shares_within_one_document(shares, rows) == {
        "large": 30,
        "small": 6,
        "rest": 11_080,
    }


def test_zero_weight_source_is_excluded_from_other_sources(spark):
    docs = make_corpus(spark, {"a": 4, "b": 2, None: 2, "muted": 3})
    mixed = mix_sources(
        docs,
        fixed_weights(spark, {"a": 1, OTHER_SOURCES: 1, "muted": 0}),
        MixtureConfig(block_size=1),
    )
    order = [row.source for row in mixed.collect()]
    assert order == [
        source or None for source in naive_schedule({"a": 2, "b": 1, "": 1}, 8)
    ]


def test_weights_can_count_tokens_instead_of_documents(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id",
        "if(id % 10 = 0, 'books', 'posts') AS source",
        "CASE WHEN id % 10 = 0 THEN 100 + id % 70 WHEN id % 99 > 0 THEN id % 20 - 1 END AS n_tokens",
    )
    sizes = {row.doc_id: max(row.n_tokens or 1, 1) for row in docs.collect()}
    weights = compute_tempered_weights(docs, exponent=1, size_column="n_tokens")
    books_share = sum(size for doc_id, size in sizes.items() if doc_id % 10 == 0) / sum(
        sizes.values()
    )
    assert dict(weights.collect()) == pytest.approx(
        {"books": books_share, "posts": 1 - books_share}
    )

    config = MixtureConfig(block_size=64, size_column="n_tokens")
    rows = (
        schedule_sources(docs, weights, config)
        .filter("selected")
        .orderBy("position")
        .collect()
    )
    token_counts = Counter()
    for row in rows:
        token_counts[row.source] += sizes[row.doc_id]
        assert abs(
            token_counts["books"] - books_share * token_counts.total()
        ) < config.block_size + max(sizes.values())
    assert len(rows) > 1900
    assert [row.doc_id for row in mix_sources(docs, weights, config).collect()] == [
        row.doc_id for row in rows
    ]


def test_rejects_non_finite_weights(spark):
    with pytest.raises(ValueError, match="finite"):
        schedule_sources(
            make_corpus(spark, {"a": 1}), fixed_weights(spark, {"a": float("nan")})
        )


def test_positions_of_rows_with_duplicate_ids_do_not_depend_on_input_order(spark):
    rows = [(doc_id, f"text {n}") for doc_id in (1, None) for n in range(12)]
    weights = fixed_weights(spark, {"web": 1})
    input_dfs = (
        checkpointed(documents(spark, rows).orderBy("text", ascending=ascending))
        for ascending in (True, False)
    )
    forward, backward = (mix_sources(docs, weights).collect() for docs in input_dfs)
    assert len(forward) == len(rows) and forward == backward
