"""Tests for grammar compression and periodic run detection, checked against a brute-force search of all periods."""

import random
import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsloom.llm import periodic_runs
from oddsloom.llm.batches import lengths_to_offsets
from oddsloom.llm.grammar import re_pair
from oddsloom.llm.periodic_runs import find_runs, compute_runs, summarize_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def naive_runs(words, min_length=6, min_repeats=4):
    """Return the start, length and smallest period of every run."""
    vocabulary, periods = {}, {}
    ids = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words])
    for period in range(1, len(ids) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long = lengths >= max(min_length, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    return sorted((*span, period) for span, period in periods.items())


def naive_summary(doc_id, words):
    runs = naive_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(collapsed.encode()).hexdigest(),
    )


def assert_all_runs_found(texts, min_length=6, min_repeats=4):
    offsets = lengths_to_offsets([len(text) for text in texts])
    actual = compute_runs(
        np.array([word for text in texts for word in text], int),
        offsets,
        min_length,
        min_repeats,
    )
    assert list(zip(*actual)) == [
        (offset + start, offset + start + length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in naive_runs(text, min_length, min_repeats)
    ]


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word


def looped(text, times, cut, ending):
    return (text * times)[cut:200] + ending


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda texts: st.builds(looped, texts, st.integers(1, 6), st.integers(0, 3), texts),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(st.lists(nested_repeats, max_size=4), st.sampled_from([(6, 4), (2, 2), (9, 3)]))
def test_finds_nested_and_overlapping_runs_without_crossing_text_boundaries(
    texts, limits
):
    assert_all_runs_found(texts, *limits)


@pytest.mark.parametrize(
    "text",
    [
        fibonacci_word(2000),
        [i.bit_count() % 2 for i in range(4096)],
        ([0] * 70 + [1]) * 30,
        random.Random(1).choices(range(2), k=5000),
        [7, *list(range(900)) * 4, *range(450), 7],
    ],
    ids=["Fibonacci", "Thue-Morse", "long rows", "coin flips", "long period"],
)
@pytest.mark.parametrize("limits", [(6, 4), (2, 2)])
def test_finds_all_runs_in_pathological_texts(text, limits, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PERIODS_AT_ONCE", 500)
    assert_all_runs_found([text], *limits)


def test_fingerprint_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PRIME", 31)
    for seed in range(100):
        assert_all_runs_found([random.Random(seed).choices(range(3), k=40)], 4, 2)


def test_each_rule_has_one_expansion_and_no_repeated_pairs_remain():
    text = random.Random(2).choices(range(6), k=400) * 2 + random.Random(3).choices(
        range(6), k=400
    )
    rule, before, after = re_pair(np.array(text), np.array([0, len(text)]))
    expansions = {
        (rule[gap], before[gap], *text[gap - before[gap] : gap + after[gap]])
        for gap in range(1, len(text))
    }
    assert len(expansions) == rule.max() + 1 < len(text) / 2

    rule_counts = Counter(rule[1:-1])
    boundaries = [gap for gap in range(len(text) + 1) if rule_counts[rule[gap]] < 2]
    symbols = [tuple(text[start:stop]) for start, stop in pairwise(boundaries)]
    assert max(Counter(pair for pair, _ in groupby(pairwise(symbols))).values()) == 1


def test_replaces_every_occurrence_of_most_frequent_pair():
    text = [0, 1, 2, 3, 0, 1, 2, 4, 1, 2, 5]
    rule, before, after = re_pair(np.array(text), np.array([0, len(text)]))
    assert {(rule[gap], before[gap], after[gap]) for gap in (2, 6, 9)} == {(0, 1, 1)}
    assert {(rule[gap], before[gap], after[gap]) for gap in (1, 5)} == {(1, 1, 2)}


def test_long_periodic_text_compresses_to_few_rules():
    assert (
        re_pair(np.tile(np.arange(10), 10_000), np.array([0, 100_000])).rule.max() < 40
    )


def test_summary_handles_edge_cases_ties_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a\ta\n a a\x0ba\r\na ",
        "a a a A a a",
        "é\u00a0é " * 6,
        "x y " * 6 + "z " * 6,
        "go " * 8 + "stop now " * 4 + "stop",
        f"{generate_text(1, 300)} {(generate_text(2, 25) + ' ') * 5}{generate_text(3, 100)}",
    ]
    rows = [*enumerate(texts), (None, "ha " * 9), (14, texts[14])]
    summary = summarize_runs(find_runs(documents(spark, rows)))
    assert_same_rows(
        summary, [naive_summary(doc_id, tokenize_words(text)) for doc_id, text in rows]
    )


def test_finds_run_at_end_of_very_long_text(spark):
    prefix = " ".join(f"w{i}" for i in range(200_000))
    result = find_runs(
        documents(spark, [(1, f"{prefix} {'on and ' * 100_000}end")])
    ).first()
    assert result.n_words == 400_001 and result.runs == [(200_000, 200_000, 2)]
    assert result.collapsed == f"{prefix} on and end"


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert summarize_runs(find_runs(documents(spark, []))).isEmpty()
    assert "Exchange" not in get_physical_plan(
        summarize_runs(
            find_runs(spark.range(5).selectExpr("id AS doc_id", "'' AS text"))
        )
    )
