"""Detect and collapse periodic runs of repeated words in text.

A *run* is a maximal span whose words repeat at a distance of its smallest ``period``. Each text is compressed into a
Re-Pair grammar. Every run crosses the boundary of the smallest rule that derives all of it, so each rule is searched
only once, regardless of how often it is used. Its runs are then copied to every occurrence of the rule, and partial
runs found in smaller rules are merged into the longer runs that contain them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsloom.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    offsets_to_segment_ids,
    text_or_empty,
)
from oddsloom.llm.grammar import Derivation, re_pair

_PRIME = 2**31 - 1
_PERIODS_AT_ONCE = 2**16
_SLICE_BYTES = 2**19


class Runs(NamedTuple):
    """Periodic spans of a word array, each covering the half-open range ``[start, stop)``."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    def take(self, indices: np.ndarray) -> Runs:
        """Return the runs at the given indices."""
        return Runs(*(column[indices] for column in self))


class _RollingHash:
    """Compare word spans in constant time. Hash collisions can cause false positives, but never false negatives."""

    def __init__(self, words: np.ndarray, seed: int) -> None:
        base = int(np.random.default_rng(seed).integers(2, _PRIME))
        powers = np.ones(1, np.int64)
        while len(powers) < len(words):
            powers = np.append(powers, powers * pow(base, len(powers), _PRIME) % _PRIME)
        self._powers = powers
        self._sums = lengths_to_offsets(words * powers[: len(words)] % _PRIME)

    def _repeats(
        self, start: np.ndarray, stop: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        span_hash = self._sums[stop] - self._sums[start]
        shifted_hash = self._sums[stop + period] - self._sums[start + period]
        return (span_hash % _PRIME * self._powers[period] - shifted_hash) % _PRIME == 0

    def extend(
        self, gap: np.ndarray, limit: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        """Return the gap closest to ``limit`` such that all words between it and ``gap`` recur ``period`` words later.

        Most extensions fail immediately or reach the limit, so both cases are checked before the binary search.
        """
        direction = np.sign(limit - gap)
        max_length = np.abs(limit - gap)
        min_length = np.zeros_like(max_length)
        active = np.flatnonzero(max_length)
        for attempt in count():
            if not len(active):
                return gap + direction * min_length
            low, high = min_length[active], max_length[active]
            probe = (
                1 if attempt == 0 else high if attempt == 1 else (low + high + 1) // 2
            )
            endpoints = gap[active], gap[active] + direction[active] * probe
            is_match = self._repeats(
                np.minimum(*endpoints), np.maximum(*endpoints), period[active]
            )
            min_length[active], max_length[active] = np.where(
                is_match, probe, low
            ), np.where(is_match, high, probe - 1)
            active = active[min_length[active] < max_length[active]]


def _find_candidate_periods(
    words: np.ndarray, gaps: np.ndarray, max_periods: np.ndarray, direction: int
) -> Iterator[np.ndarray]:
    """Yield batches of candidates for which the word after a gap recurs within ``max_periods`` words.

    Each batch has three rows: the gap, the index of the earlier occurrence and the period.
    """
    offsets = lengths_to_offsets(max_periods)
    split_points = np.searchsorted(
        offsets, np.arange(_PERIODS_AT_ONCE, offsets[-1], _PERIODS_AT_ONCE)
    )
    for first, last in pairwise([0, *split_points, len(gaps)]):
        gap = np.repeat(gaps[first:last], max_periods[first:last])
        period = np.arange(offsets[first] + 1, offsets[last] + 1) - np.repeat(
            offsets[first:last], max_periods[first:last]
        )
        shifted = gap + direction * period
        matches = np.flatnonzero(words[gap] == words[shifted])
        yield np.stack(
            [gap[matches], np.minimum(gap[matches], shifted[matches]), period[matches]]
        )


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Sort (rule, start, stop, period) columns and keep the smallest period per span, as its multiples also match."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _find_crossing_runs(
    words: np.ndarray,
    derivation: Derivation,
    min_length: int,
    min_repeats: int,
    seed: int,
) -> tuple[np.ndarray, Runs]:
    """Return rule ids and the runs within those rules that cross the rule boundary, positioned relative to it.

    In such a run, the word after the boundary also occurs either one period earlier or one period later.
    """
    rolling_hash = _RollingHash(words, seed)

    def extend_candidates(
        gap: np.ndarray, earlier_idx: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        start = rolling_hash.extend(earlier_idx, gap - derivation.before[gap], period)
        stop = (
            rolling_hash.extend(
                earlier_idx + 1, gap + derivation.after[gap] - period, period
            )
            + period
        )
        is_run = (start < gap) & (
            stop - start >= np.maximum(min_length, min_repeats * period)
        )
        return _deduplicate_runs(
            np.stack([derivation.rule[gap], start - gap, stop - gap, period])[:, is_run]
        )

    gaps = derivation.one_gap_per_rule()
    gaps = gaps[derivation.before[gaps] + derivation.after[gaps] >= min_length]
    left_lengths = derivation.before[gaps]
    right_lengths = derivation.after[gaps]
    max_periods = (left_lengths + right_lengths) // min_repeats
    backward = _find_candidate_periods(
        words, gaps, np.minimum(max_periods, left_lengths), -1
    )
    forward = _find_candidate_periods(
        words, gaps, np.minimum(max_periods, right_lengths - 1), 1
    )
    rule_ids, *columns = _deduplicate_runs(
        np.hstack([extend_candidates(*batch) for batch in chain(backward, forward)])
    )
    return rule_ids, Runs(*columns)


def _expand_rule_runs(derivation: Derivation, rule_ids: np.ndarray, runs: Runs) -> Runs:
    """Copy boundary-relative runs to every occurrence of their rule. The runs must be sorted by ``rule_ids``."""
    gaps = np.flatnonzero(np.isin(derivation.rule, rule_ids))
    first, last = (
        np.searchsorted(rule_ids, derivation.rule[gaps], side)
        for side in ("left", "right")
    )
    offsets = lengths_to_offsets(last - first)
    gap_idx = offsets_to_segment_ids(offsets)
    start, stop, period = runs.take(
        first[gap_idx] + np.arange(len(gap_idx)) - offsets[gap_idx]
    )
    return Runs(start + gaps[gap_idx], stop + gaps[gap_idx], period)


def _merge_overlapping_runs(pieces: Runs) -> Runs:
    """Merge partial runs with the same period that overlap by at least that period, and sort by start, then period."""
    start, stop, period = pieces.take(np.lexsort([pieces.start, pieces.period]))
    period_offset = period * (stop.max(initial=0) + 1)
    running_max = np.maximum.accumulate(period_offset + stop - period)
    group_starts = np.flatnonzero(
        period_offset + start > np.append(-1, running_max[:-1])
    )
    runs = Runs(
        start[group_starts],
        np.maximum.reduceat(stop, group_starts),
        period[group_starts],
    )
    return runs.take(np.lexsort([runs.period, runs.start]))


def compute_runs(
    words: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> Runs:
    """Return all runs in an array of word ids, where ``offsets`` marks the text boundaries.

    A hash collision can only make a run too long, so every run is verified word by word and the search is retried
    with a new seed if any check fails. The result is exact.
    """
    derivation = re_pair(words, offsets)
    for seed in count():
        runs = _merge_overlapping_runs(
            _expand_rule_runs(
                derivation,
                *_find_crossing_runs(words, derivation, min_length, min_repeats, seed),
            )
        )
        spans = ((words[start:stop], period) for start, stop, period in zip(*runs))
        if all(np.array_equal(span[period:], span[:-period]) for span, period in spans):
            return runs


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _collapse_runs(words: pa.Array, offsets: np.ndarray, runs: Runs) -> pa.Array:
    start_counts, stop_counts = (
        np.bincount(gaps, minlength=len(words) + 1)
        for gaps in (runs.start + runs.period, runs.stop)
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
        ),
        " ",
    )


def find_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Return ``n_words``, ``runs`` and the ``collapsed`` text for each input row (``doc_id``, ``text``).

    Words are split on ASCII whitespace and compared exactly. A run must span at least ``min_length`` words and
    ``min_repeats`` periods. Each run has a zero-based ``start``, a ``length`` and a ``period``, all in words, and runs
    are sorted by start, then period. ``collapsed`` drops the words after the first period of each run and joins the
    rest with single spaces.

    A null or empty text has no words or runs and collapses to an empty string. Long texts are not chunked, so memory
    use grows with word count. Null ids and duplicate rows pass through, other columns are ignored, and empty input
    returns no rows. No shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("A run must repeat at least twice.")

    def process_batch(batch: pa.RecordBatch) -> list:
        words, offsets = _split_words(batch["text"])
        runs = compute_runs(
            words.dictionary_encode().indices.to_numpy(),
            offsets,
            min_length,
            min_repeats,
        )
        run_offsets = np.searchsorted(runs.start, offsets)
        fields = [
            runs.start - offsets[offsets_to_segment_ids(run_offsets)],
            runs.stop - runs.start,
            runs.period,
        ]
        run_lists = pa.ListArray.from_arrays(
            run_offsets,
            pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
        )
        return [
            batch["doc_id"],
            np.diff(offsets),
            run_lists,
            _collapse_runs(words, offsets, runs),
        ]

    schema = """doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
                collapsed string"""
    return map_text_batches(
        docs.select("doc_id", text_or_empty()), process_batch, schema, _SLICE_BYTES
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each ``find_runs`` row as ``n_runs``, its most repetitive run, and hashes of its runs and collapsed text.

    The most repetitive run has the highest ratio of length to period, reported in thousandths as ``exponent_milli``.
    Ties are broken by smallest start, then period. Its columns are null for a text with no runs.
    """
    best_run_sql = "if(run.length * best.period > best.length * run.period, run, best)"
    run_lines_sql = r"transform(runs, run -> concat_ws(',', string(run.start), string(run.length), string(run.period)) || '\n')"
    return runs_df.selectExpr(
        "*", f"aggregate(runs, get(runs, 0), (best, run) -> {best_run_sql}) AS best"
    ).selectExpr(
        "doc_id",
        "bigint(array_size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
