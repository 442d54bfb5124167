"""Vectorized Re-Pair (Larsson and Moffat, DCC 1999) over a batch of texts, building a separate grammar for each.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. A replacement never makes
another pair more frequent, so a pair that outranks all overlapping pairs at every occurrence would be replaced
unchanged by the sequential algorithm. All such pairs are replaced in one vectorized round.

Arrays are indexed by *gap*: gap ``g`` is the position before word ``g``. Every gap inside a text is the split point
between the two children of exactly one node in the text's derivation tree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from oddsloom.llm.batches import offsets_to_segment_ids

_HASH_MULTIPLIER = 0x9E3779B1


class Derivation(NamedTuple):
    """For each gap, the ``rule`` that merges its two sides and the number of words it spans ``before`` and ``after``.

    Rule ids are contiguous and start at 0. Gaps at text boundaries have rule -1.
    """

    rule: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def one_gap_per_rule(self) -> np.ndarray:
        """Return one representative gap for each rule."""
        inner_gaps = np.flatnonzero(self.rule >= 0)
        gaps = np.empty(self.rule.max() + 1, np.int64)
        gaps[self.rule[inner_gaps]] = inner_gaps
        return gaps


def _rank_pairs(
    pair_ids: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given pair ids in text order, return masks of the pairs that repeat and the pairs to replace in this round.

    In a run of identical symbols, adjacent pairs overlap, so only every other pair is counted.
    """
    positions = np.arange(len(pair_ids))
    continues_run = np.append(False, overlaps_next & (pair_ids[1:] == pair_ids[:-1]))
    is_counted = (
        positions - np.maximum.accumulate(np.where(continues_run, 0, positions))
    ) % 2 == 0
    frequency = np.bincount(pair_ids[is_counted])
    # Break ties by hash to keep the derivation tree of a long repeated passage balanced.
    rank = (
        (frequency << 32) | (np.arange(len(frequency)) * _HASH_MULTIPLIER & 0xFFFFFFFF)
    )[pair_ids]
    is_selected = frequency > 1
    is_repeated = is_selected[pair_ids]
    is_selected[pair_ids[:-1][overlaps_next & (rank[:-1] < rank[1:])]] = False
    is_selected[pair_ids[1:][overlaps_next & (rank[1:] < rank[:-1])]] = False
    return is_repeated, is_counted & is_selected[pair_ids]


def _merge_remaining_symbols(derivation: Derivation, offsets: np.ndarray) -> None:
    """Merge each text's remaining symbols into a balanced tree of single-use rules, updating ``derivation`` in place."""
    rule, before, after = derivation
    gaps = np.flatnonzero(rule < 0)
    gap_offsets = np.searchsorted(gaps, offsets)
    text_ids = offsets_to_segment_ids(gap_offsets)
    local_idx = np.arange(len(text_ids)) - gap_offsets[text_ids]
    inner_idx = np.flatnonzero(local_idx)
    half_width = local_idx[inner_idx] & -local_idx[inner_idx]
    split_gaps = gaps[inner_idx]
    before[split_gaps] = split_gaps - gaps[inner_idx - half_width]
    after[split_gaps] = (
        gaps[np.minimum(inner_idx + half_width, gap_offsets[text_ids[inner_idx] + 1])]
        - split_gaps
    )
    rule[split_gaps] = rule.max() + 1 + np.arange(len(split_gaps))


def re_pair(word_ids: np.ndarray, offsets: np.ndarray) -> Derivation:
    """Run Re-Pair on each text delimited by ``offsets`` in an array of small, non-negative word ids."""
    n_gaps = len(word_ids) + 1
    first_nonterminal = int(word_ids.max(initial=0)) + 1
    left = np.append(0, word_ids).astype(np.int64)
    right = np.append(word_ids, 0).astype(np.int64)
    derivation = Derivation(
        np.full(n_gaps, -1), np.ones(n_gaps, np.int64), np.ones(n_gaps, np.int64)
    )
    rule, before, after = derivation
    text_ids = offsets_to_segment_ids(offsets)
    n_symbols = first_nonterminal + n_gaps
    n_rules = 0

    # A pair that occurs only once can never become part of a repeated pair, so its gap is skipped in later rounds.
    gaps = np.delete(np.arange(n_gaps), offsets)
    while len(gaps):
        _, pair_ids = np.unique(
            (text_ids[gaps] * n_symbols + left[gaps]) * n_symbols + right[gaps],
            return_inverse=True,
        )
        is_repeated, is_replaced = _rank_pairs(
            pair_ids, overlaps_next=(gaps + after[gaps])[:-1] == gaps[1:]
        )
        merged_gaps = gaps[is_replaced]
        new_pairs, new_rules = np.unique(pair_ids[is_replaced], return_inverse=True)
        rule[merged_gaps] = n_rules + new_rules
        n_rules += len(new_pairs)
        start = merged_gaps - before[merged_gaps]
        stop = merged_gaps + after[merged_gaps]
        right[start] = left[stop] = first_nonterminal + rule[merged_gaps]
        after[start] = before[stop] = stop - start
        gaps = gaps[is_repeated & ~is_replaced]
    _merge_remaining_symbols(derivation, offsets)
    return derivation
