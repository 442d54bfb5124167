"""Anti join that removes rejected rows from a corpus without shuffling the whole corpus.

A small set of rejected keys is broadcast. A large one is turned into a bounded-size Bloom filter, so most clean rows
skip the shuffle and only possible matches are shuffled for an exact lookup. The result is exact in both cases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from oddsloom.runtime import checkpointed, fits_broadcast

# Caps the filter at 16 MB. The false positive rate is about 3% at 16 million keys and 50% at 64 million.
MAX_FILTER_WORDS = 2**21

_KEYS_PER_WORD = 4
_BLOOM_NUM_HASHES = 4
_KEY_ROW_BYTES = 64


def _bloom_probe(key_col: str, n_words: int) -> dict[str, Column]:
    """Return columns for the index of a key's 64-bit word in the Bloom filter and its bit mask within that word."""
    bits = (
        expr(f"shiftleft(1L, int(xxhash64({key_col}, {seed}) & 63))")
        for seed in range(_BLOOM_NUM_HASHES)
    )
    return {
        "_word": pmod(xxhash64(key_col), lit(n_words)),
        "_bits": reduce(lambda a, b: a.bitwiseOR(b), bits),
    }


def split_by_bloom_filter(
    df: DataFrame, rejects: DataFrame, key_col: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches of ``rejects``, using an ``n_words``-word filter."""
    probe_cols = _bloom_probe(key_col, min(n_words, MAX_FILTER_WORDS))
    bloom_words = checkpointed(
        rejects.withColumns(probe_cols)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    probed = df.withColumns(probe_cols).join(broadcast(bloom_words), "_word", "left")
    is_candidate = expr("coalesce(_set, 0) & _bits = _bits")
    return probed.filter(~is_candidate).select(df.columns), probed.filter(
        is_candidate
    ).select(df.columns)


def bloom_anti_join(df: DataFrame, rejects: DataFrame, key_col: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key_col`` is not in ``rejects``.

    The key must consist of one or two integers, and ``rejects`` must be materialized and deduplicated.
    """
    rejects = rejects.select(key_col)
    n_rejects = rejects.count()
    if fits_broadcast(n_rejects * _KEY_ROW_BYTES):
        return df.join(broadcast(rejects), key_col, "left_anti")
    non_matches, candidates = split_by_bloom_filter(
        df, rejects, key_col, n_rejects // _KEYS_PER_WORD + 1
    )
    # Use a left join: Spark may push an anti join below the Bloom filter join, where it would shuffle every row.
    joined = candidates.join(
        rejects.withColumn("_rejected", lit(True)), key_col, "left"
    )
    return non_matches.unionByName(joined.filter("_rejected IS NULL").drop("_rejected"))
