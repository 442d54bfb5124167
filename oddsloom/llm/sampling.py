"""Bounded, hash-based sampling for model fitting. Samples are deterministic across partitionings and retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def _hash_to_unit_interval(key: str) -> Column:
    return shiftrightunsigned(xxhash64(lit("sample"), key), 11) / 2**53


def sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing their unique ``key``. Most rows are filtered out before any shuffle."""
    candidates_df = df.filter(
        _hash_to_unit_interval(key) * df.count() < 2 * max_rows + 100
    )
    return candidates_df.orderBy(_hash_to_unit_interval(key), key).limit(max_rows)


def sample_texts(df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample rows with distinct, non-empty ``text`` totalling at most ``max_bytes``. Texts are never truncated."""
    text_bytes = octet_length("text")
    df = df.filter(text_bytes.between(1, max_bytes))
    total_bytes = df.agg(F.sum(text_bytes)).first()[0] or 0
    candidates_df = df.filter(
        _hash_to_unit_interval("text") * total_bytes < 2 * max_bytes
    ).dropDuplicates(["text"])
    within_limit = (
        F.sum(text_bytes).over(Window.orderBy(_hash_to_unit_interval("text")))
        <= max_bytes
    )
    return (
        candidates_df.select(struct("*").alias("row"), within_limit.alias("fits"))
        .filter("fits")
        .select("row.*")
    )
