"""Helpers for numeric array columns: element-wise sums across tasks, and Arrow-to-NumPy conversion."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_TREE_BRANCHES = 256


def sum_vectors(df: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """Sum each key's arrays element-wise, treating shorter arrays as zero-padded.

    Intended for partial sums, where each task emits about one per key. A two-level tree aggregation ensures that no
    task collects more than a small fraction of them, even for a key that occurs in every partition.
    """
    add_expr = "zip_with(total, part, (x, y) -> coalesce(x + y, x, y))"
    vector_sum = expr(
        f"reduce(collect_list({vector_col}), slice(collect_list({vector_col})[0], 1, 0), (total, part) -> {add_expr}) AS {vector_col}"
    )
    branch_groups = df.withColumn(
        "_branch", expr(f"spark_partition_id() % {_TREE_BRANCHES}")
    ).groupBy(*keys, "_branch")
    return branch_groups.agg(vector_sum).groupBy(*keys).agg(vector_sum)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one row per list. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def group_indices_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Return an iterator over the indices of each group of equal keys. In a 2-D array, each row is a key."""
    _, group_ids, group_sizes = np.unique(
        keys, axis=0 if keys.ndim > 1 else None, return_inverse=True, return_counts=True
    )
    return iter(
        np.split(np.argsort(group_ids.ravel(), kind="stable"), np.cumsum(group_sizes))[
            :-1
        ]
    )
