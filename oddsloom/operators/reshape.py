"""Reshaping operators: pivot and unpivot, shares of a total, zero-filled counts and positional joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    raise_error,
    try_divide,
    when,
    xxhash64,
)

from oddsloom.operators.ranking import with_row_number


def collect_distinct_labels(df: DataFrame, *label_cols: str) -> list:
    """Collect the sorted distinct labels for use as columns or model features. Multiple columns give tuples.

    Rows with a null in any label column are dropped. As in a pivot, exceeding ``spark.sql.pivotMaxValues`` is an error.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        df.select(*label_cols)
        .dropna()
        .distinct()
        .orderBy(*label_cols)
        .limit(max_values + 1)
        .collect()
    )
    if len(label_rows) > max_values:
        raise ValueError(
            f"{', '.join(label_cols)} has more than {max_values} values; raise spark.sql.pivotMaxValues if that is right."
        )
    return [tuple(row) if len(label_cols) > 1 else row[0] for row in label_rows]


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table whose join keys may be skewed.

    AQE only splits a skewed partition if both sides of the join read directly from a shuffle, which an aggregate on
    exactly the join keys does not. Also grouping by the key hash forces that shuffle without changing the result.
    """
    return (
        df.groupBy(*keys, xxhash64(*keys).alias("_hash")).agg(*aggregates).drop("_hash")
    )


def pivot_unique(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot ``value_col`` to one row per key. ``columns`` maps each label to its output column name.

    Unlike ``GroupedData.pivot``, this needs a single shuffle and raises an error on duplicate rows for a key and label.
    """

    def aggregate_label(label: str) -> Column:
        matches_label = col(label_col) == label
        duplicate_error = raise_error(
            f"Several rows have the same key and the {label_col} {label!r}."
        )
        return when(count_if(matches_label) > 1, duplicate_error).otherwise(
            F.max(when(matches_label, col(value_col)))
        )

    return df.groupBy(*keys).agg(
        *(aggregate_label(label).alias(name) for label, name in columns.items())
    )


def unpivot_non_key_columns(
    df: DataFrame, keys: Sequence[str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot to one row per key and non-key column, keeping null values."""
    return df.unpivot(list(keys), None, label_col, value_col)


def with_share(
    df: DataFrame, keys: Sequence[str], amount_col: str, output_col: str = "share"
) -> DataFrame:
    """Add each row's share of its key's total. The share is null if the total is 0 or any of its amounts is null or NaN.

    Intended for pre-aggregated input with few rows per key.
    """
    key_window = Window.partitionBy(*keys)
    all_valid = bool_and(isnotnull(amount_col) & ~isnan(amount_col)).over(key_window)
    return df.withColumn(
        output_col,
        when(all_valid, try_divide(amount_col, F.sum(amount_col).over(key_window))),
    )


def count_with_zero_fill(
    df: DataFrame, keys: Sequence[str], row_dim: str, col_dim: str, count_col: str
) -> DataFrame:
    """Count rows by ``row_dim`` and ``col_dim``, zero-filling missing combinations of the values seen within each key.

    Also adds each count's ``share`` of its ``row_dim`` total. The grouping columns must not be null.
    """
    counts_df = df.groupBy(*keys, row_dim, col_dim).agg(count("*").alias(count_col))
    row_totals_df = counts_df.groupBy(*keys, row_dim).agg(
        F.sum(count_col).alias("_total")
    )
    col_values_df = (
        counts_df.filter(col(count_col) > 0).select(*keys, col_dim).distinct()
    )
    grid_df = (
        row_totals_df.join(col_values_df, list(keys))
        .join(counts_df, [*keys, row_dim, col_dim], "left")
        .fillna(0, [count_col])
    )
    return grid_df.select(
        *keys,
        row_dim,
        col_dim,
        count_col,
        (col(count_col) / col("_total")).alias("share"),
    )


def zip_by_position(
    left: DataFrame, right: DataFrame, document_keys: Sequence[str], order_col: str
) -> tuple[DataFrame, DataFrame]:
    """Join ``left`` and ``right`` by row position within each document, sorted by ``order_col``.

    Returns the paired rows with their ``row_no``, and the documents rejected for mismatched row counts, with
    ``left_length`` and ``right_length``. Neither side is padded, truncated or repeated.
    """

    def with_position(df: DataFrame, length_col: str) -> DataFrame:
        return (
            with_row_number(df, document_keys, [order_col], "row_no")
            .withColumn(length_col, col("row_no"))
            .drop(order_col)
        )

    length_cols = ("left_length", "right_length")
    zipped_df = with_position(left, length_cols[0]).join(
        with_position(right, length_cols[1]), [*document_keys, "row_no"], "full"
    )
    zipped_df = zipped_df.withColumns(
        {
            name: count(name).over(Window.partitionBy(*document_keys))
            for name in length_cols
        }
    )
    paired_df = zipped_df.filter("left_length = right_length").drop(*length_cols)
    rejected_df = zipped_df.filter("left_length != right_length AND row_no = 1").select(
        *document_keys, *length_cols
    )
    return paired_df, rejected_df
