"""Select the latest or top-ranked rows per key. Map-side filtering keeps skewed keys as cheap as any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from oddsloom.functions.columns import ColumnOrName
from oddsloom.runtime import checkpointed


def keep_latest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the rows with the maximum ``order`` per key, including ties. With no keys, use the global maximum.

    The maximum is aggregated and joined back, so ``rows`` is scanned twice. Keys must not be null.
    """
    max_order_df = rows.groupBy(*keys).agg(expr(f"max({order}) AS {order}"))
    if not keys:
        return rows.filter(col(order) == max_order_df.scalar())
    return rows.join(max_order_df, max_order_df.columns, "left_semi").select(
        rows.columns
    )


def keep_newest_in_one_pass(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Single-pass ``keep_latest`` for inputs with few ties, such as the rows of one document. Keys may be null.

    Filtering directly on the rank lets Spark apply the limit both before and after the shuffle.
    """
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order} DESC) AS _rank"
    )
    return rows.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def keep_latest_per_partition(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the latest rows per key within each input partition, adding the partition ID as ``salt``."""
    return keep_newest_in_one_pass(
        rows.withColumn("salt", spark_partition_id()), [*keys, "salt"], order
    )


def keep_latest_salted(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Salted ``keep_latest`` for inputs that are expensive to scan twice and may have many ties. Keys may be null.

    Each partition's candidates are checkpointed first, which triggers a Spark job. One row per key and salt is then
    ranked to select the groups to keep.
    """
    candidates_df = checkpointed(
        keep_latest_per_partition(rows, keys, order)
    ).withColumn("_group", struct(*keys, "salt"))
    latest_groups_df = keep_newest_in_one_pass(
        candidates_df.select(*keys, order, "_group").distinct(), keys, order
    )
    return candidates_df.join(latest_groups_df, "_group", "left_semi").select(
        rows.columns
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return one row per key, the one with the maximum ``order``. Tied rows must be exact duplicates."""
    value_cols = [name for name in rows.columns if name not in (*keys, order)]
    return rows.groupBy(*keys).agg(
        F.max(order).alias(order),
        *(max_by(name, order).alias(name) for name in value_cols),
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. For bounded groups, such as a document; otherwise see ``scan_in_order``."""
    return rows.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def keep_top_n(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order``, with their 1-based rank in ``place``."""
    return with_row_number(rows, keys, order, "place").filter(col("place") <= n)
