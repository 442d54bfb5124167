"""General-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, posexplode_outer

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but blocks predicate pushdown so that an expensive expression is evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expression, which would, for example, parse
    every document twice. A filter on a generator's output is never pushed down, so the value is wrapped in a
    one-element array and exploded.
    """
    return df.withColumn(name, explode(array(value)))


def explode_with_position(
    df: DataFrame, array_col: ColumnOrName, position_col: str, value_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``value_col``, with each element's 1-based position in ``position_col``."""
    exploded = df.select(
        "*", posexplode_outer(array_col).alias(position_col, value_col)
    )
    return exploded.filter(f"{position_col} IS NOT NULL").withColumn(
        position_col, expr(f"{position_col} + 1")
    )
