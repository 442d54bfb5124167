"""Skew-tolerant operators for ordered data: lagged values, running totals, as-of joins and version diffs.

A standard window sends all rows of a key to one task, so rows are first counted per key. Regular keys use a standard
window. Hot keys are range-partitioned into chunks at quantiles of the sort order, regardless of how their IDs or
timestamps are distributed. Each chunk is aggregated to one summary row, the summaries are scanned per key, and each
chunk is then scanned independently, seeded with the state of the preceding chunks. Counting triggers a Spark job, so
checkpoint expensive inputs first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from oddsloom.runtime import broadcast_if_small, checkpointed

MAX_WINDOW_ROWS = 2_000_000

_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], window_rows: int
) -> DataFrame | None:
    """Add a ``_chunk`` ID, ascending with ``order``, to keys with more than ``window_rows`` rows. Other keys get null.

    Returns None if there are no hot keys. Range boundaries are sampled, so the target chunk size is half the limit.
    """
    key_struct = struct(*keys)
    hot_keys_df = (
        df.groupBy(key_struct.alias("_hot")).count().filter(col("count") > window_rows)
    )
    hot_row_count = hot_keys_df.agg(F.sum("count")).first()[0]
    if not hot_row_count:
        return None
    hot_keys_df = broadcast_if_small(checkpointed(hot_keys_df.select("_hot")))
    hot_df, regular_df = (
        df.join(hot_keys_df, key_struct == col("_hot"), how)
        for how in ("left_semi", "left_anti")
    )
    partitioned_df = hot_df.repartitionByRange(
        math.ceil(2 * hot_row_count / window_rows), *keys, *map(F.expr, order)
    )
    chunked_df = checkpointed(partitioned_df.withColumn("_chunk", spark_partition_id()))
    return chunked_df.unionByName(regular_df, allowMissingColumns=True)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add lagged values and running totals per key. ``previous`` and ``totals`` map column names to SQL expressions.

    ``order`` lists ascending SQL sort expressions that uniquely order a key's rows; use ``~id`` for descending IDs.
    Each ``previous`` entry adds the last non-null value among the preceding rows; wrap it in a struct to keep nulls.
    Each ``totals`` entry adds the cumulative sum up to and including the current row.
    """
    previous, totals = previous or {}, totals or {}
    partition_keys = ", ".join(keys)
    sort_keys = ", ".join(order)

    def apply_window(
        input_df: DataFrame, window_spec: str, total_frame: str
    ) -> DataFrame:
        lag_cols = {
            name: F.expr(
                f"last({name}, true) OVER ({window_spec} {_FRAME_BEFORE_CURRENT})"
            )
            for name in previous
        }
        total_cols = {
            name: F.expr(f"sum({name}) OVER ({window_spec} {total_frame})")
            for name in totals
        }
        return input_df.withColumns(lag_cols | total_cols)

    df = df.withColumns(
        {name: F.expr(expr) for name, expr in {**previous, **totals}.items()}
    )
    chunked_df = split_hot_keys(df, keys, order, window_rows)
    if chunked_df is None:
        return apply_window(
            df,
            f"PARTITION BY {partition_keys} ORDER BY {sort_keys}",
            _FRAME_THROUGH_CURRENT,
        )

    chunk_groups = chunked_df.filter("_chunk IS NOT NULL").groupBy(*keys, "_chunk")
    summaries_df = chunk_groups.agg(
        F.expr("true AS _carried"),
        *(
            F.expr(
                f"max_by({name}, ({sort_keys})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in previous
        ),
        *(F.expr(f"sum({name}) AS {name}") for name in totals),
    )
    initial_state_df = apply_window(
        summaries_df,
        f"PARTITION BY {partition_keys} ORDER BY _chunk",
        _FRAME_BEFORE_CURRENT,
    )
    seeded_df = chunked_df.withColumn("_carried", lit(False)).unionByName(
        initial_state_df, allowMissingColumns=True
    )
    scanned_df = apply_window(
        seeded_df,
        f"PARTITION BY {partition_keys}, _chunk ORDER BY _carried DESC, {sort_keys}",
        _FRAME_THROUGH_CURRENT,
    )
    return scanned_df.filter("NOT _carried").drop("_chunk", "_carried")


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Left-join each probe row to its key's latest event at or before the probe time, with nulls if there is none.

    Probes and events are unioned into one timeline, which avoids comparing each probe with every event of its key.
    Events must be unique per key and timestamp.
    """
    payload_cols = ", ".join(name for name in events.columns if name not in keys)
    timeline_df = probes.selectExpr(
        "*", f"{probe_time_col} AS _at", "true AS _is_probe"
    ).unionByName(
        events.selectExpr(
            *keys,
            f"{event_time_col} AS _at",
            "false AS _is_probe",
            f"struct({payload_cols}) AS _event",
        ),
        allowMissingColumns=True,
    )
    matched_df = scan_in_order(
        timeline_df, keys, ["_at", "_is_probe"], previous={"_event": "_event"}
    )
    return matched_df.filter("_is_probe").select(*probes.columns, "_event.*")


def diff_versions(
    versions: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    version_col: str,
    item_col: str,
) -> DataFrame:
    """Convert full snapshots of a list into a changelog.

    ``versions`` has one row per key and ``version_col``, plus any metadata such as a timestamp. ``values`` has at most
    one ``value`` per key, version and ``item_col``. The result has the columns of ``versions``, the item, and its
    ``old_value`` and ``new_value`` wherever they differ between consecutive versions. A missing item counts as null.

    Each value is emitted twice: as the new value of its own version, and as the old value of the next.
    """
    version_struct = (
        f"struct({', '.join(name for name in versions.columns if name not in keys)})"
    )
    with_next_df = scan_in_order(
        versions, keys, [f"~{version_col}"], previous={"_next": version_struct}
    )
    return (
        values.join(with_next_df, [*keys, version_col])
        .selectExpr(
            *keys,
            item_col,
            "value",
            f"posexplode(array({version_struct}, _next)) AS (_age, _stamp)",
        )
        .filter("_stamp IS NOT NULL")
        .select("*", "_stamp.*")
        .groupBy(*versions.columns, item_col)
        .agg(
            F.expr("max(value) FILTER (WHERE _age = 1) AS old_value"),
            F.expr("max(value) FILTER (WHERE _age = 0) AS new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
