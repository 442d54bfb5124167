"""Compute end-of-day snapshots from versioned rows, for all days at once.

A *validity period* runs from ``day`` (inclusive) to ``until`` (exclusive), and is open-ended if ``until`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    collect_set,
    desc,
    explode,
    expr,
    rank,
    when,
)

from oddsloom.operators.ranking import keep_newest_in_one_pass
from oddsloom.operators.reshape import build_lookup_table


def get_daily_closing_min_max(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the min and max ``value_col`` of the latest ``version`` per key and ``day``, one row per distinct value.

    Partial aggregation removes older versions and duplicates before the shuffle. The value is null only if the
    latest version has no non-null value.
    """
    min_expr = f"min(struct(~version, {value_col} IS NULL, {value_col})).{value_col}"
    max_expr = f"max(struct(version, {value_col})).{value_col}"
    daily_latest = df.groupBy(*keys, "day").agg(
        expr("max(version) AS version"),
        expr(f"array_distinct(array({min_expr}, {max_expr})) AS {value_col}"),
    )
    return daily_latest.withColumn(value_col, explode(value_col))


def build_validity_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows that were their key's latest version at the end of any day, with ``until`` set to the day superseded.

    ``df`` must have a ``version`` and the ``day`` on which it became known. It is first reduced to one version per
    key and day, so window size is bounded by the number of days, provided that each version has few rows.
    """
    daily_latest = keep_newest_in_one_pass(
        df.filter("day IS NOT NULL AND version IS NOT NULL"), [*keys, "day"], "version"
    )
    version_window = Window.partitionBy(*keys).orderBy(desc("version"))
    min_preceding_day = F.min("day").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first row of a version is preceded exclusively by higher versions, so the rest copy its end date.
    until = when(
        rank().over(version_window) > 1,
        F.max("until").over(version_window.rangeBetween(0, 0)),
    )
    return (
        daily_latest.withColumn("until", min_preceding_day)
        .withColumn("until", until)
        .filter("until IS NULL OR day < until")
    )


def expand_to_change_days(
    periods: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's values for every ``day`` on which one of its periods starts or ends. Periods may overlap.

    ``value_col`` is null on a period's end date, so a key with no remaining values still has a row for that day.
    """
    key_window = Window.partitionBy(*keys)
    with_change_days = periods.withColumn(
        "days",
        array_union(
            *(collect_set(boundary).over(key_window) for boundary in ("day", "until"))
        ),
    )
    days_in_period = expr(
        "explode(filter(days, own -> own >= day AND (until IS NULL OR own <= until)))"
    )
    exploded = with_change_days.withColumn("day", days_in_period)
    return exploded.withColumn(
        value_col, expr(f"if(day = until, NULL, {value_col})")
    ).drop("days", "until")


def expand_to_run_days(
    df: DataFrame, keys: Sequence[str], days: DataFrame
) -> DataFrame:
    """Repeat each row for every ``run_day`` of its contest on which it was its key's latest version at end of day.

    ``df`` has the same requirements as in ``build_validity_periods``, and ``days`` has ``contest_id`` and ``day``.
    Rows are exploded only after the last shuffle. The sort-merge join keeps the output clustered by contest, which
    makes it cheap to store and aggregate.
    """
    calendars = build_lookup_table(
        days, ["contest_id"], expr("sort_array(collect_set(day)) AS days")
    )
    run_days = expr(
        "explode(filter(days, own -> own >= day AND (until IS NULL OR own < until))) AS run_day"
    )
    return (
        build_validity_periods(df, keys)
        .join(calendars.hint("merge"), "contest_id")
        .select(*df.columns, run_days)
    )
