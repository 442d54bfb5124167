"""Distributed earliest-deadline-first (EDF) scheduling of unit-time jobs, by ranking rather than iterating over slots.

The timeline is recursively bisected into *spans* (Dekel and Sahni, JPDC 1984). The bottom-up pass starts from single
slots and records, for each span containing a job's release, whether the job *fits*: whether it would run in that span
if only jobs released there were scheduled. Jobs that overflow the first half can run anywhere in the second, which
takes the highest-priority jobs among that overflow and its own fitting jobs. The top-down pass uses the same rule to
choose which of a span's jobs fill its first half. Each level requires one ranking.

Spans up to the size of a *bucket* (the ``pile`` column) are ranked within one task, with no shuffle between levels.
At higher levels, only jobs whose window crosses a bucket boundary are ranked individually; the rest are aggregated
into one count per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, shiftleft, shiftright

from oddsloom.operators.sequences import scan_in_order
from oddsloom.runtime import checkpointed, repartition_for_compute

BUCKET_BITS = 14

# Takes SQL expressions for a job's span and its eligibility there, and adds its priority ``rank`` among eligible jobs.
Ranking = Callable[[DataFrame, str, str], DataFrame]


def _bottom_up_pass(jobs: DataFrame, levels: range, add_rank: Ranking) -> DataFrame:
    """Set the higher bits of the ``fits`` bitmask, where bit n corresponds to the span of 2**n slots."""
    for level in levels:
        eligible_sql = f"bit_get(fits, {level}) = bit_get(release, {level})"
        fits_sql = f"if({eligible_sql}, rank <= {2**level}, bit_get(fits, {level}) = 1)"
        jobs = add_rank(jobs, f"shiftright(release, {level + 1})", eligible_sql)
        jobs = jobs.withColumn(
            "fits", expr(f"fits + if({fits_sql}, {2 << level}, 0)")
        ).drop("rank")
    return jobs


def _top_down_pass(jobs: DataFrame, levels: range, add_rank: Ranking) -> DataFrame:
    """Refine ``slot``, the start of the span in which each job runs, by halving the span at each level."""
    for level in reversed(levels):
        eligible_sql = f"(release < slot OR release < slot + {2**level} AND bit_get(fits, {level}) = 1)"
        refined_slot = expr(
            f"slot + if({eligible_sql} AND rank <= {2**level}, 0, {2**level})"
        )
        jobs = (
            add_rank(jobs, "slot", eligible_sql)
            .withColumn("slot", refined_slot)
            .drop("rank")
        )
    return jobs


def earliest_deadline_first(
    jobs: DataFrame,
    tiebreakers: Sequence[str],
    horizon: int,
    pile_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add a ``slot`` column by assigning each slot to the released job with the earliest deadline.

    ``release`` and ``deadline`` are slots from 0 to ``horizon``, and a feasible schedule must exist in which every job
    runs before its deadline. The ``tiebreakers`` columns must uniquely order jobs with equal deadlines. A task holds
    2**``pile_bits`` jobs plus those pending at any one time. ``pile_bits`` does not affect the result.
    """
    order_by = ["deadline", *tiebreakers]
    n_levels = max(horizon - 1, 0).bit_length()
    bits = min(pile_bits, n_levels)

    def partition_by_bucket(df: DataFrame, time_col: str) -> DataFrame:
        return repartition_for_compute(
            df.withColumn("pile", shiftleft(shiftright(time_col, bits), bits)), "pile"
        )

    def rank_in_bucket(df: DataFrame, span_sql: str, eligible_sql: str) -> DataFrame:
        window = f"PARTITION BY {span_sql}, pile ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
        return df.withColumn("rank", expr(f"sum(int({eligible_sql})) OVER ({window})"))

    def rank_across_buckets(
        df: DataFrame, span_sql: str, eligible_sql: str
    ) -> DataFrame:
        df = checkpointed(df.withColumn("span", expr(span_sql)))
        return scan_in_order(
            df,
            ["span"],
            [*order_by, "pile"],
            totals={"rank": f"if({eligible_sql}, n, 0)"},
        )

    jobs = rank_in_bucket(
        partition_by_bucket(jobs, "release"), "release", "true"
    ).withColumn("fits", expr("bigint(rank = 1)"))
    jobs = checkpointed(_bottom_up_pass(jobs.drop("rank"), range(bits), rank_in_bucket))

    crosses_bucket = col("deadline") > col("pile") + 2**bits
    counts = jobs.filter(~crosses_bucket).groupBy("pile").agg(count("*").alias("n"))
    counts = counts.selectExpr("*", "pile AS release", f"{2**bits}L AS fits")
    crossing = (
        jobs.filter(crosses_bucket)
        .selectExpr("*", "1L AS n")
        .unionByName(counts, allowMissingColumns=True)
    )
    crossing = _bottom_up_pass(
        crossing, range(bits, n_levels), rank_across_buckets
    ).selectExpr("*", "0L AS slot")
    crossing = _top_down_pass(
        crossing, range(bits, n_levels), rank_across_buckets
    ).filter("deadline IS NOT NULL")

    bucketed = (
        jobs.filter(~crosses_bucket)
        .selectExpr("*", "pile AS slot")
        .union(crossing.select(*jobs.columns, "slot"))
    )
    return _top_down_pass(
        partition_by_bucket(bucketed, "slot"), range(bits), rank_in_bucket
    ).drop("pile", "fits")
