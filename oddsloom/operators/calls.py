"""Transformations for incoming results: hand-edited results files, manual calls and the live feed.

An outcome of 1 means that A won a unit and 0 that B did; any other value leaves it open. Calls identify units by
their codes with hyphens removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from oddsloom.functions.text import remove_hyphens
from oddsloom.functions.times import seconds_between
from oddsloom.operators.ranking import deduplicate_by_key
from oddsloom.operators.sequences import scan_in_order, diff_versions
from oddsloom.operators.units import number_units
from oddsloom.runtime import checkpointed

_UNIT_KEY = ["contest_id", "unit_code"]
_SIDE_EXPR = "CASE outcome WHEN 1 THEN 'a' WHEN 0 THEN 'b' END"


def clean_updates(updates: DataFrame) -> DataFrame:
    """Drop rows with a null ``unit_code``, strip hyphens from the codes, and set an invalid ``outcome`` to null."""
    return updates.filter("unit_code IS NOT NULL").withColumns(
        {
            "unit_code": remove_hyphens("unit_code"),
            "outcome": expr("if(outcome IN (0, 1), outcome, NULL)"),
        }
    )


def get_called_codes(
    outcomes: DataFrame, manual_calls: DataFrame | None = None
) -> DataFrame:
    """Return the distinct codes called for each ``side``.

    Manual calls are appended without cleaning and never override an outcome, so a code can appear on both sides.
    """
    calls = clean_updates(outcomes).selectExpr(
        "contest_id", f"{_SIDE_EXPR} AS side", "unit_code"
    )
    if manual_calls is not None:
        calls = calls.unionByName(manual_calls.select(calls.columns))
    return calls.filter("side IN ('a', 'b')").distinct()


def with_call_code(units: DataFrame) -> DataFrame:
    """Add ``call_code``, the join key that matches each unit to its calls."""
    return units.withColumn("call_code", remove_hyphens("unit_code"))


def join_calls_to_units(
    calls: DataFrame, units: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join calls to their units. The call's code is renamed to ``call_code``; ``unit_code`` comes from ``units``."""
    return calls.withColumnRenamed("unit_code", "call_code").join(
        with_call_code(units), ["contest_id", "call_code"], how
    )


def get_call_flags(calls: DataFrame) -> DataFrame:
    """Return one row per called code, with ``called_a`` and ``called_b`` flags."""
    return calls.groupBy(*_UNIT_KEY).agg(
        expr("bool_or(side = 'a') AS called_a"), expr("bool_or(side = 'b') AS called_b")
    )


def standing_calls(feed: DataFrame) -> DataFrame:
    """Return each code's latest update by ``call_id``, with its ``side``. A plain aggregation, so it works on streams."""
    latest = deduplicate_by_key(
        clean_updates(feed).select(*_UNIT_KEY, "call_id", "called_at", "outcome"),
        _UNIT_KEY,
        "call_id",
    )
    return latest.selectExpr("*", f"{_SIDE_EXPR} AS side")


def get_called_units(latest_calls: DataFrame, units: DataFrame) -> DataFrame:
    """Return the units whose latest call has an outcome, joined to that call."""
    return join_calls_to_units(latest_calls.filter("outcome IS NOT NULL"), units)


def scoreboard(latest_calls: DataFrame, units: DataFrame) -> DataFrame:
    """Return each contest's called weight per side, its open weight, and the side with a majority, if any."""
    weights = (
        join_calls_to_units(latest_calls, units, "right")
        .groupBy("contest_id")
        .agg(
            expr("sum(if(outcome = 1, weight, 0)) AS weight_a"),
            expr("sum(if(outcome = 0, weight, 0)) AS weight_b"),
            expr("sum(if(outcome IS NULL, weight, 0)) AS weight_open"),
        )
    )
    winner_expr = "CASE WHEN weight_a > weight_b + weight_open THEN 'a' WHEN weight_b > weight_a + weight_open THEN 'b' END"
    return weights.withColumn("winner", expr(winner_expr))


def reconcile(
    hand_calls: DataFrame, latest_calls: DataFrame, units: DataFrame
) -> DataFrame:
    """Return every code called by hand or by the feed, with the side from each and a reconciliation ``status``."""
    hand_side_expr = "CASE WHEN called_a AND called_b THEN 'both' WHEN called_a THEN 'a' WHEN called_b THEN 'b' END"
    status_expr = """CASE WHEN side IS NULL THEN 'hand_only' WHEN hand_side IS NULL THEN 'feed_only'
                     WHEN side = hand_side THEN 'agree' ELSE 'differ' END AS status"""
    joined = (
        get_call_flags(hand_calls)
        .join(latest_calls, _UNIT_KEY, "full")
        .withColumn("hand_side", expr(hand_side_expr))
    )
    return join_calls_to_units(
        joined.filter("hand_side IS NOT NULL OR side IS NOT NULL"), units, "left"
    ).selectExpr(
        "contest_id",
        "call_code AS unit_code",
        "weight",
        "hand_side",
        "side AS feed_side",
        "call_id",
        status_expr,
    )


def compute_paths_to_majority(calls: DataFrame, units: DataFrame) -> DataFrame:
    """Per contest and side, compute the weight needed for a majority and summarise the open-unit subsets that reach it.

    A side holds the units called only for it; all others are open. Subsets are counted by total weight with dynamic
    programming, one unit at a time, and are never enumerated.
    """
    holder_expr = "CASE WHEN called_a AND NOT called_b THEN 'a' WHEN called_b AND NOT called_a THEN 'b' END"
    contests = (
        join_calls_to_units(get_call_flags(calls), units, "right")
        .withColumn("holder", expr(holder_expr))
        .groupBy("contest_id")
        .agg(
            expr("sum(weight) div 2 + 1 AS majority"),
            expr(
                "map('a', sum(if(holder = 'a', weight, 0)), 'b', sum(if(holder = 'b', weight, 0))) AS holdings"
            ),
            expr("sum(if(holder IS NULL, weight, 0)) AS open_weight"),
            expr(
                "sort_array(collect_list((weight, unit_code)) FILTER (WHERE holder IS NULL), false) AS open"
            ),
        )
    )
    weight_distribution_expr = """aggregate(open, array(1D), (shares, unit) ->
        zip_with(shares, concat(array_repeat(0D, unit.weight), shares), (lost, won) -> (nvl(lost, 0) + won) / 2))"""
    sides = (
        contests.withColumn("shares", expr(weight_distribution_expr))
        .selectExpr("*", "explode(holdings) AS (side, held)")
        .withColumn("needed_weight", expr("greatest(majority - held, 0)"))
        .withColumn("spare", expr("open_weight - needed_weight"))
    )
    greedy_path_expr = """aggregate(open, (0L AS won, 0L AS taken), (path, unit) ->
        if(path.won < needed_weight, (path.won + unit.weight AS won, path.taken + 1 AS taken), path))"""
    return sides.selectExpr(
        "contest_id",
        "side",
        "bigint(size(open)) AS n_open",
        "needed_weight",
        "aggregate(slice(shares, int(needed_weight) + 1, size(shares)), 0D, (sum, share) -> sum + share) AS path_share",
        f"if(spare >= 0, {greedy_path_expr}.taken, NULL) AS fewest_units",
        "if(spare >= 0, sort_array(filter(open, unit -> unit.weight > spare).unit_code), NULL) AS must_win",
    )


def diff_results_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the outcomes that changed between consecutive versions of a contest's results file.

    Duplicate codes within a file resolve to the last record. A code missing from a file is open in that version.
    """
    latest_outcomes = (
        clean_updates(records)
        .groupBy("contest_id", "file_id", "unit_code")
        .agg(max_by("outcome", "row_no").alias("value"))
    )
    versions = files.select("contest_id", "file_id", "landed_at")
    changes = diff_versions(
        versions,
        latest_outcomes.filter("value IS NOT NULL"),
        ["contest_id"],
        "file_id",
        "unit_code",
    )
    return changes.withColumnsRenamed(
        {"old_value": "old_outcome", "new_value": "new_outcome"}
    )


def _get_state_changes(feed: DataFrame) -> DataFrame:
    """Return the updates that change a code's state (``open``, ``a``, ``b``), with ``old_state`` and ``new_state``."""
    updates = (
        clean_updates(feed)
        .select("call_id", *_UNIT_KEY, "called_at", "outcome")
        .distinct()
    )
    lagged = scan_in_order(
        updates, _UNIT_KEY, ["call_id"], previous={"before": "coalesce(outcome, -1)"}
    )
    state_template = "CASE {} WHEN 1 THEN 'a' WHEN 0 THEN 'b' ELSE 'open' END AS {}"
    state_exprs = state_template.format("before", "old_state"), state_template.format(
        "outcome", "new_state"
    )
    return checkpointed(
        lagged.selectExpr("call_id", *_UNIT_KEY, "called_at", *state_exprs).filter(
            "old_state != new_state"
        )
    )


def get_call_revisions(feed: DataFrame) -> DataFrame:
    """Return every call, reversal and retraction in the feed, numbered per code, with the previous state's duration."""
    changes = scan_in_order(
        _get_state_changes(feed),
        _UNIT_KEY,
        ["call_id"],
        previous={"changed_at": "called_at"},
        totals={"number": "1"},
    )
    return changes.withColumn(
        "seconds_stood", seconds_between("changed_at", "called_at")
    ).selectExpr(
        "call_id",
        *_UNIT_KEY,
        "called_at",
        "int(number) AS revision_no",
        "CASE 'open' WHEN old_state THEN 'call' WHEN new_state THEN 'retraction' ELSE 'reversal' END AS revision",
        "old_state",
        "new_state",
        "seconds_stood",
    )


def find_clinching_updates(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Return each contest with the update that first gave a side a majority, and whether that side never lost it."""
    changes = join_calls_to_units(_get_state_changes(feed), number_units(units))
    delta_template = "weight * (int(new_state = '{0}') - int(old_state = '{0}'))"
    delta_exprs = {f"held_{side}": delta_template.format(side) for side in "ab"}
    running_totals = scan_in_order(
        changes, ["contest_id"], ["call_id"], totals=delta_exprs
    ).selectExpr(
        "*",
        "CASE WHEN 2 * held_a > total_weight THEN 'a' WHEN 2 * held_b > total_weight THEN 'b' END AS side",
    )
    clinch_struct = "struct(side, call_id, called_at, unit_code, greatest(held_a, held_b) AS held_weight)"
    contests = running_totals.groupBy("contest_id").agg(
        expr(
            f"min_by({clinch_struct}, call_id) FILTER (WHERE side IS NOT NULL) AS clinch"
        ),
        expr("max(call_id) FILTER (WHERE side IS DISTINCT FROM 'a') AS last_without_a"),
        expr("max(call_id) FILTER (WHERE side IS DISTINCT FROM 'b') AS last_without_b"),
    )
    last_without_majority = "coalesce(if(clinch.side = 'a', last_without_a, last_without_b), clinch.call_id)"
    all_contests = (
        units.select("contest_id").distinct().join(contests, "contest_id", "left")
    )
    return all_contests.selectExpr(
        "contest_id", "clinch.*", f"{last_without_majority} <= clinch.call_id AS lasted"
    )
