"""Operators for the unit dimension and for conforming publisher data to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
)

from oddsloom.functions.columns import explode_with_position
from oddsloom.functions.text import normalize_name
from oddsloom.operators.reshape import collect_distinct_labels, build_lookup_table

_EDITION_KEY = ["contest_id", "edition_id"]
_CONFORMED_COLUMNS = [
    *_EDITION_KEY,
    "unit_name",
    "unit_code",
    "p_b",
    "p_a",
    "superseded",
]


def conform_to_units(
    chances: DataFrame, units: DataFrame, on: str, skewed_labels: bool = False
) -> DataFrame:
    """Full outer join a source's ``p_b`` and ``p_a`` to each contest's units on ``unit_name`` or ``unit_code``.

    No rows are dropped. Units without data get null probabilities and unmatched labels get a null code or name, so
    both stay visible in the comparison.

    Spark cannot split a skewed key in a full outer join. Set ``skewed_labels`` if the source can repeat a label
    without bound: the join then runs as a left join plus an anti join, at the cost of scanning ``chances`` twice.
    """
    join_keys = ["contest_id", on]
    chances = chances.select("contest_id", on, "p_b", "p_a")
    if skewed_labels:
        missing_units_df = units.join(
            chances.select(join_keys).distinct(), join_keys, "left_anti"
        )
        joined_df = chances.join(units, join_keys, "left").unionByName(
            missing_units_df, allowMissingColumns=True
        )
    else:
        joined_df = chances.join(units, join_keys, "full")
    return joined_df.select("contest_id", "unit_name", "unit_code", "p_b", "p_a")


def _with_contest_metadata(
    rows: DataFrame, units: DataFrame, editions: DataFrame
) -> DataFrame:
    """Add the contest's ``roster`` to edition rows, and a ``superseded`` flag that is true if a newer edition exists.

    In a contest without units a newer edition may have no rows at all, so its editions are never marked superseded.
    """
    combined_df = units.unionByName(
        editions.select(_EDITION_KEY), allowMissingColumns=True
    )
    roster_expr = "sort_array(collect_list(struct(unit_code, unit_name)) FILTER (WHERE unit_code IS NOT NULL)) AS roster"
    contests_df = build_lookup_table(
        combined_df,
        ["contest_id"],
        expr(roster_expr),
        expr("max(edition_id) AS newest"),
    )
    superseded_expr = "edition_id < newest AND array_size(roster) > 0"
    return rows.join(contests_df, "contest_id", "left").selectExpr(
        "*", f"coalesce({superseded_expr}, false) AS superseded"
    )


def conform_editions(
    chances: DataFrame, units: DataFrame, on: str, editions: DataFrame
) -> DataFrame:
    """Like ``conform_to_units``, but per edition, including empty ones. Older editions are flagged ``superseded``.

    An edition comes from one document, so its rows are collected into an array before the shuffle and matched against
    the contest's array of units. Only these arrays are shuffled, and each edition ends up in a single partition.
    """
    lookup_col = "unit_code" if on == "unit_name" else "unit_name"
    entries_df = (
        chances.selectExpr(*_EDITION_KEY, f"struct({on}, p_b, p_a) AS entry")
        .unionByName(editions.select(*_EDITION_KEY), allowMissingColumns=True)
        .groupBy(*_EDITION_KEY)
        .agg(expr("collect_list(entry) AS entries"))
    )
    null_entry_expr = f"struct(label AS {on}, double(NULL) AS p_b, double(NULL) AS p_a)"
    missing_entries_expr = f"transform(array_except(roster.{on}, entries.{on}), label -> {null_entry_expr})"
    padded_df = _with_contest_metadata(entries_df, units, editions).withColumns(
        {
            "entries": expr(
                f"concat(entries, coalesce({missing_entries_expr}, array()))"
            ),
            "labels": col(f"roster.{on}"),
        }
    )
    lookup_expr = f"get(roster, int(array_position(labels, entry.{on})) - 1).{lookup_col} AS {lookup_col}"
    exploded_df = explode_with_position(padded_df, "entries", "entry_no", "entry")
    return exploded_df.selectExpr(
        *_EDITION_KEY, "entry.*", lookup_expr, "superseded"
    ).select(_CONFORMED_COLUMNS)


def conform_long_editions(
    chances: DataFrame, units: DataFrame, on: str, editions: DataFrame
) -> DataFrame:
    """Like ``conform_editions``, for editions that may be too large to collect into an array.

    Each edition is sorted together with its contest's units, which can spill to disk, and a window function then
    matches labels to units.
    """
    lookup_col = "unit_code" if on == "unit_name" else "unit_name"
    edition_rosters_df = _with_contest_metadata(
        editions.select(_EDITION_KEY).distinct(), units, editions
    )
    expected_units_df = edition_rosters_df.select(
        *_EDITION_KEY, "superseded", inline("roster")
    )
    combined_df = chances.select(*_EDITION_KEY, on, "p_b", "p_a").unionByName(
        expected_units_df, allowMissingColumns=True
    )
    label_window = Window.partitionBy(*_EDITION_KEY, on)
    is_unmatched = count("*").over(label_window) == 1
    matched_df = combined_df.repartition(*_EDITION_KEY).withColumns(
        {
            "_kept": isnull(lookup_col) | is_unmatched,
            lookup_col: F.max(lookup_col).over(label_window),
        }
    )
    is_superseded = (
        bool_or("superseded").over(Window.partitionBy(*_EDITION_KEY)).eqNullSafe(True)
    )
    return (
        matched_df.withColumn("superseded", is_superseded)
        .filter("_kept")
        .select(_CONFORMED_COLUMNS)
    )


def tag_source(rows: DataFrame, source: str) -> DataFrame:
    """Prepend a literal ``source`` column."""
    return rows.select(lit(source).alias("source"), "*")


def inherit_from_parent(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Copy each parent unit's rows to the ``unit_code`` of each of its districts, keeping all original rows."""
    districts_df = units.filter("parent_code IS NOT NULL").selectExpr(
        "contest_id", "parent_code AS unit_code", "unit_code AS district"
    )
    district_lookup_df = build_lookup_table(
        districts_df,
        ["contest_id", "unit_code"],
        expr("collect_list(district) AS _districts"),
    )
    unit_codes = expr("array_prepend(coalesce(_districts, array()), unit_code)")
    return (
        rows.join(district_lookup_df, ["contest_id", "unit_code"], "left")
        .withColumn("unit_code", explode(unit_codes))
        .select(rows.columns)
    )


def compute_contest_totals(units: DataFrame) -> DataFrame:
    """Compute each contest's ``n_units`` and ``total_weight``. Districts are counted in addition to their parent."""
    return units.groupBy("contest_id").agg(
        expr("count(*) AS n_units"), expr("sum(weight) AS total_weight")
    )


def number_units(units: DataFrame) -> DataFrame:
    """Add a 0-based ``unit_no`` ordered by ``unit_code``, plus the contest's ``n_units`` and ``total_weight``."""
    contest_window = Window.partitionBy("contest_id")
    return units.withColumns(
        {
            "unit_no": row_number().over(contest_window.orderBy("unit_code")) - 1,
            "n_units": count("*").over(contest_window),
            "total_weight": F.sum("weight").over(contest_window),
        }
    )


def build_rosters(units: DataFrame, *columns: str) -> DataFrame:
    """Return one row per contest with a ``roster`` array of its units' ``unit_code`` and ``columns``, sorted by code."""
    roster = sort_array(collect_list(struct("unit_code", *columns)))
    return build_lookup_table(units, ["contest_id"], roster.alias("roster"))


def cross_join_sources(
    rows: DataFrame, sources: DataFrame, columns: Sequence[str] = ("source",)
) -> DataFrame:
    """Cross join rows with the distinct sources, whose few labels are collected and inlined in the plan as a literal."""
    labels = collect_distinct_labels(
        sources.select(array(*columns).alias("labels")), "labels"
    )
    exploded_df = rows.withColumn(
        "_labels", explode(lit(labels).cast("array<array<string>>"))
    )
    return exploded_df.select(
        *(get("_labels", i).alias(name) for i, name in enumerate(columns)),
        *rows.columns,
    )


def build_blank_forecasts(units: DataFrame, manual_sources: DataFrame) -> DataFrame:
    """Build a null forecast for every unit and manually entered source, with the ``file_name`` to save it under."""
    blank_df = units.selectExpr(
        "contest_id",
        "unit_name",
        "unit_code",
        "double(NULL) AS p_b",
        "double(NULL) AS p_a",
    )
    return cross_join_sources(blank_df, manual_sources, ["source", "file_name"])


def build_master_list(
    units: DataFrame, added_units: DataFrame, unlisted_codes: Sequence[str]
) -> DataFrame:
    """Return the regular units of all contests plus ``added_units``, each with its contest count.

    Regular units exclude districts and ``unlisted_codes``.
    """
    is_regular = isnull("parent_code") & ~col("unit_code").isin(list(unlisted_codes))
    unit_counts_df = units.groupBy("unit_name", "unit_code").agg(
        expr("count(*) AS n_contests"), bool_or(is_regular).alias("ordinary")
    )
    listed_df = unit_counts_df.filter("ordinary").selectExpr(
        "unit_name", "unit_code", "'listed' AS origin", "n_contests"
    )
    added_df = added_units.join(
        unit_counts_df, ["unit_name", "unit_code"], "left"
    ).selectExpr(
        "unit_name",
        "unit_code",
        "'added' AS origin",
        "coalesce(n_contests, 0) AS n_contests",
    )
    return listed_df.unionByName(added_df)


def suggest_names(
    names: DataFrame, units: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Count each ``feed``'s rows whose ``unit_name`` matches no unit in their contest, and suggest the closest unit.

    Matching uses Levenshtein distance after normalizing case, padding and Unicode composition. Ties go to the smallest
    code. Rows are aggregated first, so each distinct misspelling is compared once and only within its own contest.
    """
    name_counts_df = (
        names.filter("unit_name IS NOT NULL")
        .groupBy("feed", "contest_id", "unit_name")
        .agg(expr("count(*) AS n_rows"))
    )
    unmatched_df = name_counts_df.join(
        units, ["contest_id", "unit_name"], "left_anti"
    ).withColumn("plain", normalize_name("unit_name"))
    rosters_df = build_rosters(
        units.withColumn("plain", normalize_name("unit_name")), "unit_name", "plain"
    )
    closest_match = expr(f"""array_min(filter(
                transform(roster, unit -> struct(
                    levenshtein(plain, unit.plain, {int(max_distance)}) AS distance,
                    unit.unit_code AS code,
                    unit.unit_name AS name)),
                candidate -> candidate.distance >= 0))""")
    return (
        unmatched_df.join(rosters_df, "contest_id", "left")
        .withColumn("nearest", closest_match)
        .selectExpr(
            *name_counts_df.columns,
            "nearest.name AS suggested_name",
            "nearest.code AS suggested_code",
            "nearest.distance",
        )
    )
