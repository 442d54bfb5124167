"""Extract links, scripts and HTML tables from fetched web pages, and join links to their target documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, isnotnull, isnull, max_by, when

from oddsloom.functions import markup, urls
from oddsloom.functions.columns import explode_with_position, with_column_no_pushdown
from oddsloom.operators.reshape import build_lookup_table

OVERSIZED_SPAN_ERROR = "column spans too large to expand"


def explode_links(pages_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Return one row per anchor, with a 1-based ``link_no`` and its ``href`` (null if missing)."""
    anchors_df = with_column_no_pushdown(
        pages_df, "anchors", markup.extract_anchor_tags(body_col)
    ).drop(body_col)
    hrefs_df = anchors_df.withColumn(
        "anchors", markup.extract_attribute_values("anchors", "href")
    )
    return explode_with_position(hrefs_df, "anchors", "link_no", "href").drop("anchors")


def explode_scripts(pages_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Return one row per script element, with a 1-based ``script_no``, its raw ``markup`` and its ``src``, if any."""
    elements_df = with_column_no_pushdown(
        pages_df, "markup", markup.extract_script_elements(body_col)
    ).drop(body_col)
    elements_df = elements_df.withColumn(
        "src", markup.extract_attribute_values("markup", "src")
    )
    scripts_df = explode_with_position(
        elements_df, arrays_zip("markup", "src"), "script_no", "script"
    )
    return scripts_df.drop("markup", "src").select("*", "script.*").drop("script")


def parse_tables(pages_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace each page's body with its parsed ``tables``, setting ``problem`` if their spans cannot be expanded."""
    df = with_column_no_pushdown(pages_df, "tables", markup.page_tables(body_col))
    return df.withColumn(
        "problem", when(isnotnull(body_col) & isnull("tables"), OVERSIZED_SPAN_ERROR)
    ).drop(body_col)


def explode_table_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one row per HTML table row, with 1-based ``table_no`` and ``row_no`` and an array of ``cells``."""
    tables_df = explode_with_position(parsed_df, "tables", "table_no", "grid").drop(
        "tables", "problem"
    )
    return explode_with_position(tables_df, "grid", "row_no", "cells").drop("grid")


def join_link_targets(links_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Left join each link to the latest fetch of its ``target_url`` in the same crawl. Dead links get nulls.

    ``fetches_df`` holds successful fetches: ``crawl_id``, ``url``, ``fetch_id`` and any target columns to include.
    These columns are shuffled, so reduce page bodies to the required values before passing them in.
    """
    value_cols = [
        name
        for name in fetches_df.columns
        if name not in ("crawl_id", "url", "fetch_id")
    ]
    latest_df = build_lookup_table(
        fetches_df.withColumnRenamed("url", "target_url"),
        ["crawl_id", "target_url"],
        expr("max(fetch_id) AS target_fetch_id"),
        *(max_by(name, "fetch_id").alias(name) for name in value_cols),
    )
    return links_df.join(latest_df, ["crawl_id", "target_url"], "left")


def follow_links(entry_pages_df: DataFrame, all_pages_df: DataFrame) -> DataFrame:
    """Return one row per entry page and distinct link target, with the target document's fetch ID and length."""
    links_df = explode_links(
        entry_pages_df.select("fetch_id", "crawl_id", "url", "body")
    ).filter("href IS NOT NULL")
    targets_df = links_df.groupBy(
        "fetch_id", "crawl_id", urls.resolve_url("url", "href").alias("target_url")
    ).agg(expr("count(*) AS n_links"))
    fetches_df = all_pages_df.filter("body IS NOT NULL").selectExpr(
        "crawl_id", "url", "fetch_id", "length(body) AS target_chars"
    )
    return join_link_targets(targets_df, fetches_df).select(
        "fetch_id", "target_url", "n_links", "target_fetch_id", "target_chars"
    )
