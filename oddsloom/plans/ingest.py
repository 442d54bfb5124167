"""Parse landed files and fetched pages into flat tables, without deduplication or aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from oddsloom.functions import markup
from oddsloom.operators.reshape import zip_by_position
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.publishers import ARCHIVE, CODED, LINKED, NESTED, WORKBOOK
from oddsloom.runtime import cached, checkpointed, resolve_output_dir
from oddsloom.schemas import FORECAST_FILE_TYPES, RESULTS_FILE_TYPES
from oddsloom.sources import csv_text, json_text, markets, web, workbooks
from oddsloom.sources.store import StoredTable, write_error_report
from oddsloom.sources.tables import repartition_small_scan, read_text_folder

# Bundlers name the application's entry script "main.<hash>.js".
_MAIN_SCRIPT_PATTERN = r"main\.[^\n]*\.js"


def forecast_file_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Union the manually edited forecast files under an explicit schema, and report header mismatches.

    Reads the CSV files in ``csv_dir`` if given, in any encoding that spreadsheets export, otherwise the landed files
    of kind ``forecast``. A file whose encoding is corrupt or had to be inferred is still read, but is also reported.
    """
    files = (
        read_text_folder(spark, csv_dir, "*.csv")
        if csv_dir
        else InputTables(spark, data_dir).text_files("forecast")
    )
    return union_forecast_files(files, out_dir)


def union_forecast_files(files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Union the forecast records from any DataFrame of text files. See ``forecast_file_records``."""
    documents = csv_text.split_header(files)
    errors = array(
        csv_text.check_exact_header(FORECAST_FILE_TYPES),
        *{"warning"}.intersection(files.columns),
    )
    report = documents.select(
        "file_id", "contest_id", "file_path", explode(errors).alias("problem")
    )
    write_error_report(
        report, resolve_output_dir(files.sparkSession, out_dir), "forecast_files"
    )
    return csv_text.read_typed(documents, FORECAST_FILE_TYPES).selectExpr(
        "file_id",
        "contest_id",
        "row_no",
        *FORECAST_FILE_TYPES,
        "size(misfits) > 0 AS bad_number",
    )


def results_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every saved results file, reading ``outcome`` as an integer and the other fields as strings."""
    documents = csv_text.split_header(InputTables(spark, data_dir).results_saves)
    return csv_text.read_typed(documents, RESULTS_FILE_TYPES).select(
        "file_id", "contest_id", "row_no", *RESULTS_FILE_TYPES
    )


def coded_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the percentage and the publisher's own code from every line of the headerless CSV files."""
    lines = CODED.adapter.lines(CODED.decoded(spark, data_dir))
    return lines.selectExpr(
        "edition_id AS file_id", "contest_id", "row_no", "percent", "own_code"
    )


def odds_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every fetched odds sheet as strings, skipping the banner. The unnamed first column becomes ``label``."""
    adapter = LINKED.adapter
    sheets = csv_text.split_header(
        adapter.fetched_sheets(InputTables(spark, data_dir).table("site_pages")),
        adapter.banner_lines,
    )
    return adapter.lines(sheets).select(
        "fetch_id", "row_no", "label", "odds_b", "odds_a"
    )


def topline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topline CSV from every readable ZIP archive."""
    toplines = ARCHIVE.adapter.toplines(ARCHIVE.decoded(spark, data_dir))
    return toplines.selectExpr(
        "edition_id AS file_id", "contest_id", "row_no", "unit_code", "p_a"
    )


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in the CSV exports, which have no schema."""
    return csv_text.infer_types(
        csv_text.split_header(InputTables(spark, data_dir).text_files("export")),
        ["file_id"],
    )


def export_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the CSV exports' column names to snake_case, keeping them unique within each file."""
    return csv_text.clean_headers(
        csv_text.split_header(InputTables(spark, data_dir).text_files("export")),
        ["file_id"],
    )


def export_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every field of the CSV exports to ``export_cells``, using the column types inferred for each file."""
    documents = csv_text.split_header(InputTables(spark, data_dir).text_files("export"))
    cells = csv_text.read_inferred(documents, ["file_id", "contest_id"])
    return StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/export_cells"
    ).replace(cells)


def workbook_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every workbook's simulation draws to ``workbook_cells`` in long format, including blank cells."""
    out_dir = resolve_output_dir(spark, out_dir)
    with cached(WORKBOOK.decoded(spark, data_dir)) as decoded:
        cells = workbooks.explode_cells(WORKBOOK.adapter.readable(decoded)).selectExpr(
            "edition_id AS file_id",
            "contest_id",
            "row_no",
            "column_ref",
            "header",
            "cell AS winner",
        )
        write_error_report(WORKBOOK.adapter.problems(decoded), out_dir, WORKBOOK.feed)
        return StoredTable(spark, f"{out_dir}/workbook_cells").replace(cells)


def nested_json_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON responses' records for all dates, and report responses that cannot be parsed."""
    decoded = NESTED.decoded(spark, data_dir)
    write_error_report(
        NESTED.adapter.problems(decoded),
        resolve_output_dir(spark, out_dir),
        NESTED.feed,
    )
    return NESTED.adapter.records(decoded).withColumnRenamed("edition_id", "file_id")


def races_beside_chances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Zip each JSON response's distinct races with its probabilities by position, for its latest date.

    A duplicate race would misalign all subsequent probabilities, so such a response is rejected and reported.
    """
    latest_records = NESTED.adapter.newest_records(NESTED.decoded(spark, data_dir))
    records = checkpointed(latest_records.withColumnRenamed("edition_id", "file_id"))
    response_key = ["contest_id", "file_id"]
    races = records.groupBy(
        *response_key, "race_id", "race_name", "full_state", "state_code"
    ).agg(expr("min(record_no) AS record_no"))
    pairs, rejected = zip_by_position(
        races,
        records.select(*response_key, "record_no", "p_b", "p_a"),
        response_key,
        "record_no",
    )
    write_error_report(
        rejected.withColumn("problem", lit("lists differ in length")),
        resolve_output_dir(spark, out_dir),
        "unpaired_responses",
    )
    return pairs.select("file_id", "row_no", "race_id", "race_name", "p_b", "p_a")


def market_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the market snapshots to one row per quoted contract."""
    return markets.read_quotes(InputTables(spark, data_dir).table("market_snapshots"))


def html_table_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every table on the entry pages into rows of cell text, and report pages too large to expand."""
    parsed = checkpointed(
        web.parse_tables(
            repartition_small_scan(
                InputTables(spark, data_dir).entry_pages.select("fetch_id", "body")
            )
        )
    )
    write_error_report(
        parsed.drop("tables"), resolve_output_dir(spark, out_dir), "html_tables"
    )
    return web.explode_table_rows(parsed)


def html_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the script elements of the entry pages, flagging those that load a main bundle."""
    scripts = web.explode_scripts(
        InputTables(spark, data_dir).entry_pages.select("fetch_id", "body")
    )
    return scripts.withColumn("is_main", col("markup").rlike(_MAIN_SCRIPT_PATTERN))


def html_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ``href`` of every anchor in the table of raw web pages."""
    return web.explode_links(
        InputTables(spark, data_dir).table("pages").select("page_id", "html"), "html"
    )


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each raw web page. Script contents are kept so that embedded data is searchable."""
    return (
        InputTables(spark, data_dir)
        .table("pages")
        .select("page_id", markup.page_text("html").alias("page_text"))
    )


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every link on the entry pages to the document fetched for it in the same crawl, if there is one."""
    inputs = InputTables(spark, data_dir)
    return web.follow_links(inputs.entry_pages, inputs.table("site_pages"))


def script_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every key-value pair with a quoted key and a numeric value from the fetched scripts."""
    return json_text.explode_pairs(
        InputTables(spark, data_dir).scripts.select("fetch_id", "contest_id", "body")
    )
