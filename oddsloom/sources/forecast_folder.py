"""The forecast folder: CSV files in the common form, and the only link between collecting and comparing.

Each *feed* (a publisher's job, or the hand-entered filings) owns one subfolder and replaces only that. A CSV file
dropped in by hand is a feed of its own. It lies in a subfolder like ``contest_id=7``, or else directly in the folder
and has a ``contest_id`` column.

A feed with editions keeps the outdated ones in the partition ``superseded=true``. They soon outnumber the current ones,
and a comparison does not open them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, expr, spark_partition_id

from oddsloom.functions.text import name_sort_keys, sort_key
from oddsloom.schemas import FORECAST_SCHEMA, FORECAST_COLUMNS, FORECAST_FILE_TYPES
from oddsloom.sources import csv_text
from oddsloom.sources.store import StoredTable, list_folder, glob_exists
from oddsloom.sources.tables import literal_table, read_text_folder

# These options round-trip text exactly, including padding and line breaks. Multiline CSV files are not splittable,
# so the number of records per file is capped.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "250000",
}
_TEXT_COLUMNS = ("source", "unit_name", "unit_code")
_CONTESTS_PER_TEMPLATE = 4096

# On a local file system Hadoop writes a checksum next to each file, and would reject a template once it is edited.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# CSV cannot distinguish the string "NA" from null, and drops NUL characters. Such values are stored percent-encoded
# with a backslash prefix, as is any value that starts with a backslash.
_ESCAPE_SQL = r"if({0} = 'NA' OR contains({0}, chr(0)) OR startswith({0}, '\\'), '\\' || url_encode({0}), {0}) AS {0}"
_UNESCAPE_SQL = r"if(startswith({0}, '\\'), coalesce(try_url_decode(substring({0}, 2)), {0}), {0}) AS {0}"


def _transform_text_columns(df: DataFrame, sql_template: str) -> DataFrame:
    return df.selectExpr(
        *(
            sql_template.format(name) if name in _TEXT_COLUMNS else name
            for name in df.columns
        )
    )


class ValidationResult(NamedTuple):
    """The valid ``records`` from a set of files, and all ``problems`` found in them."""

    records: DataFrame
    problems: DataFrame


def validate_forecast_files(files: DataFrame) -> ValidationResult:
    """Parse hand-edited forecast files by header name, rejecting files and records that cannot be used in a comparison.

    A file is rejected if it lacks one of the five columns, or has neither a ``contest_id`` nor a column of that name.
    A record is rejected if it lacks a contest, a source, or both name and code. Invalid numbers become null and are
    reported, as is a file's encoding ``warning``.
    """
    warning = "warning" if "warning" in files.columns else "string(NULL) AS warning"
    files = files.selectExpr(
        "file_id", "file_path", "contest_id AS filed_under", warning, "body"
    )
    documents = csv_text.split_header(files)
    missing_contest_error = expr(
        "if(filed_under IS NULL AND NOT array_contains(header, 'contest_id'), 'no contest', NULL)"
    )
    documents = documents.withColumn(
        "problem",
        coalesce(
            csv_text.check_required_columns(FORECAST_FILE_TYPES), missing_contest_error
        ),
    )

    rejection_reason = """CASE WHEN contest_id IS NULL THEN 'no contest' WHEN source IS NULL THEN 'no source'
                        WHEN unit_name IS NULL AND unit_code IS NULL THEN 'no unit' END"""
    types = {**FORECAST_FILE_TYPES, "contest_id": "bigint", "edition_id": "bigint"}
    records = (
        csv_text.read_typed(documents.filter("problem IS NULL"), types)
        .withColumn("contest_id", coalesce("filed_under", "contest_id"))
        .withColumn("problem", expr(rejection_reason))
    )
    parse_errors = "transform(map_entries(misfits), misfit -> concat('not a number: ', misfit.key, ' is ', misfit.value))"
    exploded_problems = (
        f"explode(array_compact(array_prepend({parse_errors}, problem))) AS problem"
    )
    problems = records.selectExpr(
        "contest_id", "file_path", "row_no", exploded_problems
    ).union(
        documents.selectExpr(
            "filed_under",
            "file_path",
            "NULL",
            "explode(array_compact(array(problem, warning)))",
        )
    )
    return ValidationResult(
        records.filter("problem IS NULL").select(
            *FORECAST_COLUMNS, "file_id", "file_path"
        ),
        problems,
    )


class ForecastFolder:
    """A folder of harmonised forecasts. Names are sorted case-insensitively, or by the collation of ``locale``."""

    def __init__(
        self, spark: SparkSession, path: str, locale: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.locale = locale

    def feed_table(self, feed: str) -> StoredTable:
        """Return the CSV table for one feed."""
        return StoredTable(
            self.spark, f"{self.path}/{feed}", FORECAST_SCHEMA, "csv", CSV_OPTIONS
        )

    def replace(
        self, feed: str, forecasts: DataFrame, gathered: bool = False
    ) -> DataFrame:
        """Overwrite one feed's files, with each forecast sorted by unit name, and return the rows as read back.

        Set ``gathered`` if each forecast is already in a single partition, so sorting within partitions is enough.
        Otherwise rows are range-partitioned with a salt, which can spread one very large forecast, and even duplicates
        of one row, over several files. If there is a ``superseded`` column, the output is partitioned by it.
        """
        if "edition_id" not in forecasts.columns:
            forecasts = forecasts.withColumn("edition_id", expr("bigint(NULL)"))
        partition_columns = ["superseded"] if "superseded" in forecasts.columns else []
        keyed_df = forecasts.withColumn("name_key", sort_key("unit_name", self.locale))
        sort_columns = [
            "edition_id",
            "contest_id",
            "source",
            asc_nulls_last("name_key"),
            "unit_name",
            "unit_code",
        ]
        if gathered:
            sorted_df = keyed_df.sortWithinPartitions(*partition_columns, *sort_columns)
        else:
            salted_df = keyed_df.withColumn("salt", spark_partition_id())
            sorted_df = salted_df.orderBy(
                *partition_columns, "contest_id", *sort_columns, "salt"
            )
        escaped_df = _transform_text_columns(
            sorted_df.selectExpr(*FORECAST_COLUMNS, *partition_columns), _ESCAPE_SQL
        )
        return _transform_text_columns(
            self.feed_table(feed)
            .replace(escaped_df, partition_columns)
            .drop(*partition_columns),
            _UNESCAPE_SQL,
        )

    def read(self, superseded: bool = True) -> DataFrame:
        """Read every forecast in the folder, with the name of its ``feed``.

        If ``superseded`` is False, the partitions of superseded editions are pruned. Feeds written without that
        partition column, and manually added files, are still read in full.
        """
        feeds = [
            name
            for name in list_folder(self.spark, self.path)
            if not _is_landed_input(name)
        ]
        folders = [
            folder
            for feed in feeds
            for folder in self.feed_table(feed).current_folders()
        ]
        partitioned_folders = [
            folder
            for folder in folders
            if glob_exists(self.spark, f"{folder}/superseded=*")
        ]
        forecasts = self._scan(
            [folder for folder in folders if folder not in partitioned_folders],
            FORECAST_SCHEMA,
            depth=3,
        )
        if partitioned_folders:
            editions = self._scan(
                partitioned_folders, f"{FORECAST_SCHEMA}, superseded boolean", depth=4
            )
            forecasts = forecasts.union(
                (editions if superseded else editions.filter("NOT superseded")).drop(
                    "superseded"
                )
            )
        if manual_files := self._dropped_files():
            forecasts = forecasts.union(
                manual_files.records.selectExpr(
                    *FORECAST_COLUMNS, "split_part(file_path, '/', -1)"
                )
            )
        return _transform_text_columns(forecasts, _UNESCAPE_SQL)

    def _scan(self, folders: list[str], schema: str, depth: int) -> DataFrame:
        """Read several feeds in one scan. Spark must be told to allow partitions under different root paths."""
        df = self.spark.read.load(
            folders, "csv", schema, **CSV_OPTIONS, ignoreInvalidPartitionPaths=True
        )
        return df.selectExpr(
            "*", f"split_part(_metadata.file_path, '/', -{depth}) AS feed"
        )

    def problems(self) -> DataFrame:
        """Return validation errors in manually added files: ``contest_id``, ``file_path``, ``row_no``, ``problem``."""
        manual_files = self._dropped_files()
        schema = "contest_id bigint, file_path string, row_no int, problem string"
        return (
            manual_files.problems
            if manual_files
            else literal_table(self.spark, [], schema)
        )

    def _dropped_files(self) -> ValidationResult | None:
        if not any(map(_is_landed_input, list_folder(self.spark, self.path))):
            return None
        return validate_forecast_files(
            read_text_folder(self.spark, f"{self.path}/{{*.csv,contest_id=*}}", "*.csv")
        )


def _is_landed_input(name: str) -> bool:
    return name.endswith(".csv") or name.startswith("contest_id=")


def _read_template_contests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contests in each ``file_name``. Columns are resolved by header name, since users edit these files."""
    file_name_expr = "url_decode(replace(regexp_extract(file_path, '/file_name=([^/]*)/'), '+', '%2B')) AS file_name"
    files = csv_text.split_header(
        read_text_folder(spark, folder, "*.csv").selectExpr(file_name_expr, "body")
    )
    return (
        csv_text.read_typed(files, {"contest_id": "bigint"})
        .select("file_name", "contest_id")
        .distinct()
    )


def add_templates(templates: DataFrame, folder: str) -> None:
    """Write blank forecasts as CSV partitioned by ``file_name``, skipping contests already in that partition.

    Writes are append-only, so values that have been filled in are preserved.
    """
    if list_folder(templates.sparkSession, folder):
        existing_contests = _read_template_contests(templates.sparkSession, folder)
        templates = templates.join(
            existing_contests, existing_contests.columns, "left_anti"
        ).select(templates.columns)
    repartitioned_df = templates.repartition(
        "file_name", expr(f"contest_id div {_CONTESTS_PER_TEMPLATE}")
    )
    sorted_df = repartitioned_df.sortWithinPartitions(
        "file_name", "contest_id", *name_sort_keys("unit_name")
    )
    _transform_text_columns(sorted_df, _ESCAPE_SQL).write.save(
        folder, "csv", "append", "file_name", **CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS
    )


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the templates in a folder with their ``file_name``. Their column layout must not have been edited."""
    schema = "source string, contest_id bigint, unit_name string, unit_code string, p_b double, p_a double"
    return _transform_text_columns(
        spark.read.load(folder, "csv", schema, **CSV_OPTIONS), _UNESCAPE_SQL
    )
