"""Readers for input tables and folders of raw files, and a builder for literal tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsloom.functions.charsets import decode_files
from oddsloom.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents_by_kind(
    spark: SparkSession, data_dir: str, name: str, kind: str
) -> DataFrame:
    """Read the documents of the given ``kind`` from a table of landed files or fetched pages."""
    return read_table(spark, data_dir, name).where(col("kind") == kind)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive decoding if it has too few input splits.

    Documents compress so well that a small file can take minutes to process. Large tables are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df


def read_binary_folder(
    spark: SparkSession, folder: str, pattern: str = "*", contest_id: int | None = None
) -> DataFrame:
    """Read a folder as a table of landed files, with one row per file and its bytes in ``content``.

    If ``contest_id`` is not given, it is parsed from a path segment such as ``contest_id=7``. ``file_id`` increases
    with the file's modification time in seconds; its low 31 bits are a hash of the path.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    contest_col = (
        regexp_extract("path", r"/contest_id=(-?\d+)/", 1)
        if contest_id is None
        else lit(contest_id)
    )
    return files_df.select(
        expr(
            "shiftleft(unix_seconds(modificationTime), 31) + shiftrightunsigned(xxhash64(path), 33) AS file_id"
        ),
        contest_col.try_cast("bigint").alias("contest_id"),
        col("path").alias("file_path"),
        col("modificationTime").alias("landed_at"),
        "content",
    )


def read_text_folder(
    spark: SparkSession, folder: str, pattern: str = "*", contest_id: int | None = None
) -> DataFrame:
    """Read files like ``read_binary_folder`` and decode each into ``body``, with ``charset`` and any ``warning``."""
    return decode_files(read_binary_folder(spark, folder, pattern, contest_id))


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
