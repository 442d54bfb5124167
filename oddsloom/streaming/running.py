"""Helpers to read folders and tables as streams, run queries to completion and filter to a micro-batch's contests."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from oddsloom.runtime import get_target_partitions, session_with_conf
from oddsloom.schemas import TABLE_SCHEMAS
from oddsloom.sources.store import StoredTable, get_size_bytes
from oddsloom.sources.tables import read_table, table_path

# Up to this many changed contests are listed in an IN filter, which lets Parquet scans skip files and row groups.
MAX_IN_FILTER_CONTESTS = 5_000

ROWS_PER_STATE_PARTITION = 1_000_000
BATCH_BYTES_PER_CORE = 32 * 2**20

ContestFilter = Callable[[DataFrame], DataFrame]


def get_max_batch_bytes(spark: SparkSession) -> int:
    """How many bytes of files a batch may take: ``spark.oddsloom.batchBytes``, or else 32 MB for each core."""
    configured = spark.conf.get("spark.oddsloom.batchBytes", None)
    return int(
        configured or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of ``table``.

    Each micro-batch reads the oldest files that fit in ``max_bytes`` (default: ``get_max_batch_bytes``), and always at
    least one. A backlog therefore produces more batches rather than larger ones, while many small files share a batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_bytes or get_max_batch_bytes(spark)
    )
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, work_dir: str, min_batches: int = 3
) -> DataFrame:
    """Replay an input table (one file or a growing folder) in micro-batches of at most ``get_max_batch_bytes``.

    Micro-batches consist of whole files, so each call first splits unprocessed files into staging files, about one
    per core per batch, exactly once and without a shuffle. A small table still produces about ``min_batches`` batches.
    Use ``read_folder_stream`` for a feed that already arrives as small files.

    Each state partition adds a commit to every batch, so the partition count is based on the table's size at the
    first call.
    """
    n_rows = read_table(spark, data_dir, table).count()
    staging_dir = f"{work_dir}/deliveries"
    cores = spark.sparkContext.defaultParallelism
    max_bytes = get_max_batch_bytes(spark)
    n_files = max(
        min_batches,
        cores * get_size_bytes(spark, table_path(data_dir, table)) // max_bytes,
    )
    # The file source accepts a single file only as a glob pattern, which also matches a folder of the same name.
    source_df = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
        table_path(data_dir, f"{{{table}}}")
    )
    staging_writer = source_df.writeStream.format("parquet").option(
        "maxRecordsPerFile", math.ceil(n_rows / n_files)
    )
    run_available_now({"intake": staging_writer.option("path", staging_dir)}, work_dir)

    partitions_per_core = 1 + n_rows // (ROWS_PER_STATE_PARTITION * cores)
    session = session_with_conf(
        spark,
        "spark.sql.shuffle.partitions",
        str(get_target_partitions(spark, partitions_per_core)),
    )
    return read_folder_stream(
        session,
        staging_dir,
        table,
        min(max_bytes, get_size_bytes(spark, staging_dir) // min_batches + 1),
    )


def run_available_now(writers: Mapping[str, DataStreamWriter], work_dir: str) -> None:
    """Run the named writers until all available input is processed. Later calls resume from the checkpoints."""
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(availableNow=True).start(
                    checkpointLocation=f"{work_dir}/progress/{name}"
                )
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_changed_contest_filter(
    changed_df: DataFrame, max_in_list_size: int = MAX_IN_FILTER_CONTESTS
) -> ContestFilter:
    """Build a filter for the contests in ``changed_df``: an IN predicate if there are few, otherwise a semi join."""
    contests_df = changed_df.select("contest_id").distinct()
    contest_ids = [
        str(row.contest_id) for row in contests_df.limit(max_in_list_size + 1).collect()
    ]
    if len(contest_ids) > max_in_list_size:
        return lambda df: df.join(contests_df, "contest_id", "left_semi").select(
            df.columns
        )
    predicate = expr(
        f"contest_id IN ({', '.join(contest_ids)})" if contest_ids else "false"
    )
    return lambda df: df.filter(predicate)


def build_refresh_filter(changed_df: DataFrame, *tables: StoredTable) -> ContestFilter:
    """Like ``build_changed_contest_filter``, but keep all contests for the initial load if any table is missing."""
    return (
        build_changed_contest_filter(changed_df)
        if all(table.exists() for table in tables)
        else lambda df: df
    )
