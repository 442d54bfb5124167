"""Spark session configuration, the shared working directory and job execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Data can be heavily skewed towards one contest, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The data is highly compressible, so even a megabyte is worth splitting across idle cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A collection run compiles several hundred generated classes, many of which are reused across publishers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes plan construction much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("oddsloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder. On a cluster that would scatter files over machines.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="oddsloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the shared directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/oddsloom-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpointed, df) for df in dfs)
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a join side of this size is within the broadcast threshold. Larger ones must be shuffled."""
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised join side if it is small enough. Estimating its size scans it once."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return (
        broadcast(rows)
        if fits_broadcast(rows.agg(F.sum(row_bytes)).first()[0] or 0)
        else rows
    )


def get_target_partitions(spark: SparkSession, tasks_per_core: int) -> int:
    """Return the configured shuffle partition count, capped at ``tasks_per_core`` times the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism, by ``keys`` if given, ahead of compute-heavy work on a small input.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce such work into a few tasks.
    """
    return rows.repartition(
        get_target_partitions(rows.sparkSession, tasks_per_core=4), *keys
    )


def session_with_conf(spark: SparkSession, key: str, value: str) -> SparkSession:
    """Return a session with the same SQL config as ``spark`` but ``key`` set to ``value``. ``spark`` is not modified."""
    if spark.conf.get(key) == value:
        return spark
    session = spark.newSession()
    for conf_key, conf_value in {**spark.conf.getAll, key: value}.items():
        if session.conf.get(conf_key, None) != conf_value:
            session.conf.set(conf_key, conf_value)
    return session
