"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last return rows
of their input with the schema unchanged. Each result is checkpointed to Parquet and read back, which truncates the
lineage and lets an interrupted run resume after its last completed stage. Empty input produces empty output.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from oddsloom.llm.decontamination import drop_contaminated
from oddsloom.llm.inputs import read_corpus_table, resolve_tokenizer_path
from oddsloom.llm.jobs import END_ID, TRAINING_TOKENIZER
from oddsloom.llm.mixing import mix_sources, compute_tempered_weights
from oddsloom.llm.near_duplicates import drop_near_duplicates
from oddsloom.llm.quality_rules import drop_rejected
from oddsloom.llm.token_files import checksum_token_files, write_token_files
from oddsloom.runtime import resolve_output_dir
from oddsloom.sources.store import is_write_complete, list_folder


def _resolve_output_folder(
    spark: SparkSession, folder: str, last_write_suffix: str = ""
) -> str:
    """Return the first complete or empty path among ``folder``, ``folder-2``, etc. Partial writes are left in place."""
    candidates = (
        folder if attempt == 1 else f"{folder}-{attempt}" for attempt in count(1)
    )
    return next(
        path
        for path in candidates
        if is_write_complete(spark, path + last_write_suffix)
        or not list_folder(spark, path)
    )


def resolve_token_folder(spark: SparkSession, out_dir: str) -> str:
    """Return the token file folder under ``out_dir``: ``tokens``, unless a write to it was interrupted."""
    return _resolve_output_folder(spark, f"{out_dir}/tokens", "/shards")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or match no corpus language. Null text counts as too short.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (80% similarity on five-word shingles).

    Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Only the text is checked, and null text never matches.

    Rows with identical text are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources with temperature-scaled weights and sort the documents into interleaved order.

    Null counts as its own source. Ties are broken by source name, and duplicate rows are sampled like any other.
    """
    return mix_sources(docs, compute_tempered_weights(docs))


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids to ``tokens`` in storage order, which is the order set by the mixing stage.

    Returns each document's ``start``, ``n_tokens`` and checksum, read back from the written files. Null text is
    encoded as just the end-of-document token.
    """
    folder = resolve_token_folder(spark, resolve_output_dir(spark, out_dir))
    if not list_folder(spark, folder):
        write_token_files(
            docs, folder, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, order=None
        )
    return checksum_token_files(spark, folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes to its own subfolder of ``out_dir``.

    Stages already completed in ``out_dir`` are skipped, so new input requires a new output directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    out_dir = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        folder = _resolve_output_folder(spark, f"{out_dir}/{name}")
        if not is_write_complete(spark, folder):
            result = (
                stage(spark, docs, sf_dir, out_dir)
                if stage is pack_tokens
                else stage(spark, docs, sf_dir)
            )
            result.write.parquet(folder, mode="append")
        docs = spark.read.parquet(folder)
    return docs
