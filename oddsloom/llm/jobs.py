"""Preconfigured jobs, each applying one operator with production settings to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from oddsloom.llm.chat import audit_conversations, write_formatted_turns
from oddsloom.llm.decontamination import find_contamination
from oddsloom.llm.inputs import read_corpus_table, resolve_tokenizer_path
from oddsloom.llm.mixing import schedule_sources, compute_tempered_weights
from oddsloom.llm.near_duplicates import find_near_duplicate_groups
from oddsloom.llm.periodic_runs import find_runs
from oddsloom.llm.personal_data import (
    MAX_TRAINING_BYTES,
    Tagger,
    annotate_by_patterns,
    find_personal_data,
    fit_tagger,
    summarize_spans,
)
from oddsloom.llm.personal_examples import build_augmented_passages
from oddsloom.llm.quality_neighbours import fit_knn_model, score_documents
from oddsloom.llm.quality_rules import evaluate_documents
from oddsloom.llm.sampling import sample_texts
from oddsloom.llm.shingles import SimilarityConfig
from oddsloom.llm.token_counts import count_tokens
from oddsloom.llm.token_files import checksum_token_files, write_token_files
from oddsloom.llm.url_examples import augment_url_examples
from oddsloom.llm.url_filter import UrlRule, UrlModel, fit_url_model, classify_urls
from oddsloom.llm.web_archives import (
    audit_captures,
    convert_archives,
    read_warc_records,
)
from oddsloom.llm.whitening import fit_whitening, whiten
from oddsloom.runtime import checkpointed, resolve_output_dir
from oddsloom.sources.store import write_error_report
from oddsloom.sources.tables import read_binary_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
GOOD_SCORE = 0.7
WHITENED_COMPONENTS = 32

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "adult",
    "porn",
    "xxx",
    "pills",
    "ads",
    "spam",
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality by length, repetition and divergence from the corpus's languages."""
    return evaluate_documents(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from the quality labels of its nearest neighbours.

    A quarter of the ids are ``held_out``: their labels are excluded from training so they can be used for evaluation.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 4 = 2")
    knn_model = fit_knn_model(
        docs, labels.filter(~is_held_out).selectExpr("doc_id", "quality AS label")
    )
    return score_documents(docs, knn_model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, keeping each group's smallest id."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    ).drop("n_rows")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def corpus_tagger(docs: DataFrame) -> Tagger:
    """Train a PII tagger on passages from a bounded sample of the documents, augmented with synthetic mentions."""
    passages = build_augmented_passages(sample_texts(docs, MAX_TRAINING_BYTES))
    return fit_tagger(checkpointed(annotate_by_patterns(passages)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document: validated pattern matches, plus names, numbers and keys found by a tagger."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return summarize_spans(find_personal_data(docs, corpus_tagger(docs)))


def crawl_url_model(pages: DataFrame) -> UrlModel:
    """Train a tree model on the crawl's URLs, labelled by hostname keywords and augmented with spelling variants."""
    return fit_url_model(augment_url_examples(pages, UNWANTED_HOST_WORDS))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to a lexical URL classifier."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, crawl_url_model(pages), URL_RULES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a weighted fair interleaving that downweights the largest sources."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return schedule_sources(docs, compute_tempered_weights(docs))


def chat_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each conversation's formatted segments to ``chats``, and return digests of their text and loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return audit_conversations(
        write_formatted_turns(turns, f"{resolve_output_dir(spark, out_dir)}/chats")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_splices",
        "n_widenings",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, ordered by document id, and return checksums of the written data."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokens_dir = f"{resolve_output_dir(spark, out_dir)}/tokens"
    write_token_files(
        docs,
        tokens_dir,
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return checksum_token_files(spark, tokens_dir)


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive repeats in each document, and return them with the cleaned text."""
    return find_runs(read_corpus_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the top 32 whitened components (uncorrelated, unit variance) to each valid embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, WHITENED_COMPONENTS))


def warc_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each ARC file in ``data_dir`` to a WARC file under ``warc``, then read back and list the captures.

    Corrupt input is recorded in the ``arc_files`` error report.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    errors = convert_archives(
        read_binary_folder(spark, data_dir, "*.{arc,arc.gz}"), f"{out_dir}/warc"
    )
    write_error_report(errors, out_dir, "arc_files")
    return audit_captures(read_warc_records(spark, f"{out_dir}/warc"))
