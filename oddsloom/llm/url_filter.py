"""URL classification with explicit rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from oddsloom.functions.columns import with_column_no_pushdown
from oddsloom.llm.sampling import sample_rows
from oddsloom.runtime import broadcast_if_small, checkpointed

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# The top-level domain and the file extension, each including its leading dot, or empty if absent.
_SUFFIX_EXPRS = {
    "domain": r"regexp_extract(host, r'(\.[a-z][a-z0-9-]{1,23})\.?(?::[0-9]*)?\z', 1)",
    "extension": r"regexp_extract(path, r'(\.[A-Za-z0-9]{1,5})\z', 1)",
}
# Pseudo-count that smooths each suffix's block rate toward the overall rate.
_SMOOTHING = 20
# Hosts are hashed into folds, and each URL uses out-of-fold suffix statistics to avoid target leakage.
_NUM_FOLDS = 5
_FOLD_EXPR = f"pmod(hash(host), {_NUM_FOLDS})"

_HOST_WORDS_EXPR = "array_distinct(regexp_extract_all(host, '[a-z]{3,}', 0))"
_BLOCK_KEYWORD_CONDITION = "n_hosts >= 5 AND n_blocked >= 0.9 * n_hosts"


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier, with the overall block rate and per-suffix statistics.

    ``trees`` is None if the training data had only one class. ``telltale_words`` are keywords that occur in several
    hosts, nearly all of them blocked.
    """

    trees: GBTClassificationModel | None
    blocked_share: float
    suffixes: DataFrame
    telltale_words: list[str]


def _with_url_parts(urls_df: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``query`` and the suffix columns. All are empty for a null URL or one without ``://``."""
    host, path, query = (
        regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        urls_df.withColumn("url", expr("coalesce(url, '')"))
        .withColumn(
            "host", translate(host, string.ascii_uppercase, string.ascii_lowercase)
        )
        .withColumns({"path": path, "query": query})
        .withColumns(
            {kind: expr(suffix_expr) for kind, suffix_expr in _SUFFIX_EXPRS.items()}
        )
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters in bits, or 0 for an empty string."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(F.replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_term
    )


def _with_features(parsed_df: DataFrame, model: UrlModel) -> DataFrame:
    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    features = [
        *(length(column) for column in ("url", "host", "path", "query")),
        array_max(transform(split("host", r"\."), lambda label: length(label))),
        count_matches("host", r"\."),
        count_matches("host", "-"),
        count_matches("path", "/[^/]"),
        count_matches("query", "[^&;]+"),
        count_matches("url", "[%@~_=]"),
        col("url").startswith("https:"),
        *(
            count_matches(column, "[0-9]") / greatest(length(column), lit(1))
            for column in ("url", "host")
        ),
        *(entropy(col(column)) for column in ("url", "host")),
        size(
            F.filter(
                expr(_HOST_WORDS_EXPR), lambda word: word.isin(model.telltale_words)
            )
        ),
    ]
    for kind in _SUFFIX_EXPRS:
        suffix_counts_df = model.suffixes.filter(col("kind") == kind).select(
            "suffix", struct("n_urls", "n_blocked")
        )
        parsed_df = parsed_df.join(
            suffix_counts_df.toDF(kind, f"{kind}_counts"), kind, "left"
        )
        n_urls, n_blocked = (
            expr(f"coalesce({kind}_counts.{name}[{_FOLD_EXPR}], 0)")
            for name in ("n_urls", "n_blocked")
        )
        features += [
            log1p(n_urls),
            (n_blocked + _SMOOTHING * model.blocked_share) / (n_urls + _SMOOTHING),
        ]
    return with_column_no_pushdown(
        parsed_df,
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )


def label_by_terms(urls_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Assign each ``url`` a weak ``label`` in place of a manual one: 1 if any word of its host is in ``terms``."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, terms))})(?![a-z])"
    parsed_df = _with_url_parts(urls_df.select("url")).filter("host != ''")
    return parsed_df.select(
        "url", col("host").rlike(pattern).cast("int").alias("label")
    )


def _count_suffixes_out_of_fold(parsed_df: DataFrame) -> DataFrame:
    """Compute out-of-fold ``n_urls`` and ``n_blocked`` for each ``kind`` and ``suffix``, as arrays indexed by fold."""

    def count_out_of_fold(condition: str) -> Column:
        return array(
            *(
                expr(f"count_if({condition} AND fold != {fold})")
                for fold in range(_NUM_FOLDS)
            )
        )

    suffixes_df = parsed_df.withColumn("fold", expr(_FOLD_EXPR)).unpivot(
        ["label", "fold"], list(_SUFFIX_EXPRS), "kind", "suffix"
    )
    counts = count_out_of_fold("true").alias("n_urls"), count_out_of_fold(
        "label = 1"
    ).alias("n_blocked")
    return suffixes_df.groupBy("kind", "suffix").agg(*counts)


def _find_block_keywords(parsed_df: DataFrame, max_words: int) -> list[str]:
    hosts_df = parsed_df.groupBy("host").agg(expr("avg(label) AS blocked"))
    grouped_by_word = hosts_df.selectExpr(
        f"explode({_HOST_WORDS_EXPR}) AS word", "blocked"
    ).groupBy("word")
    word_counts_df = grouped_by_word.agg(
        expr("count(*) AS n_hosts"), expr("count_if(blocked > 0.5) AS n_blocked")
    )
    ranked_df = word_counts_df.filter(_BLOCK_KEYWORD_CONDITION).orderBy(
        desc("n_blocked"), "word"
    )
    return [row.word for row in ranked_df.limit(max_words).collect()]


def fit_url_model(
    labelled_df: DataFrame,
    max_urls: int = 50_000,
    n_trees: int = 16,
    max_depth: int = 4,
    max_words: int = 5000,
) -> UrlModel:
    """Fit a URL classifier on rows of ``url`` and ``label``, where 1 means block and 0 means allow.

    Suffix and word statistics use all rows, and the model keeps the ``max_words`` most frequent block keywords. The
    trees are fitted on a sample of at most ``max_urls`` URLs. URLs are deduplicated, and count as blocked if any
    duplicate is. Null URLs, other label values and extra columns are ignored.
    """
    valid_df = labelled_df.filter("url IS NOT NULL AND label IN (0, 1)")
    parsed_df = _with_url_parts(
        checkpointed(valid_df.groupBy("url").agg(F.max("label").alias("label")))
    )
    block_rate = parsed_df.agg(avg("label")).first()[0] or 0.0
    suffix_counts_df = broadcast_if_small(
        checkpointed(_count_suffixes_out_of_fold(parsed_df))
    )
    model = UrlModel(
        None, block_rate, suffix_counts_df, _find_block_keywords(parsed_df, max_words)
    )
    if block_rate in (0, 1):
        return model
    train_df = _with_features(sample_rows(parsed_df, "url", max_urls), model)
    # Split candidates depend on row order, so sort the bounded sample to keep training deterministic.
    train_df = checkpointed(
        train_df.coalesce(1).sortWithinPartitions("url").select("features", "label")
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, seed=0
    )
    return replace(model, trees=classifier.fit(train_df))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and the model ``score`` for each row of ``page_id`` and ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when its
    score is at least ``threshold``. A null URL, or one without ``://``, has an empty host and path and is scored like
    any other. Null ids and duplicate rows are preserved, extra columns are ignored, and empty input yields no rows.
    """
    urls_df = _with_url_parts(pages_df.select("page_id", "url"))
    if model.trees is None:
        urls_df = urls_df.withColumn("score", lit(model.blocked_share))
    else:
        predictions_df = model.trees.transform(_with_features(urls_df, model))
        urls_df = predictions_df.withColumn("score", vector_to_array("probability")[1])
    model_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    return urls_df.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("fit.name").alias("rule"),
        coalesce("fit.verdict", model_verdict).alias("verdict"),
        "score",
    )
