"""Training data for the URL classifier, for crawls that have no manually labelled URLs.

The few unwanted sites that a keyword list finds in one crawl tend to share incidental spelling patterns, which the
model would overfit to. A sample of the crawled URLs is therefore augmented with many templated variants, whose labels
differ only where a relevant feature does. All of these variants are synthetic.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    lit,
    md5,
    pmod,
    regexp_extract,
    struct,
    substring,
    substring_index,
    translate,
)

from oddsloom.llm.sampling import sample_rows
from oddsloom.llm.url_filter import label_by_terms
from oddsloom.runtime import checkpointed

# Hosts whose label depends only on {word}. {parent} and {rest} are the crawled URL's domain and path.
_KEYWORD_HOST_TEMPLATES = (
    "{word}.{parent}",
    "{word}-{name}.{parent}",
    "{topic}-{word}.{parent}",
    "www.{word}.{ending}",
    "{word}{digits}.{ending}",
    "{topic}-{name}-{word}.{ending}",
)
_BENIGN_URL_TEMPLATES = (
    "{name}.{ending}/",
    "www.{name}.{ending}/{topic}/20{digits}/{digits}/{topic}-{name}-and-{word}.html",
    "{topic}.{name}.{ending}/index.php?q={word}&page={digits}",
    "docs.{name}.{parent}/{topic}/{name}_{digits}.pdf",
)
# Algorithmically generated hostnames, downloads from raw IP addresses, phishing logins and tracking redirects.
_BLOCKED_URL_TEMPLATES = (
    "{noise}.{ending}{rest}",
    "{noise}.{parent}/",
    "198.51.100.{digits}/{name}.exe",
    "login.{topic}.com.{name}.{word}.{ending}/account.php",
    "{name}.{parent}/r?aff={digits}&sub={name}&click={noise}&c={digits}&to=https%3A%2F%2F{name}.{ending}",
)
_BENIGN_WORDS = "news school museum garden health travel science recipes music sports forum weather town open".split()
_TLDS = ("com", "org", "net", "info", "io", "de", "fr", "es")


def _choose_by_hash(values: Sequence[str], salt: str) -> Column:
    return get(lit(list(values)), pmod(F.hash("url", lit(salt)), lit(len(values))))


def _render_example(template: str, label: int, word_column: str) -> Column:
    parts = [col("scheme")]
    for literal, field, _, _ in string.Formatter().parse(template):
        parts += (
            [lit(literal), col(word_column if field == "word" else field)]
            if field
            else [lit(literal)]
        )
    return struct(concat(*parts).alias("url"), lit(label).alias("label"))


def augment_url_examples(
    urls_df: DataFrame, blocked_words: Sequence[str], max_seed_urls: int = 1000
) -> DataFrame:
    """Return ``url`` and ``label`` for the input URLs, labelled by host keywords, plus synthetic examples.

    About twenty examples are generated for each of up to ``max_seed_urls`` benign URLs. URLs without a host are
    dropped.
    """
    labelled_df = checkpointed(label_by_terms(urls_df, blocked_words).distinct())
    digest = md5("url")
    bucket = pmod(F.hash("url"), lit(90))
    fields_df = sample_rows(
        labelled_df.filter("label = 0"), "url", max_seed_urls
    ).select(
        regexp_extract("url", "(?s).*?://", 0).alias("scheme"),
        substring_index(regexp_extract("url", "://([^/?#]*)", 1), ".", -2).alias(
            "parent"
        ),
        regexp_extract("url", "://[^/?#]*(.*)", 1).alias("rest"),
        translate(
            substring(digest, 1, 4 + bucket % 6), "0123456789", "aeioulmnrs"
        ).alias("name"),
        substring(digest, 9, 14 + bucket % 10).alias("noise"),
        (10 + bucket).cast("string").alias("digits"),
        *(
            _choose_by_hash(_BENIGN_WORDS, name).alias(name)
            for name in ("topic", "harmless")
        ),
        _choose_by_hash(blocked_words, "unwanted").alias("unwanted"),
        _choose_by_hash(_TLDS, "ending").alias("ending"),
    )
    examples = [
        *(
            _render_example(host + "{rest}", 0, "harmless")
            for host in _KEYWORD_HOST_TEMPLATES
        ),
        *(
            _render_example(host + "{rest}", 1, "unwanted")
            for host in _KEYWORD_HOST_TEMPLATES
        ),
        *(
            _render_example(template, 0, "harmless")
            for template in _BENIGN_URL_TEMPLATES
        ),
        *(
            _render_example(template, 1, "harmless")
            for template in _BLOCKED_URL_TEMPLATES
        ),
    ]
    return labelled_df.union(fields_df.select(inline(array(*examples))))
