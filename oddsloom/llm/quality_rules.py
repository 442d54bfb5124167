"""Rule-based quality filtering: length and repetition thresholds, then divergence from per-language profiles.

Each text has two histograms: one over character classes, and one over a language's most common words, with a final bin
for all other words. A text is rejected if either is too far, in Jensen-Shannon distance, from the reference profile.
In a short text, sampling noise in the common words can produce as large a distance as having none of them. They are
therefore also pooled into one bin and compared against all other words, which is far less noisy.
Everything runs as SQL expressions, and each text's metrics are computed within its own row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    element_at,
    get,
    length,
    lit,
    log2,
    median,
    regexp_replace,
    rint,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from oddsloom.functions.columns import with_column_no_pushdown
from oddsloom.operators.ranking import keep_top_n
from oddsloom.runtime import checkpointed

CHARACTER_CLASSES = (
    "space",
    "small or caseless letter",
    "capital",
    "number",
    "punctuation",
    "symbol",
)

_SPLIT_WHITESPACE_SQL = r"split(regexp_replace(text, r'[\x09-\x0D]', ' '), ' ')"
_PUNCTUATION = r"[\p{P}&&[^#*%&@/_\\]]"
_NGRAM_SIZE = 5


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions over ``CHARACTER_CLASSES`` and its common ``words`` plus an "other" bin."""

    lang: str
    words: list[str]
    word_shares: list[float]
    character_shares: list[float]


@dataclass(frozen=True)
class DivergenceLimit:
    """A distance threshold of ``sqrt(distance**2 + slack / n)`` for a histogram of n items, which allows for sampling
    noise in small histograms. Histograms with fewer than ``min_length`` items are not tested.
    """

    distance: float
    slack: float
    min_length: int

    def exceeded(self, distance: Column, length_col: str) -> Column:
        threshold = sqrt(self.distance**2 + try_divide(lit(self.slack), length_col))
        return coalesce(
            (col(length_col) >= self.min_length) & (distance > threshold), lit(False)
        )


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds on word count and the percentage of words in repeated n-grams, plus the divergence limits.

    ``word_shortfall`` limits the two-bin distance (common words vs. others) of a text with too few common words. The
    distance is scaled so that a text with none scores 1, and so fails in any language as long as the limit is below 1.

    Common words are unknown for a language without a reference profile, but prose in any language repeats some words.
    For those languages, ``repeat_shortfall`` applies the same limit to repeated words, with a higher minimum length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DivergenceLimit = DivergenceLimit(
        distance=0.15, slack=8, min_length=150
    )
    common_words: DivergenceLimit = DivergenceLimit(
        distance=0.25, slack=6, min_length=30
    )
    word_shortfall: DivergenceLimit = DivergenceLimit(
        distance=0.67, slack=15, min_length=30
    )
    repeat_shortfall: DivergenceLimit = DivergenceLimit(
        distance=0.67, slack=15, min_length=60
    )


@dataclass(frozen=True)
class ProfileFitConfig:
    """Settings for fitting language profiles of ``n_words`` common words.

    A language needs at least ``min_documents`` distinct texts of ``min_words`` or more words. Profiles are inlined in
    the query plan, so only the ``max_languages`` languages with the most documents can have one.
    """

    n_words: int = 16
    min_documents: int = 10
    min_words: int = 50
    max_languages: int = 1000


def _with_columns_in_order(
    df: DataFrame, columns: Mapping[str, str | Column]
) -> DataFrame:
    """Add columns sequentially. Each is computed once, even if a later column references it inside a lambda."""
    for name, expr in columns.items():
        df = with_column_no_pushdown(
            df, name, F.expr(expr) if isinstance(expr, str) else expr
        )
    return df


def _prepare_texts(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Fill null texts and normalize ``lang`` to its lowercase primary subtag, so ``EN`` and ``en-GB`` become ``en``."""
    lang = F.expr(
        "lower(trim(substring_index(replace(lang, '_', '-'), '-', 1))) AS lang"
    )
    return docs.select(*passthrough_cols, lang, F.expr("coalesce(text, '') AS text"))


def _count_characters(char_class: str) -> Column:
    return length("rest") - length(regexp_replace("rest", f"{char_class}+", ""))


def _with_histograms(texts_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``words``, their 64-bit hashes (``codes``), ``character_counts``, and vocabulary counts by hash (``tally``).

    A run of digits counts as one character, so a numeric table stands out but a long number in a short text does not.
    """
    vocabulary_hashes = [xxhash64(lit(word)) for word in sorted(set(vocabulary))]
    return _with_columns_in_order(
        texts_df,
        {
            "pieces": _SPLIT_WHITESPACE_SQL,
            "words": "array_remove(pieces, '')",
            "word_chars": "length(text) - size(pieces) + 1",
            # Lowercase letters and spaces dominate a text, so strip them and count the other classes in the remainder.
            "rest": r"regexp_replace(text, r'[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+', '')",
            "capitals": _count_characters(r"[\p{Lu}\p{Lt}]"),
            "digits": _count_characters(r"\p{N}"),
            "marks": _count_characters(_PUNCTUATION),
            "character_counts": r"""array(length(text) - word_chars, word_chars - length(rest), capitals,
                                          if(digits = 0, 0, regexp_count(text, r'\p{N}+')), marks,
                                          length(rest) - capitals - digits - marks)""",
            "n_chars": "aggregate(character_counts, 0, (total, count) -> total + count)",
            "codes": "transform(words, word -> xxhash64(word))",
            "common": F.filter(
                "codes", lambda word_hash: word_hash.isin(vocabulary_hashes)
            ),
            "tally": """map_from_entries(transform(array_distinct(common),
                                                   code -> (code, size(common) - size(array_remove(common, code)))))""",
        },
    ).withColumn("n_words", size("words").cast("bigint"))


def _extend_ngram_hashes(head_col: str, head_size: int, tail_col: str) -> str:
    """Return SQL combining each n-gram hash in ``head_col`` with the following one in ``tail_col``, or null if none."""
    shifted_tails = f"slice({tail_col}, {head_size + 1}, size({tail_col}))"
    return f"zip_with({head_col}, {shifted_tails}, (head, tail) -> head ^ shiftleft(tail, {head_size}))"


def _with_repetition_counts(df: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words``.

    Each n-gram's hash and position are packed into one integer, so sorting makes equal hashes adjacent. Only those
    candidate duplicates are materialized as strings and sorted again, which keeps the count exact while building few
    strings. The hash is also the leading key of the second sort, so its input is already ordered unless hashes collide.
    """
    ngram_words = ", ".join(f"words[place + {offset}]" for offset in range(_NGRAM_SIZE))
    ngram_struct = f"struct(shiftleft(hashes[place], 32) AS code, concat_ws(' ', {ngram_words}) AS gram, place)"
    return _with_columns_in_order(
        df,
        {
            "lines": r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
            "n_dup_lines": "size(lines) - size(array_distinct(lines))",
            "twos": _extend_ngram_hashes("codes", 1, "codes"),
            "fours": _extend_ngram_hashes("twos", 2, "twos"),
            "fives": _extend_ngram_hashes("fours", 4, "codes"),
            "hashes": f"slice(fives, 1, greatest(size(fives) - {_NGRAM_SIZE - 1}, 0))",
            "packed": """CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN array()
                         ELSE transform(hashes, (own, place) -> shiftleft(own, 32) | place) END""",
            "ordered": "sort_array(packed)",
            "suspects": """transform(
                filter(ordered, (own, at) -> (own ^ get(ordered, at - 1)) >> 32 = 0
                                             OR (own ^ get(ordered, at + 1)) >> 32 = 0),
                own -> int(own & 2147483647))""",
            "ranked": f"sort_array(transform(suspects, place -> {ngram_struct}))",
            "repeats": """sort_array(transform(
                filter(ranked, (own, at) -> own.gram = get(ranked, at - 1).gram OR own.gram = get(ranked, at + 1).gram),
                own -> own.place))""",
            "n_repeat_words": f"""aggregate(
                transform(repeats, (place, at) -> least(get(repeats, at + 1) - place, {_NGRAM_SIZE})),
                0L, (total, covered) -> total + covered)""",
        },
    )


def _compute_metrics(
    docs: DataFrame, vocabularies: Iterable[Sequence[str]], *passthrough_cols: str
) -> DataFrame:
    """Compute the per-row metrics needed to fit profiles and apply the rules, keeping ``passthrough_cols``."""
    return _with_repetition_counts(
        _with_histograms(
            _prepare_texts(docs, *passthrough_cols), list(chain(*vocabularies))
        )
    ).select(
        *passthrough_cols,
        *("lang", "n_chars", "character_counts", "tally", "n_words", "n_repeat_words"),
        *(col(name).cast("bigint") for name in ("word_chars", "n_dup_lines")),
        _count_characters("[#*$%&|<>]").cast("bigint").alias("n_symbols"),
        F.expr("try_divide(size(array_distinct(codes)), n_words) AS new_word_share"),
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _word_counts(words: Column) -> Column:
    """Return the counts of ``words``, then of all other words. The outer lambda ensures the lookups run only once."""
    counts = transform(
        words, lambda word: coalesce(try_element_at("tally", xxhash64(word)), lit(0.0))
    )
    return transform(
        array(counts),
        lambda common_counts: array_append(
            common_counts, col("n_words") - _total(common_counts)
        ),
    )[0]


def _to_proportions(counts: Column, total_col: str) -> Column:
    return transform(counts, lambda count: try_divide(count, total_col))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two arrays of proportions: 0 if equal, 1 if they are disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    divergence = (
        _total(zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))) / 2
    )
    return sqrt(F.abs(divergence))


def _find_common_words(
    docs: DataFrame, config: ProfileFitConfig
) -> dict[str, list[str]]:
    doc_counts_df = (
        _prepare_texts(docs).filter("lang IS NOT NULL").groupBy("lang").count()
    )
    frequent_langs_df = doc_counts_df.filter(
        col("count") >= config.min_documents
    ).orderBy(desc("count"), "lang")
    languages = [
        row.lang for row in frequent_langs_df.limit(config.max_languages).collect()
    ]
    words_df = (
        _prepare_texts(docs)
        .filter(col("lang").isin(languages))
        .selectExpr("lang", f"explode({_SPLIT_WHITESPACE_SQL}) AS word")
    )
    word_counts_df = (
        words_df.filter(r"word RLIKE r'^[\p{L}\p{M}]{1,20}\z'")
        .groupBy("lang", "word")
        .count()
    )
    top_words_df = keep_top_n(
        word_counts_df, ["lang"], [desc("count"), "word"], config.n_words
    )
    return dict(
        top_words_df.groupBy("lang")
        .agg(F.expr("sort_array(collect_list((place, word))).word"))
        .collect()
    )


def _compute_median_profiles(
    metrics_df: DataFrame,
    vocabularies: Mapping[str, list[str]],
    config: ProfileFitConfig,
) -> list[LanguageProfile]:
    if not vocabularies:
        return []
    lang_vocabulary = create_map(
        *(lit(item) for entry in vocabularies.items() for item in entry)
    )[col("lang")]
    shares = concat(
        _to_proportions(col("character_counts"), "n_chars"),
        _to_proportions(_word_counts(lang_vocabulary), "n_words"),
    )
    eligible_df = metrics_df.filter(
        col("lang").isin(*vocabularies) & (col("n_words") >= config.min_words)
    )
    shares_df = eligible_df.select("lang", shares.alias("shares")).distinct()

    # An exact median keeps one counter per distinct value, so round the values to bound its memory use.
    n_classes = len(CHARACTER_CLASSES)
    medians = [
        median(rint(get("shares", i) * 10_000))
        for i in range(n_classes + config.n_words + 1)
    ]
    medians_df = shares_df.groupBy("lang").agg(
        array_compact(array(*medians)), F.count("*")
    )
    return [
        LanguageProfile(
            lang,
            vocabularies[lang],
            _normalize(lang_medians[n_classes:]),
            _normalize(lang_medians[:n_classes]),
        )
        for lang, lang_medians, count in sorted(medians_df.collect())
        if count >= config.min_documents
    ]


def fit_language_profiles(
    docs: DataFrame, config: ProfileFitConfig = ProfileFitConfig()
) -> list[LanguageProfile]:
    """Fit a reference profile for each ``lang``, using the most frequent words across all of its texts.

    Each proportion is the median over distinct texts, so it is robust to a minority of low-quality texts and to any
    number of duplicates. Rows without a language are ignored.
    """
    vocabularies = _find_common_words(docs, config)
    return _compute_median_profiles(
        _compute_metrics(docs, vocabularies.values()), vocabularies, config
    )


def _normalize(values: Sequence[float]) -> list[float]:
    return [value / (sum(values) or 1) for value in values]


def _common_word_shortfall(other_share: Column, expected_other_share: Column) -> Column:
    """Score the proportion of non-common words: 0 at or below the expected proportion, and 1 if no word is common."""

    def distance(share: Column) -> Column:
        return jensen_shannon_distance(
            array(1 - share, share),
            array(1 - expected_other_share, expected_other_share),
        )

    return when(
        other_share > expected_other_share, distance(other_share) / distance(lit(1.0))
    ).otherwise(0.0)


def _nearest_profile(
    references: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    """Select the profile to evaluate a text against, with both distances. Null if there are no words or no profiles.

    The text's own language is used unless the word checks fail for it and pass for another, as with a mislabelled text.
    Among other languages the nearest is chosen, and a profile without common words can only vouch for texts in its own
    language. Ties are broken by character distance, then by language name. Other languages are compared only if the
    text's own language does not match.
    """
    profile_schema = "struct<lang string, words array<string>, word_shares array<double>, character_shares array<double>>"
    profiles = array(
        *(
            struct(*map(lit, astuple(profile))).cast(profile_schema)
            for profile in references
        )
    ).cast(f"array<{profile_schema}>")

    def build_comparison(reference: Column, word_shares: Column) -> Column:
        character_shares = _to_proportions(col("character_counts"), "n_chars")
        expected_other_share = element_at(reference.word_shares, -1)
        return struct(
            (~reference.lang.eqNullSafe(col("lang"))).alias("is_foreign"),
            jensen_shannon_distance(word_shares, reference.word_shares).alias(
                "word_distance"
            ),
            jensen_shannon_distance(character_shares, reference.character_shares).alias(
                "character_distance"
            ),
            reference.lang.alias("nearest_lang"),
            _common_word_shortfall(
                element_at(word_shares, -1), expected_other_share
            ).alias("shortfall"),
            (expected_other_share < 1).alias("has_common_words"),
        )

    def compute_distances(reference: Column) -> Column:
        word_shares = _to_proportions(_word_counts(reference.words), "n_words")
        return transform(
            array(word_shares), lambda shares: build_comparison(reference, shares)
        )[0]

    def check_word_limits(comparison: Column) -> Column:
        fails_word_checks = (
            rules.common_words.exceeded(comparison.word_distance, "n_words")
            | rules.word_shortfall.exceeded(comparison.shortfall, "n_words")
            | (
                comparison.is_foreign
                & ~comparison.has_common_words
                & (col("n_words") >= rules.word_shortfall.min_length)
            )
        )
        return struct(fails_word_checks.alias("odd_words"), comparison.alias("fit"))

    def evaluate_profiles(candidates: Column) -> Column:
        return transform(transform(candidates, compute_distances), check_word_limits)

    same_lang_results = evaluate_profiles(
        F.filter(profiles, lambda reference: reference.lang == col("lang"))
    )
    same_lang_match = get(
        F.filter(same_lang_results, lambda result: ~result.odd_words), 0
    )
    return when(
        col("n_words") > 0,
        coalesce(same_lang_match, array_min(evaluate_profiles(profiles))),
    )


def _apply_rules(
    docs: DataFrame,
    references: Sequence[LanguageProfile] | None,
    rules: QualityRules,
    passthrough_col: str,
) -> DataFrame:
    if references is None:
        vocabularies = _find_common_words(docs, ProfileFitConfig())
        metrics_df = checkpointed(
            _compute_metrics(docs, vocabularies.values(), passthrough_col)
        )
        references = _compute_median_profiles(
            metrics_df, vocabularies, ProfileFitConfig()
        )
    else:
        metrics_df = _compute_metrics(
            docs, (profile.words for profile in references), passthrough_col
        )
    has_reference = col("lang").isNull() | col("lang").isin(
        [profile.lang for profile in references]
    )
    max_other_share = max(
        (
            profile.word_shares[-1]
            for profile in references
            if profile.word_shares[-1] < 1
        ),
        default=1.0,
    )
    has_too_few_repeats = rules.repeat_shortfall.exceeded(
        _common_word_shortfall(col("new_word_share"), lit(max_other_share)), "n_words"
    )
    reason = (
        when(col("n_words") < rules.min_words, "too short")
        .when(
            100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words"),
            "repetitive",
        )
        .when(
            rules.characters.exceeded(col("nearest.fit.character_distance"), "n_chars"),
            "odd characters",
        )
        .when(
            (has_reference | has_too_few_repeats) & col("nearest.odd_words"),
            "odd words",
        )
    )
    return _with_columns_in_order(
        metrics_df, {"nearest": _nearest_profile(references, rules), "reason": reason}
    )


def evaluate_documents(
    docs: DataFrame,
    references: Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return metrics, a ``kept`` flag and any rejection ``reason`` for each row of ``doc_id``, ``text`` and ``lang``.

    If ``references`` is omitted, profiles are fitted on ``docs``, and the metrics are still computed only once.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in 5-grams that occur more than once. A null text has no words and fails the base
    rules. A text tagged with a language that has no profile is rejected for "odd words" only if it matches no other
    language and also rarely repeats a word. Without any profiles, only the base rules apply. Long texts are not
    truncated. Null ids and duplicate rows pass through, other columns are ignored, and empty input gives no rows.
    """
    return _apply_rules(docs, references, rules, "doc_id").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.expr("coalesce(reason IN ('too short', 'repetitive'), false) AS base_failed"),
        F.expr("reason IS NULL AS kept"),
        "reason",
        *(
            f"nearest.fit.{name}"
            for name in ("word_distance", "character_distance", "nearest_lang")
        ),
    )


def drop_rejected(
    docs: DataFrame,
    references: Sequence[LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with all their columns.

    Rows are evaluated within their partition, so no text is shuffled, however many are rejected. With ``references``
    this is a single scan that also works on a stream. Otherwise the rows are checkpointed while profiles are fitted.
    """
    packed_df = docs.select("lang", "text", struct("*").alias("row"))
    return (
        _apply_rules(packed_df, references, rules, "row")
        .filter("reason IS NULL")
        .select("row.*")
    )
