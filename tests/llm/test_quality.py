"""Tests that the quality rules and the k-nearest-neighbour classifier separate prose from low-quality text."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from oddsloom.llm.quality_neighbours import fit_knn_model, score_documents, predict_knn
from oddsloom.llm.quality_rules import (
    ProfileFitConfig,
    drop_rejected,
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_documents,
)
from oddsloom.llm.shapes import word_shape
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import get_physical_plan

# Transformations that deliberately corrupt a text.
TEXT_CORRUPTIONS = {
    "shouted": str.upper,
    "symbols": lambda text: text.replace(" ", "### "),
    "keywords": lambda text: " ".join(
        word for word in text.split() if word not in COMMON_WORDS["en"]
    ),
    "stutter": lambda text: " ".join(
        word for word in text.split()[:20] for _ in range(12)
    ),
}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in ("en", "de")
        for seed in range(20)
    ]
    rows += [(0, TEXT_CORRUPTIONS["symbols"](generate_text(0, 200)), "en")] * 50 + [
        (1, generate_text(1, 200), "rare"),
        (2, "x", None),
    ]
    return fit_language_profiles(documents(spark, rows), ProfileFitConfig(n_words=6))


def test_profiles_ignore_rare_languages_and_majority_of_corrupt_duplicates(references):
    assert {profile.lang: set(profile.words) for profile in references} == {
        lang: set(words) for lang, words in COMMON_WORDS.items()
    }
    for profile in references:
        assert profile.character_shares[-1] == 0 and profile.word_shares[
            -1
        ] == pytest.approx(0.72, abs=0.05)


def test_each_rule_rejects_its_target_and_guards_prevent_false_positives(
    spark, references
):
    text = generate_text(99, 600)
    cases = [
        (text, "en", None),
        (generate_text(98, 50_000, "de"), None, None),
        (generate_text(97, 300, "de"), "en", None),
        (TEXT_CORRUPTIONS["shouted"](text), "en", "odd characters"),
        (TEXT_CORRUPTIONS["symbols"](text), "rare", "odd characters"),
        (TEXT_CORRUPTIONS["keywords"](text), "en", "odd words"),
        (TEXT_CORRUPTIONS["keywords"](text), "rare", None),
        (TEXT_CORRUPTIONS["stutter"](text), "en", "repetitive"),
        (TEXT_CORRUPTIONS["shouted"](generate_text(96, 12)), "en", None),
        *((edge_case, "en", "too short") for edge_case in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(
        spark,
        [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)] + [(None, text)] * 2,
    )
    verdicts_df = evaluate_documents(docs_df, references)
    verdicts = collect_by_id(verdicts_df)
    assert [verdicts[doc_id].reason for doc_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert verdicts[2].nearest_lang == "de" and not re.search(
        "Python|Arrow|hashpartitioning", get_physical_plan(verdicts_df)
    )

    filtered_df = drop_rejected(docs_df, references)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == [
        0,
        1,
        2,
        6,
        8,
        None,
        None,
    ]


def test_filters_stream_with_prefitted_profiles(spark, references, tmp_path):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 200)),
            (2, TEXT_CORRUPTIONS["symbols"](generate_text(2, 200))),
            (3, None),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "landed"))
    filtered_df = drop_rejected(
        spark.readStream.schema(docs_df.schema).parquet(str(tmp_path / "landed")),
        references,
    )
    writer = filtered_df.writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "kept"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert (
        spark.read.parquet(str(tmp_path / "kept")).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_rejects_gibberish_under_any_language_tag_and_keeps_rare_language_prose(
    spark, references
):
    # Random letters, and prose whose common words are not in any language profile.
    rng = random.Random(1)
    gibberish = " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(300)
    )
    rare_lang_text = re.sub(r"\b(the|of|and|to|a|in)\b", r"\1k", generate_text(5, 300))
    cases = [
        (gibberish, lang, "odd words") for lang in ("en", None, "EN", "xx", "")
    ] + [(rare_lang_text, "xx", None)]
    cases += [(rare_lang_text, lang, "odd words") for lang in ("EN", "en_GB")]
    verdicts = collect_by_id(
        evaluate_documents(
            documents(
                spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
            ),
            references,
        )
    )
    assert [verdicts[doc_id].reason for doc_id in range(len(cases))] == [
        case[2] for case in cases
    ]


def test_max_languages_keeps_most_frequent_languages(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang, n_docs in (("de", 10), ("en", 11))
        for seed in range(n_docs)
    ]
    assert [
        profile.lang
        for profile in fit_language_profiles(
            documents(spark, rows), ProfileFitConfig(max_languages=1)
        )
    ] == ["en"]


@pytest.mark.parametrize("other_cover", [0.18, 0.05, 0.0])
def test_rejects_keyword_lists_from_minimum_length_regardless_of_other_languages(
    spark, references, other_cover
):
    coverage = {"en": 0.18, "de": other_cover}
    low_coverage_profiles = [
        replace(
            profile,
            word_shares=[coverage[profile.lang] / 6] * 6 + [1 - coverage[profile.lang]],
        )
        for profile in references
    ]
    # Synthetic keyword lists, built by removing the common words from prose.
    keywords = TEXT_CORRUPTIONS["keywords"](generate_text(99, 900)).split()
    lengths = (30, 60, 150, 500)
    cases = [
        (" ".join(keywords[:length]), lang, "odd words")
        for length in lengths
        for lang in ("en", None)
    ]
    cases += [
        (" ".join(keywords[:29]), "en", None),
        *((generate_text(length, length), "en", None) for length in lengths),
    ]
    docs_df = documents(
        spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    )

    verdicts = collect_by_id(evaluate_documents(docs_df, low_coverage_profiles))
    assert [verdicts[doc_id].reason for doc_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert all(
        verdicts[doc_id].nearest_lang == "en"
        for doc_id, case in enumerate(cases)
        if case[1]
    )


def test_applies_only_base_rules_without_profiles(spark):
    rows = [
        (1, "a b c d e f x a b c d e f"),
        (2, "a a a a a a"),
        (3, "# x\n \n \n# x\n# x\r\n<y>"),
        (4, None),
    ]
    rows += [
        (5, "a b c d e " * 2 + " ".join(map(str, range(40)))),
        (6, generate_text(1, 300).upper()),
    ]
    verdicts = collect_by_id(evaluate_documents(documents(spark, rows), []))
    assert [tuple(verdicts[doc_id][1:8]) for doc_id in range(1, 6)] == [
        (13, 13, 0, 0, 12, True, False),
        (6, 6, 0, 0, 6, True, False),
        (7, 9, 5, 1, 0, True, False),
        (0, 0, 0, 0, 0, True, False),
        (50, 80, 0, 0, 10, False, True),
    ]
    assert verdicts[6].kept and verdicts[6].word_distance is None


def plain_repeat_words(words):
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )


def test_repeat_counts_match_brute_force_with_small_vocabulary_and_hash_collisions(
    spark,
):
    rng = random.Random(0)
    texts = [rng.choices("abc"[: 2 + length % 2], k=length) for length in range(60)]
    # With this many n-grams, about ten pairs collide on the 32-bit hash used as the sort key.
    texts.append([*map(str, range(300_000)), *"12345"])
    verdicts = collect_by_id(
        evaluate_documents(documents(spark, list(enumerate(map(" ".join, texts)))), [])
    )
    assert [verdicts[doc_id].n_repeat_words for doc_id in range(len(texts))] == list(
        map(plain_repeat_words, texts)
    )


def test_jensen_shannon_distance_of_known_histograms(spark):
    pairs = [
        ([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_word_shapes():
    words = ["McCoy,", "R2!!!!", "état.", "Über", "A", "10.0.0.1", "日本"]
    assert [word_shape(word) for word in words] == [
        "AaAa,",
        "A0!!",
        "a.",
        "Aa",
        "A",
        "0.0.0.0",
        "a",
    ]


def test_blockwise_knn_matches_full_sort():
    rng = np.random.default_rng(0)
    vectors, train_vectors = (
        rows / np.linalg.norm(rows, axis=1, keepdims=True)
        for rows in rng.normal(size=(2, 300, 6))
    )
    labels = rng.integers(0, 2, 300)
    for vector, score in zip(
        vectors, predict_knn(vectors, train_vectors, labels, neighbours=5), strict=True
    ):
        nearest = np.argsort(train_vectors @ vector)[-5:]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=train_vectors[nearest] @ vector),
            abs=0.002,
        )


def test_knn_includes_all_ties_for_kth_neighbour():
    train_vectors = np.array([[1.0, 0]] * 4 + [[0, 1.0]])
    assert predict_knn(
        train_vectors[:1], train_vectors, np.array([1, 1, 1, 0, 0]), neighbours=1
    ) == pytest.approx(0.75, abs=0.001)


def test_knn_classifies_unlabelled_documents(spark):
    transforms = [
        str,
        str,
        *(TEXT_CORRUPTIONS[name] for name in ("shouted", "symbols", "stutter")),
    ]
    rows = [
        (seed, transforms[seed % 5](generate_text(seed, 120))) for seed in range(150)
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 200), (None, "no id"), rows[0]]
    labels = [(seed, int(seed % 5 < 2)) for seed in range(100)] + [
        (0, 1),
        (201, 0),
        (201, 1),
        (202, None),
        (999, 1),
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    model = fit_knn_model(
        docs_df,
        literal_table(spark, labels, "doc_id bigint, label int"),
        dimensions=16,
        max_voters=90,
    )
    assert model.vectors.shape == (90, 16)

    scored_rows = score_documents(docs_df, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[seed] > 0.5 for seed in range(100, 150)] == [
        seed % 5 < 2 for seed in range(100, 150)
    ]
    assert scores[200] == scores[201] == pytest.approx(model.labels.mean())
