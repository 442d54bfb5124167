"""Check that the fitted filters, with the jobs' settings, match Python and NumPy reference implementations."""

import re
import unicodedata
import zlib
from collections import Counter
from itertools import groupby, product
from urllib.parse import urlsplit

import numpy as np
import pytest
import regex

from oddsloom.llm import jobs, skip_chain
from oddsloom.llm.shapes import word_shape
from oddsloom.llm.url_filter import fit_url_model, classify_urls
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import collect_by_id
from tests.support import read_input_rows


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def character_class(character):
    category = unicodedata.category(character)
    return [
        character in " \t\n\v\f\r",
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        category[0] == "L",
        category[0] == "N",
        category[0] == "P" and character not in "#*%&@/_\\",
        True,
    ].index(True)


def character_counts(text):
    counts = np.zeros(6)
    for char_class, run in groupby(text, character_class):
        counts[char_class] += 1 if char_class == 3 else len(list(run))
    return counts


def word_shares(words, common_words):
    counts = [words.count(word) for word in common_words]
    return np.array([*counts, len(words) - sum(counts)]) / len(words)


def entropy(counts):
    probs = np.array([count for count in counts if count]) / max(sum(counts), 1e-300)
    return -(probs * np.log2(probs)).sum()


def distance(left, right):
    left, right = (np.array(counts) / sum(counts) for counts in (left, right))
    return abs(entropy(left + right) - (entropy(left) + entropy(right)) / 2) ** 0.5


def naive_reference_profile(doc_features):
    counts = Counter(word for words, _ in doc_features for word in words)
    alphabetic_words = (
        word for word in counts if regex.fullmatch(r"[\p{L}\p{M}]{1,20}", word)
    )
    common_words = sorted(alphabetic_words, key=lambda word: (-counts[word], word))[:16]
    profiles = {
        (*char_counts / char_counts.sum(), *word_shares(words, common_words))
        for words, char_counts in doc_features
        if len(words) >= 50
    }
    median_profile = np.median(np.rint(np.array(list(profiles)) * 10_000), axis=0)
    return (
        common_words,
        median_profile[6:] / median_profile[6:].sum(),
        median_profile[:6],
    )


def naive_profile_fit(words, char_counts, reference, is_other_language):
    common_words, ref_words, ref_chars = reference
    shares = word_shares(words, common_words)
    n = len(words)
    coverage_distance, max_distance = (
        distance([1 - rare_share, rare_share], [1 - ref_words[-1], ref_words[-1]])
        for rare_share in (shares[-1], 1)
    )
    is_outlier = distance(shares, ref_words) ** 2 > 0.25**2 + 6 / n
    has_low_coverage = (
        shares[-1] > ref_words[-1]
        and (coverage_distance / max_distance) ** 2 > 0.67**2 + 15 / n
    )
    return (
        n >= 30 and (is_outlier or has_low_coverage),
        is_other_language,
        distance(shares, ref_words),
        distance(char_counts, ref_chars),
    )


def test_quality_distances_and_verdicts_match_reference(spark, sample_dir):
    docs = [
        doc
        for doc in read_input_rows(sample_dir, "documents")
        if tokenize_words(doc["text"])
    ]
    doc_features = [
        (tokenize_words(doc["text"]), character_counts(doc["text"])) for doc in docs
    ]
    references = {
        lang: naive_reference_profile(
            [
                features
                for doc, features in zip(docs, doc_features)
                if doc["lang"] == lang
            ]
        )
        for lang in {doc["lang"] for doc in docs} - {None}
    }
    verdicts = collect_by_id(jobs.quality_verdicts(spark, sample_dir))
    for doc, (words, char_counts) in zip(docs, doc_features):
        is_word_outlier, _, *distances = min(
            naive_profile_fit(words, char_counts, references[lang], lang != doc["lang"])
            for lang in references
        )
        is_char_outlier = (
            char_counts.sum() >= 150
            and distances[1] ** 2 > 0.15**2 + 8 / char_counts.sum()
        )
        row = verdicts[doc["doc_id"]]
        assert [row.word_distance, row.character_distance] == pytest.approx(
            distances, abs=1e-6
        )
        assert row.kept == (not (row.base_failed or is_word_outlier or is_char_outlier))
    assert any(not row.kept and not row.base_failed for row in verdicts.values())


def unit_rows(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def count_terms(text):
    counts, prev_hash = np.zeros(1024), None
    for word in (text or "").split():
        word_hash = zlib.crc32(word.strip(".,;:!?").lower().encode())
        counts[
            [1 + zlib.crc32(word_shape(word).encode()) % 255, 256 + word_hash % 768]
        ] += 1
        counts[0] += word_hash == prev_hash
        prev_hash = word_hash
    return counts


def test_quality_scores_match_svd_and_brute_force_knn(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    tf = unit_rows(np.sqrt([count_terms(doc["text"]) for doc in docs]))
    tfidf = tf * (1 + np.log((1 + len(docs)) / (1 + (tf > 0).sum(axis=0))))
    latent = unit_rows(tfidf @ np.linalg.svd(tfidf, full_matrices=False).Vh[:48].T)
    vectors = {doc["doc_id"]: vector for doc, vector in zip(docs, latent)}
    train_rows = [
        row
        for row in read_input_rows(sample_dir, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2
    ]
    train_vectors = np.array([vectors[row["doc_id"]] for row in train_rows])
    labels = np.array([row["quality"] for row in train_rows])

    errors = []
    for row in jobs.quality_scores(spark, sample_dir).collect():
        cosines = train_vectors @ vectors[row.doc_id]
        weights = cosines * (cosines >= max(sorted(cosines)[-9] - 1e-6, 1e-6))
        errors.append(
            abs(
                row.score
                - (weights @ labels + 0.01 * labels.mean()) / (weights.sum() + 0.01)
            )
        )
    # Single precision may swap the ninth and tenth neighbours when they are nearly tied.
    assert len(errors) == len(docs) and np.quantile(errors, 0.99) < 1e-4


def predict_with_tree(node, features):
    while node.numDescendants():
        split = node.split()
        node = (
            node.leftChild()
            if features[split.featureIndex()] <= split.threshold()
            else node.rightChild()
        )
    return node.prediction()


def extract_lexical_features(url, suspicious_words):
    scheme, host, path, query, _ = urlsplit(url)
    return [
        *map(len, (url, host, path, query, max(host.split("."), key=len))),
        *map(host.count, ".-"),
        *(sum(map(bool, parts)) for parts in (path.split("/"), query.split("&"))),
        sum(map(url.count, "%@~_=")),
        scheme == "https",
        *(sum(map(str.isdigit, part)) / len(part) for part in (url, host)),
        *(entropy(Counter(part).values()) for part in (url, host)),
        len(set(re.findall("[a-z]{3,}", host)) & set(suspicious_words)),
    ]


def test_url_scores_match_reference_features_and_tree_traversal(spark):
    # Synthetic URLs, with noisy labels so that the trees use many features.
    rng, rows = np.random.default_rng(0), []
    for page_id in range(600):
        scheme, name, tld, extension = (
            str(rng.choice(options))
            for options in (
                ["http", "https"],
                ["a-b", "www.shop", "spam"],
                ["test", "example"],
                ["", ".php", ".html"],
            )
        )
        path_and_query = (
            f"{'/ab_c' * rng.integers(1, 5)}{extension}?{'k=1&' * rng.integers(4)}"
        )
        url = f"{scheme}://{name}{page_id**2}.{tld}{path_and_query}"
        rows.append(
            (
                page_id,
                url,
                int(name == "spam" or rng.random() < 0.4),
                urlsplit(url).netloc,
                tld,
                extension,
            )
        )
    urls_df = literal_table(
        spark,
        rows,
        "page_id bigint, url string, label int, host string, tld string, ending string",
    )
    model, rows = (
        fit_url_model(urls_df),
        urls_df.selectExpr("*", "pmod(hash(host), 5) AS fold").collect(),
    )
    trees = [
        (tree._java_obj.rootNode(), weight)
        for tree, weight in zip(model.trees.trees, model.trees.treeWeights)
    ]
    assert (
        model.telltale_words == ["spam"]
        and model.trees.featureImportances.numNonzeros() >= 10
    )

    predictions = collect_by_id(classify_urls(urls_df, model))
    global_mean = np.mean([row.label for row in rows])
    for row in rows[::30]:
        features = extract_lexical_features(row.url, model.telltale_words)
        for column in ("tld", "ending"):
            out_of_fold_labels = [
                other.label
                for other in rows
                if other[column] == row[column] and other.fold != row.fold
            ]
            features += [
                np.log1p(len(out_of_fold_labels)),
                (sum(out_of_fold_labels) + 20 * global_mean)
                / (len(out_of_fold_labels) + 20),
            ]
        margin = sum(
            weight * predict_with_tree(root, features) for root, weight in trees
        )
        assert predictions[row.page_id].score == pytest.approx(
            1 / (1 + np.exp(-2 * margin))
        )


def test_marginals_approximate_enumeration_when_confident_background_tokens_send_no_messages():
    keys = np.array([0, 7, 0, 0, 0, 0, 7, 0])
    labellings = np.array(list(product(range(3), repeat=8)))
    graph = skip_chain.build_graph(np.arange(8)[None], keys, np.array([0, 8]))
    unary = np.tile([[0.0], [-7], [-7]], 8)
    unary[1, [1, 6]] = 6, -0.5
    pairwise = np.array(
        [np.random.default_rng(0).normal(0, 0.3, (3, 3)), 2 * np.eye(3) - 2]
    )

    scores = unary[labellings, np.arange(8)].sum(axis=1) + pairwise[
        0, labellings[:, :-1], labellings[:, 1:]
    ].sum(axis=1)
    potentials = np.exp(scores + pairwise[1, labellings[:, 1], labellings[:, 6]])
    exact_marginals = (
        np.array([potentials @ (labellings == label) for label in range(3)])
        / potentials.sum()
    )
    assert exact_marginals[1, 6] > 0.6
    assert skip_chain.compute_marginals(
        graph, skip_chain.Weights(unary, pairwise)
    ) == pytest.approx(exact_marginals, abs=0.01)
