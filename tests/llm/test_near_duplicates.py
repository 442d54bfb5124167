"""Near-duplicate groups match those from a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from oddsloom.llm import near_duplicates
from oddsloom.llm.components import connected_components
from oddsloom.llm.near_duplicates import (
    BlockingConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from oddsloom.llm.shingles import (
    SimilarityConfig,
    band_keys,
    min_max_signatures,
    shingle_sets,
)
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def naive_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def naive_duplicate_groups(rows, threshold_percent):
    shingles = {doc_id: naive_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in naive_connected_components(shingles, edges).items()
    ]


def make_near_duplicate_corpus():
    base = generate_text(1, 200)
    passage = generate_text(2, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "ONE",
        "É b",
        "é b",
        *[base] * 20,
        base.translate(ASCII_LOWER).replace(" ", "\n "),
    ]
    texts += [replace_random_words(base, seed, 1 + seed % 6) for seed in range(60)]
    texts += [replace_random_words(texts[-1 - 6 * seed], -seed, 1) for seed in range(8)]
    texts += [f"{passage} {generate_text(100 + seed, 40)}" for seed in range(40)]
    texts += [replace_random_words(texts[-1], 0, 1), generate_text(3, 300)]
    for seed in range(15):
        texts.append(replace_random_words(texts[-1], seed, 4))
    return list(
        zip(random.Random(0).sample(range(-(10**15), 10**15), len(texts)), texts)
    )


@pytest.mark.parametrize(
    "blocks",
    [
        BlockingConfig(),
        BlockingConfig(documents=4, screen_above=3),
        BlockingConfig(documents=16, regroup_above=100),
    ],
    ids=["whole", "blocked", "ungrouped"],
)
def test_groups_match_brute_force_for_exact_duplicates_clusters_shared_passages_and_chains(
    spark, blocks
):
    rows = make_near_duplicate_corpus()
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(percent=85), blocks
    )
    assert_same_rows(groups.drop("n_rows"), naive_duplicate_groups(rows, 85))


def make_templated_texts(n_texts):
    """Generate texts from one 300-word template with twelve fields of five possible values each."""
    rng = random.Random(0)
    template = generate_text(4, 300).split()
    return [
        (
            doc_id,
            " ".join(
                f"value{rng.randrange(5)}" if i % 25 == 12 else word
                for i, word in enumerate(template)
            ),
        )
        for doc_id in range(n_texts)
    ]


def test_templated_texts_are_replicated_at_most_once_per_block_without_losing_matches(
    spark, monkeypatch
):
    rows = make_templated_texts(600)
    replica_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(members, texts, tiles, similarity):
        replica_counts.append(members.selectExpr(f"sum(size({tiles}))").first()[0])
        return original_compare(members, texts, tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    groups = find_near_duplicate_groups(
        documents(spark, rows),
        SimilarityConfig(percent=85),
        BlockingConfig(documents=32),
    )
    assert_same_rows(groups.drop("n_rows"), naive_duplicate_groups(rows, 85))
    assert 0 < replica_counts[1] <= 600 * -(-600 // 32)


def test_keeps_one_row_per_group_and_threshold_is_inclusive(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    rows = [(1, words_a), (2, words_a[:84]), (3, words_b), (4, words_b[:83])]
    rows = [(doc_id, " ".join(words)) for doc_id, words in rows]
    tied_rows = [(7, "a", lang) for lang in ("fr", "es", "en", "de", "it", "nl")]
    docs = documents(
        spark,
        [
            *rows,
            rows[0],
            (5, None),
            (6, None),
            (None, "no id"),
            (7, "b"),
            *tied_rows,
            (8, "b"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(*row, "en") for row in (rows[0], *rows[2:], (5, None), (6, None))]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"), [*expected, (7, "a", "de")]
    )


def test_shingle_set_sizes_match_reference_for_sliced_batch():
    texts = [
        generate_text(1, 30),
        *EDGE_CASE_TEXTS[1:],
        "a b c d e a b c d e a",
        " a b c d ",
    ]
    sets = shingle_sets(pa.array(texts).slice(1), 5)
    assert [len(shingles) for shingles in sets] == [
        len(naive_shingles(text)) for text in texts[1:]
    ]


def test_min_and_max_hashes_estimate_jaccard_and_bands_collide_at_expected_rate():
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (3000, 20), np.uint64)
    left, right = (
        min_max_signatures(list(sets), 48) for sets in (unions[:, :18], unions[:, 2:])
    )
    matches = left == right
    assert (
        matches[:, :48].mean()
        == pytest.approx(0.8, abs=0.005)
        == matches[:, 48:].mean()
    )
    assert matches.mean(axis=1).var() < 0.55 * matches[:, :48].mean(axis=1).var()
    assert (band_keys(left, 6) == band_keys(right, 6)).mean() == pytest.approx(
        0.8**6, abs=0.01
    )


def test_connected_components_of_random_path_star_and_self_loops(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
        (100, 500),
    ]
    roots = naive_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
