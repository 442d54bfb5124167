"""Tests for PII patterns, belief propagation and the tagger. All names, addresses, numbers and keys are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsloom.llm import skip_chain
from oddsloom.llm.inputs import read_corpus_table
from oddsloom.llm.jobs import corpus_tagger
from oddsloom.llm.personal_data import (
    Tagger,
    annotate_by_patterns,
    find_personal_data,
    fit_tagger,
    summarize_spans,
)
from oddsloom.llm.personal_patterns import find_verified_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

NAIVE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+ ()é٣😀",
    "0",
    "25",
    "256",
    "a@b.c",
    "1.2.3",
    "0004",
    "4111 1111 1111 1111",
    "+1 234 567 890",
]


def naive_spans(text):
    spans = []
    for kind, pattern in NAIVE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])
            passes_luhn = (
                sum(
                    sum(map(int, str(int(digit) << i % 2)))
                    for i, digit in enumerate(reversed(digits))
                )
                % 10
                == 0
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_naive_patterns(text):
    assert find_verified_spans(text) == naive_spans(text)


@pytest.mark.parametrize("run", ["a", "7", "1.", "a@", "+1 ", "7-"])
def test_long_runs_do_not_cause_quadratic_backtracking(run):
    assert find_verified_spans(f"{run * 200_000} é x@y.zz")[-1].kind == "email"


def make_small_crf(keys):
    rng = np.random.default_rng(len(keys))
    graph = skip_chain.build_graph(
        np.arange(len(keys))[None], np.array(keys), np.array([0, 7, len(keys)])
    )
    return graph, skip_chain.Weights(
        rng.normal(size=(3, len(keys))), rng.normal(0, 0.7, (2, 3, 3))
    )


@pytest.mark.parametrize(
    ("keys", "error"),
    [([0] * 8, 1e-6), ([5, 6, 0, 6, 0, 5, 0, 5], 0.02)],
    ids=["chain", "loop"],
)
def test_marginals_and_gradient_match_exhaustive_enumeration(keys, error):
    graph, weights = make_small_crf(keys)
    edges = [(0, i, i + 1) for i in range(6)] + [(1, 0, 5)] * any(keys)
    assert [
        (kind, i, graph.later[kind, i]) for kind, i in np.argwhere(graph.later >= 0)
    ] == edges

    labellings = np.array(list(product(range(3), repeat=8)))
    scores = weights.features[labellings, np.arange(8)].sum(axis=1)
    scores += sum(
        weights.edges[kind, labellings[:, src], labellings[:, dst]]
        for kind, src, dst in edges
    )
    probabilities = np.exp(scores) / np.exp(scores).sum()
    exact_marginals = np.array(
        [probabilities @ (labellings == label) for label in range(3)]
    )
    assert skip_chain.compute_marginals(graph, weights, tolerance=0) == pytest.approx(
        exact_marginals, abs=error
    )

    true_labels = labellings[1234]
    exact_gradient = np.zeros((2, 3, 3))
    for kind, src, dst in edges:
        np.add.at(
            exact_gradient[kind],
            (labellings[:, src], labellings[:, dst]),
            probabilities,
        )
        exact_gradient[kind, true_labels[src], true_labels[dst]] -= 1
    assert skip_chain.compute_gradient(
        graph, true_labels, weights, tolerance=0
    ).edges == pytest.approx(exact_gradient, abs=3 * error)


def make_letter(seed):
    """Return (text, person), where the text mentions a person and a place three times each.

    Only the person is introduced by a context cue, such as a title.
    """
    rng = random.Random(seed)
    person, place = (
        "".join(rng.choices("bdfgklmnprstaeiou", k=7)).capitalize() for _ in range(2)
    )
    extra = rng.choice(
        [
            f"password={rng.getrandbits(80):x}",
            f"u{seed}@mail.example.org",
            f"{rng.getrandbits(52)}",
        ]
    )
    mentions = [
        f"{rng.choice(['Dr.', 'Mrs.', 'my name is'])} {person}",
        person,
        person,
        place,
        place,
        place,
        extra,
    ]
    rng.shuffle(mentions)
    return (
        " ".join(
            f"{generate_text(rng.random(), 25)} {mention} and so on."
            for mention in mentions
        ),
        person,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        annotate_by_patterns(
            documents(spark, [(seed, make_letter(seed)[0]) for seed in range(200)])
        )
    )


def test_skip_edges_propagate_name_label_to_bare_mentions_in_unseen_texts(
    spark, tagger
):
    letters = {seed: make_letter(seed) for seed in range(1000, 1050)}
    docs = documents(spark, [(seed, text) for seed, (text, _) in letters.items()])

    def evaluate_name_spans(model):
        rows = find_personal_data(docs, model).collect()
        name_spans = [
            (*letters[row.doc_id], span)
            for row in rows
            for span in row.spans
            if span.kind == "name"
        ]
        true_positives = sum(
            text[span.start : span.end] == person for text, person, span in name_spans
        )
        return true_positives, len(name_spans) - true_positives

    true_positives, false_positives = evaluate_name_spans(tagger)
    assert true_positives >= 135 and false_positives <= 5
    linear_chain_weights = tagger.weights._replace(
        edges=tagger.weights.edges * np.float32([[[1]], [[0]]])
    )
    true_positives, false_positives = evaluate_name_spans(
        Tagger(tagger.terms, linear_chain_weights)
    )
    assert true_positives - false_positives < 100


def test_verified_spans_are_preserved_and_offsets_count_code_points(spark, tagger):
    text = f"😀\u00a0 {generate_text(1, 9)} 1.2.3.4@a.bc {generate_text(2, 30_000)} password=3fa9c07be1d24c55aa01 {generate_text(3, 9)}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (30, "twice"), (30, "twice")]
    summary = summarize_spans(find_personal_data(documents(spark, rows), tagger))
    assert summary.count() == len(rows)
    results = collect_by_id(summary)
    address_start = text.index("1.2")
    secret_start = text.index("3fa9")
    assert (
        results[None].spans
        == f"email:{address_start}:{address_start + 12},ip:{address_start}:{address_start + 7},secret:{secret_start}:{secret_start + 20}"
    )
    assert results[None][1:5] == (1, 1, 0, 0) and all(
        results[doc_id].spans == "" for doc_id in range(len(EDGE_CASE_TEXTS))
    )


def test_corpus_tagger_detects_names_and_id_numbers_without_false_positives(
    spark, sample_dir
):
    cases = [
        (
            "Yesterday we met Dr. Okafor at the clinic. Some hours later the nurse called Okafor again.",
            ["Okafor"] * 2,
        ),
        ("my name is Maria Lopez", ["Maria Lopez"]),
        ("Her number is 123-45-6789 as of 2021-03-04.", ["123-45-6789"]),
        ("We went to Velmor and then saw Velmor again.", []),
        ("Buy " * 400, []),
    ]
    model = corpus_tagger(read_corpus_table(spark, sample_dir, "documents"))
    results = collect_by_id(
        find_personal_data(
            documents(spark, list(enumerate(text for text, _ in cases))), model
        )
    )
    for doc_id, (text, expected) in enumerate(cases):
        assert [
            text[span.start : span.end] for span in results[doc_id].spans
        ] == expected
