"""Benchmark items match verbatim or with substituted slot values, unless the substitution changes the question."""

import random

import pyarrow as pa

from oddsloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from oddsloom.llm.inputs import TABLE_SCHEMAS
from oddsloom.llm.templates import VIEWS, build_template, token_reader
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market with {} and buys {} apples. On the way home {} eats {} apples and {} carries the "
    "rest. How many apples does {} still carry?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Sara", 12, "Tom", 2, "Sara", "Sara"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Mary Ann", "twenty five", "km", "Li", "1,200", "Mary Ann", 7.5, "Li", "Li"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", 3, "Cid", 3, "Dee", "Eve"
)
SHORT_QUESTION = "Which river flows through old Velmor?"
PASSAGE = generate_text(1, 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, PASSAGE),
    (4, ORIGINAL_QUESTION),
]
BENCHMARK_ITEMS += [(5, None), (6, ""), (7, "1 2 3 4 5 6 7 8 9"), (8, "Why?")]


def within(text):
    return f"{generate_text(2, 50)}. {text} {generate_text(3, 50)}"


def test_flags_and_drops_contaminated_documents(spark):
    cases = [
        (within(ORIGINAL_QUESTION), (1, False)),
        (within(ORIGINAL_QUESTION.upper().replace(".", " ;")), (1, False)),
        (within(CONSISTENT_VARIANT), (1, True)),
        (
            within(
                ORIGINAL_QUESTION.lower()
                .replace("12", "40")
                .replace("3 miles", "9 feet")
            ),
            (1, True),
        ),
        (within(INCONSISTENT_VARIANT), None),
        (f"{generate_text(4, 40_000)} {SHORT_QUESTION}", (2, False)),
        (within(SHORT_QUESTION.replace("river", "road")), None),
        (within(replace_random_words(PASSAGE, 1, 1)), (3, False)),
        (within(" ".join(PASSAGE.split()[10:23])), (3, False)),
        (within(" ".join(PASSAGE.split()[10:20])), None),
        ("11 12 13 14 15 16 17 18 19 Why?", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    docs = documents(
        spark,
        [
            *rows,
            (50, f"{PASSAGE} {CONSISTENT_VARIANT} " * 30),
            (None, SHORT_QUESTION),
            (60, "clean"),
            (60, "clean"),
        ],
    )
    benchmark = with_conflicting_columns(
        literal_table(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    )

    results = collect_by_id(find_contamination(docs, benchmark))
    matches = {
        doc_id: (row.item_id, row.refilled) if row.contaminated else None
        for doc_id, row in results.items()
    }
    assert [matches[doc_id] for doc_id, _ in rows] == [
        expected for _, expected in cases
    ]
    assert (
        results[0].coverage == results[2].coverage == 1
        and results[8].coverage == 13 / 40
    )
    assert results[50].n_items == 2 and results[None].contaminated

    clean_df = drop_contaminated(docs, benchmark)
    clean_ids = [doc_id for doc_id, (_, expected) in enumerate(cases) if not expected]
    assert clean_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [*clean_ids, 60, 60]


def test_boilerplate_optimization_matches_pairwise_comparison(spark):
    prefix = generate_text(5, 20)
    suffix = generate_text(6, 10)
    prefixed_items = [f"{prefix} {generate_text(100 + i, 60 - i)}" for i in range(40)]
    suffixed_items = [f"{generate_text(200 + i, 30)} {suffix}" for i in range(40)]
    variants = [
        QUESTION_TEMPLATE.format(
            "Tom", n, "miles", "Sara", n + 50, "Tom", 2, "Sara", "Sara"
        )
        for n in range(3, 43)
    ]
    items = [
        *enumerate([*prefixed_items, *suffixed_items, *variants]),
        (None, f"{generate_text(300, 30)} {suffix}"),
    ]
    benchmark = literal_table(spark, items, TABLE_SCHEMAS["benchmark"])
    cases = [
        (f"{prefix} unrelated", (True, 39)),
        (prefixed_items[7], (True, 7)),
        (suffix, (False, None)),
        (" ".join(suffixed_items[9].split()[-13:]), (True, 49)),
        (items[-1][1], (True, None)),
        (CONSISTENT_VARIANT, (True, 80)),
        (variants[25], (True, 105)),
        (INCONSISTENT_VARIANT, (False, None)),
    ]
    docs = documents(
        spark, [(doc_id, within(text)) for doc_id, (text, _) in enumerate(cases)] * 2
    )

    results = collect_by_id(find_contamination(docs, benchmark))
    pairwise_results = collect_by_id(
        find_contamination(docs, benchmark, MatchConfig(stock_above=len(items)))
    )
    for doc_id, (_, expected) in enumerate(cases):
        assert (results[doc_id].contaminated, results[doc_id].item_id) == expected
        assert results[doc_id] == pairwise_results[doc_id]
    assert [
        (results[doc_id].n_items, pairwise_results[doc_id].n_items) for doc_id in (0, 5)
    ] == [(40, 40), (40, 40)]


def test_variants_of_slot_heavy_questions_match_with_full_coverage(spark):
    # Synthetic questions, each paired with a variant. In the last one, no eight-token window contains four words.
    drive_template = "{0} drives {1} {2} in {3} {4} and {5} {2} in {6} {4}. What is his average speed?"
    mean_template = "What is the mean of the numbers {}, {}, {}, {} and {}?"
    run_template = "{0} ran {1} {2} in {3} {4}. How fast did {0} run?"
    sum_template = "add {}, {}, {}, {} to {}, {}, {}, {}, {}, {}, {}, {}, {} then {}, {}, {}, {} together"
    pairs = [
        (
            drive_template.format("John", 60, "miles", 2, "hours", 90, 3),
            drive_template.format("Omar", 80, "km", 4, "days", 120, 6),
        ),
        (
            mean_template.format(12, 15, 18, 21, 24),
            mean_template.format(3, 9, 27, 81, 243),
        ),
        (
            run_template.format("Tom", 5, "km", 20, "minutes"),
            run_template.format("Ann", 9, "miles", 2, "hours"),
        ),
        (sum_template.format(*range(17)), sum_template.format(*range(50, 67))),
    ]
    clean_texts = [
        mean_template.format(7, 7, 7, 7, 7),
        ", ".join(map(str, range(500))),
        pairs[3][1].removeprefix("add"),
    ]
    benchmark = literal_table(
        spark, list(enumerate(item for item, _ in pairs)), TABLE_SCHEMAS["benchmark"]
    )
    docs = documents(
        spark,
        list(
            enumerate(map(within, [*(variant for _, variant in pairs), *clean_texts]))
        ),
    )

    results = collect_by_id(find_contamination(docs, benchmark))
    assert [results[doc_id][3:] for doc_id in range(4)] == [
        (item_id, 1, True) for item_id in range(4)
    ]
    assert not any(results[doc_id].contaminated for doc_id in range(4, 7))


def test_boilerplate_variants_match_only_short_items_with_consistent_slot_values(spark):
    suffixes = [generate_text(400 + i, 6 if i < 12 else 80).lower() for i in range(20)]
    items = [
        f"{ORIGINAL_QUESTION} {'z' * (i + 1)} 71, 72, 73, 74 {suffix}"
        for i, suffix in enumerate(suffixes)
    ]
    benchmark = literal_table(spark, list(enumerate(items)), TABLE_SCHEMAS["benchmark"])
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    ORIGINAL_QUESTION,
                    CONSISTENT_VARIANT,
                    f"{CONSISTENT_VARIANT} z 9, 9, 9, 9",
                    items[15],
                ]
            )
        ),
    )

    results = collect_by_id(find_contamination(docs, benchmark))
    assert [results[doc_id][2:4] for doc_id in range(4)] == [
        (20, 0),
        (12, 0),
        (11, 1),
        (20, 15),
    ]
    assert results == collect_by_id(
        find_contamination(docs, benchmark, MatchConfig(stock_above=len(items)))
    )


def test_detects_short_unsegmented_and_lightly_reworded_items(spark):
    # Synthetic questions.
    chinese_template = "小明有{}个苹果，他给了小红{}个，请问他还剩下多少个苹果？"
    walk_template = "{} walks {} to school every day. How far does {} walk in {} days?"
    drive_template = "A car travels 60 miles in 2 {0}. How far does it travel in 3 {0}?"
    items = [
        chinese_template.format(5, 2),
        "Who wrote Hamlet?",
        walk_template.format("Mary", "4 miles", "she", 5),
        drive_template.format("hours"),
    ]
    cases = [
        (f"今天的作业如下{items[0]}请写出过程", 0),
        (chinese_template.format(12, 7), 0),
        (within(items[1]), 1),
        (f"Quiz\n{items[1].upper()}", 1),
        ("It was not Marlowe who wrote Hamlet in the end.", None),
        (within(walk_template.format("Omar", "6 km", "he", 3)), 2),
        (within(drive_template.format("h")), 3),
        ("why", 4),
        (within("Why?"), None),
    ]
    benchmark = literal_table(
        spark, list(enumerate([*items, "Why?"])), TABLE_SCHEMAS["benchmark"]
    )
    results = collect_by_id(
        find_contamination(
            documents(spark, list(enumerate(text for text, _ in cases))), benchmark
        )
    )
    assert [results[doc_id].item_id for doc_id in range(len(cases))] == [
        item_id for _, item_id in cases
    ]


def naive_contains_item(text, item, config=MatchConfig()):
    """Check whether the text contains the item by comparing every offset in every view, without hashing windows."""
    for slot_kinds in VIEWS:
        doc_template, item_template = (
            build_template(*token_reader()(pa.array([content])), slot_kinds)
            for content in (text, item)
        )
        doc_symbols, item_symbols, covered = (
            doc_template.symbols.tolist(),
            item_template.symbols.tolist(),
            set(),
        )
        window_size = min(config.window, len(item_symbols))
        for offset in range(-len(item_symbols), len(doc_symbols)):
            starts = range(max(-offset, 0), len(item_symbols) - window_size + 1)
            matched_starts = [
                i
                for i in starts
                if doc_symbols[offset + i : offset + i + window_size]
                == item_symbols[i : i + window_size]
            ]
            positions = {
                start + i for start in matched_starts for i in range(window_size)
            }
            slots = [pos for pos in positions if item_template.is_slot[pos]]
            substitutions = {
                (item_template.values[pos], doc_template.values[offset + pos])
                for pos in slots
            }
            min_distinct = min(
                (len(set(values)) for values in zip(*substitutions)), default=0
            )
            if len(positions) - len(
                slots
            ) >= config.min_words and min_distinct >= config.min_consistency * len(
                substitutions
            ):
                covered |= positions
        min_coverage = config.min_template_share if slot_kinds else 0
        if len(covered) >= max(
            min(config.min_tokens, len(item_symbols)), min_coverage * len(item_symbols)
        ):
            return True
    return False


def test_join_matches_brute_force_search(spark):
    rng = random.Random(7)
    word_classes = [
        ["buys", "sells", "with", "she"],
        ["3", "8", "ten"],
        ["km", "h"],
        ["Ann", "Bob"],
    ]
    templates = [
        rng.choices(word_classes, [6, 2, 1, 1], k=rng.randint(6, 26)) for _ in range(12)
    ]
    items = [
        [rng.choice(word_class) for word_class in template] for template in templates
    ]

    def mutate_item(item_id, rate):
        words = [
            rng.choice(word_class) if rng.random() < rate else word
            for word, word_class in zip(items[item_id], templates[item_id])
        ]
        return (
            " ".join(words[rng.choice([0, 0, 3]) :])
            .replace("Ann", rng.choice(["Ann", "Eve"]))
            .replace("8", "9")
        )

    texts = [
        f"so {mutate_item(i % 12, i % 5 / 10)} then {mutate_item(i % 7, 0.3)}"
        for i in range(80)
    ]
    benchmark = literal_table(
        spark, list(enumerate(map(" ".join, items))), TABLE_SCHEMAS["benchmark"]
    )
    results = collect_by_id(
        find_contamination(documents(spark, list(enumerate(texts))), benchmark)
    )
    expected = [
        sum(naive_contains_item(text, " ".join(item)) for item in items)
        for text in texts
    ]
    assert [
        results[doc_id].n_items for doc_id in range(80)
    ] == expected and 10 < expected.count(0) < 70
