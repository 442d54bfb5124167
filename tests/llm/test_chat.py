"""Tests for chat formatting round trips and turn order validation. All turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from oddsloom.llm.chat import (
    INSTRUCTION_TEMPLATE,
    START,
    ChatTemplate,
    Role,
    audit_conversations,
    format_turns,
    parse_turns,
    write_formatted_turns,
    validate_conversations,
)
from oddsloom.llm.inputs import TABLE_SCHEMAS
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, TABLE_SCHEMAS["conversations"]).repartition(3)
    )


def collect_segments(formatted_df):
    return [
        tuple(segment)
        for row in formatted_df.orderBy("turn_no").collect()
        for segment in row.segments
    ]


def test_template_controls_markers_and_loss_mask(spark):
    roles = {
        "q": Role([START, "a"], "{q}", "{end}"),
        "a": Role(["q"], "{a}", "{end}", True, learn_closing=True),
    }
    template = ChatTemplate(
        roles, final=["a"], begin="{go}", stray=("{who}", "{says}", "{end}")
    )
    assert collect_segments(
        format_turns(
            make_turns_df(spark, [(1, 5, "a", "so {end}"), (1, 2, "q", "a\\b")]),
            template,
        )
    ) == [
        ("{go}", False),
        ("{q}", False),
        ("a\\\\b", False),
        ("{end}", False),
        ("{a}", False),
        ("so {\\end}", True),
        ("{end}", True),
    ]


def test_escaping_prevents_marker_injection_and_round_trips(spark):
    rng = random.Random(0)
    markers = INSTRUCTION_TEMPLATE.markers
    fragments = [*markers, *"\\<[/>]\n$", "INST]", "s>", "[\\INST]", "\\\\"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = ["system", "user", "assistant", "tool", None, "[TEXT]\\"]
    rows = [(1, turn, rng.choice(roles), text) for turn, text in enumerate(texts)]
    formatted_df = format_turns(make_turns_df(spark, rows))

    segments = [text for text, _ in collect_segments(formatted_df)]
    assert all(
        "".join(segments).count(marker) == segments.count(marker) for marker in markers
    )
    assert_same_rows(
        parse_turns(formatted_df).select("turn_no", "role", "text", "loss_text"),
        [
            (
                turn + 1,
                role or "",
                text or "",
                text or "" if role == "assistant" else "",
            )
            for _, turn, role, text in rows
        ],
    )


def test_validation_finds_first_out_of_order_turn_in_formatted_and_stored_segments(
    spark, tmp_path
):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    cases = {
        "suaua": (True, None),
        "uatta": (True, None),
        "uau": (False, None),
        "a": (False, 1),
        "uua": (False, 2),
    }
    cases |= {"uasua": (False, 3), "u?a": (False, 2)}
    rows = [
        (case_id, turn, role_names[role], "")
        for case_id, case in enumerate(cases)
        for turn, role in enumerate(case)
    ]
    validation_df = validate_conversations(format_turns(make_turns_df(spark, rows)))
    assert_same_rows(
        validation_df,
        [(case_id, *expected) for case_id, expected in enumerate(cases.values())],
    )

    audit_df = audit_conversations(
        write_formatted_turns(make_turns_df(spark, rows), str(tmp_path / "chats"))
    )
    assert [
        get_physical_plan(audit_df).count(node)
        for node in ("FileScan", "Window", "Join")
    ] == [1, 0, 0]
    assert_same_rows(audit_df.select(validation_df.columns), validation_df)


def test_preserves_turn_order_with_skew_ties_and_nulls(spark):
    skewed_rows = [
        (1, turn * 10**9, ("user", "assistant")[turn % 2], f"é{turn}")
        for turn in range(600)
    ]
    edge_case_rows = [
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (None, None, "assistant", "z"),
    ]
    audits = collect_by_id(
        audit_conversations(
            format_turns(
                make_turns_df(spark, skewed_rows + edge_case_rows[::-1]),
                window_rows=100,
            )
        )
    )
    for rows in (skewed_rows, edge_case_rows):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        loss_text = "".join(text for *_, role, text in rows if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert audits[rows[0][0]][1:5] == (
            len(rows),
            digests[0],
            len(loss_text),
            digests[1],
        )
    assert audits[1].valid and audits[None].first_bad_turn == 2


@pytest.mark.parametrize("begin", ["<", "a\\b", "[INST]x", "]x["])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCTION_TEMPLATE, begin=begin)
