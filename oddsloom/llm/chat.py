"""Format conversations for training, using a chat template that is also a finite-state machine over roles.

The state is the role of the previous turn. The template defines the allowed role transitions, the final states, the
markers that delimit each turn, and the loss mask. The output has one row per turn, so conversations of any length can
be formatted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from oddsloom.functions.columns import with_column_no_pushdown
from oddsloom.llm.batches import arrow_schema, text_or_empty
from oddsloom.operators.sequences import MAX_WINDOW_ROWS, scan_in_order

START = None


@dataclass(frozen=True)
class Role:
    """A role's allowed previous states (``follows``), its delimiters, and which segments contribute to the loss."""

    follows: Sequence[str | None]
    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template: ``roles``, ``final`` states, the ``begin`` marker, and ``stray`` markers for unknown roles.

    An unknown role's name is written between the first two ``stray`` markers, and its text before the third.
    """

    roles: Mapping[str, Role]
    final: Sequence[str]
    begin: str
    stray: tuple[str, str, str]

    def __post_init__(self) -> None:
        for marker in self.markers:
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"A marker needs two characters or more and no backslash: {marker!r}"
                )
            suffixes = [marker[i:] for i in range(1, len(marker))]
            for other in self.markers:
                if (other != marker and other in marker) or other.startswith(
                    tuple(suffixes)
                ):
                    raise ValueError(
                        f"The markers {marker!r} and {other!r} can overlap, so a text could forge one."
                    )

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return sorted({self.begin, *self.stray, *role_markers})


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role([START], "<<SYS>>", "<</SYS>>"),
        "user": Role([START, "system", "assistant"], "[INST]", "[/INST]"),
        "assistant": Role(["user", "tool"], "[ANSWER]", "</s>", learn_text=True),
        "tool": Role(["assistant", "tool"], "[TOOL]", "[/TOOL]"),
    },
    final=["assistant"],
    begin="<s>",
    stray=("[ROLE]", "[TEXT]", "[/TEXT]"),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Escape template markers: double every backslash, then insert one after the first character of each marker."""
    lookarounds = [
        f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
        for marker in template.markers
    ]
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), "|".join(lookarounds), r"\\"
    )


def unescape(text: Column) -> Column:
    """Remove the escaping added by ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Apply the template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per input row.

    ``turn_no`` is 1-based, ``allowed`` is whether the role transition is valid, ``may_end`` is whether the role is a
    final state, and ``segments`` is an array of ``text`` and ``loss`` structs. Concatenating the segments in
    ``turn_no`` order produces the formatted conversation.

    Turns with invalid transitions are still formatted; see ``validate_conversations``. A null text or role is treated
    as empty. Null turn numbers sort last, ties are broken by role and text, and duplicate rows remain separate turns.
    Rows with a null ``conv_id`` form one conversation. Long texts are not truncated, other columns are ignored, and
    empty input produces empty output.
    """
    df = turns.select(
        "conv_id",
        "turn",
        expr("coalesce(make_valid_utf8(role), '') AS role"),
        text_or_empty(),
    )
    order_by = ["turn IS NULL", "turn", "role", "text"]
    df = scan_in_order(
        df, ["conv_id"], order_by, {"state": "role"}, {"turn_no": "1"}, window_rows
    )

    role, body = col("role"), col("body")
    opening, middle, closing = template.stray
    allowed = lit(False)
    segments = array(
        *map(_segment, (opening, escape(role, template), middle, body, closing))
    )
    for name, spec in template.roles.items():
        wrapped = (
            _segment(spec.opening),
            _segment(body, spec.learn_text),
            _segment(spec.closing, spec.learn_closing),
        )
        segments = when(role == name, array(*wrapped)).otherwise(segments)
        for state in spec.follows:
            allowed |= (role == name) & col("state").eqNullSafe(state)
    prefix = when(col("turn_no") == 1, array(_segment(template.begin))).otherwise(
        array()
    )
    return df.withColumn("body", escape(col("text"), template)).select(
        "conv_id",
        "turn_no",
        allowed.alias("allowed"),
        role.isin(list(template.final)).alias("may_end"),
        concat(prefix, segments).alias("segments"),
    )


def validate_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return each conversation's ``valid`` flag and its ``first_bad_turn``, if any.

    A conversation is valid if all of its role transitions are allowed and it ends in a final state.
    """
    return formatted_df.groupBy("conv_id").agg(
        expr("bool_and(allowed) AND max_by(may_end, turn_no) AS valid"),
        expr("min(turn_no) FILTER (WHERE NOT allowed) AS first_bad_turn"),
    )


def parse_turns(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse each turn's ``role`` and ``text`` from its formatted text, and derive ``loss_text`` from its loss mask."""
    df = with_column_no_pushdown(formatted_df, "segments", col("segments"))
    df = with_column_no_pushdown(df, "whole", expr("concat_ws('', segments.text)"))

    def extract_between(opening: str, closing: str) -> Column:
        pattern = f"(?s){re.escape(opening)}(.*){re.escape(closing)}"
        return when(
            col("whole").contains(opening),
            unescape(regexp_extract("whole", pattern, 1)),
        )

    opening, middle, closing = template.stray
    role_exprs = [
        when(col("whole").contains(spec.opening), name)
        for name, spec in template.roles.items()
    ]
    text_exprs = [
        extract_between(spec.opening, spec.closing) for spec in template.roles.values()
    ]
    return df.select(
        "conv_id",
        "turn_no",
        "allowed",
        "may_end",
        coalesce(*role_exprs, extract_between(opening, middle)).alias("role"),
        coalesce(*text_exprs, extract_between(middle, closing)).alias("text"),
        unescape(
            expr("concat_ws('', filter(segments, segment -> segment.loss).text)")
        ).alias("loss_text"),
        length("whole").alias("formatted_chars"),
    )


def _digest_conversation(conv_id: int | None, turns: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    valid, first_bad_turn = False, None
    for turn in turns:
        if not (turn["allowed"] or first_bad_turn):
            first_bad_turn = turn["turn_no"]
        valid = turn["may_end"] and not first_bad_turn
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(turn["loss_text"].encode())
        n_turns += 1
        loss_chars += len(turn["loss_text"])
        formatted_chars += turn["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        valid,
        first_bad_turn,
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute sizes, content digests and validation results for each formatted conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes the
    unescaped text included in the loss. Digests are order-dependent, so turns are sorted and streamed through the
    hash without collecting a whole conversation in memory.
    """
    schema = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
                formatted_chars bigint, valid boolean, first_bad_turn bigint"""
    output_schema = arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        for rows in batched(
            (
                _digest_conversation(*group)
                for group in groupby(turns, itemgetter("conv_id"))
            ),
            4096,
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=output_schema
            )

    sorted_df = (
        parse_turns(formatted_df, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn_no")
    )
    return sorted_df.mapInArrow(digest_partition, schema)


def write_formatted_turns(
    turns: DataFrame, path: str, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Write the output of ``format_turns`` to a new Parquet directory for training, and return it read back."""
    formatted_df = format_turns(turns, template)
    formatted_df.write.parquet(path)
    return turns.sparkSession.read.schema(formatted_df.schema).parquet(path)
