"""Canonical text templates: case and punctuation are dropped, and numbers, units and names become typed slots.

Third-person pronouns are normalised to a single token, since they vary with the name. Chinese and Japanese have no
spaces between words, so each of their characters is a token.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from oddsloom.llm.batches import CachedPieceEncoder

# An unknown word of up to three letters is treated as a unit abbreviation when it follows a number, as in "3 h".
WORD, NUMBER, UNIT, NAME, SHORT_WORD = range(5)

# The token kinds that become slots in each view of a text. Names are detected only by capitalisation, so the first
# two views are needed to match copies whose case was changed.
VIEWS = ((), (NUMBER, UNIT), (NUMBER, UNIT, NAME))

# English number words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, weight, volume, time and currency: names with a regular plural, then other spellings and symbols.
_UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram
    kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week
    month year cent dollar euro rupee degree""".split()
_UNIT_SYMBOLS = "inch inches foot feet mm cm m km ft yd mph kph mg g kg oz lb lbs ml percent yen $ € £ ¥ % °".split()
# Words that often start an English sentence and are not names.
_SENTENCE_STARTERS = """a after all an and as at before but by calculate each every find for from given he her his how i if in it
    its of on she so that the their then there these they this to we what when where which while who why with you
    """.split()
_PRONOUNS = frozenset(
    "he she they him her them his hers their theirs himself herself themselves".split()
)
# Short English words that can follow a number but are not units.
_CONNECTIVES = "are can did do has had is not or per was".split()
# Unicode ranges for kana and Han characters.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"

_KNOWN_TOKEN_KINDS = {
    **dict.fromkeys([*_SENTENCE_STARTERS, *_CONNECTIVES], WORD),
    **dict.fromkeys(_NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_SYMBOLS], UNIT
    ),
}
_TOKEN_PATTERN = re.compile(
    rf"(\d+(?:[.,:/]\d+)*+|[^\W\d_{_CJK_RANGES}]+|[$€£¥%°{_CJK_RANGES}])([.,;:!?)。、]?)"
)

_TOKEN_DTYPE = np.dtype(
    [("value", "<u8"), ("kind", "u1"), ("ends_phrase", "?"), ("opens_phrase", "?")]
)
_TOKEN_STRUCT_FORMAT = "<QB??"
_PHRASE_START_PATTERN = re.compile(r'\s*?[\n"“«(]')


class Template(NamedTuple):
    """The tokens of a batch of texts in one view. For a slot, ``symbols`` holds its type and ``values`` its content.

    ``breaks`` flags phrase boundaries, with one entry before each token and one after the last.
    """

    symbols: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    bounds: np.ndarray
    breaks: np.ndarray


def _default_token_kind(token: str) -> int:
    if token[0].isdigit():
        return NUMBER
    if token[0].isupper() and not token.isupper():
        return NAME
    return SHORT_WORD if len(token) <= 3 else WORD


def _describe(pieces: list[str]) -> Iterator[bytes]:
    for piece in pieces:
        records = []
        opens_phrase = _PHRASE_START_PATTERN.match(piece)
        for token, punctuation in _TOKEN_PATTERN.findall(
            unicodedata.normalize("NFKC", piece)
        ):
            normalised = (
                "they" if (normalised := token.casefold()) in _PRONOUNS else normalised
            )
            kind = (
                _KNOWN_TOKEN_KINDS[normalised]
                if normalised in _KNOWN_TOKEN_KINDS
                else _default_token_kind(token)
            )
            token_hash = xxhash.xxh3_64_intdigest(normalised.encode())
            records.append(
                struct.pack(
                    _TOKEN_STRUCT_FORMAT,
                    token_hash,
                    kind,
                    punctuation,
                    opens_phrase and not records,
                )
            )
        yield b"".join(records)


def token_reader() -> CachedPieceEncoder:
    """Return an encoder that produces the typed tokens ``build_template`` expects."""
    return CachedPieceEncoder(_describe, _TOKEN_DTYPE)


def build_template(
    tokens: np.ndarray, offsets: np.ndarray, slot_kinds: Sequence[int]
) -> Template:
    """Build one view of the tokens, merging adjacent slots of the same type, as in "Mary Ann" or "twenty five"."""
    kinds = tokens["kind"].copy()
    values = np.ascontiguousarray(tokens["value"])
    continues_phrase = np.append(False, ~tokens["ends_phrase"])
    continues_phrase[offsets] = False
    kinds[1:][
        (kinds[1:] == SHORT_WORD) & (kinds[:-1] == NUMBER) & continues_phrase[1:-1]
    ] = UNIT
    is_slot = np.isin(np.arange(SHORT_WORD + 1), slot_kinds)[kinds]
    breaks = ~continues_phrase | np.append(tokens["opens_phrase"], True)
    continues_slot = is_slot[1:] & (kinds[1:] == kinds[:-1]) & continues_phrase[1:-1]
    if continues_slot.any():
        starts = np.flatnonzero(np.append(True, ~continues_slot))
        kinds = kinds[starts]
        values = np.add.reduceat(values, starts)
        is_slot = is_slot[starts]
        offsets = np.searchsorted(starts, offsets)
        breaks = np.append(breaks[starts], True)
    return Template(np.where(is_slot, kinds, values), values, is_slot, offsets, breaks)
