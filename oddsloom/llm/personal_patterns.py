"""Regex-based PII detection for a single text. Offsets are in code points, and a span's end is exclusive.

Every pattern must run in linear time: none may restart in the middle of a run that it has already failed to match.
"""

from __future__ import annotations

from typing import NamedTuple

import regex


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# Verifiable PII kinds, each mapped to a pattern and the validator that a match must pass.
_VERIFIED_PATTERNS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            regex.A,
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
VERIFIED_KINDS = tuple(_VERIFIED_PATTERNS)
_PREFILTER_PATTERN = regex.compile("[@0-9]")

# Titles and phrases that introduce a name, in English, German, French and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra", "Dear")
_NAME_INTRO_PHRASES = "my name is|signed by|name:|ich heiße|je m'appelle|me llamo"

# PII kinds inferred from a context cue or format, without validation. The span starts at \K if the pattern has one.
_HEURISTIC_PATTERNS = {
    "secret": regex.compile(
        r"""\b(?i:password|passwd|secret|token|api_key) ?[:=] ?["']?\K[\w-]{8,}|\bAKIA[A-Z0-9]{16}\b"""
    ),
    "account": regex.compile(
        r"\b(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{3}-[0-9]{2}-[0-9]{4})\b"
    ),
    "phone": regex.compile(r"(?:\([0-9]{3}\) |\b[0-9]{3}-)[0-9]{3}-[0-9]{4}\b"),
}
_NAME_WORD = r"(\p{Lu}\p{Ll}\p{L}*+)"
_INTRODUCED_NAME_PATTERN = regex.compile(
    rf"\b(?:(?:{'|'.join(TITLES)})\.?|(?i:{_NAME_INTRO_PHRASES})) {_NAME_WORD}(?: {_NAME_WORD})?"
)
_WORD = regex.compile(r"\p{L}++")


def find_verified_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Failed matches are not rescanned."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _VERIFIED_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_heuristic_spans(text: str) -> list[Span]:
    """Return likely PII spans, accurate enough to use as weak training labels.

    A name that is introduced once is labelled at every occurrence, unless the text also uses it as a lowercase word.
    """
    names = {
        word.lower()
        for words in _INTRODUCED_NAME_PATTERN.findall(text)
        for word in words
    } - set(text.split())
    mentions = (
        match
        for match in _WORD.finditer(text)
        if match[0][0].isupper() and match[0].lower() in names
    )
    spans = [Span("name", *match.span()) for match in mentions]
    return spans + [
        Span(kind, *match.span())
        for kind, pattern in _HEURISTIC_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
