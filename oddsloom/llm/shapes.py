"""Word shape features, which let a model generalise to out-of-vocabulary words."""

from __future__ import annotations

import re

_CHAR_RUN_PATTERN = re.compile(r"([Aa0])\1++|([^Aa0])\2(?=\2)\2*+", re.DOTALL)


def _character_class(character: str) -> str:
    return (
        "A"
        if character.isupper()
        else "a" if character.isalpha() else "0" if character.isdigit() else character
    )


def word_shape(word: str) -> str:
    """Collapse runs of uppercase letters, other letters and digits to ``A``, ``a`` and ``0``.

    Runs of any other character are capped at two. For example, "McCoy," becomes ``AaAa,`` and "R2!!!!" ``A0!!``.
    """
    stripped = word.removesuffix(".").removesuffix(",")
    if stripped.isalpha() and stripped[1:].islower():
        return ("Aa" if stripped[0].isupper() else "a") + word[len(stripped) :]
    return _CHAR_RUN_PATTERN.sub(r"\1\2\2", "".join(map(_character_class, word)))
