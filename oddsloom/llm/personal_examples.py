"""Synthetic training examples for the PII tagger, for corpora without annotations.

Real PII is far too rare in a bounded sample to learn from, so short passages of the corpus are augmented with synthetic
mentions and with hard negatives that must stay unlabelled. All generated names, numbers and keys are random.
"""

from __future__ import annotations

import random
import re
import string
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from oddsloom.llm.batches import map_text_batches, to_python_list, text_or_empty

# <F> and <L> are a first and a last name, <T> to <W> other capitalised words, <K> a key, ^ a capital and # a digit.
_NAME_INTRO_TEMPLATES = (
    *(
        "Mr. <L>",
        "Mrs. <L>",
        "Ms. <L>",
        "Dr. <L>",
        "Dr <L>",
        "Prof. <L>",
        "Herr <L>",
        "Frau <L>",
        "Mme <L>",
    ),
    *(
        "Sra. <L>",
        "Dr. <F> <L>",
        "Ms. <F> <L>",
        "Dear <L>,",
        "my name is <F> <L>",
        "My name is <L>",
    ),
    *(
        "signed by <F> <L>",
        "Name: <F> <L>",
        "ich heiße <F> <L>",
        "je m'appelle <L>",
        "me llamo <L>",
    ),
)
_BARE_MENTION_TEMPLATES = ("{}", "{}", "{}", "{},", "{}.", "{}'s", "so. {}")
_PII_TEMPLATES = (
    *(
        "password=<K>",
        'token = "<K>"',
        "api_key: <K>",
        "secret=<K>",
        "AKIA^^#^^^#^^^^#^^#^",
        "<F>@example.org",
    ),
    *(
        "1#.2#.##.1##",
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###-##-####",
        "###-##-####",
    ),
    *("################", "#### #### #### ####"),
)
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "19##",
        "(##)",
        "#.#",
        "##.#.##",
        "20##-0#-1#",
        "20##-0#-2#",
        "##%",
        "#,###",
        "##-##",
        "19##-20##",
        "#####",
    ),
    *(
        "is <U>",
        "by <U>",
        "<U> <V>",
        "the <U> <V> <W>",
        "<V> <U> <W> Edition",
        "no. <U>",
        "St. <V>",
    ),
)
_PLACEHOLDER = re.compile(r"<[A-Z]>|[#^]")
_SECRET_ALPHABET = string.ascii_letters + string.digits
_PASSAGE_WORDS = 150


def _generate_name(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    ).capitalize()


def augment_passage(words: list[str], rng: random.Random) -> str:
    """Insert synthetic mentions into ``words`` and return the joined text.

    Both a person's name and a place name can recur, but only the person is introduced with a context cue.
    """
    names = {f"<{letter}>": _generate_name(rng) for letter in "FLTUVW"}
    alphabets = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "<K>": rng.choice([string.hexdigits[:16], _SECRET_ALPHABET]),
    }

    def fill_placeholder(placeholder: re.Match) -> str:
        length = rng.randint(16, 40) if placeholder[0] == "<K>" else 1
        return names.get(placeholder[0]) or "".join(
            rng.choices(alphabets[placeholder[0]], k=length)
        )

    def sample_bare_mentions(name: str) -> list[str]:
        return [
            template.format(name)
            for template in rng.choices(_BARE_MENTION_TEMPLATES, k=rng.randrange(4))
        ]

    mentions = [
        rng.choice(_PII_TEMPLATES),
        *rng.choices(_HARD_NEGATIVE_TEMPLATES, k=2),
        *sample_bare_mentions("<T>"),
    ]
    if rng.random() < 0.6:
        mentions += [rng.choice(_NAME_INTRO_TEMPLATES), *sample_bare_mentions("<L>")]
    if rng.random() < 0.2:
        mentions.append(
            " ".join(
                [rng.choice(["<W>", "<W>", "<W>,", "<W>.", "<V> <W>"])]
                * rng.randint(2, 30)
            )
        )
    for mention in mentions:
        position = (
            rng.choice([0, len(words)])
            if rng.random() < 0.1
            else rng.randint(0, len(words))
        )
        words.insert(position, _PLACEHOLDER.sub(fill_placeholder, mention))
    return " ".join(words)


def build_augmented_passages(docs: DataFrame) -> DataFrame:
    """Split each ``text`` into short passages and add synthetic mentions. The output is deterministic per text."""

    def augment_batch(batch: pa.RecordBatch) -> list:
        passages = [
            words
            for text in to_python_list(batch["text"])
            for words in batched(text.split(" "), _PASSAGE_WORDS)
        ]
        return [
            [
                augment_passage(list(words), random.Random(" ".join(words)))
                for words in passages
            ]
        ]

    return map_text_batches(docs.select(text_or_empty()), augment_batch, "text string")
