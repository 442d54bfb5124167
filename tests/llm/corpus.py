"""Small test corpora with synthetic text generated from syllables."""

import random

from pyspark.sql.functions import lit

from oddsloom.llm.inputs import TABLE_SCHEMAS
from oddsloom.sources.tables import literal_table

SYLLABLES = [
    "ba",
    "ren",
    "tho",
    "mi",
    "sul",
    "ke",
    "dra",
    "ön",
    "pé",
    "vo",
    "lin",
    "gu",
]
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in"],
    "de": ["der", "die", "und", "zu", "den", "mit"],
}

# Texts that tend to break tokenisers and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "  two  words ",
    "no\u00a0 break\u2003 em\u3000 wide\x1c sep\x85 next",
    "NUL\x00 and 😀 and ﬁ and İ and 日本語のテキスト",
    "it's <|endoftext|> <s>x</s> ▁marked \n\n  indented\r\n",
    "x" * 30_000,
]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = """row key words rest tally reason kept hub block slot position rank weight lot place body host score size
    offset item""".split()


def generate_text(seed, n_words, lang="en"):
    """Generate random sentences in which about a third of the words are stop words of ``lang``."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + ("." if rng.random() < 0.08 else ""))
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Build a three-partition DataFrame with conflicting columns from ``(id, text[, language[, source]])`` rows."""
    padded_rows = [(*row, *("en", "web", None)[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        literal_table(spark, padded_rows, TABLE_SCHEMAS["documents"]).repartition(3)
    )


def collect_by_id(df):
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
