"""Column functions for number parsing and probability arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    exp,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    rlike,
    when,
)

from oddsloom.functions.columns import ColumnOrName, as_column

_DECIMAL = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"
_INTEGER = r"\A(?:0|-?[1-9]\d*+)\z"
_NUMBER_IN_TEXT = r"-?(?:\d[\d,]*(?:\.\d+)?|\.\d+)(?:[eE][-+]?\d+)?"
_NOT_FINITE = ("NaN", "nan", "Infinity", "-Infinity", "Inf", "-Inf", "inf", "-inf")

# Log-odds are undefined at exactly 0 and 1, so probabilities are clipped to this range.
PROBABILITY_BOUNDS = (0.001, 0.999)


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the entire string is a decimal number, with optional sign and exponent."""
    return rlike(text, lit(_DECIMAL))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Stricter than a cast, which also accepts ``NaN``, ``inf`` and ``1d``."""
    return when(is_decimal(text), as_column(text).try_cast("double"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a machine-generated string as a double. Like ``parse_decimal``, but also accepts NaN and infinity."""
    return when(
        is_decimal(text) | as_column(text).isin(*_NOT_FINITE),
        as_column(text).try_cast("double"),
    )


def parse_integer(text: ColumnOrName, width: str = "int") -> Column:
    """Parse an integer in canonical form: ``1``, but not ``1.0``, ``+1`` or ``01``."""
    return when(rlike(text, lit(_INTEGER)), as_column(text).try_cast(width))


def first_number(text: ColumnOrName) -> Column:
    """Extract the first number, keeping its sign and dropping thousands separators: ``>99.9%`` returns 99.9."""
    return replace(regexp_extract(text, _NUMBER_IN_TEXT, 0), lit(",")).try_cast(
        "double"
    )


def digits_as_number(text: ColumnOrName) -> Column:
    """Strip all but digits and dots, then cast to double. Signs and exponents are lost: ``1e-2`` returns 12."""
    return regexp_replace(text, "[^0-9.]", "").try_cast("double")


def from_percent(percent: ColumnOrName) -> Column:
    """Convert a percentage to a probability."""
    return as_column(percent) / 100.0


def complement(probability: ColumnOrName) -> Column:
    """Return ``1 - probability``, the opponent's probability in a two-way race."""
    return 1.0 - as_column(probability)


def round_float_noise(value: ColumnOrName) -> Column:
    """Round a sum or difference of probabilities to nine decimals so floating-point error cannot affect comparisons.

    Spark's ``round`` would also work, but is slower because it converts to decimal internally.
    """
    return rint(as_column(value) * 1e9) / 1e9


def clip_probability(probability: ColumnOrName) -> Column:
    """Clip a probability to ``PROBABILITY_BOUNDS``, preserving nulls."""
    probability = as_column(probability)
    lower, upper = PROBABILITY_BOUNDS
    return (
        when(probability < lower, lower)
        .when(probability > upper, upper)
        .otherwise(probability)
    )


def log_odds(probability: ColumnOrName) -> Column:
    """Return the natural log-odds (logit) of a probability after clipping it to ``PROBABILITY_BOUNDS``."""
    clipped = clip_probability(probability)
    return log(clipped / complement(clipped))


def from_log_odds(value: ColumnOrName) -> Column:
    """Convert natural log-odds to a probability (inverse logit)."""
    return 1.0 / (1.0 + exp(-as_column(value)))
