"""Null tokens and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from achatlake.config import NULL_TOKENS

# A number is an optional minus, digits, and optionally a dot and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c, tokens=NULL_TOKENS) -> Column:
    """True when the text is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """The text itself, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_number_text(c) -> Column:
    """True when the text is an optional minus, digits, and optionally a dot and digits."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c) -> Column:
    """Double value of strictly numeric text, else null (no NaN, no commas)."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))
