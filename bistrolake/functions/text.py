"""Text normalisation for city and restaurant names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    upper,
)

# A new word starts after each of these characters.
WORD_DELIMITERS = " (/.,&-"

_BLANK = r"[ \t\n\f\r]"
_WHITE_SPACE = r"\p{IsWhite_Space}"
_NOT_LETTERS_OR_DIGITS = r"[^\p{L}\p{Nd}]+"


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only strips plain spaces."""
    return regexp_replace(text, rf"^{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", "")


def clean_place_name(text: Column, state: str = "ca") -> Column:
    """Strip a trailing parenthesised note, then a trailing comma, then a trailing state code.

    Each rule runs once and in that order, so `Bay, CA` keeps its comma. An alias handles that case.
    """
    note_pattern = rf"{_BLANK}*\([^)]*\)\z"
    comma_pattern = rf",{_BLANK}*\z"
    state_pattern = rf"(?i){_BLANK}+{re.escape(state)}\z"
    cleaned = trim_white_space(text)
    for pattern in (note_pattern, comma_pattern, state_pattern):
        cleaned = regexp_replace(cleaned, pattern, "")
    return trim_white_space(regexp_replace(cleaned, f"{_BLANK}+", " "))


def title_case(text: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """Uppercase the first character of each word and lowercase the rest."""

    def capitalise(word: Column) -> Column:
        return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))

    words = split(text, f"(?<=[{re.escape(delimiters)}])")
    return array_join(transform(words, capitalise), "")


def clean_city(text: Column, state: str = "ca") -> Column:
    """Normalise a city name to the format used for alias lookup keys."""
    return title_case(clean_place_name(text, state))


def fold_name(name: Column) -> Column:
    """Lowercase a name and remove non-alphanumeric characters, preserving accents."""
    return regexp_replace(lower(name), _NOT_LETTERS_OR_DIGITS, "")


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase alphanumeric tokens, preserving order."""
    return array_remove(split(lower(name), _NOT_LETTERS_OR_DIGITS), "")


def character_ngrams(text: Column, n: int) -> Column:
    """Return the distinct substrings of `n` code points; empty if the text is shorter."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1))
