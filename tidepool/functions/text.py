"""Text expressions: UTF-8 repair, trimming and the tokenizers of the word-count jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a Java-style trim removes from both ends: every code point from U+0000 to U+0020.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Characters outside [A-Za-z0-9_]. The built-in class finds them about ten times as fast as the written-out one.
_NON_WORD_RUN = r"\W+"


def utf8(col: Column | str) -> Column:
    """Bytes (or text) to text, each invalid UTF-8 sequence replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def trim_control(col: Column | str) -> Column:
    """Remove every character at or below U+0020 from both ends; inner characters stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _CONTROL_EDGES, "")


def separator_class(separators: str) -> str:
    """A regex matching any single one of the given separator characters."""
    if len(separators) == 1:
        return re.escape(separators)
    return "[" + "".join(re.escape(ch) for ch in separators) + "]"


def split_tokens(col: Column | str, separators: str = ",") -> Column:
    """Split on any single separator character, as Java's ``String.split`` does.

    Inner and leading empty tokens are kept, trailing empty tokens dropped, a value made only of
    separators gives an empty array and the empty string gives ``[""]``. Nothing is trimmed or
    case-folded. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    sep = separator_class(separators)
    stripped = F.regexp_replace(c, rf"(?:{sep})+\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))


def word_tokens(col: Column | str, pattern: str = _NON_WORD_RUN) -> Column:
    """Lower-case, split on runs of non-word characters (ASCII ``\\W+`` by default), drop empties."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_remove(F.split(F.lower(c), pattern, -1), "")


def delimited_field(col: Column | str, sep: str, index: int) -> Column:
    """Zero-based field of a delimited line, untrimmed; null when the line has no such field."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, separator_class(sep), -1), index)


def first_letter(col: Column | str) -> Column:
    """First character of a word, as a group key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 1)


def parse_long(col: Column | str) -> Column:
    """An optionally signed run of decimal digits that fits 64 bits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))
