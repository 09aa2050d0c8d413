"""Column expressions on the words of a text: runs without blank, tab, line or page break."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words in order; null for a null text."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t\\n\\x0B\\f\\r]+"))


def word_count(text: Column) -> Column:
    """The number of words, 0 for a null text."""
    # splitting at a fixed character is faster than at a pattern
    found = F.array_remove(F.split(with_blanks_only(text), " "), "")
    return F.coalesce(F.size(found), F.lit(0)).cast("long")


def with_blanks_only(text: Column) -> Column:
    """The text with a blank for each tab, line or page break."""
    for other in BLANKS[1:]:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return text
