"""Words and lines of a text as Spark expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; other Unicode spaces belong to words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.size(words(text)).cast("long")


def lines_with_words(text: Column) -> Column:
    """The lines, cut at line feeds, that hold at least one word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores before it if a column of that name exists."""
    while name.lower() in [c.lower() for c in taken]:
        name = "_" + name
    return name
