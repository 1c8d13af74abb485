"""Position-by-position comparison of answer strings, with built-in higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compared_positions(answers: Column, key: Column) -> Column:
    """Positions 1..n, n being the shorter length of the two strings (empty when n = 0)."""
    n = F.least(F.length(answers), F.length(key))
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def right_answers(answers: Column, key: Column) -> Column:
    """Whether the answer equals the key's character, for each compared position (empty if a string is NULL).

    Both strings are split once. Taking the characters out one by one would read a string
    from its start for each position.
    """
    n = F.least(F.length(answers), F.length(key))
    given, wanted = (F.split(F.substring(text, F.lit(1), n), "") for text in (answers, key))
    comparable = (F.length(answers) > 0) & (F.length(key) > 0)
    return F.when(comparable, F.zip_with(given, wanted, lambda a, k: a == k)).otherwise(F.array().cast("array<boolean>"))


def correct_count(answers: Column, key: Column) -> Column:
    return F.size(F.filter(right_answers(answers, key), lambda right: right))


def mark_count(answers: Column, key: Column, mark: str) -> Column:
    """How many compared positions hold the character ``mark`` (0 without answers)."""
    n = F.least(F.length(answers), F.length(key))
    return F.coalesce(count_char(F.substring(answers, F.lit(1), n), mark), F.lit(0))


def count_char(text: Column, char: str) -> Column:
    """Occurrences of one character in a string."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))
