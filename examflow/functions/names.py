"""Comparing place names whose case, accents or spaces were damaged on the way."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What decoders leave where they could not read a character.
LOST = "�"


@cache
def accented_letters() -> tuple[str, str]:
    """Letters that decompose into one character and combining marks, and those characters."""
    accented, plain = [], []
    for letter in map(chr, range(0xC0, 0x2000)):
        first, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(map(unicodedata.combining, marks)):
            accented.append(letter)
            plain.append(first)
    return "".join(accented), "".join(plain)


def tidy(name: Column) -> Column:
    """Lower case, with single spaces between words and none around them."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def plain_name(name: Column) -> Column:
    """The tidy name without accents, composed or not."""
    return F.regexp_replace(F.translate(tidy(name), *accented_letters()), r"\p{M}+", "")


def accent_places(name: Column) -> Column:
    """The tidy name with every accented letter lost; as long as the plain name."""
    accented, _ = accented_letters()
    return F.regexp_replace(F.translate(tidy(name), accented, LOST * len(accented)), r".\p{M}+", LOST)


def names_agree(delivered: Column, official_plain: Column, official_accents: Column) -> Column:
    """Whether a delivered name is the official one, but for case, accents and spaces.

    A lost character stands for any one accented letter. The official name comes as its
    :func:`plain_name` and :func:`accent_places`, computed once per place.
    """
    plain = plain_name(delivered)

    def same_letter(i: Column) -> Column:
        letter = F.substring(plain, i, 1)
        return (letter == F.substring(official_plain, i, 1)) | (
            (letter == LOST) & (F.substring(official_accents, i, 1) == LOST)
        )

    letter_by_letter = (F.length(plain) == F.length(official_plain)) & F.forall(
        F.sequence(F.lit(1), F.length(plain)), same_letter
    )
    return F.when(delivered.contains(LOST), letter_by_letter).otherwise(plain == official_plain)
