"""Text helpers for landed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split on ';' only where an even number of double quotes follows, i.e. outside quotes.
#: Possessive, so that a line with very many quotes neither backtracks nor recurses.
SEMICOLON_OUTSIDE_QUOTES = r';(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

#: Text damage markers: the replacement character, or 'Ã' followed by a
#: character in U+0080..U+00BF (UTF-8 bytes decoded twice).
ENCODING_DAMAGE = "\ufffd|\u00c3[\u0080-\u00bf]"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_line(col: str | Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    c = _c(col)
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r\\z", "")


def split_outside_quotes(
    col: str | Column, sep_regex: str = SEMICOLON_OUTSIDE_QUOTES, sep_plain: str = ";"
) -> Column:
    """Split a delimited line into fields, keeping separators inside quotes.

    Quotes are read left to right: an unterminated quote runs to the end of
    the line (it is balanced with a virtual closing quote for the split, which
    is then dropped). Enclosing double quotes are removed from each field and
    trailing empty fields are kept, so the array length is the field count.
    """
    c = _c(col)
    unbalanced = (F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))) % 2 == 1
    parts = F.split(F.when(unbalanced, F.concat(c, F.lit('"'))).otherwise(c), sep_regex, -1)
    last = F.element_at(parts, -1)
    parts = F.when(
        unbalanced,
        F.concat(F.slice(parts, 1, F.size(parts) - 1), F.array(last.substr(F.lit(1), F.length(last) - 1))),
    ).otherwise(parts)
    quoted = F.transform(
        parts,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            f.substr(F.lit(2), F.length(f) - 2),
        ).otherwise(f),
    )
    # Most lines hold no quote at all: split them on the bare separator.
    return F.when(F.instr(c, '"') == 0, F.split(c, sep_plain, -1)).otherwise(quoted)


def has_encoding_damage(col: str | Column) -> Column:
    return _c(col).rlike(ENCODING_DAMAGE)
