"""Strict parsing of text fields into numbers.

Landed files carry numbers as text. A field becomes a number only when it is a
plain decimal literal; anything else (``512,3``, ``1e3``, ``NaN``, padded text)
becomes NULL instead of being guessed at. Leading zeros are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_integer(col: str | Column) -> Column:
    return _c(col).rlike(PLAIN_INTEGER)


def is_plain_decimal(col: str | Column) -> Column:
    return _c(col).rlike(PLAIN_DECIMAL)


def parse_typed(col: str | Column, data_type: str) -> Column:
    """Parse text as ``int``, ``bigint`` or ``double``; other types pass through.

    Out-of-range integers give NULL (``try_cast``), so the result never fails
    under ANSI mode.
    """
    c = _c(col)
    if data_type in ("int", "bigint"):
        return F.when(is_plain_integer(c), c.try_cast(data_type))
    if data_type == "double":
        return F.when(is_plain_decimal(c), c.try_cast("double"))
    return c
