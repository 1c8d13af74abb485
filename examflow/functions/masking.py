"""Masking of identifiers for serving extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_digits(
    col: str | Column,
    start: int = 5,
    length: int = 4,
    prefix: str = "*****",
    suffix: str = "***",
) -> Column:
    """Show ``length`` characters of the value's decimal text between fixed runs.

    The value is cast to text without padding, characters ``start`` to
    ``start + length - 1`` (1-based) are kept, and ``prefix``/``suffix`` are
    put around them. A short value keeps only the characters that exist
    (``123456`` -> ``*****56***``), and NULL stays NULL because ``concat``
    propagates it. This is masking, not anonymisation: different values can
    share a mask and the template leaks the kept digits.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.concat(F.lit(prefix), F.substring(text, start, length), F.lit(suffix))
