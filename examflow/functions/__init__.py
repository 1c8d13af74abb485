"""Column expressions built only from Spark built-ins (JVM-side, codegen-friendly)."""

from examflow.functions.masking import mask_digits
from examflow.functions.numbers import is_plain_decimal, is_plain_integer, parse_typed
from examflow.functions.text import clean_line, has_encoding_damage, split_outside_quotes

__all__ = [
    "mask_digits",
    "is_plain_decimal",
    "is_plain_integer",
    "parse_typed",
    "clean_line",
    "has_encoding_damage",
    "split_outside_quotes",
]
