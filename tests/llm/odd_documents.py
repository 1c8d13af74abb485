"""Small tables of documents, made up for the tests, with every odd case in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The columns after n_chars clash with names that the operators use themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "size long, label string, `set` long, cluster long, copies long, _key string"
)

#: Texts made up for the tests: empty, blank, accented, astral, very long, repeated and short ones.
TEXTS = [
    None, "", " ", "\n\n", "a", "A", "word", "The end", "the end", "é", "ÉTÉ été", "\U0001f642 \U0001f642",
    "one two three four five six", "One TWO three four five six", "12 34 # $ %", "\tx\r\ny\x0bz\x0c",
    "la casa de la noche y el dia de los libros que no se leen en la calle del norte",
    "der Hund und die Katze sind nicht auf dem Dach mit den Vögeln von gestern",
    "same line here\nsame line here\nother line\nsame line here",
    "it's they're we'll I'd you've isn't 's 're  x'S", "long " * 30_000,
    "the cat and the dog of the house is in the garden with a bird that it was for",
]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """One document per text, then a repeated row, and rows that lack an id, a language or a source."""
    texts = TEXTS if texts is None else texts
    langs, sources = ["en", "es", None], ["b", "a", "é", None]
    rows = [(i, text, langs[i % 3], sources[i % 4], len(text or ""), 9, "x", i, i, 7, "k") for i, text in enumerate(texts)]
    if rows:
        rows += [rows[-1], (None, "no id", None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def without_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
