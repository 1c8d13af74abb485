"""Releasing records so that no combination of traits points to a few people."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.session import materialize


def k_anonymous(df: DataFrame, person: str, traits: Sequence[str], coarsened: str, k: int) -> DataFrame:
    """Rows whose traits are shared by at least ``k`` persons, without the person.

    Combinations of too few persons are pooled once more with the trait ``coarsened`` set
    to null; what is still too rare is withheld, as are rows without a person. Missing
    traits are equal to each other. Decisions are made per combination of traits, from
    distinct persons, so the rows themselves are joined with one small table.
    """
    known = df.where(F.col(person).isNotNull())
    persons = materialize(known.select(person, *traits).distinct(), "persons-by-traits")
    pooled_traits = [t for t in traits if t != coarsened]
    sizes = persons.groupBy(*traits).agg((F.count(F.lit(1)) >= k).alias("_large"))

    def same(left: DataFrame, right: DataFrame, columns: Sequence[str]):
        return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])

    rare = sizes.where(~F.col("_large")).select(*[F.col(t).alias(f"_{t}") for t in traits])
    left_over = persons.join(rare, same(persons, rare, traits), "left_semi")
    pooled = left_over.groupBy(*pooled_traits).agg(F.count_distinct(person).alias("_persons")).where(F.col("_persons") >= k)
    pooled = pooled.select(*[F.col(t).alias(f"_{t}") for t in pooled_traits])

    shown = sizes.where("_large").select(*traits, F.lit(True).alias("_shown"))
    hidden = sizes.where(~F.col("_large")).select(*traits, F.lit(False).alias("_shown"))
    hidden = hidden.join(pooled, same(hidden, pooled, pooled_traits), "left_semi")
    released = materialize(
        shown.unionByName(hidden).select(*[F.col(t).alias(f"_{t}") for t in traits], "_shown"), "released-traits"
    )
    columns = [F.when(F.col("_shown"), F.col(c)).alias(c) if c == coarsened else F.col(c) for c in df.columns if c != person]
    return known.join(released, same(known, released, traits)).select(*columns)
