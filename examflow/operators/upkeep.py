"""Keep a stored group summary current from changed rows alone.

The stored state of a group is what its counts and means are made of: how many rows, how
many of each category, and per measure the number, the NaN values and an exact decimal
sum. All of these can be taken back, so removed rows leave no trace and a summary kept up
over many versions equals one built anew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.operators.summaries import SCORE_MEANS, SEX_CATEGORIES, require_categories

CHANGE = "change"
#: Sums are decimals, which lose nothing when rows leave again.
_EXACT = "decimal(28,10)"


def upsert_changes(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows that an upsert takes out of ``current`` (``change`` -1) and puts in (1), repeats included."""
    removed = current.join(updates.select(key), key, "left_semi").select(*current.columns)
    added = updates.select(*current.columns)
    return removed.withColumn(CHANGE, F.lit(-1)).unionByName(added.withColumn(CHANGE, F.lit(1)))


def delete_changes(current: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows that deleting ``keys`` takes out of ``current``."""
    return current.join(keys, key, "left_semi").select(*current.columns).withColumn(CHANGE, F.lit(-1))


def change_totals(
    changes: DataFrame, group: str, column: str = "TP_SEXO",
    categories: Mapping[str, str] = SEX_CATEGORIES, measures: Mapping[str, str] = SCORE_MEANS,
) -> DataFrame:
    """What changed rows add to the state of their groups; rows without a group are left out."""
    change, totals = F.col(CHANGE), [F.sum(CHANGE).alias("rows")]
    for value, name in categories.items():
        totals.append(F.sum(F.when(F.col(column) == value, change).otherwise(0)).alias(name))
    for measure, name in measures.items():
        score = F.col(measure)
        number = F.when(~F.isnan(score), score).cast(_EXACT)
        totals += [
            F.sum(F.when(score.isNotNull(), change).otherwise(0)).alias(f"{name}_n"),
            F.sum(F.when(F.isnan(score), change).otherwise(0)).alias(f"{name}_nan"),
            F.sum(F.coalesce(number * change, F.lit(0))).cast("decimal(38,10)").alias(f"{name}_sum"),
        ]
    return changes.where(F.col(group).isNotNull()).groupBy(group).agg(*totals)


def merge_totals(state: DataFrame, added: DataFrame, group: str) -> DataFrame:
    """The state after a change; groups that lost their last row vanish."""
    both = state.unionByName(added)
    sums = [F.sum(c).cast(both.schema[c].dataType).alias(c) for c in both.columns if c != group]
    return both.groupBy(group).agg(*sums).where(F.col("rows") > 0)


def summary_of_totals(
    state: DataFrame, group: str, categories: Mapping[str, str] = SEX_CATEGORIES, measures: Mapping[str, str] = SCORE_MEANS,
) -> DataFrame:
    """Counts and means as ``group_summary`` gives them, with the other columns of ``state`` before them."""
    used = {"rows", group, *categories.values(), *(f"{m}_{part}" for m in measures.values() for part in ("n", "nan", "sum"))}
    means = [
        F.when(F.col(f"{name}_nan") > 0, F.lit(float("nan")))
        .when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n"))
        .alias(name)
        for name in measures.values()
    ]
    others = [c for c in state.columns if c not in used]
    return require_categories(state, categories).select(*others, group, *categories.values(), *means)
