"""Grouped counts and means, fused into one aggregation.

The classic way to build a per-municipality summary is one aggregate per
measure followed by a chain of inner joins: six scans, six shuffles and five
joins. Here every count and mean is computed in a single ``groupBy().agg()``,
so the input is scanned once and shuffled once (after map-side partial
aggregation, which also absorbs hot keys).

The joins of the classic form also act as filters, and those rules are kept
explicitly:

* a NULL key never matches an equi-join, so it is dropped;
* a group lacking any category has no row in that category's aggregate, so
  ``require_all`` keeps only groups where every category count is positive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Category value -> output column for the sex counts of the exam summaries.
SEX_CATEGORIES = {"M": "count_m", "F": "count_f"}
#: Score column -> output column for the four objective-test means.
SCORE_MEANS = {
    "NU_NOTA_MT": "med_mt",
    "NU_NOTA_CN": "med_cn",
    "NU_NOTA_CH": "med_ch",
    "NU_NOTA_LC": "med_lc",
}


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_expressions(column: str, categories: Mapping[str, str]) -> list[Column]:
    """One exact-match count per category (no trimming or case folding)."""
    return [F.count_if(F.col(column) == F.lit(value)).alias(name) for value, name in categories.items()]


def mean_expressions(measures: Mapping[str, str]) -> list[Column]:
    """Arithmetic means skipping NULLs; a NaN propagates, all-NULL gives NULL.

    Text columns (a score column inferred as string because one value was
    malformed) are averaged through ``try_cast`` so a bad value is skipped
    rather than failing the job under ANSI mode.
    """
    return [F.avg(F.col(column).try_cast("double")).alias(name) for column, name in measures.items()]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond)


def summary_aggregates(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    categories: Mapping[str, str],
    measures: Mapping[str, str],
    drop_nulls: bool = True,
) -> DataFrame:
    """Counts and means per group in one pass, before any category filter.

    Persist this result when several outputs (counts, means, summary) are
    derived from it: it is one row per group, far smaller than the input.
    """
    keys = _keys(keys)
    src = drop_null_keys(df, keys) if drop_nulls else df
    return src.groupBy(*keys).agg(*count_expressions(column, categories), *mean_expressions(measures))


def require_categories(df: DataFrame, categories: Mapping[str, str]) -> DataFrame:
    """Keep groups where every category count is at least one."""
    cond = reduce(lambda a, b: a & b, [F.col(name) > 0 for name in categories.values()])
    return df.where(cond)


def category_counts(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    categories: Mapping[str, str] = SEX_CATEGORIES,
    require_all: bool = True,
) -> DataFrame:
    """Count exact category values per group, one column per category.

    NULL keys are dropped; with ``require_all`` a group lacking any category is
    dropped too, so no count is ever 0.
    """
    keys = _keys(keys)
    out = drop_null_keys(df, keys).groupBy(*keys).agg(*count_expressions(column, categories))
    return require_categories(out, categories) if require_all else out


def measure_means(
    df: DataFrame,
    keys: str | Sequence[str],
    measures: Mapping[str, str] = SCORE_MEANS,
) -> DataFrame:
    """Mean of each measure per non-NULL group, over all rows of the group."""
    keys = _keys(keys)
    return drop_null_keys(df, keys).groupBy(*keys).agg(*mean_expressions(measures))


def group_summary(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str = "TP_SEXO",
    categories: Mapping[str, str] = SEX_CATEGORIES,
    measures: Mapping[str, str] = SCORE_MEANS,
    require_all: bool = True,
) -> DataFrame:
    """Category counts beside measure means, per group, in one scan and one shuffle.

    Equivalent to joining :func:`category_counts` with :func:`measure_means` on
    the keys: means cover every row of the group whatever its category, so the
    counts are not their denominator.
    """
    out = summary_aggregates(df, keys, column, categories, measures)
    return require_categories(out, categories) if require_all else out


def join_summaries(tables: Sequence[DataFrame], keys: str | Sequence[str]) -> DataFrame:
    """Inner-join stored per-group tables on their keys, emitting the keys once.

    For tables already written with one row per key; from raw rows prefer
    :func:`group_summary`, which needs no join.
    """
    keys = _keys(keys)
    return reduce(lambda left, right: left.join(right, on=keys, how="inner"), tables)
