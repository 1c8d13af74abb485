"""Keyed merges (upserts) and resolution of repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order`` tuple.

    ``max_by`` is combined map-side, so a key repeated across a third of the
    input still reduces to one row per task before the shuffle.
    """
    cols = rows.columns
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), order_struct).alias("r"))
        .select("r.*")
    )


def upsert(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace every ``current`` row whose key appears in ``updates`` by the update.

    ``updates`` must hold one row per non-NULL key. Current rows with a NULL
    key or an unmatched key are kept unchanged, repeats included. Applying the
    same updates twice gives the same table.
    """
    keys = updates.select(key)
    kept = current.join(keys, key, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def distinct_versions(rows: DataFrame, key: str) -> DataFrame:
    """Distinct full rows with a non-NULL key (NULL equals NULL, NaN equals NaN), with their counts."""
    return rows.where(F.col(key).isNotNull()).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def resolve_versions(rows: DataFrame, key: str, preference: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key, choosing among its distinct versions by ``preference``.

    Ties in ``preference`` are broken by a hash of the row, so the choice is
    deterministic. Adds ``rows`` (deliveries of the key) and ``versions``.
    """
    versions = distinct_versions(rows, key)
    cols = rows.columns
    order = F.struct(*preference, F.xxhash64(*cols))
    return (
        versions.groupBy(key)
        .agg(
            F.max_by(F.struct(*cols), order).alias("r"),
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("r.*", "rows", "versions")
    )
