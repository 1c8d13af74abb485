"""k-means over a small table of profiles, with a deterministic start.

Points stay in Spark; each round is one aggregate that assigns every point to
the nearest of the current centres (a nested array literal, compared with one
higher-order expression per row, which keeps the plan small), counts points
whose assignment changed from the previous centres, and averages the members
of each cluster. Only the k centres and a
change count travel to the driver, and the plan does not grow from round to
round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each feature minus its mean, over its population standard deviation (0 when constant)."""
    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    return df.select(
        *[c for c in df.columns if c not in features],
        *[
            F.coalesce(F.try_divide(F.col(f) - F.lit(stats[f"m_{f}"]), F.lit(stats[f"s_{f}"])), F.lit(0.0)).alias(f)
            for f in features
        ],
    )


def _centres(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])


def _squared_distances(features: Sequence[str], centres: Column) -> Column:
    """Squared distance from the row's point to every centre, as one compact expression."""
    point = F.array(*[F.col(f).cast("double") for f in features])
    return F.transform(
        centres,
        lambda c: F.aggregate(F.zip_with(c, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v),
    )


def _nearest(features: Sequence[str], centres: Column) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    d = _squared_distances(features, centres)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans(points: DataFrame, features: Sequence[str], centres: list[list[float]], max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means from the given initial centres.

    Ties go to the lower cluster number; an empty cluster keeps its centre;
    iteration stops when no assignment changes or after ``max_rounds``.
    Returns the points with ``cluster`` (int) and ``distance`` to the final centre.
    """
    k = len(centres)
    previous: list[list[float]] | None = None
    for _ in range(max_rounds):
        cluster = _nearest(features, _centres(centres))
        before = F.lit(-1) if previous is None else _nearest(features, _centres(previous))
        rows = (
            points.select(cluster.alias("cluster"), before.alias("before"), *features)
            .groupBy("cluster")
            .agg(
                F.count_if(F.col("cluster") != F.col("before")).alias("changed"),
                *[F.avg(f).alias(f"c{i}") for i, f in enumerate(features)],
            )
            .collect()
        )
        moved = {r["cluster"]: [r[f"c{i}"] for i in range(len(features))] for r in rows}
        previous, centres = centres, [moved.get(j, centres[j]) for j in range(k)]
        if sum(r["changed"] for r in rows) == 0:
            break
    assigned = points.withColumn("cluster", _nearest(features, _centres(previous)))
    final = _squared_distances(features, _centres(centres))
    return assigned.withColumn("distance", F.sqrt(F.element_at(final, F.col("cluster") + 1)))
