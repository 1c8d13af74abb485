"""Effects of categories on a measure, by least squares over group totals."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def independent_terms(terms: np.ndarray) -> list[int]:
    """Columns of a 0/1 matrix that are no linear combination of earlier ones, by exact elimination."""
    kept, basis = [], []
    gram = terms.T @ terms  # a column depends on others exactly when its row of products does
    for i, row in enumerate(gram):
        rest = [Fraction(int(v)) for v in row]
        for pivot, known in basis:
            if rest[pivot]:
                factor = rest[pivot] / known[pivot]
                rest = [a - factor * b for a, b in zip(rest, known, strict=True)]
        pivot = next((j for j, v in enumerate(rest) if v), None)
        if pivot is not None:
            kept.append(i)
            basis.append((pivot, rest))
    return kept


def factor_effects(df: DataFrame, measure: str, factors: Sequence[str]) -> DataFrame:
    """Ordinary least squares of a measure on an intercept and indicators of each factor's values.

    Each factor's smallest value is its reference. Terms that depend on earlier ones are
    left out of the fit and get NULL. Rows with a missing factor or without a finite measure
    are not used. Spark reduces the rows to one total per combination of the factors' values,
    which are codes of small fixed sets; the fit needs those totals only.
    """
    y = F.col(measure)
    usable = df.where(y.isNotNull() & ~F.isnan(y) & (F.abs(y) < float("inf"))).dropna(subset=list(factors))
    cells = usable.groupBy(*factors).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(y).alias("_mean"), F.var_pop(y).alias("_variance")
    ).collect()
    n, mean, variance = (np.array([c[name] for c in cells], float) for name in ("_n", "_mean", "_variance"))
    levels = [("intercept", None)] + [(f, v) for f in factors for v in sorted({c[f] for c in cells})[1:]]
    rows = []
    if cells:
        terms = np.array([[f == "intercept" or c[f] == v for f, v in levels] for c in cells], int)
        kept = independent_terms(terms)
        weight = np.sqrt(n)
        q, r = np.linalg.qr(terms[:, kept] * weight[:, None])
        inverse = np.linalg.inv(r)
        fitted = inverse @ (q.T @ (mean * weight))
        residual = (n * (variance + (mean - terms[:, kept] @ fitted) ** 2)).sum()
        free = n.sum() - len(kept)
        errors = np.sqrt((inverse**2).sum(1) * residual / free) if free else [None] * len(kept)
        found = {i: (float(b), None if e is None else float(e)) for i, b, e in zip(kept, fitted, errors, strict=True)}
        for i, (factor, value) in enumerate(levels):
            level = "intercept" if factor == "intercept" else str(value)
            rows.append((factor, level, int(n @ terms[:, i]), *found.get(i, (None, None))))
    return df.sparkSession.createDataFrame(
        rows, "factor string, level string, rows long, coefficient double, std_error double"
    )
