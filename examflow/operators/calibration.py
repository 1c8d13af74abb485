"""Item calibration from answer sheets (Rasch model).

The chance that a candidate of ability ``theta`` answers an item of difficulty
``b`` correctly is ``1 / (1 + exp(b - theta))``. Parameters are fitted by
alternating maximisation: given the difficulties, every sheet's ability is
solved locally with a few Newton steps; then every item's difficulty takes a
Newton step from gradient sums over all sheets. Rounds end when no difficulty moves
any more. Only differences between abilities and difficulties matter to the model, so
the mean difficulty of each booklet is set to zero.

Spark partitions the sheets (stored once, never shuffled) and merges per-item
sums with a partially aggregated ``groupBy``; inside each task the numeric
kernel runs vectorised over an Arrow batch (``mapInPandas``), turning the
batch's answer strings into matrices. The difficulty vector is bounded by the
answer keys (booklets times positions) and is shipped to the tasks each round.
Discrimination is the point-biserial correlation between an item and the rest
of the sheet.

Sheets need columns ``answers``, ``key`` (the booklet's answer key) and
``base`` (index of the booklet's first item); item ``base + p - 1`` is
position ``p``. Positions are compared up to the shorter of the two strings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.session import materialize

CLIP = 6.0
NEWTON_STEPS = 4


def _matrix(texts: pd.Series, width: int) -> np.ndarray:
    raw = b"".join(t.encode("ascii", "replace")[:width].ljust(width, b"\0") for t in texts)
    return np.frombuffer(raw, dtype=np.uint8).reshape(len(texts), width)


def _batch_arrays(pdf: pd.DataFrame, width: int):
    answers, key = _matrix(pdf["answers"], width), _matrix(pdf["key"], width)
    n = np.minimum(pdf["answers"].str.len().to_numpy(), pdf["key"].str.len().to_numpy())
    valid = np.arange(width)[None, :] < n[:, None]
    marks = ((answers == key) & valid).astype(np.float64)
    items = pdf["base"].to_numpy()[:, None] + np.arange(width)[None, :]
    return marks, valid, np.where(valid, items, 0)


def _abilities(marks: np.ndarray, valid: np.ndarray, items: np.ndarray, b: np.ndarray) -> np.ndarray:
    score, n = marks.sum(1), valid.sum(1)
    theta = np.clip(np.log((score + 0.5) / (n - score + 0.5)), -CLIP, CLIP)
    bi = b[items]
    for _ in range(NEWTON_STEPS):
        p = valid / (1 + np.exp(bi - theta[:, None]))
        theta = np.clip(theta + (score - p.sum(1)) / np.maximum((p * (1 - p)).sum(1), 1e-6), -CLIP, CLIP)
    return theta


def _gradients(width: int, b: np.ndarray):
    def run(batches):
        for pdf in batches:
            marks, valid, items = _batch_arrays(pdf, width)
            theta = _abilities(marks, valid, items, b)
            p = 1 / (1 + np.exp(b[items] - theta[:, None]))
            it = items[valid]
            g = np.bincount(it, weights=(marks - p)[valid], minlength=len(b))
            h = np.bincount(it, weights=(p * (1 - p))[valid], minlength=len(b))
            used = np.nonzero(np.bincount(it, minlength=len(b)))[0]
            yield pd.DataFrame({"item": used.astype("int32"), "g": g[used], "h": h[used]})

    return run


def _statistics(width: int, n_items: int):
    def run(batches):
        for pdf in batches:
            marks, valid, items = _batch_arrays(pdf, width)
            rest = marks.sum(1)[:, None] - marks
            it = items[valid]
            x, r = marks[valid], rest[valid]
            sums = {name: np.bincount(it, weights=w, minlength=n_items)
                    for name, w in (("sx", x), ("sr", r), ("sxx", x * x), ("srr", r * r), ("sxr", x * r))}
            count = np.bincount(it, minlength=n_items)
            used = np.nonzero(count)[0]
            yield pd.DataFrame({"item": used.astype("int32"), "n": count[used].astype("int64"),
                                **{k: v[used] for k, v in sums.items()}})

    return run


def item_statistics(sheets: DataFrame, width: int, n_items: int) -> DataFrame:
    """Per item: sheets, share correct and item-rest correlation (NULL when undefined)."""
    parts = sheets.select("answers", "key", "base").mapInPandas(
        _statistics(width, n_items), "item int, n long, sx double, sr double, sxx double, srr double, sxr double"
    )
    s = parts.groupBy("item").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sr", "sxx", "srr", "sxr"]])
    n, sx, sr = F.col("n"), F.col("sx"), F.col("sr")
    cov = n * F.col("sxr") - sx * sr
    var = (n * F.col("sxx") - sx * sx) * (n * F.col("srr") - sr * sr)
    return s.select(
        "item", n.alias("sheets"), (sx / n).alias("p_correct"),
        F.when(var > 0, cov / F.sqrt(var)).alias("discrimination"),
    )


def _centred(b: np.ndarray, used: np.ndarray, width: int) -> np.ndarray:
    """Difficulties with a mean of zero over the used items of each booklet; 0 for the others."""
    b = np.where(used, b, 0.0)
    for first in range(0, len(b), width):
        booklet = slice(first, first + width)
        b[booklet] -= used[booklet] * b[booklet].sum() / max(used[booklet].sum(), 1)
    return b


def calibrate(
    sheets: DataFrame, keys: Sequence[str], width: int, n_items: int, tolerance: float = 1e-3, max_rounds: int = 200
) -> tuple[DataFrame, DataFrame]:
    """Fit difficulties for items ``0..n_items-1`` and an ability per sheet.

    Raises if some difficulty still moves by ``tolerance`` or more after ``max_rounds``.
    Returns ``(items, abilities)``: items with item, sheets, p_correct,
    difficulty (logits) and discrimination; abilities with ``keys`` and theta.
    """
    stats = materialize(item_statistics(sheets, width, n_items), "item_statistics")
    b, used = np.zeros(n_items), np.zeros(n_items, bool)
    for r in stats.select("item", "sheets", "p_correct").collect():
        p = (r["p_correct"] * r["sheets"] + 0.5) / (r["sheets"] + 1)
        b[r["item"]], used[r["item"]] = np.clip(-np.log(p / (1 - p)), -CLIP, CLIP), True
    b = _centred(b, used, max(width, 1))
    for _ in range(max_rounds):
        grads = (
            sheets.select("answers", "key", "base")
            .mapInPandas(_gradients(width, b), "item int, g double, h double")
            .groupBy("item").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
            .collect()
        )
        stepped = b.copy()
        for r in grads:
            stepped[r["item"]] = np.clip(b[r["item"]] - r["g"] / max(r["h"], 1e-6), -CLIP, CLIP)
        before, b = b, _centred(stepped, used, max(width, 1))
        if np.abs(b - before).max(initial=0) < tolerance:
            break
    else:
        raise RuntimeError(f"item difficulties did not settle in {max_rounds} rounds")
    spark = sheets.sparkSession
    difficulty = spark.createDataFrame([(i, float(v)) for i, v in enumerate(b)], "item int, difficulty double")
    items = stats.join(difficulty, "item").select("item", "sheets", "p_correct", "difficulty", "discrimination")
    final = b.copy()
    key_fields = [f for f in sheets.schema.fields if f.name in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + ", theta double"

    def fitted(batches):
        for pdf in batches:
            marks, valid, items_idx = _batch_arrays(pdf, width)
            out = pdf[list(keys)].copy()
            out["theta"] = _abilities(marks, valid, items_idx, final)
            yield out

    columns = list(dict.fromkeys([*keys, "answers", "key", "base"]))
    return items, sheets.select(*columns).mapInPandas(fitted, schema)
