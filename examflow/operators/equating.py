"""Put results of different test forms on one scale by their standing among all who sat the form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def equipercentile(counts: DataFrame, form: str, score: str, groups: list[str]) -> DataFrame:
    """Convert each whole-number score into the score of equal standing on a reference form.

    ``counts`` has one row per form and score with its number of ``sheets``, and the
    ``groups`` columns, whose equal values (NULL included) say which forms compare. The
    form with the most sheets is the reference of its group (ties: the smallest). The
    standing of a score is the share of sheets below it plus half the share at it; on the
    reference, the sheets of a score k lie evenly between k - 0.5 and k + 0.5. Returns
    ``form``, ``score``, ``sheets``, ``reference`` and ``equated``.

    Shares are compared as products of whole numbers, so none is rounded.
    """
    whole = "decimal(19,0)"
    by_score = Window.partitionBy(form).orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = counts.select(
        form, score, "sheets", *groups,
        F.sum("sheets").over(by_score).cast(whole).alias("up_to"),
        F.sum("sheets").over(Window.partitionBy(form)).cast(whole).alias("all"),
    )
    # One NULL-safe key for the group: as a struct, NULL equals NULL.
    standing = standing.withColumn("group", F.to_json(F.struct(*groups), {"ignoreNullFields": "false"}))
    reference = standing.groupBy("group").agg(F.max_by(form, F.struct("all", -F.col(form))).alias("reference"))
    steps = standing.join(reference, F.col(form) == F.col("reference")).select(
        "reference", F.col(score).alias("at"), (F.col("up_to") - F.col("sheets")).cast(whole).alias("ref_below"),
        F.col("up_to").alias("ref_up_to"), F.col("all").alias("ref_all"),
    )
    # Twice the number of sheets below, counting half of those at the score, times the other form's sheets.
    wanted = (2 * F.col("up_to") - F.col("sheets")).cast(whole) * F.col("ref_all")
    scale = (2 * F.col("all")).cast(whole)
    here = (wanted > scale * F.col("ref_below")) & (wanted <= scale * F.col("ref_up_to"))
    inside = (wanted - scale * F.col("ref_below")).cast("double") / (scale * (F.col("ref_up_to") - F.col("ref_below"))).cast("double")
    return standing.join(reference, "group").join(steps, "reference").where(here).select(
        form, score, "sheets", "reference", (F.col("at") - 0.5 + inside).alias("equated")
    )
