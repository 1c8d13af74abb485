"""Jobs about registrations and where they lead: any period, private counts, the way to the exam, fair means."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from random import SystemRandom

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.plans.feed import DISTINCT_EVENTS_SQL, EVENTS, stream_latest_registration_state
from examflow.session import materialize, workspace
from examflow.streaming.feed import run_feed, utc_date
from examflow.tables import broadcast_if_small, read_table

KEY, CODE = "NU_INSCRICAO", "CO_MUNICIPIO_PROVA"
#: Precision of a daily sketch: 2**14 cells estimate within about 1%, whatever the number of registrations.
SKETCH_CELLS_LOG2 = 14


# --- any period -------------------------------------------------------------------

def daily_sketches(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """One sketch per day of the registrations active on it, from the feed's new events alone.

    Every batch stores a small sketch for each day it brings events of, late ones included;
    the sketches of a day are merged when they are read.
    """
    log = f"{root}/daily_sketches"

    def write(events: DataFrame, batch_id: int) -> None:
        sketches = events.groupBy(utc_date("event_time").alias("day")).agg(
            F.hll_sketch_agg(KEY, F.lit(SKETCH_CELLS_LOG2)).alias("sketch")
        )
        sketches.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    run_feed(spark, folder, pattern, f"{root}/_checkpoints/daily_sketches", write, files_per_batch)
    return spark.read.parquet(log).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_in_periods(sketches: DataFrame) -> DataFrame:
    """Estimated number of registrations active between any two days that have a sketch.

    Each day's sketch goes to every period start before it, and a running union gives the
    periods of that start. There is one sketch a day, so their number is bounded by the calendar.
    """
    days = [row.day for row in sketches.select("day").orderBy("day").collect()]
    starts = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda start: start <= F.col("day"))
    growing = Window.partitionBy("from_date").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(F.explode(starts).alias("from_date"), "day", "sketch").select(
        "from_date", F.col("day").alias("to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(growing)).cast("double").alias("registrations"),
    )


def distinct_registrations_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different registrations were active in any period, from stored daily sketches."""
    sketches = daily_sketches(spark, data_dir, EVENTS, workspace(spark, "periods"))
    return distinct_in_periods(materialize(sketches, "daily-sketches"))


# --- private counts ---------------------------------------------------------------

def discrete_noise() -> int:
    """A whole number d with a probability proportional to exp(-|d|), from the system's own randomness.

    Spark's ``rand`` would leave its seed in the query plan, and with it the exact counts.
    """
    draw = SystemRandom().random
    first, second = (math.floor(-math.log(1 - draw())) for _ in range(2))
    return first - second


def registrations_by_municipality(candidates: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Registrations per listed municipality, each counted once, in its smallest listed code."""
    known = broadcast_if_small(municipalities.select(F.col("CO_MUNICIPIO").alias(CODE)).distinct())
    homes = candidates.select(KEY, CODE).where(F.col(KEY).isNotNull()).join(known, CODE, "left_semi")
    counts = homes.groupBy(KEY).agg(F.min(CODE).alias("CO_MUNICIPIO")).groupBy("CO_MUNICIPIO").agg(
        F.count(F.lit(1)).alias("registrations")
    )
    return municipalities.select("CO_MUNICIPIO", "CO_UF").join(counts, "CO_MUNICIPIO", "left").select(
        F.col("CO_MUNICIPIO").cast("bigint").alias("code"), F.col("CO_UF").cast("bigint").alias("state"),
        F.coalesce("registrations", F.lit(0)).cast("bigint").alias("registrations"),
    )


def publish_with_noise(counts: DataFrame, noise: Callable[[], int] = discrete_noise) -> DataFrame:
    """Add noise to each municipality's count; states and the country are sums of the noisy counts.

    One registration changes one count by one, so every published number hides it. The noisy
    counts are stored before they are added up: each is drawn once, and all levels agree.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            noisy = [count + noise() for count in batch.column("registrations").to_pylist()]
            yield batch.set_column(2, "registrations", pa.array(noisy, pa.int64()))

    noisy = materialize(counts.mapInArrow(add, counts.schema), "noisy-counts")
    level = F.when(F.grouping("code") == 0, "municipality").when(F.grouping("state") == 0, "state").otherwise("country")
    sums = noisy.rollup("state", "code").agg(F.sum("registrations").alias("registrations"), level.alias("level"))
    return sums.select("level", F.coalesce("code", "state", F.lit(0)).cast("bigint").alias("code"), "registrations")


def private_registration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per municipality, state and country, with noise that hides every single one."""
    tables = (read_table(spark, data_dir, name) for name in ("candidates", "municipalities"))
    return publish_with_noise(registrations_by_municipality(*tables))


# --- from registration to exam ------------------------------------------------------

def registration_to_exam_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen municipality: registrations that settled the fee, stayed active and came on each day.

    Each stage counts only registrations that passed the one before.
    """

    def came(*areas: str) -> Column:
        attended = [F.coalesce(F.col(f"TP_PRESENCA_{area}").isin(1, 2), F.lit(False)) for area in areas]
        return F.max(attended[0] | attended[1])

    presence = read_table(spark, data_dir, "candidates").where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        came("CH", "LC").alias("day1"), came("CN", "MT").alias("day2")
    )
    stages = {
        "registered": F.lit(True),
        "settled": F.col("fee_settled"),
        "active": ~F.col("last_event_type").eqNullSafe("cancelled"),
        "came_day1": F.coalesce("day1", F.lit(False)),
        "came_both_days": F.coalesce("day2", F.lit(False)),
    }
    counts, passed = [], F.lit(True)
    for name, stage in stages.items():
        passed = passed & stage
        counts.append(F.count_if(passed).alias(name))
    state = stream_latest_registration_state(spark, data_dir)
    return state.join(presence, KEY, "left").groupBy(F.col("site").alias(CODE)).agg(*counts)


REGISTRATION_TO_EXAM_FUNNEL_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
state AS (SELECT NU_INSCRICAO, arg_max(event_type, (event_time, event_id)) AS last_type,
                 arg_max(CO_MUNICIPIO_PROVA, (event_time, event_id)) FILTER (WHERE CO_MUNICIPIO_PROVA IS NOT NULL) AS site,
                 bool_or(event_type IN ('fee_paid', 'fee_waived')) AS settled
          FROM events GROUP BY 1),
presence AS (SELECT NU_INSCRICAO, bool_or(coalesce(TP_PRESENCA_CH IN (1, 2), false) OR coalesce(TP_PRESENCA_LC IN (1, 2), false)) AS d1,
                    bool_or(coalesce(TP_PRESENCA_CN IN (1, 2), false) OR coalesce(TP_PRESENCA_MT IN (1, 2), false)) AS d2
             FROM candidates GROUP BY 1)
SELECT site AS CO_MUNICIPIO_PROVA, count(*) AS registered, count(*) FILTER (WHERE settled) AS settled,
       count(*) FILTER (WHERE settled AND last_type <> 'cancelled') AS active,
       count(*) FILTER (WHERE settled AND last_type <> 'cancelled' AND d1) AS came_day1,
       count(*) FILTER (WHERE settled AND last_type <> 'cancelled' AND d1 AND d2) AS came_both_days
FROM state LEFT JOIN presence USING (NU_INSCRICAO) GROUP BY 1
"""


# --- reliable means -----------------------------------------------------------------

def shrunken_means(scores: DataFrame, group: str, score: str) -> DataFrame:
    """Draw each group's mean towards the mean of all as far as chance may have moved it.

    Scores differ within groups (variance ``within``) and groups differ from each other
    (``between``). A group's reliability is the share of ``between`` in the variance of its
    mean, so large groups keep theirs. With one group, or one row in each, it is unknown.
    """
    groups = scores.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean"), (F.var_pop(score) * F.count(F.lit(1))).alias("squares")
    )
    groups = materialize(groups, "group-means")
    rows, mean = F.col("rows"), F.col("mean")
    total = groups.agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("groups"), F.sum("squares").alias("squares"),
        (F.sum(rows * mean) / F.sum("rows")).alias("mean"), F.sum((rows * rows).cast("double")).alias("rows_squared"),
    ).first()
    unknown = F.lit(None).cast("double")
    if total.groups < 2 or total.rows == total.groups:
        return groups.select(group, "rows", "mean", unknown.alias("reliability"), unknown.alias("adjusted_mean"))
    within = total.squares / (total.rows - total.groups)
    apart = groups.agg(F.sum(rows * (mean - total.mean) ** 2)).first()[0]
    between = max(0.0, (apart - (total.groups - 1) * within) / (total.rows - total.rows_squared / total.rows))
    reliability = F.lit(between) / (F.lit(between) + F.lit(within) / rows) if between else F.lit(0.0)
    return groups.withColumn("reliability", reliability).select(
        group, "rows", "mean", "reliability", (total.mean + F.col("reliability") * (mean - total.mean)).alias("adjusted_mean")
    )


def reliable_municipality_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean maths score per municipality, adjusted so that small towns don't lead by chance."""
    maths = F.col("NU_NOTA_MT")
    finite = maths.isNotNull() & ~F.isnan(maths) & (F.abs(maths) < float("inf"))
    scores = read_table(spark, data_dir, "candidates").where(F.col(CODE).isNotNull() & finite)
    return shrunken_means(scores, CODE, "NU_NOTA_MT").withColumnRenamed("mean", "mean_mt")


RELIABLE_MUNICIPALITY_MEANS_SQL = """
WITH c AS (SELECT CO_MUNICIPIO_PROVA AS code, NU_NOTA_MT AS x FROM candidates
           WHERE CO_MUNICIPIO_PROVA IS NOT NULL AND isfinite(NU_NOTA_MT)),
g AS (SELECT code, count(*) AS n, avg(x) AS m, var_pop(x) * count(*) AS ss FROM c GROUP BY 1),
t AS (SELECT sum(n) AS n_all, count(*) AS k, sum(n * m) / sum(n) AS mean, sum(ss) AS ss, sum(n * n) AS n2 FROM g),
v AS (SELECT t.*, ss / nullif(n_all - k, 0) AS s2, (SELECT sum(n * (m - t.mean) ^ 2) FROM g) AS apart FROM t),
b AS (SELECT *, CASE WHEN k > 1 THEN greatest(0, (apart - (k - 1) * s2) / (n_all - n2 / n_all)) END AS t2 FROM v),
r AS (SELECT g.*, b.mean, CASE WHEN t2 = 0 THEN 0 ELSE t2 / (t2 + s2 / n) END AS reliability FROM g, b)
SELECT code AS CO_MUNICIPIO_PROVA, n AS rows, m AS mean_mt, reliability, mean + reliability * (m - mean) AS adjusted_mean FROM r
"""
