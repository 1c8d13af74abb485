"""How many seats each exam site needs at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.streaming.feed import utc_date


def daily_seats(events: DataFrame) -> DataFrame:
    """Registrations seated per UTC day and exam municipality, from distinct events.

    A registration sits where its last event naming a site put it, until it is cancelled.
    Only changes are counted: each day a registration leaves one site and enters another, and
    a running total per site gives its seats. No window holds more than one row per day.
    """
    site = "CO_MUNICIPIO_PROVA"
    cancelled = F.col("event_type") == "cancelled"
    deciding = events.where(cancelled | F.col(site).isNotNull())
    last_of_day = deciding.groupBy("NU_INSCRICAO", utc_date("event_time").alias("day")).agg(
        F.max_by(F.when(~cancelled, F.col(site)), F.struct("event_time", "event_id")).alias("site")
    )
    before = F.lag("site").over(Window.partitionBy("NU_INSCRICAO").orderBy("day"))
    moves = last_of_day.withColumn("before", before).where(~F.col("site").eqNullSafe(F.col("before")))
    changes = (
        moves.select("day", F.inline(F.array(
            F.struct(F.col("site").alias(site), F.lit(1).alias("change")),
            F.struct(F.col("before").alias(site), F.lit(-1).alias("change")),
        )))
        .where(F.col(site).isNotNull())
        .groupBy(site, "day")
        .agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy(site).orderBy("day")
    totals = changes.select(
        site, "day", F.sum("change").over(by_day).alias("seats"), F.lead("day").over(by_day).alias("next_day")
    ).where(F.col("seats") > 0)
    # The latest total of a site holds up to the last day of the period.
    last_day = F.lit(events.agg(F.max(utc_date("event_time"))).first()[0]).cast("date")
    until = F.coalesce(F.date_sub("next_day", 1), last_day)
    return totals.select(F.explode(F.sequence("day", until)).alias("seat_date"), site, "seats")
