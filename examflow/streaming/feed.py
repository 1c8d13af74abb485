"""Streaming jobs over the registration activity feed.

The feed is a folder receiving Parquet files of events
``(event_id, NU_INSCRICAO, event_type, event_time, ingest_time, ...)``.
Resent events carry the same ``event_id`` with a later ``ingest_time``; exact
repeats also occur. Every job keeps each event once and counts late events in
the window of their ``event_time``, however late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.sessions import merge_sessions, sessionize
from examflow.session import materialize
from examflow.streaming.sinks import merge_into_parts, read_parts, run_available
from examflow.tables import broadcast_if_small

EVENT_TYPES = ["created", "updated", "site_changed", "fee_paid", "fee_waived", "request_added", "cancelled"]
SESSION_GAP_MINUTES = 30
#: Parts of the tables with one or more rows per registration. A batch rewrites those that its registrations fall in.
REGISTRATION_PARTS = 32


def feed_source(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files of ``folder`` as they appear.

    A ``pattern`` with a wildcard selects files by name. Any other names one table,
    stored as a single file or as a folder of part files.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else spark.readStream
    if "*" in pattern:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
        return reader.schema(schema).option("pathGlobFilter", pattern).parquet(folder)
    table = f"{folder.rstrip('/')}/{pattern}"
    # As a glob, the path may be a file as well as a folder.
    return reader.schema(spark.read.parquet(table).schema).parquet(f"{table[:-1]}[{table[-1]}]")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


# --- first arrivals ---------------------------------------------------------------

#: Arrival order of copies of one event id: earliest ingest first, then the
#: event's own fields as a deterministic tie-break.
ARRIVAL_ORDER = [
    "ingest_time", "NU_INSCRICAO", "event_type", "event_time", "CO_MUNICIPIO_PROVA", "TP_SEXO", "channel",
    "requests", "note",
]

EVENT_COLUMNS = [
    "event_id", "NU_INSCRICAO", "event_type", "event_time", "ingest_time", "CO_MUNICIPIO_PROVA", "TP_SEXO",
    "channel", "requests",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event of a stored feed once, as its earliest copy."""
    order = F.struct(*[c for c in ARRIVAL_ORDER if c in events.columns])
    return events.groupBy("event_id").agg(F.min_by(F.struct(*events.columns), order).alias("e")).select("e.*")


def first_arrivals(events: DataFrame, *more: Column) -> DataFrame:
    """Streaming aggregate per event id: its earliest copy, the batches it was seen in, and ``more``.

    ``current_timestamp()`` is the micro-batch timestamp, recorded in the
    offset log and reused on replay, so ``first_seen == last_seen`` marks,
    deterministically, the ids first seen in the current batch. The state lives as long
    as the feed, so it holds each event once, in the columns that the jobs read.
    """
    in_order = [c for c in ARRIVAL_ORDER if c in EVENT_COLUMNS]
    return (
        events.withColumn("_batch_ts", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(F.struct(*in_order)).alias("e"),
            F.min("_batch_ts").alias("first_seen"),
            F.max("_batch_ts").alias("last_seen"),
            *more,
        )
    )


def run_feed(
    spark: SparkSession, folder: str, pattern: str, checkpoint: str, on_new_events, files_per_batch: int | None = None
) -> None:
    """Run the feed once over what is available, calling ``on_new_events(events, batch_id)``.

    ``events`` holds, for each event id first seen in the batch, its earliest
    copy. The feed arrives in ingest order, so later copies never win.
    Handlers write per-batch outputs with overwrite, keyed by ``batch_id``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_seen") == F.col("last_seen")).select("event_id", "e.*")
        on_new_events(fresh, batch_id)

    stream = first_arrivals(feed_source(spark, folder, pattern, files_per_batch))
    run_available(stream, "update", per_batch, checkpoint)


def _delta_writer(path: str, build):
    def write(events: DataFrame, batch_id: int) -> None:
        build(events).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def dedupe_feed(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each event once, from its earliest arrival, to an event log; return the log."""
    log = f"{root}/events"
    run_feed(spark, folder, pattern, f"{root}/_checkpoints/events", _delta_writer(log, lambda e: e), files_per_batch)
    return spark.read.parquet(log).drop("batch_id")


# --- windowed counts ---------------------------------------------------------------

def hourly_counts(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Distinct events and registrations per UTC hour of event time and event type.

    The counts are a stored table, split by week; a batch updates the weeks of its events.
    Registrations already counted in a window are kept beside it, so that none counts twice.
    """
    counts, counted = f"{root}/hourly", f"{root}/hourly_registrations"
    key = ["window_start", "window_end", "event_type"]
    week = F.floor(F.unix_date(utc_date("window_start")) / F.lit(7)).cast("int")

    def update(events: DataFrame, batch_id: int) -> None:
        w = F.window("event_time", "1 hour")
        per_registration = materialize(
            events.groupBy(w.alias("w"), "event_type", "NU_INSCRICAO").agg(F.count(F.lit(1)).alias("events")).select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "NU_INSCRICAO", "events"
            ),
            "hourly-batch",
        )
        new = per_registration.where(F.col("NU_INSCRICAO").isNotNull()).select(*key, "NU_INSCRICAO", week.alias("week"))
        if batch_id > 0:
            weeks = [row.week for row in new.select("week").distinct().collect()]
            earlier = spark.read.parquet(counted).where((F.col("batch_id") < batch_id) & F.col("week").isin(weeks))
            new = new.join(earlier, [*key, "NU_INSCRICAO"], "left_anti")
        # Sorted by week, so that later batches skip the row groups of other weeks.
        new.sortWithinPartitions("week").write.mode("overwrite").parquet(f"{counted}/batch_id={batch_id}")
        written = spark.read.parquet(f"{counted}/batch_id={batch_id}")
        added = written.select(*key, F.lit(0).alias("events"), F.lit(1).alias("registrations"))
        changes = per_registration.select(*key, "events", F.lit(0).alias("registrations")).unionByName(added)
        merge_into_parts(sums(changes), week, sums, counts, batch_id)

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("events", "registrations")])

    run_feed(spark, folder, pattern, f"{root}/_checkpoints/hourly", update, files_per_batch)
    return read_parts(spark, counts)


def daily_type_counts(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Distinct events per UTC day, one column per event type plus the total."""
    log = f"{root}/daily"
    t = F.col("event_type")

    def build(events: DataFrame) -> DataFrame:
        return events.groupBy(utc_date("event_time").alias("event_date")).agg(
            *[F.count_if(t == name).alias(name) for name in EVENT_TYPES], F.count(F.lit(1)).alias("total")
        )

    run_feed(spark, folder, pattern, f"{root}/_checkpoints/daily", _delta_writer(log, build), files_per_batch)
    return spark.read.parquet(log).groupBy("event_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in [*EVENT_TYPES, "total"]]
    )


def accommodation_counts(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Events and registrations naming each requested accommodation kind."""
    log = f"{root}/requests"

    def build(events: DataFrame) -> DataFrame:
        kinds = events.select("NU_INSCRICAO", F.explode(F.array_distinct("requests")).alias("request"))
        return kinds.where(F.col("request").isNotNull()).groupBy("request", "NU_INSCRICAO").agg(
            F.count(F.lit(1)).alias("events")
        )

    run_feed(spark, folder, pattern, f"{root}/_checkpoints/requests", _delta_writer(log, build), files_per_batch)
    return spark.read.parquet(log).groupBy("request").agg(
        F.sum("events").cast("bigint").alias("events"), F.count_distinct("NU_INSCRICAO").alias("registrations")
    )


def lateness_partials(events: DataFrame) -> DataFrame:
    lag = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > 3_600_000_000).alias("late_1h"),
        F.count_if(lag > 86_400_000_000).alias("late_1d"),
        F.max(lag).alias("max_lag"),
    )


def lateness_by_day(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per UTC day of event time: events, late over 1 hour / 1 day, largest lag in whole seconds."""
    log = f"{root}/lateness"
    run_feed(spark, folder, pattern, f"{root}/_checkpoints/lateness", _delta_writer(log, lateness_partials), files_per_batch)
    return spark.read.parquet(log).groupBy("event_date").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("late_1h").cast("bigint").alias("late_1h"),
        F.sum("late_1d").cast("bigint").alias("late_1d"),
        F.floor(F.max("max_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


# --- per-registration state ----------------------------------------------------------

def registration_part() -> Column:
    """The part that a registration's rows are stored in."""
    return F.pmod(F.xxhash64("NU_INSCRICAO"), F.lit(REGISTRATION_PARTS)).cast("int")


def _state_partials(events: DataFrame) -> DataFrame:
    order = F.struct("event_time", "event_id")
    return events.groupBy("NU_INSCRICAO").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event_time"),
        F.max_by(F.struct(order.alias("o"), F.col("event_type").alias("v")), order).alias("last_type"),
        F.max_by(F.struct(order.alias("o"), F.col("CO_MUNICIPIO_PROVA").alias("v")),
                 F.when(F.col("CO_MUNICIPIO_PROVA").isNotNull(), order)).alias("last_site"),
        F.max_by(F.struct(order.alias("o"), F.col("TP_SEXO").alias("v")),
                 F.when(F.col("TP_SEXO").isNotNull(), order)).alias("last_sex"),
        F.max(F.col("event_type").isin("fee_paid", "fee_waived")).alias("fee_settled"),
        F.array_distinct(F.array_compact(F.flatten(F.collect_set(F.coalesce("requests", F.array()))))).alias("requests"),
    )


def merge_state_partials(partials: DataFrame) -> DataFrame:
    """Combine per-batch registration partials; later events win by (event_time, event_id)."""
    return partials.groupBy("NU_INSCRICAO").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.min("first_event").alias("first_event"),
        F.max("last_event_time").alias("last_event_time"),
        *[F.max_by(c, F.col(c)["o"]).alias(c) for c in ("last_type", "last_site", "last_sex")],
        F.coalesce(F.max("fee_settled"), F.lit(False)).alias("fee_settled"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("requests")))).alias("requests"),
    )


def registration_state(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """One current-state row per registration, upserted as events arrive.

    The state is a stored table keyed by registration. Each batch merges its events
    into the parts of it that they touch, with ``max_by`` on (event_time, event_id), so a late event older than the
    stored state never overwrites newer values, whatever the arrival order.
    """
    table = f"{root}/state"

    def update(events: DataFrame, batch_id: int) -> None:
        merge_into_parts(_state_partials(events), registration_part(), merge_state_partials, table, batch_id)

    run_feed(spark, folder, pattern, f"{root}/_checkpoints/state", update, files_per_batch)
    last = {"last_type": "last_event_type", "last_site": "site", "last_sex": "sex"}
    return read_parts(spark, table).select(
        "NU_INSCRICAO", "events", "first_event", "last_event_time",
        *[F.col(f"{c}.v").alias(name) for c, name in last.items()], "fee_settled", "requests",
    )


def orphan_events(
    spark: SparkSession, folder: str, pattern: str, known_ids: DataFrame, root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Feed registrations with no exam record, with their activity.

    Each batch is reduced to one stored row per registration. The candidates table is
    then probed only for these (a semi-join over one pruned column).
    """
    log = f"{root}/orphans"
    ids = known_ids.where(F.col("NU_INSCRICAO").isNotNull()).select("NU_INSCRICAO")

    def build(events: DataFrame) -> DataFrame:
        active = materialize(events.groupBy("NU_INSCRICAO").agg(
            F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
            F.collect_set("event_type").alias("types"),
        ), "active-registrations")
        matched = ids.join(broadcast_if_small(active.select("NU_INSCRICAO")), "NU_INSCRICAO", "left_semi").distinct()
        return active.join(matched, "NU_INSCRICAO", "left_anti")

    run_feed(spark, folder, pattern, f"{root}/_checkpoints/orphans", _delta_writer(log, build), files_per_batch)
    return spark.read.parquet(log).groupBy("NU_INSCRICAO").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.min("first_event").alias("first_event"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("types"),
    )


# --- sessions -----------------------------------------------------------------------

def activity_sessions(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain activity sessions as events arrive.

    The sessions are a stored table keyed by registration. Each batch merges the sessions
    of its own events into the parts that they touch, so a late event that extends,
    joins or opens sessions is handled without reading earlier events again.
    """
    table = f"{root}/sessions"

    def update(events: DataFrame, batch_id: int) -> None:
        sessions = sessionize(events, "NU_INSCRICAO", "event_time", SESSION_GAP_MINUTES)
        merge_into_parts(sessions, registration_part(), lambda rows: merge_sessions(rows, "NU_INSCRICAO"), table, batch_id)

    run_feed(spark, folder, pattern, f"{root}/_checkpoints/sessions", update, files_per_batch)
    return read_parts(spark, table)
