"""Streams that follow the fee of each registration: overdue payments and the time to payment.

Both jobs run in two steps with a checkpoint each. The first keeps every event of the
feed once in a log; the second reads that log as a stream of its own. If the first step
writes a part of the log again after a failure, the second may read it twice, so it only
keeps what a repeated event does not change: earliest times and best matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from examflow.session import materialize
from examflow.streaming.feed import dedupe_feed, feed_source, first_arrivals
from examflow.streaming.sinks import run_available

DAYS_TO_PAY = 3
FEE_EVENTS = ["fee_paid", "fee_waived"]
#: Events that arrive later than this are too old to tell how long a payment took.
LATEST_ARRIVAL_HOURS = 168
LONGEST_WAIT_HOURS = 720

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_source(spark: SparkSession, log: str) -> DataFrame:
    """Stream the parts of a log that another stream writes batch by batch."""
    schema = spark.read.parquet(log).drop("batch_id").schema
    return spark.readStream.schema(schema).parquet(f"{log}/batch_id=*")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Stateful processors need the RocksDB state store; the session's own choice returns afterwards."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


# --- overdue payments ---------------------------------------------------------------

_MICROS_TO_PAY = DAYS_TO_PAY * 86_400_000_000
#: Groups that registrations are kept in, and what stands for a missing time there.
REGISTRATION_GROUPS, _NEVER = 1 << 14, np.iinfo(np.int64).min
_ALERT = "NU_INSCRICAO long, created long, settled long, overdue boolean"


class PaymentDeadline(StatefulProcessor):
    """Per registration: its earliest creation and fee event, and whether an alert stands.

    Each call to the state costs far more than the comparison of a few times, so registrations
    are kept in groups, with one value and at most one timer for each group. Times are
    microseconds. A deadline that the feed's clock has passed raises its alert at once; for
    later ones, the timer goes off when the clock has reached the first. The clock counts
    milliseconds, so the timer is set a little early, and readers compare the exact times. A
    row comes out only when an alert is raised, changes or is withdrawn.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", "packed binary")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        if key[0] is None:
            return
        times, touched, now = self._load(), {}, 0
        for row in rows:
            number, now = row.NU_INSCRICAO, max(now, row.now or 0)
            created, settled, alert = times.get(number, (None, None, False))
            touched.setdefault(number, (created, settled, alert))
            created = min((t for t in (created, row.created) if t is not None), default=None)
            settled = min((t for t in (settled, row.settled) if t is not None), default=None)
            times[number] = created, settled, alert
        watermark, changed = timerValues.getCurrentWatermarkInMs(), False
        for number, (*before, alert) in touched.items():
            created, settled, _ = times[number]
            if [created, settled] == before:
                continue
            due = created is not None and (created + _MICROS_TO_PAY < now or self._timer(created) < watermark)
            overdue, changed = due and self._unpaid(created, settled), True
            times[number] = created, settled, overdue
            if overdue or alert:
                yield Row(NU_INSCRICAO=number, created=created, settled=settled, overdue=overdue)
        if changed:
            self._store(times)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        times = self._load()
        reached = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs())
        for number, (created, settled, alert) in times.items():
            if self._pending(created, settled, alert) and self._timer(created) <= reached:
                times[number] = created, settled, True
                yield Row(NU_INSCRICAO=number, created=created, settled=settled, overdue=True)
        self._store(times)

    def close(self) -> None:
        pass

    def _load(self) -> dict[int, tuple[int | None, int | None, bool]]:
        stored = self.group.get()
        rows = np.frombuffer(stored[0], np.int64).reshape(-1, 4).tolist() if stored else []
        return {n: (None if c == _NEVER else c, None if s == _NEVER else s, bool(alert)) for n, c, s, alert in rows}

    def _store(self, times: dict[int, tuple[int | None, int | None, bool]]) -> None:
        """Keep the times, and set the timer to the first deadline that is still to come."""
        rows = [(n, _NEVER if c is None else c, _NEVER if s is None else s, alert) for n, (c, s, alert) in times.items()]
        self.group.update((np.array(rows, np.int64).tobytes(),))
        first = min((self._timer(created) for created, *rest in times.values() if self._pending(created, *rest)), default=None)
        timers = list(self.handle.listTimers())
        for timer in timers:
            if timer != first:
                self.handle.deleteTimer(timer)
        if first is not None and first not in timers:
            self.handle.registerTimer(first)

    @staticmethod
    def _timer(created: int) -> int:
        return (created + _MICROS_TO_PAY) // 1000 - 2

    @staticmethod
    def _unpaid(created: int, settled: int | None) -> bool:
        return settled is None or settled > created + _MICROS_TO_PAY

    @classmethod
    def _pending(cls, created: int | None, settled: int | None, alert: bool) -> bool:
        return created is not None and not alert and cls._unpaid(created, settled)


def log_fee_times(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> str:
    """Log the earliest creation and fee event of each registration in every batch, with the feed's clock.

    The clock is the latest arrival of any row so far, copies included. One row without a
    registration carries it, for a batch may bring no new event.
    """
    log = f"{root}/fee_times"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "fee-times-batch")
        clock = batch.agg(F.max("last_arrival")).first()[0]
        if batch_id > 0:
            earlier = spark.read.parquet(log).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
            clock = max(t for t in (clock, earlier) if t is not None)
        time, kind = F.unix_micros("event_time"), F.col("event_type")
        fresh = batch.where(F.col("first_seen") == F.col("last_seen")).select("e.*")
        times = fresh.where(kind.isin("created", *FEE_EVENTS)).groupBy("NU_INSCRICAO").agg(
            F.min(F.when(kind == "created", time)).alias("created"),
            F.min(F.when(kind.isin(FEE_EVENTS), time)).alias("settled"),
        )
        tick = spark.createDataFrame([(None, None, None)], times.schema)
        rows = times.unionByName(tick).withColumn("clock", F.lit(clock).cast("timestamp"))
        rows.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    arrivals = first_arrivals(feed_source(spark, folder, pattern, files_per_batch), F.max("ingest_time").alias("last_arrival"))
    run_available(arrivals, "update", write, f"{root}/_checkpoints/fee_times")
    return log


def unpaid_registrations(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Registrations whose fee was not settled within DAYS_TO_PAY days of their creation.

    An alert is raised once the feed's clock passes the deadline. Events count by the time
    they happened: a payment made in time that arrives late withdraws the alert, and an
    earlier creation moves the deadline.
    """
    log, alerts = log_fee_times(spark, folder, pattern, root, files_per_batch), f"{root}/alerts"

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    # Rows of equal clock time must not count as late, hence the delay.
    group = F.when(F.col("NU_INSCRICAO").isNotNull(), F.pmod(F.xxhash64("NU_INSCRICAO"), F.lit(REGISTRATION_GROUPS)))
    clocked = log_source(spark, log).withColumns({"group": group, "now": F.unix_micros("clock")})
    clocked = clocked.withWatermark("clock", "1 millisecond")
    with rocksdb_state(spark):
        changes = clocked.groupBy("group").transformWithState(PaymentDeadline(), _ALERT, "Update", "EventTime")
        run_available(changes, "update", write, f"{root}/_checkpoints/alerts")
    latest = spark.read.parquet(alerts).groupBy("NU_INSCRICAO").agg(
        F.max_by(F.struct("created", "settled", "overdue"), "batch_id").alias("a")
    )
    clock = spark.read.parquet(log).agg(F.max(F.unix_micros("clock"))).first()[0]
    deadline = F.col("a.created") + _MICROS_TO_PAY
    return latest.where(F.col("a.overdue") & (deadline < F.lit(clock))).select(
        "NU_INSCRICAO", F.timestamp_micros("a.created").alias("created_at"),
        F.timestamp_micros(deadline).alias("deadline"), F.timestamp_micros("a.settled").alias("settled_at"),
    )


# --- time to payment ------------------------------------------------------------------

def time_to_payment(
    spark: SparkSession, folder: str, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Each creation with its first payment within LONGEST_WAIT_HOURS, whichever arrives first.

    Creations and payments wait for each other in the state of a stream-stream join. An
    event leaves it once nothing that may still arrive can match. A better match that
    arrives later is one more pair, and readers take the best pair of each creation.
    """
    dedupe_feed(spark, folder, pattern, root, files_per_batch)
    pairs = f"{root}/payment_pairs"
    lag = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    # An event on the very edge of the allowed lateness still counts, hence the extra second.
    delay = f"{LATEST_ARRIVAL_HOURS * 3600 + 1} seconds"

    def side(kind: str, event_id: str, time: str) -> DataFrame:
        events = log_source(spark, f"{root}/events").where(
            (F.col("event_type") == kind) & (lag <= LATEST_ARRIVAL_HOURS * 3_600_000_000)
        )
        columns = [F.col("event_id").alias(event_id), F.col("event_time").alias(time)]
        return events.select(F.col("NU_INSCRICAO").alias(f"{kind}_by"), *columns).withWatermark(time, delay)

    def write(matches: DataFrame, batch_id: int) -> None:
        matches.write.mode("overwrite").parquet(f"{pairs}/batch_id={batch_id}")

    created, paid = side("created", "event_id", "created_at"), side("fee_paid", "payment_id", "paid_at")
    in_time = F.expr(f"paid_at >= created_at AND paid_at <= created_at + INTERVAL {LONGEST_WAIT_HOURS} HOURS")
    matches = created.join(paid, (F.col("created_by") == F.col("fee_paid_by")) & in_time)
    run_available(matches, "append", write, f"{root}/_checkpoints/payment_pairs")
    best = spark.read.parquet(pairs).groupBy("event_id").agg(
        F.min(F.struct("paid_at", "payment_id", "created_at", "created_by")).alias("m")
    )
    wait = F.floor((F.unix_micros("m.paid_at") - F.unix_micros("m.created_at")) / F.lit(1_000_000)).cast("bigint")
    return best.select(
        "event_id", F.col("m.created_by").alias("NU_INSCRICAO"), "m.payment_id", "m.created_at", "m.paid_at",
        wait.alias("wait_seconds"),
    )
