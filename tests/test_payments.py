"""Fee and session jobs: files that arrive one by one, restarts, ties and hot keys. All events are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from compare import diff
from examflow.operators.intervals import peak_overlap, value_in_force
from examflow.plans import payments as jobs
from examflow.streaming import payments
from test_streaming import make_files, write_file

START = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)


def event(event_id: str, kind: str, day: float, arrives: float | None = None, registration: int = 1, site: int | None = None) -> dict:
    time = START + dt.timedelta(days=day)
    return {
        "event_id": event_id, "NU_INSCRICAO": registration, "event_type": kind, "event_time": time,
        "ingest_time": time if arrives is None else START + dt.timedelta(days=arrives), "CO_MUNICIPIO_PROVA": site,
        "TP_SEXO": None, "channel": "web", "requests": None, "contact": None, "note": None,
    }


def stored_feed(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW registration_events AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con


@pytest.mark.parametrize("job, sql", [
    (payments.unpaid_registrations, jobs.STREAM_UNPAID_REGISTRATIONS_SQL),
    (payments.time_to_payment, jobs.STREAM_TIME_TO_PAYMENT_SQL),
])
def test_each_new_file_brings_the_result_up_to_date(spark, scratch, job, sql):
    folder, root = f"{scratch}/feed", f"{scratch}/job"
    os.makedirs(folder)
    for index, rows in enumerate(make_files(seed=3)):
        for row in rows:  # spread the events over more registrations, so that some never pay
            row["NU_INSCRICAO"] += 100 * (int(row["event_id"][1:]) % 6)
        write_file(folder, index, rows)
        result = job(spark, folder, "*.parquet", root)
        assert diff(result, stored_feed(folder), sql) is None
    assert result.count() > 0
    assert diff(job(spark, folder, "*.parquet", root), stored_feed(folder), sql) is None  # nothing new


def test_alerts_are_raised_moved_and_withdrawn(spark, scratch):
    folder, root = f"{scratch}/feed", f"{scratch}/job"
    os.makedirs(folder)
    later = [(event(f"tick{day}", "updated", day, registration=9)) for day in range(20)]
    steps = [
        ([event("a", "created", 1), event("b", "created", 1, registration=2), later[4]], {}),  # the deadline is no alert yet
        ([dict(later[4], ingest_time=later[4]["ingest_time"] + dt.timedelta(microseconds=1))], {1: 1, 2: 1}),  # a copy moves the clock
        ([event("c", "fee_paid", 3, arrives=5)], {2: 1}),  # paid in time, told late
        ([event("d", "created", -0.5, arrives=6)], {1: -0.5, 2: 1}),  # created earlier than known: now paid too late
        ([event("e", "fee_waived", 4.5, arrives=7, registration=2)], {1: -0.5, 2: 1}),  # settled too late
        ([event("f", "fee_paid", 0, arrives=8, registration=2)], {1: -0.5}),  # paid before it was created
    ]
    for index, (rows, want) in enumerate(steps):
        write_file(folder, index, rows)
        alerts = payments.unpaid_registrations(spark, folder, "*.parquet", root).collect()
        created = {row.NU_INSCRICAO: row.created_at.replace(tzinfo=dt.timezone.utc) for row in alerts}
        assert created == {key: START + dt.timedelta(days=day) for key, day in want.items()}, index
    changes = spark.read.parquet(f"{root}/alerts").where("NU_INSCRICAO = 2").orderBy("batch_id").collect()
    assert [row.overdue for row in changes] == [True, True, False]  # raised once, then settled late, then withdrawn


def test_registrations_of_a_group_share_state_and_keep_their_own_alerts(spark, scratch, monkeypatch):
    monkeypatch.setattr(payments, "REGISTRATION_GROUPS", 2)
    folder, root = f"{scratch}/feed", f"{scratch}/job"
    os.makedirs(folder)
    created = [event(f"c{n}", "created", n % 7, arrives=6, registration=n) for n in range(60)]
    paid = [event(f"p{n}", "fee_paid", n % 5, arrives=8.5, registration=n) for n in range(0, 60, 2)]
    for index, rows in enumerate([created, paid]):
        write_file(folder, index, rows)
        alerts = payments.unpaid_registrations(spark, folder, "*.parquet", root)
        assert diff(alerts, stored_feed(folder), jobs.STREAM_UNPAID_REGISTRATIONS_SQL) is None
    assert alerts.count() > 20
    state = spark.read.format("statestore").option("stateVarName", "group").load(f"{root}/_checkpoints/alerts")
    assert state.count() == 2


def test_payments_match_in_either_order_of_arrival(spark, scratch):
    folder, root = f"{scratch}/feed", f"{scratch}/job"
    os.makedirs(folder)
    steps = [
        ([event("late", "fee_paid", 3), event("made", "created", 1, arrives=3)], "late"),
        ([event("early", "fee_paid", 2, arrives=4), event("same", "fee_paid", 2, arrives=4)], "early"),
        ([event("old", "fee_paid", 1.5, arrives=9)], "early"),  # more than a week late
        ([event("at once", "fee_paid", 1, arrives=8)], "at once"),  # exactly a week late
    ]
    for index, (rows, want) in enumerate(steps):
        write_file(folder, index, rows)
        result = payments.time_to_payment(spark, folder, "*.parquet", root).collect()
        assert [(row.event_id, row.payment_id) for row in result] == [("made", want)]


def test_value_in_force_for_a_hot_key_and_equal_times(spark):
    rnd = random.Random(2)
    base = dt.datetime(2020, 6, 1)
    rows = [
        (None if i % 50 == 0 else 1 if i % 3 else i % 40, base + dt.timedelta(hours=6 * rnd.randint(0, 60)), f"e{i:04d}",
         rnd.choice([None, None, i]))
        for i in range(2_000)
    ]
    df = spark.createDataFrame(rows, "k long, t timestamp, id string, v long")
    got = {row.id: row.in_force and row.in_force.v for row in value_in_force(df, "k", "t", "id", "v").collect()}
    set_by = {}
    for key, time, tie, value in rows:
        if value is not None:
            set_by.setdefault(key, []).append((time, tie, value))
    for key, time, tie, _ in rows:
        last = max((s for s in set_by.get(key, []) if s[0] <= time), default=None)
        assert got[tie] == (last and last[2]), tie
    assert len(got) == len(rows)


def test_peak_of_intervals_that_cross_days(spark):
    rnd = random.Random(5)
    base = dt.datetime(2020, 6, 1)
    rows = []
    for i in range(1_500):
        start = base + dt.timedelta(minutes=10 * rnd.randint(0, 1_000))
        rows.append((rnd.choice(["hot", "hot", "hot", "cold", None]), start, start + dt.timedelta(minutes=10 * rnd.randint(1, 500))))
    rows += [("one", base, base + dt.timedelta(days=9)), ("chain", base, base + dt.timedelta(days=2)),
             ("chain", base + dt.timedelta(days=2), base + dt.timedelta(days=5))]
    got = {row[0]: tuple(row[1:]) for row in peak_overlap(spark.createDataFrame(rows, "k string, a timestamp, b timestamp"), "k", "a", "b").collect()}
    for key in {row[0] for row in rows}:
        spans = [(a, b) for k, a, b in rows if k == key]
        moments = sorted({t for span in spans for t in span})
        open_at = [sum(a <= t < b for a, b in spans) for t in moments]
        first = open_at.index(max(open_at))
        until = next(t for t, n in zip(moments[first:], open_at[first:]) if n != open_at[first])
        assert got.pop(key) == (len(spans), max(open_at), moments[first], until), key
    assert not got
