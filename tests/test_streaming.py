"""Feed jobs over several files and micro-batches, resumed from their checkpoint.

The feed rows are made up for the test. They include resent events (same id
and content, later arrival), exact repeats, events arriving days late, an id
reused by a different event in a later file, NULL and repeated requests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from examflow.streaming import feed
from examflow.streaming.landing import landing_summary_stream

UTC = dt.timezone.utc
TYPES = feed.EVENT_TYPES
KINDS = ["braille", "large_print", "social_name", "extra_time"]
SCHEMA = pa.schema([
    ("event_id", pa.string()), ("NU_INSCRICAO", pa.int64()), ("event_type", pa.string()),
    ("event_time", pa.timestamp("us", tz="UTC")), ("ingest_time", pa.timestamp("us", tz="UTC")),
    ("CO_MUNICIPIO_PROVA", pa.int64()), ("TP_SEXO", pa.string()), ("channel", pa.string()),
    ("requests", pa.list_(pa.string())),
    ("contact", pa.struct([("email_domain", pa.string()), ("phone_area", pa.int32())])),
    ("note", pa.string()),
])


def make_files(n_files: int = 4, per_file: int = 120, seed: int = 7) -> list[list[dict]]:
    rnd = random.Random(seed)
    start = dt.datetime(2020, 6, 1, tzinfo=UTC)
    files, sent, counter = [], [], 0
    for f in range(n_files):
        rows = []
        base_ingest = start + dt.timedelta(days=2 * f)
        for i in range(per_file):
            counter += 1
            ingest = base_ingest + dt.timedelta(minutes=5 * i, microseconds=counter)
            lag = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 3])) + dt.timedelta(minutes=rnd.randint(0, 90))
            etype = rnd.choice(TYPES)
            req = None
            if etype == "request_added":
                req = rnd.choice([[rnd.choice(KINDS)], [KINDS[0], KINDS[0]], [KINDS[1], None], []])
            row = {
                "event_id": f"e{counter:05d}", "NU_INSCRICAO": 200000000000 + rnd.randint(1, 25),
                "event_type": etype, "event_time": ingest - lag, "ingest_time": ingest,
                "CO_MUNICIPIO_PROVA": rnd.choice([None, 1100015, 2100055]) if etype in ("created", "site_changed") else None,
                "TP_SEXO": rnd.choice([None, "M", "F", "f"]) if etype in ("created", "updated") else None,
                "channel": rnd.choice(["web", "app"]), "requests": req, "contact": None, "note": None,
            }
            rows.append(row)
            if rnd.random() < 0.05:
                rows.append(dict(row))  # exact repeat
        if sent:
            for old in rnd.sample(sent, 8):  # resends of earlier events, arriving later
                rows.append(dict(old, ingest_time=base_ingest + dt.timedelta(hours=1)))
            reused = dict(rnd.choice(sent))  # an old id reused by a different event
            reused.update(event_type="cancelled", NU_INSCRICAO=200000000099, ingest_time=base_ingest + dt.timedelta(hours=2))
            rows.append(reused)
        sent.extend(r for r in rows if r["event_id"] not in {s["event_id"] for s in sent})
        files.append(rows)
    return files


def write_file(folder: str, index: int, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), os.path.join(folder, f"feed-{index:03d}.parquet"))


def first_arrivals(rows: list[dict]) -> pd.DataFrame:
    df = pd.DataFrame(rows)
    return df.sort_values(["ingest_time", "event_time"], kind="stable").groupby("event_id", as_index=False).head(1)


def naive(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_convert(None) if ts.tzinfo is not None else ts


def expected(rows: list[dict], known: set[int]) -> dict:
    ev = first_arrivals(rows)
    out = {"dedupe": Counter((r.event_id, r.NU_INSCRICAO, r.event_type, naive(r.ingest_time)) for r in ev.itertuples())}
    hourly = defaultdict(lambda: [0, set()])
    daily = defaultdict(Counter)
    reqs = defaultdict(lambda: [0, set()])
    late = defaultdict(lambda: [0, 0, 0, 0])
    for r in ev.itertuples():
        h = naive(r.event_time).floor("h")
        hourly[(h, r.event_type)][0] += 1
        hourly[(h, r.event_type)][1].add(r.NU_INSCRICAO)
        day = naive(r.event_time).date()
        daily[day][r.event_type] += 1
        daily[day]["total"] += 1
        for k in set(x for x in (r.requests if r.requests is not None else []) if x is not None):
            reqs[k][0] += 1
            reqs[k][1].add(r.NU_INSCRICAO)
        lag = int((pd.Timestamp(r.ingest_time) - pd.Timestamp(r.event_time)) / pd.Timedelta(microseconds=1))
        acc = late[day]
        acc[0] += 1
        acc[1] += lag > 3_600_000_000
        acc[2] += lag > 86_400_000_000
        acc[3] = max(acc[3], lag // 1_000_000)
    out["hourly"] = {k: (v[0], len(v[1])) for k, v in hourly.items()}
    out["daily"] = {d: tuple(c[t] for t in [*TYPES, "total"]) for d, c in daily.items()}
    out["requests"] = {k: (v[0], len(v[1])) for k, v in reqs.items()}
    out["late"] = {d: tuple(v) for d, v in late.items()}
    state, sessions, orphans = {}, Counter(), {}
    for reg, g in ev.groupby("NU_INSCRICAO"):
        g = g.sort_values(["event_time", "event_id"])
        site = g[g.CO_MUNICIPIO_PROVA.notna()]
        sex = g[g.TP_SEXO.notna()]
        requests = sorted({x for lst in g.requests if lst is not None for x in lst if x is not None})
        state[reg] = (len(g), naive(g.event_time.min()), naive(g.event_time.max()), g.event_type.iloc[-1],
                      int(site.CO_MUNICIPIO_PROVA.iloc[-1]) if len(site) else None,
                      sex.TP_SEXO.iloc[-1] if len(sex) else None,
                      bool(g.event_type.isin(["fee_paid", "fee_waived"]).any()), tuple(requests))
        times = list(g.event_time)
        types = list(g.event_type)
        cur = [times[0], times[0], 1, {types[0]}]
        for t, ty in zip(times[1:], types[1:]):
            if t - cur[1] >= pd.Timedelta(minutes=30):
                sessions[(reg, naive(cur[0]), naive(cur[1]) + pd.Timedelta(minutes=30), cur[2], tuple(sorted(cur[3])))] += 1
                cur = [t, t, 1, {ty}]
            else:
                cur[1], cur[2] = t, cur[2] + 1
                cur[3].add(ty)
        sessions[(reg, naive(cur[0]), naive(cur[1]) + pd.Timedelta(minutes=30), cur[2], tuple(sorted(cur[3])))] += 1
        if reg not in known:
            orphans[reg] = (len(g), naive(g.event_time.min()), tuple(sorted(set(g.event_type))))
    out["state"], out["sessions"], out["orphans"] = state, sessions, orphans
    return out


def actual(spark, folder: str, root: str, known_df) -> dict:
    kw = {"files_per_batch": 1}
    out = {}
    d = feed.dedupe_feed(spark, folder, "*.parquet", f"{root}/dedupe", **kw)
    out["dedupe"] = Counter((r.event_id, r.NU_INSCRICAO, r.event_type, naive(r.ingest_time)) for r in d.collect())
    out["hourly"] = {(naive(r.window_start), r.event_type): (r.events, r.registrations)
                     for r in feed.hourly_counts(spark, folder, "*.parquet", f"{root}/hourly", **kw).collect()}
    out["daily"] = {r.event_date: tuple(r[t] for t in [*TYPES, "total"])
                    for r in feed.daily_type_counts(spark, folder, "*.parquet", f"{root}/daily", **kw).collect()}
    out["requests"] = {r.request: (r.events, r.registrations)
                       for r in feed.accommodation_counts(spark, folder, "*.parquet", f"{root}/requests", **kw).collect()}
    out["late"] = {r.event_date: (r.events, r.late_1h, r.late_1d, r.max_lag_seconds)
                   for r in feed.lateness_by_day(spark, folder, "*.parquet", f"{root}/late", **kw).collect()}
    out["state"] = {r.NU_INSCRICAO: (r.events, naive(r.first_event), naive(r.last_event_time), r.last_event_type, r.site,
                                     r.sex, r.fee_settled, tuple(r.requests))
                    for r in feed.registration_state(spark, folder, "*.parquet", f"{root}/state", **kw).collect()}
    out["sessions"] = Counter((r.NU_INSCRICAO, naive(r.session_start), naive(r.session_end), r.events, tuple(r.types))
                              for r in feed.activity_sessions(spark, folder, "*.parquet", f"{root}/sessions", **kw).collect())
    out["orphans"] = {r.NU_INSCRICAO: (r.events, naive(r.first_event), tuple(r.types))
                      for r in feed.orphan_events(spark, folder, "*.parquet", known_df, f"{root}/orphans", **kw).collect()}
    return out


@pytest.fixture(scope="module")
def feed_files():
    return make_files()


def test_feed_jobs_resume_and_match_brute_force(spark, feed_files, scratch):
    folder, root = f"{scratch}/feed", f"{scratch}/jobs"
    os.makedirs(folder)
    known = {200000000000 + i for i in range(1, 20)}
    known_df = spark.createDataFrame([(k,) for k in sorted(known)], "NU_INSCRICAO bigint")
    for i in (0, 1):
        write_file(folder, i, feed_files[i])
    first = actual(spark, folder, root, known_df)
    want = expected(feed_files[0] + feed_files[1], known)
    for key in want:
        assert first[key] == want[key], key
    for i in (2, 3):
        write_file(folder, i, feed_files[i])
    second = actual(spark, folder, root, known_df)
    want = expected([r for f in feed_files for r in f], known)
    for key in want:
        assert second[key] == want[key], key


def test_rerun_without_new_files_changes_nothing(spark, feed_files, scratch):
    folder, root = f"{scratch}/feed", f"{scratch}/jobs"
    os.makedirs(folder)
    write_file(folder, 0, feed_files[0])
    once = feed.registration_state(spark, folder, "*.parquet", root)
    snapshot = sorted(map(tuple, once.collect()), key=repr)
    again = feed.registration_state(spark, folder, "*.parquet", root)
    assert sorted(map(tuple, again.collect()), key=repr) == snapshot


def test_landing_summary_stream_matches_batch_summary(spark, scratch):
    from examflow.operators.summaries import group_summary
    from examflow.sources.landing import parse_landing

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = spark.read.parquet(os.path.join(data, "landing_lines.parquet"))
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    table = pq.read_table(os.path.join(data, "landing_lines.parquet"))
    for i, name in enumerate(sorted(set(table.column("file_name").to_pylist()))):  # one stream file per landed file
        part = table.filter(pc.equal(table.column("file_name"), name))
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
    got = landing_summary_stream(spark, folder, "*.parquet", f"{scratch}/run", files_per_batch=2)
    want = group_summary(parse_landing(lines), "NO_MUNICIPIO_PROVA")

    def rows(df):
        return sorted((r[0], r[1], r[2], *[None if v is None else round(v, 9) for v in r[3:]]) for r in df.collect())

    assert rows(got) == rows(want.select(*got.columns))


def test_landing_summary_waits_for_headers_that_arrive_last(spark, scratch):
    from examflow.operators.summaries import group_summary
    from examflow.sources.landing import parse_landing

    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "landing_lines.parquet"))
    folder = f"{scratch}/split"
    os.makedirs(folder)
    is_header = pc.equal(table.column("line_no"), 1)
    odd_line = pc.equal(pc.bit_wise_and(table.column("line_no"), 1), 1)
    data = pc.invert(is_header)
    for i, rows in enumerate([pc.and_(data, odd_line), pc.and_(data, pc.invert(odd_line)), is_header]):
        pq.write_table(table.filter(rows), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    got = landing_summary_stream(spark, folder, "*.parquet", f"{scratch}/split-run", files_per_batch=1)
    want = group_summary(parse_landing(spark.read.parquet(folder)), "NO_MUNICIPIO_PROVA").select(*got.columns)
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in got.dtypes]
    assert got.count() == want.count() > 0
    assert got.select(*rounded).exceptAll(want.select(*rounded)).count() == 0


@pytest.mark.parametrize("name", [
    "stream_event_dedupe", "stream_registrations_hourly", "stream_latest_registration_state", "stream_late_event_report",
    "stream_activity_sessions", "stream_daily_event_types", "stream_accommodation_requests", "stream_orphan_events",
    "stream_landing_summary",
])
def test_streams_read_tables_stored_as_folders(spark, scratch, name):
    from examflow.plans import feed as jobs

    single = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("registration_events", "landing_lines", "candidates"):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one, parts = (getattr(jobs, name)(spark, folder) for folder in (single, scratch))
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in one.dtypes]
    assert one.count() == parts.count() > 0
    assert one.select(*rounded).exceptAll(parts.select(*rounded)).count() == 0
