"""Sessionization with one hot key spread over many partitions, against a brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from examflow.operators.sessions import sessionize


def brute_force(rows, gap):
    out = Counter()
    by_key = {}
    for key, t, eid, ty in rows:
        by_key.setdefault(key, []).append((t, eid, ty))
    for key, evs in by_key.items():
        evs.sort()
        start, last, n, types = evs[0][0], evs[0][0], 1, {evs[0][2]}
        for t, _, ty in evs[1:]:
            if t - last >= gap:
                out[(key, start, last + gap, n, tuple(sorted(types)))] += 1
                start, n, types = t, 0, set()
            last, n = t, n + 1
            types.add(ty)
        out[(key, start, last + gap, n, tuple(sorted(types)))] += 1
    return out


def test_hot_key_sessions_match_brute_force(spark):
    # Made-up events: key 1 holds most rows; gaps straddle the 30-minute limit.
    rnd = random.Random(11)
    base = dt.datetime(2020, 6, 1)
    rows, t = [], base
    for i in range(3000):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 120]))
        rows.append((1, t, f"h{i}", rnd.choice(["created", "updated", "fee_paid"])))
    for key in range(2, 40):
        for i in range(rnd.randint(1, 20)):
            rows.append((key, base + dt.timedelta(minutes=rnd.randint(0, 3000)), f"k{key}-{i}", "updated"))
    df = spark.createDataFrame(rows, "NU_INSCRICAO long, event_time timestamp, event_id string, event_type string")
    got = Counter(
        (r.NU_INSCRICAO, r.session_start, r.session_end, r.events, tuple(r.types))
        for r in sessionize(df, "NU_INSCRICAO", "event_time", 30).collect()
    )
    assert got == brute_force(rows, dt.timedelta(minutes=30))
