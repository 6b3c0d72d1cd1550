"""Delivery log: current version per path, late arrivals and the hourly replay,
each checked against a brute-force Python version on made-up listings."""

from __future__ import annotations

import datetime as dt
import random

from feedwright.sources import deliveries as DEL

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)


def _listing(seed=7, n=60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        path = f"p{rnd.randrange(5)}"
        mod = T0 + dt.timedelta(minutes=rnd.randrange(0, 3000))
        land = mod + dt.timedelta(minutes=rnd.choice([3, 5, 20, 2000, 4000]))
        rows.append((1000 + i, "supplier_a", path, mod, land))
    rows.append(rows[3])                       # a listing repeated whole
    rows.append((2000, "supplier_a", "p0", rows[0][3], rows[0][4]))   # tie on modified_at
    rows.append((2001, "supplier_b", "q", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=3)))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "delivery_id long, source string, path string, "
                                       "modified_at timestamp, landed_at timestamp")


def _current(rows, as_of=None):
    best = {}
    for d in {r[0]: r for r in rows}.values():
        if as_of is not None and d[4] > as_of:
            continue
        k = (d[1], d[2])
        if k not in best or (d[3], d[0]) > (best[k][3], best[k][0]):
            best[k] = d
    return {k: v[0] for k, v in best.items()}


def test_current_deliveries(spark):
    rows = _listing()
    got = {(r["source"], r["path"]): r["delivery_id"]
           for r in DEL.current_deliveries(_df(spark, rows)).collect()}
    assert got == _current(rows)
    versions = {(r[0], r[1]): r["versions"] for r in DEL.current_deliveries(_df(spark, rows)).collect()}
    assert versions[("supplier_a", "p0")] == len({r[0] for r in rows if r[2] == "p0"})


def test_late_deliveries_brute_force(spark):
    rows = _listing()
    uniq = list({r[0]: r for r in rows}.values())
    expected = {}
    for d in uniq:
        later = [e for e in uniq if e[2] == d[2] and e[1] == d[1] and (e[3], e[0]) > (d[3], d[0]) and e[4] < d[4]]
        if later:
            expected[d[0]] = max(later, key=lambda e: (e[3], e[0]))[0]
    got = {r["delivery_id"]: r["superseded_by"] for r in DEL.late_deliveries(_df(spark, rows)).collect()}
    assert got == expected and expected


def test_hourly_replay_brute_force(spark):
    rows = _listing()
    first, last = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=4)
    expected, prev, t = {}, {}, first
    while t <= last:
        cur = _current(rows, t)
        changed = sum(1 for k in set(cur) | set(prev) if cur.get(k) != prev.get(k))
        if changed:
            expected[t.replace(tzinfo=None)] = (changed, len(cur))
        prev, t = cur, t + dt.timedelta(hours=1)
    got = {r["tick"]: (r["changed_paths"], r["paths"])
           for r in DEL.hourly_refresh_replay(_df(spark, rows), first, last).collect()}
    assert got == expected


def test_changed_paths(spark):
    rows = _listing()
    t1, t2 = T0 + dt.timedelta(hours=20), T0 + dt.timedelta(hours=60)
    before, after = _current(rows, t1), _current(rows, t2)
    expected = {k: (before.get(k), v) for k, v in after.items() if before.get(k) != v}
    got = {(r[0], r[1]): (r[2], r[3]) for r in DEL.changed_paths(_df(spark, rows), t1, t2).collect()}
    assert got == expected
