"""Generic operators against plain-Python versions on made-up rows with ties, nulls and many buckets."""

import datetime as dt
import random

from histolog.operators import gap_to_next, previous_action, rows_at_rank, sessionize

BASE = dt.datetime(2024, 5, 1)


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        actor = rnd.choice([1, 2, 3, None])
        minute = rnd.choice([rnd.randint(0, 600), rnd.randint(0, 20)])
        at = None if rnd.random() < 0.05 else BASE + dt.timedelta(minutes=minute)
        out.append((i, actor, at, rnd.choice(["A", "B", None])))
    return out


def _timelines(rows):
    per = {}
    for r in rows:
        if r[1] is not None and r[2] is not None:
            per.setdefault(r[1], []).append(r)
    return {k: sorted(v, key=lambda r: (r[2], r[0])) for k, v in per.items()}


def test_previous_and_next_across_hour_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, actor long, at timestamp_ntz, code string")
    prev = {r.id: (r.prev_at, r.prev_code) for r in previous_action(df, "actor", "at", ["at", "code"], ["at", "id"], bucket_hours=1).collect()}
    nxt = {r.id: r.gap_us for r in gap_to_next(df, "actor", "at", ["at", "id"], bucket_hours=1).collect()}
    want_prev, want_next = {}, {}
    for line in _timelines(rows).values():
        for i, r in enumerate(line):
            want_prev[r[0]] = (line[i - 1][2], line[i - 1][3]) if i else (None, None)
            want_next[r[0]] = int((line[i + 1][2] - r[2]).total_seconds() * 1e6) if i + 1 < len(line) else None
    assert prev == want_prev
    assert nxt == want_next


def test_sessionize_matches_python(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "id long, actor long, at timestamp_ntz, code string")
    got = {r.id: r.session for r in sessionize(df, "actor", "at", 15 * 60 * 1_000_000, bucket_hours=1).collect()}
    want = {}
    for line in _timelines(rows).values():
        s = 0
        for i, r in enumerate(line):
            if i and (r[2] - line[i - 1][2]) > dt.timedelta(minutes=15):
                s += 1
            want[r[0]] = s
    assert got == want


def test_rows_at_rank_equal_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 2, None]), rnd.choice([float(rnd.randrange(8)), rnd.expovariate(1e-3)]), rnd.randrange(3)) for _ in range(9000)] + [(4, 7.0, 1)]
    got = rows_at_rank(spark.createDataFrame(rows, "k long, v double, tie int"), ["k"], ["v", "tie"], [1, 50, 99]).collect()
    want = []
    for k in (1, 2, 4, None):
        own = sorted(r[1:] for r in rows if r[0] == k)
        want += [(str(k), p, *own[-(-len(own) * p // 100) - 1]) for p in (1, 50, 99)]
    assert sorted((str(r.k), r.percent, r.v, r.tie) for r in got) == sorted(want)


def test_neighbours_in_one_pass_match_python(spark):
    from histolog.functions.timefn import hour_bucket
    from histolog.operators import neighbours

    rows = _rows(5)
    df = spark.createDataFrame(rows, "id long, actor long, at timestamp_ntz, code string")
    df = df.where(df.actor.isNotNull() & df.at.isNotNull()).withColumn("_b", hour_bucket("at", 1))
    got = {r.id: (r.prev_code, r.next_at) for r in neighbours(df, ["actor"], ["at", "id"], ["code"], ["at"], "_b").collect()}
    want = {}
    for line in _timelines(rows).values():
        for i, r in enumerate(line):
            want[r[0]] = (line[i - 1][3] if i else None, line[i + 1][2] if i + 1 < len(line) else None)
    assert got == want
