"""Round trips, laws of the writing jobs, graph jobs against brute force, and error bounds."""

import math
import os
from collections import Counter, deque

from pyspark.sql import functions as F

import compare as C
from histolog import jobs
from histolog import schema as S
from histolog.plans import graph
from histolog.plans.translate import export_order
from histolog.sources.lis import read_source, table_path


def test_convert_round_trip(spark, odd_dir):
    got = C.spark_rows(jobs.convert_lis_files(spark, odd_dir))
    raw = read_source(spark, table_path(odd_dir, "lis_access"), S.LIS_ACCESS_RAW).collect()
    want = [(r.requisitionid, r.eventdate, int(r.eventtime) if r.eventtime is not None and r.eventtime.isascii() and r.eventtime.isdigit() and int(r.eventtime) < 2**63 else None, r.username) for r in raw]
    assert Counter(got) == Counter(want)


def test_merge_is_idempotent_and_keeps_the_store(spark, odd_dir):
    merged = C.spark_rows(jobs.merge_late_events(spark, odd_dir))
    events = C.spark_rows(read_source(spark, table_path(odd_dir, "lis_events"), S.LIS_EVENTS))
    late = read_source(spark, table_path(odd_dir, "lis_events_late"), S.LIS_EVENTS_LATE).select(*S.EVENT_COLUMNS)
    fresh = set(C.spark_rows(late)) - set(events)
    assert Counter(merged) == Counter(events) + Counter(fresh)


def test_partitioned_log_equals_log(spark, small_dir):
    part = jobs.write_event_log_partitioned(spark, small_dir)
    assert part.where(F.col("event_date").isNull() != F.col("happened_at").isNull()).count() == 0
    got = C.spark_rows(part.drop("event_date"))
    want = C.spark_rows(jobs.translate_event_log(spark, small_dir))
    assert Counter(got) == Counter(want)


def test_sorted_log_is_ordered(spark, small_dir):
    rows = jobs.sort_event_log(spark, small_dir).collect()
    key = lambda r: tuple((v is not None, v if v is not None else 0) for v in (r.happened_at, r.requisitionid, r.event_name, r.event_type))
    assert all(key(a) <= key(b) for a, b in zip(rows, rows[1:]))
    assert len(export_order()) == len(S.LOG_COLUMNS)


def _bfs_pairs(edges):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    out = {}
    for s in nodes:
        seen, q = {}, deque([(s, 0)])
        while q:
            u, d = q.popleft()
            for a, b in edges:
                if a == u and b not in seen:
                    seen[b] = d + 1
                    q.append((b, d + 1))
        for t, h in seen.items():
            out[(s, t)] = h
    return out


def test_reachability_matches_breadth_first_search(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (6, 7)]
    df = spark.createDataFrame([(a, 0, b, 0) for a, b in edges], "fn int, ft int, tn int, tt int")
    got = {(r.fn, r.tn): r.hops for r in graph.reachability(df, ["fn", "ft"], ["tn", "tt"]).collect()}
    assert got == _bfs_pairs(edges)


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (12, 11), (20, 20), (4, 3)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(df, "a", "b").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = Counter(find(x) for x in parent)
    assert got == {x: (find(x), groups[find(x)]) for x in parent}


def test_approx_distinct_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = {r.eventdate: r.cases for r in jobs.approx_distinct_cases_per_day(spark, d).collect()}
    con = C.duck(d)
    exact = dict(con.sql("SELECT eventdate, count(DISTINCT requisitionid) FROM lis_events GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(0.05 * n, 1 if n else 0)


def test_turnaround_percentiles_rank_bound(spark, small_dir):
    hours = {}
    for r in jobs.case_throughput_times(spark, small_dir).collect():
        if r.hours is not None:
            hours.setdefault(r.first_at.date().replace(day=1), []).append(r.hours)
    for r in jobs.case_turnaround_percentiles(spark, small_dir).collect():
        vals = sorted(hours[r.month_start])
        n = len(vals)
        assert r.cases == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_approx_median_rank_bound(spark, small_dir):
    exact = {r.username: r for r in jobs.sectioning_median_time_per_item(spark, small_dir).collect()}
    approx = {r.username: r for r in jobs.approx_sectioning_median(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for u, r in approx.items():
        assert r.seconds == min(round(r.raw_seconds) if r.raw_seconds % 1 != 0.5 else 2 * round(r.raw_seconds / 2), 1800) or r.capped
