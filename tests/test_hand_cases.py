"""Hand-worked cases for the inference rules and their boundaries.

All rows are made up for the tests; times are given in minutes or seconds after
a fixed local midnight in winter (UTC+1).
"""

import datetime as dt

import pytest
from histolog import schema as S
from histolog.functions.codes import parse_duration_minutes
from histolog.plans import accessioning as acc
from histolog.plans import dispatch, grouped, sectioning
from histolog.plans.translate import translate_all
from histolog.sources.lis import with_event_time

DAY = dt.date(2024, 1, 10)
NS_MIN = 60 * 1_000_000_000
NS_SEC = 1_000_000_000


def ev(eventid, minute=None, case=1, cat=None, user=None, info=None, status=None, token=None, ws=None, ns=None):
    t = ns if ns is not None else (None if minute is None else int(minute * NS_MIN))
    return (eventid, DAY, t, case, cat, token, info, None, status, user, ws)


def events_df(spark, rows):
    return with_event_time(spark.createDataFrame(rows, S.LIS_EVENTS))


def access_df(spark, rows):
    data = [(case, DAY, None if m is None else int(m * NS_MIN), user) for case, m, user in rows]
    return with_event_time(spark.createDataFrame(data, S.LIS_ACCESS))


def utc(minute=0, second=0):
    return dt.datetime(2024, 1, 9, 23, 0) + dt.timedelta(minutes=minute, seconds=second)


def test_accessioning(spark):
    e = events_df(spark, [ev("AO", 10, 1, "1", 1), ev("ERF", 15, 2, "2", 1), ev("ERF", 20, 3, "2", 2), ev("ERF", 25, 4, "1", 1)])
    a = access_df(spark, [(1, 4, 1), (1, 7, 2), (1, 10, 2)])
    log = acc.accessioning_log(e, a)
    got = sorted((r.event_type, r.requisitionid, r.happened_at, r.username) for r in log.collect())
    assert got == sorted([(2, 1, utc(10), 1), (2, 2, utc(15), 1), (2, 3, utc(20), 2), (1, 1, utc(4), 1), (1, 2, utc(10), 1)])


def test_grossing(spark):
    e = events_df(spark, [ev("RE", 30, 1, "934", 1, "MAKRO"), ev("RE", 50, 1, "934", 2, "NYMAKRO"), ev("NOTE", 55, 1, "934", 2)])
    a = access_df(spark, [(1, 5, 3), (1, 20, 1), (1, 45, 2), (1, 60, 1)])
    fin = sorted((r.happened_at, r.username) for r in grouped.grossing_finish(e).collect())
    start = [(r.happened_at, r.username) for r in grouped.grossing_start(e, a).collect()]
    assert fin == [(utc(30), 1), (utc(55), 2)]
    assert start == [(utc(20), 1)]


@pytest.mark.parametrize(
    "text,minutes",
    [("Rutine 12 timer", 720), ("Kort 4,1 timer natt", 246), ("Hurtig 0,33 timer", 19), ("1.5 timer", 300), ("Ukjent", None), (None, None), ("11,25 TIMER", None)],
)
def test_duration(spark, text, minutes):
    df = spark.createDataFrame([(text,)], "status string")
    assert df.select(parse_duration_minutes("status").alias("m")).first().m == minutes


def _sect(spark, dept, seconds, user=7):
    rows = [ev("STOP", case=100 + i, cat="SECT", user=user, status=dept, token=1000 + i, ns=int(8 * 3600 * NS_SEC + s * NS_SEC)) for i, s in enumerate(seconds)]
    return events_df(spark, rows)


def _bounds(spark, dept, seconds, clean=False):
    log = sectioning.Sectioning(_sect(spark, dept, seconds), clean=clean).log().collect()
    base = dt.datetime(2024, 1, 10, 7, 0)
    per_scan = {}
    for r in log:
        per_scan.setdefault(r.token_id, {})[r.event_type] = None if r.happened_at is None else (r.happened_at - base).total_seconds()
    return sorted((v.get(1), v.get(2)) for v in per_scan.values())


SCANS = [0, 60, 120, 180, 1200, 1260, 1320, 2400]


def test_sectioning_open(spark):
    assert _bounds(spark, "SNHIST", SCANS) == sorted([(-1340, 180)] * 4 + [(180, 1320)] * 3 + [(1320, 2400)])


def test_sectioning_closed(spark):
    assert _bounds(spark, "SNIMM", SCANS) == sorted([(0, 1320)] * 4 + [(1200, 2400)] * 3 + [(2400, 2700)])


def test_sectioning_closed_clean(spark):
    assert _bounds(spark, "SNIMM", SCANS, clean=True) == sorted([(0, 1200)] * 4 + [(1200, 2400)] * 3 + [(2400, 2700)])


def test_sectioning_capped(spark):
    assert _bounds(spark, "SNHIST", [0, 60, 10000]) == sorted([(-3540, 60)] * 2 + [(60, 10000)])


def test_sectioning_single_batch(spark):
    assert _bounds(spark, "SNHIST", [0, 30]) == [(0, 30), (0, 30)]


def test_sectioning_quick_and_skip(spark):
    assert _bounds(spark, "SNHIST", [0, 10, 20]) == [(0, None), (10, None), (20, None)]
    assert _bounds(spark, "SNMOLP", [0, 100, 5000]) == []
    assert _bounds(spark, "SNHIST", [0]) == []


def test_threshold_tie_is_not_a_new_batch(spark):
    # Mean gap 60 s doubles to a 120 s threshold; a gap of exactly 120 s stays in the batch.
    prof = sectioning.sectioning_profile(_sect(spark, "SNIMM", [0, 0, 120, 180])).first()
    assert prof.mode == "closed" and prof.threshold_seconds == 120.0
    batches = sorted(r.batch for r in sectioning.sectioning_batches(_sect(spark, "SNIMM", [0, 0, 120, 180])).collect())
    assert batches == [0, 0, 0, 0]


def test_dispatch(spark):
    e = events_df(spark, [ev("PAT_DAN", 1, 1, user=1, info="P1"), ev("PAT_DAN", 2, 1, user=2, info="P2"), ev("PAT_EAN", 3, 1, user=2, info="P1")])
    assert [(r.happened_at, r.username) for r in dispatch.case_assignment(e).collect()] == [(utc(1), 1)]
    twice = sorted((r.happened_at, r.username) for r in dispatch.case_reassignment(e).collect())
    assert twice == [(utc(1), 1), (utc(1), 1), (utc(2), 2), (utc(2), 2)]
    once = [(r.happened_at, r.username) for r in dispatch.case_reassignment(e, clean=True).collect()]
    assert once == [(utc(2), 2)]


def test_time_zone(spark):
    rows = [
        ("AO", dt.date(2024, 1, 2), (3600 + 123) * NS_SEC + 500_000_000 + 999, 1, None, None, None, None, None, 1, None),
        ("AO", dt.date(2024, 3, 31), int(2.5 * 3600 * NS_SEC), 2, None, None, None, None, None, 1, None),
        ("AO", dt.date(2024, 10, 27), int(2.5 * 3600 * NS_SEC), 3, None, None, None, None, None, 1, None),
        ("AO", dt.date(2024, 10, 27), None, 4, None, None, None, None, None, 1, None),
    ]
    got = dict((r.requisitionid, r.happened_at) for r in events_df(spark, rows).collect())
    assert got == {
        1: dt.datetime(2024, 1, 2, 0, 2, 3, 500000),
        2: dt.datetime(2024, 3, 31, 1, 30),
        3: dt.datetime(2024, 10, 27, 0, 30),
        4: None,
    }


def test_empty_input_gives_log_schema(spark):
    e = events_df(spark, [])
    a = access_df(spark, [])
    log = translate_all(e, a, stage=False)
    assert [(f.name, f.dataType) for f in log.schema] == [(f.name, f.dataType) for f in S.EVENT_LOG]
    assert log.count() == 0


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    from histolog.sources.lis import read_tables

    events, access = read_tables(spark, small_dir)
    a = translate_all(events, access, stage=False).collect()
    b = translate_all(events.repartition(7, "workstation"), access.repartition(3), stage=False).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_plan_has_no_python_udf(spark, small_dir):
    from histolog.sources.lis import read_tables

    events, access = read_tables(spark, small_dir)
    plan = translate_all(events, access, stage=False)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sectioning_bounds_with_one_batch_per_block(spark, monkeypatch):
    # Every batch in its own block, so each neighbour comes through the block carry.
    monkeypatch.setattr(sectioning, "BATCHES_PER_BUCKET", 1)
    assert _bounds(spark, "SNHIST", SCANS) == sorted([(-1340, 180)] * 4 + [(180, 1320)] * 3 + [(1320, 2400)])
    assert _bounds(spark, "SNIMM", SCANS) == sorted([(0, 1320)] * 4 + [(1200, 2400)] * 3 + [(2400, 2700)])
