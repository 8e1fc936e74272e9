"""Stored logs: looked up by case, refreshed in part, and published every night."""

import datetime
import os
import tempfile
from collections import Counter

import pytest

import compare as C
from histolog import jobs
from histolog import schema as S
from histolog.plans import log_sql as L
from histolog.plans import translate as tr
from histolog.sources.lis import read_source, read_tables
from histolog.sources.sinks import write_partitioned_log


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ordered_queries_equal_sql_row_by_row(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    for job, sql in ((jobs.case_trace, L.CASE_TRACE_SQL), (jobs.head_event_log, L.HEAD_EVENT_LOG_SQL)):
        df = job(spark, d)
        assert C.spark_rows(df) == C.duck_rows(C.duck(d), sql, df.columns)


def test_a_case_by_itself_equals_its_part_of_the_log(spark, odd_dir):
    events, access = read_tables(spark, odd_dir)
    log = Counter(C.spark_rows(jobs.stored_event_log(spark, odd_dir)))
    # Cases with a manual requisition need the timelines of other cases too.
    manual = events.where("eventid = 'ERF' and eventcategory = '2' and requisitionid is not null")
    cases = [r[0] for r in manual.select("requisitionid").distinct().orderBy("requisitionid").limit(3).collect()]
    for case in [*cases, 12345]:
        got = C.spark_rows(tr.translate_case(events, access, case))
        assert Counter(got) == Counter({row: n for row, n in log.items() if row[3] == case})
    assert tr.translate_case(events, access, None).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_and_streamed_logs_equal_a_rebuild(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    for job, sql in ((jobs.refresh_event_log_incremental, L.REFRESH_EVENT_LOG_INCREMENTAL_SQL), (jobs.streaming_event_log, L.STREAMING_EVENT_LOG_SQL)):
        df = job(spark, d)
        got, want = C.spark_rows(df), C.duck_rows(C.duck(d), sql, df.columns)
        assert C.same_bag(got, want), C.diff(got, want)


def test_partitioned_log_replaces_only_partitions_written(spark):
    at = lambda day: datetime.datetime(2024, 5, day, 9)
    row = lambda activity, day, case: (activity, 2, day and at(day), case, case, 0, 2, 1, None, None)
    log = lambda *rows: spark.createDataFrame(rows, S.EVENT_LOG)
    path = write_partitioned_log(log(row(20, 1, 1), row(20, 2, 2), row(30, 1, 3), row(30, None, 4)), new_folder() + "/log")
    write_partitioned_log(log(row(20, 2, 5), row(30, None, 6)), path, mode="overwrite")
    got = read_source(spark, path, S.EVENT_LOG).select("event_name", "happened_at", "requisitionid").collect()
    assert sorted((r.event_name, str(r.happened_at), r.requisitionid) for r in got) == [(20, str(at(1)), 1), (20, str(at(2)), 5), (30, str(at(1)), 3), (30, "None", 6)]
