"""Re-running a job on its own output folder, as after a stop, changes nothing."""

import tempfile
from collections import Counter

import compare as C
from histolog.streaming import jobs as streams


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stream_restart_emits_each_row_once(spark, small_dir):
    out = _fresh()
    first = C.spark_rows(streams.streaming_row_activities(spark, small_dir, out))
    again = C.spark_rows(streams.streaming_row_activities(spark, small_dir, out))
    assert Counter(first) == Counter(again) and first


def test_stream_dedupe_restart_emits_no_row_twice(spark, small_dir):
    out = _fresh()
    first = C.spark_rows(streams.streaming_dedupe_events(spark, small_dir, out))
    again = C.spark_rows(streams.streaming_dedupe_events(spark, small_dir, out))
    assert Counter(first) == Counter(again) == Counter(set(first))


def test_stream_event_log_restart_gives_same_log(spark, small_dir):
    out = _fresh()
    first = C.spark_rows(streams.streaming_event_log(spark, small_dir, out))
    again = C.spark_rows(streams.streaming_event_log(spark, small_dir, out))
    assert Counter(first) == Counter(again)


def test_sessions_over_many_micro_batches_with_late_files(spark, small_dir):
    """Made-up split of the small audit table into files delivered out of time order."""
    import os

    from pyspark.sql import functions as F

    from histolog import schema as S
    from histolog.sources.lis import read_source, table_path, with_event_time

    src = _fresh()
    raw = read_source(spark, table_path(small_dir, "lis_events"), S.LIS_EVENTS)
    parts = raw.withColumn("_p", F.pmod(F.dayofmonth("eventdate") + F.month("eventdate"), F.lit(4)))
    for i, p in enumerate([3, 0, 2, 1]):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(src, f"tmp{i}"))
        f = [x for x in os.listdir(os.path.join(src, f"tmp{i}")) if x.endswith(".parquet")][0]
        os.link(os.path.join(src, f"tmp{i}", f), os.path.join(src, f"lis_events_part{i}.parquet"))
    got = streams.streaming_actor_sessions(spark, src, _fresh(), tables=("lis_events_part*",), max_files_per_trigger=1)
    rows = with_event_time(raw).where(F.col("username").isNotNull() & F.col("happened_at").isNotNull())
    want = streams.sessions_of(rows.select("username", "happened_at"), 15)
    assert Counter(C.spark_rows(got)) == Counter(C.spark_rows(want.select(*streams.SESSION_COLUMNS)))
