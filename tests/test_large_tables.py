"""What a task holds must not grow with the tables; all rows here are made up."""

import datetime

from pyspark.sql import functions as F

from histolog import schema as S
from histolog import session
from histolog.plans import audit, forecast, mining, nightly
from histolog.plans.staging import stage_events
from histolog.session import SHARE_BYTES, spread
from histolog.sources.sinks import write_partitioned_log
from histolog.streaming.jobs import streaming_event_log


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def audit_rows(spark, n):
    given = {"eventid": F.lit("START"), "eventdate": F.lit(datetime.date(2024, 1, 1)), "eventtime": F.col("id"), "requisitionid": F.lit(1)}
    return spark.range(n).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.LIS_EVENTS.fields])


def test_tokens_of_a_large_case_are_counted_exactly(spark):
    at = datetime.datetime(2024, 1, 1)
    cases = spark.createDataFrame([(1, at, 5.0)], "requisitionid long, registered_at timestamp_ntz, hours double")
    rows = spark.range(9000).select(
        F.lit(1).cast("long").alias("requisitionid"),
        F.when(F.col("id") % 3 > 0, F.col("id") % 3000).alias("tokenid"),
        F.lit("FREM").alias("eventcategory"),
        F.lit(at).cast("timestamp_ntz").alias("happened_at"),
    )
    seen = forecast.progress(cases, rows).first()
    assert (seen["processed"], seen["rows"], seen["idle"], seen["scanned"]) == (2000.0, 9000.0, 48.0, 0.0)


def test_larger_tables_are_dealt_to_more_tasks(spark):
    rows = spark.range(100 * SHARE_BYTES // 8)
    assert spread(rows, "id").rdd.getNumPartitions() == 100


def test_repeated_rows_are_counted_after_they_were_dealt_out(spark, tmp_path):
    audit_rows(spark, 10).write.parquet(f"{tmp_path}/rows")
    counted = audit.dedupe_lis_events(spark.read.parquet(f"{tmp_path}/rows"))
    steps = plan(counted)
    assert steps.rindex("HashAggregate") < steps.index("Exchange hashpartitioning")
    assert counted.count() == 10


def test_repeated_rows_are_reported_after_they_were_dealt_out(spark, tmp_path):
    audit_rows(spark, 10).union(audit_rows(spark, 3)).write.parquet(f"{tmp_path}/rows")
    repeated = audit.duplicate_event_rows(spark.read.parquet(f"{tmp_path}/rows"))
    steps = plan(repeated)
    assert steps.rindex("HashAggregate") < steps.index("Exchange hashpartitioning")
    assert sorted((r["eventtime"], r["copies"]) for r in repeated.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_nightly_rows_are_dealt_out_before_repeats_go(spark):
    kept = nightly.distinct_rows(audit_rows(spark, 10).union(audit_rows(spark, 3)))
    steps = plan(kept)
    assert steps.rindex("HashAggregate") < steps.index("Exchange hashpartitioning")
    assert kept.count() == 10


def test_a_larger_log_is_written_by_more_tasks(spark, tmp_path, monkeypatch):
    at = F.lit(datetime.datetime(2024, 5, 1, 9)).cast("timestamp_ntz")
    given = {"event_name": F.lit(20), "happened_at": at, "requisitionid": F.col("id")}
    log = spark.range(2000).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.EVENT_LOG.fields])
    monkeypatch.setattr(session, "SHARE_BYTES", 800)
    write_partitioned_log(log, f"{tmp_path}/log")
    assert len(list(tmp_path.glob("log/event_name=20/event_date=2024-05-01/*.parquet"))) == 20


def test_rows_are_staged_by_the_tasks_that_read_them(spark, tmp_path):
    rows = audit_rows(spark, 9).withColumn("eventcategory", F.lit("SKAN")).withColumn("happened_at", F.lit(None).cast("timestamp_ntz"))
    staged = stage_events(rows.coalesce(3), f"{tmp_path}/staged")
    assert len(list(tmp_path.glob("staged/_family=scanning/*.parquet"))) == 3
    assert staged.where("_family = 'scanning'").count() == 9


def test_dealt_out_rows_are_not_put_together_again(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread(spark.range(1000), "id").rdd.getNumPartitions() == least


def made_up_log(spark, path):
    """A log of two cases; the events of case 1 at noon differ only in what is no part of a step."""
    noon = datetime.datetime(2024, 1, 1, 12)
    days = lambda n: noon + datetime.timedelta(days=n)
    rows = [
        (20, 1, noon, 1, 5, 1, 0, 7, "b", None),
        (20, 1, noon, 1, 4, 1, 0, 8, "a", None),
        (30, 2, days(1), 1, 4, 1, 0, 9, "a", None),
        (31, 3, days(40), 1, 4, 1, 0, 7, "a", None),
        (20, 1, None, 2, 4, 1, 0, 7, "a", None),
    ]
    spark.createDataFrame(rows, S.EVENT_LOG).write.parquet(path)
    return spark.read.schema(S.EVENT_LOG).parquet(path)


def test_variants_read_only_what_makes_a_step(spark, tmp_path):
    found = mining.trace_variants(made_up_log(spark, f"{tmp_path}/log"))
    assert "workstation" not in plan(found) and "token_id" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [("", 1), ("20:1,20:1,30:2,31:3", 1)]


def test_handovers_deal_the_log_out_once(spark, tmp_path):
    found = mining.handover_counts(made_up_log(spark, f"{tmp_path}/log"))
    assert sorted(map(tuple, found.collect())) == [(7, 9, 1), (8, 7, 1), (9, 7, 1)]
    assert "ReusedExchange" in plan(found)
