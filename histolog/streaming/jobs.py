"""Structured Streaming versions of the translation and its companions.

Audit files are read as a file stream with the declared schema.  Every query
keeps its progress in a checkpoint folder, so a restarted query resumes where
it stopped, and every sink is idempotent per micro-batch:

* append-only results go to the Parquet file sink (exactly-once by its commit log);
* updated results go through ``foreachBatch`` into ``<table>/batch=<id>``
  folders, overwritten if a batch is replayed; the table is the latest row per
  key across batches (an upsert log).

Rules that depend on a case's other rows or a user's whole timeline are
recomputed for the keys a micro-batch touches, with the same scoped refresh as
:mod:`histolog.plans.ingest`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histolog import schema as S
from histolog.config import DEFAULT, Config
from histolog.functions.timefn import MICROS_PER_MINUTE, epoch_micros, from_epoch_micros
from histolog.operators.timeline import sessionize
from histolog.plans import ingest
from histolog.plans.rows import row_activities
from histolog.sources.lis import normalize_access, read_source, table_path, with_event_time
from histolog.sources.store import _Files


def read_event_stream(
    spark: SparkSession, data_dir: str, tables=("lis_events",), cfg: Config = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``tables`` (names or glob patterns) in ``data_dir``, each a file or a folder of files, as one stream with ``happened_at``."""
    pattern = "{" + ",".join(tables) + "}.parquet"  # Spark streams a single file only if a pattern names it
    reader = spark.readStream.schema(S.LIS_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_event_time(reader.parquet(f"{data_dir}/{pattern}"), cfg)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _latest_per_key(path: str, spark: SparkSession, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of the latest batch per key in an upsert log of ``batch=<id>`` folders."""
    updates = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*columns)


def streaming_row_activities(spark: SparkSession, data_dir: str, out_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Row-level activities, appended per micro-batch to a Parquet event-log table."""
    table, cp = os.path.join(out_dir, "event_log"), os.path.join(out_dir, "_checkpoint")
    log = row_activities(read_event_stream(spark, data_dir, cfg=cfg), cfg)
    _run(log.writeStream.format("parquet").option("path", table).option("checkpointLocation", cp).outputMode("append"))
    return read_source(spark, table, S.EVENT_LOG)


PROGRESS_COLUMNS = ["requisitionid", "events", "first_at", "last_at", "actors", "last_eventid"]


def streaming_case_progress(spark: SparkSession, data_dir: str, out_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """A progress record per case, kept in streaming state and upserted per micro-batch."""
    table, cp = os.path.join(out_dir, "case_progress"), os.path.join(out_dir, "_checkpoint")
    rows = read_event_stream(spark, data_dir, cfg=cfg).where(F.col("requisitionid").isNotNull())
    latest = F.struct(F.col("happened_at").isNotNull().alias("t"), F.col("happened_at").alias("at"), F.col("eventid").alias("id"))
    state = rows.groupBy("requisitionid").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("happened_at").alias("first_at"),
        F.max("happened_at").alias("last_at"),
        F.collect_set("username").alias("_users"),
        F.max(latest).alias("_last"),
    )
    out = state.select(
        "requisitionid", "events", "first_at", "last_at", F.size("_users").cast("long").alias("actors"), F.col("_last.id").alias("last_eventid")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    _run(out.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", cp))
    return _latest_per_key(table, spark, ["requisitionid"], PROGRESS_COLUMNS)


def streaming_hourly_counts(
    spark: SparkSession, data_dir: str, out_dir: str, cfg: Config = DEFAULT, allowed_lateness: str = "31 days"
) -> DataFrame:
    """Actions per UTC hour and category; windows stay open for late rows up to ``allowed_lateness``.

    The watermark needs a zoned timestamp: the UTC wall time is turned into the
    instant with the same epoch microseconds, so nothing depends on the session
    time zone.
    """
    table, cp = os.path.join(out_dir, "hourly_counts"), os.path.join(out_dir, "_checkpoint")
    rows = read_event_stream(spark, data_dir, cfg=cfg).where(F.col("happened_at").isNotNull())
    rows = rows.withColumn("_ts", F.timestamp_micros(epoch_micros("happened_at"))).withWatermark("_ts", allowed_lateness)
    counts = rows.groupBy(F.window("_ts", "1 hour"), "eventcategory").agg(F.count(F.lit(1)).alias("actions"))
    hour_start = from_epoch_micros(F.unix_micros(F.col("window.start")))
    out = counts.select(hour_start.alias("hour_start"), "eventcategory", "actions")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    _run(out.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", cp))
    return _latest_per_key(table, spark, ["hour_start", "eventcategory"], ["hour_start", "eventcategory", "actions"])


def sessions_of(rows: DataFrame, gap_minutes: int, cfg: Config = DEFAULT) -> DataFrame:
    """Work sessions of each user's rows: a gap strictly above ``gap_minutes`` opens a new one."""
    r = sessionize(rows, "username", "happened_at", gap_minutes * MICROS_PER_MINUTE, "_session", cfg.timeline_bucket_hours)
    return r.groupBy("username", "_session").agg(
        F.min("happened_at").alias("session_start"), F.max("happened_at").alias("session_end"), F.count(F.lit(1)).alias("actions")
    ).drop("_session")


SESSION_COLUMNS = ["username", "session_start", "session_end", "actions"]
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("username", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("actions", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _latest_sessions(spark: SparkSession, table: str, before_batch: int | None) -> DataFrame:
    """Each user's sessions from the latest batch that revised them (before ``before_batch``)."""
    if not _Files(spark, table).list_names(table):
        return spark.createDataFrame([], SESSION_SCHEMA).select(*SESSION_COLUMNS)
    per_user = spark.read.schema(SESSION_SCHEMA).parquet(table)
    if before_batch is not None:
        per_user = per_user.where(F.col("batch") < before_batch)
    newest = per_user.groupBy("username").agg(F.max("batch").alias("batch"))
    return per_user.join(newest, ["username", "batch"], "left_semi").select(*SESSION_COLUMNS)


def streaming_actor_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cfg: Config = DEFAULT,
    gap_minutes: int = 15,
    tables=("lis_events",),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Work sessions per user, revised per micro-batch for the users the batch touches.

    Each batch appends its rows to a row table, then recomputes the sessions of
    the touched users from all their rows, so late rows that split or join
    sessions are handled exactly.
    """
    rows_table, table = os.path.join(out_dir, "rows"), os.path.join(out_dir, "sessions")
    cp = os.path.join(out_dir, "_checkpoint")
    stream = read_event_stream(spark, data_dir, tables, cfg, max_files_per_trigger)
    rows = stream.where(F.col("username").isNotNull() & F.col("happened_at").isNotNull())

    def revise(batch: DataFrame, batch_id: int) -> None:
        batch.select("username", "happened_at").write.mode("overwrite").parquet(os.path.join(rows_table, f"batch={batch_id}"))
        earliest = batch.groupBy("username").agg(F.min("happened_at").alias("_t"))
        # Sessions that end more than the gap before a user's earliest new row cannot
        # change; recompute from the start of the first session that can.
        reach = F.timestamp_add("MINUTE", F.lit(-gap_minutes), F.col("_t"))
        earlier = _latest_sessions(spark, table, batch_id).join(earliest, "username", "inner")
        cut = earlier.where(F.col("session_end") >= reach).groupBy("username").agg(F.min("session_start").alias("_cut"))
        cuts = earliest.join(cut, "username", "left").select("username", F.least("_t", F.coalesce("_cut", "_t")).alias("_cut"))
        kept = earlier.join(cuts, "username").where(F.col("session_start") < F.col("_cut")).select(*SESSION_COLUMNS)
        history = spark.read.parquet(rows_table).where(F.col("batch") <= batch_id).join(cuts, "username", "inner")
        tail = sessions_of(history.where(F.col("happened_at") >= F.col("_cut")).select("username", "happened_at"), gap_minutes, cfg)
        kept.unionByName(tail.select(*SESSION_COLUMNS)).write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    _run(rows.writeStream.foreachBatch(revise).option("checkpointLocation", cp))
    return _latest_sessions(spark, table, None)


def streaming_dedupe_events(spark: SparkSession, data_dir: str, out_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The bulk extract then the late delivery as one stream, each distinct row passed on once."""
    table, cp = os.path.join(out_dir, "distinct_events"), os.path.join(out_dir, "_checkpoint")
    stream = read_event_stream(spark, data_dir, ("lis_events", "lis_events_late"), cfg).select(*S.EVENT_COLUMNS)
    distinct = stream.dropDuplicates(S.EVENT_COLUMNS)
    _run(distinct.writeStream.format("parquet").option("path", table).option("checkpointLocation", cp).outputMode("append"))
    return read_source(spark, table, S.LIS_EVENTS)


def streaming_event_log(spark: SparkSession, data_dir: str, out_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The complete event log, revised per micro-batch.

    Each batch appends its rows to the audit store, then recomputes the cases,
    tokens and users they touch (:func:`histolog.plans.ingest.refresh_log`)
    and commits a new version of the log in which only their buckets are written.  A replayed batch finds its version committed
    and is skipped.
    """
    events_table = os.path.join(out_dir, "events")
    log = ingest.scoped_log_store(spark, os.path.join(out_dir, "event_log"))
    cp = os.path.join(out_dir, "_checkpoint")
    access = with_event_time(normalize_access(read_source(spark, table_path(data_dir, "lis_access"), S.LIS_ACCESS_RAW)), cfg)
    stream = read_event_stream(spark, data_dir, cfg=cfg).select(*S.EVENT_COLUMNS)

    def revise(batch: DataFrame, batch_id: int) -> None:
        current = log.current()
        if current is not None and current["meta"]["batch"] >= batch_id:
            return
        batch.write.mode("overwrite").parquet(os.path.join(events_table, f"batch={batch_id}"))
        all_rows = spark.read.schema(T.StructType(S.LIS_EVENTS.fields + [T.StructField("batch", T.LongType())])).parquet(events_table)
        events = with_event_time(all_rows.where(F.col("batch") <= batch_id).select(*S.EVENT_COLUMNS), cfg)
        new_rows = with_event_time(all_rows.where(F.col("batch") == batch_id).select(*S.EVENT_COLUMNS), cfg)
        ingest.refresh_log(log, events, access, new_rows, {"batch": batch_id}, cfg)

    _run(stream.writeStream.foreachBatch(revise).option("checkpointLocation", cp))
    return log.read().select(*S.LOG_COLUMNS)


__all__ = [
    "read_event_stream",
    "streaming_row_activities",
    "streaming_case_progress",
    "streaming_hourly_counts",
    "streaming_actor_sessions",
    "streaming_dedupe_events",
    "streaming_event_log",
]
