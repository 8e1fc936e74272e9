"""Accessioning (activity 20): registration finishes and inferred starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog import config as C
from histolog.config import DEFAULT, Config
from histolog.functions.timefn import hour_bucket
from histolog.operators.emit import emit_event, union_logs
from histolog.operators.joins import earliest_preceding
from histolog.operators.timeline import neighbour
from histolog.plans.rows import accessioning_finish


def start_access_rows(events: DataFrame, access: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per case, its earliest access strictly before one of its registration rows.

    Returns ``requisitionid, happened_at, username`` (the user of the access; at
    equal times the smallest user, nulls first).
    """
    anchors = events.where(F.col("eventid") == F.lit(cfg.registration_code)).select("requisitionid", "happened_at")
    candidates = access.select("requisitionid", "happened_at", "username")
    return earliest_preceding(anchors, candidates, ["requisitionid"], "happened_at", "happened_at", ["username"])


def accessioning_start_access(events: DataFrame, access: DataFrame, cfg: Config = DEFAULT, starts: DataFrame | None = None) -> DataFrame:
    starts = start_access_rows(events, access, cfg) if starts is None else starts
    return emit_event(starts, C.ACCESSIONING, C.START, token="requisitionid", token_type=C.CASE_TOKEN, workstation=None)


def accessioning_start_manual(
    events: DataFrame, access: DataFrame, cfg: Config = DEFAULT, starts: DataFrame | None = None
) -> DataFrame:
    """Each manual requisition starts at the time of its user's previous entry.

    A user's timeline holds the access starts (kind A), the registration rows (B)
    and the manual requisition rows (C), ordered by time, kind and case.  Null
    users and null times take no part; a user's first entry gets no start.
    """
    starts = start_access_rows(events, access, cfg) if starts is None else starts
    reg = F.col("eventid") == F.lit(cfg.registration_code)
    manual = (F.col("eventid") == F.lit(cfg.manual_code)) & (F.col("eventcategory") == F.lit(cfg.manual_category))
    rows = events.where(reg | manual).select(
        "requisitionid", "happened_at", "username", F.when(reg, F.lit("B")).otherwise(F.lit("C")).alias("kind")
    )
    timeline = union_logs(starts.select("requisitionid", "happened_at", "username", F.lit("A").alias("kind")), rows)
    timeline = timeline.where(F.col("username").isNotNull() & F.col("happened_at").isNotNull()).withColumn(
        "_bucket", hour_bucket("happened_at", cfg.timeline_bucket_hours)
    )
    linked = neighbour(
        timeline,
        key=["username"],
        order=["happened_at", "kind", "requisitionid"],
        values=["happened_at"],
        bucket="_bucket",
        direction="previous",
    )
    manual_starts = linked.where((F.col("kind") == F.lit("C")) & F.col("prev_happened_at").isNotNull())
    return emit_event(
        manual_starts,
        C.ACCESSIONING,
        C.START,
        at="prev_happened_at",
        token="requisitionid",
        token_type=C.CASE_TOKEN,
        workstation=None,
    )


def accessioning_parts(events: DataFrame, access: DataFrame, cfg: Config = DEFAULT) -> dict[str, DataFrame]:
    """The three stages of activity 20, sharing the access-start computation."""
    starts = start_access_rows(events, access, cfg)
    return {
        "finish": accessioning_finish(events, cfg),
        "start_access": accessioning_start_access(events, access, cfg, starts),
        "start_manual": accessioning_start_manual(events, access, cfg, starts),
    }


def accessioning_log(events: DataFrame, access: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Activity 20 as one log: finishes, access starts and manual starts."""
    return union_logs(*accessioning_parts(events, access, cfg).values())


STAGES = ["finish", "start_access", "start_manual", "log"]


def accessioning_stage_counts(spark: SparkSession, events: DataFrame, access: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Row count of each accessioning stage, computed in one job.

    ``log`` is the sum of the three parts, as the log is their union.
    """
    parts = accessioning_parts(events, access, cfg)
    tagged = union_logs(*[df.select(F.lit(name).alias("stage")) for name, df in parts.items()])
    counts = tagged.groupBy("stage").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(s,) for s in STAGES[:-1]], "stage string")
    per_stage = names.join(counts, "stage", "left").select("stage", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    total = per_stage.agg(F.sum("row_count").cast("long").alias("row_count")).select(F.lit("log").alias("stage"), "row_count")
    return per_stage.unionByName(total)
