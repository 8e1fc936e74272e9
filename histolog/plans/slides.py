"""How long slides take from staining to scanning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolog import config as C
from histolog.config import DEFAULT, Config
from histolog.functions.timefn import seconds_between
from histolog.operators.stats import rows_at_rank
from histolog.plans.rows import automatic_staining_rules, ihc_staining_rules, scanning
from histolog.session import materialize

PERCENTS = (50, 90, 99)


def line_percentiles(slides: DataFrame, percents=PERCENTS) -> DataFrame:
    """Exact percentiles of ``seconds`` per ``stain_line``: of n values, number ceil(n * percent / 100)."""
    found = rows_at_rank(slides, ["stain_line"], ["seconds"], list(percents))
    return found.groupBy("stain_line").agg(*[F.max(F.when(F.col("percent") == p, F.col("seconds"))).alias(f"line_p{p}") for p in percents])


def stain_turnaround(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per slide its earliest staining start, the first scanning finish from then on, and its line's percentiles.

    The stain line is the status of the row behind the start, the smallest of several at
    that instant.  Slides without a start or a later scan are left out.
    """
    timed = events.where("tokenid is not null and happened_at is not null")
    rules = automatic_staining_rules(cfg) + ihc_staining_rules(cfg)
    stained = timed.where(F.col("eventcategory") == cfg.staining_category)
    stained = stained.select("status", F.inline(F.array_compact(F.array(*[F.when(p, event) for p, event in rules]))))
    first = stained.where(F.col("event_type") == C.START).groupBy("token_id").agg(F.min(F.struct("happened_at", "status")).alias("s"))
    first = first.select("token_id", F.col("s.status").alias("stain_line"), F.col("s.happened_at").alias("started_at"))
    scans = scanning(timed, cfg).where(F.col("event_type") == C.FINISH).select("token_id", F.col("happened_at").alias("at"))
    slides = first.join(scans, "token_id").where("at >= started_at").groupBy("token_id", "stain_line", "started_at").agg(F.min("at").alias("scanned_at"))
    slides = materialize(slides.withColumn("seconds", seconds_between("started_at", "scanned_at")), "stain_turnaround")
    return slides.join(line_percentiles(slides), "stain_line").select("token_id", "stain_line", "started_at", "scanned_at", "seconds", *[f"line_p{p}" for p in PERCENTS])
