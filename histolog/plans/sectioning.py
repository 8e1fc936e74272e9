"""Sectioning (activity 60): technician profiles, work batches and inferred bounds.

The laboratory records only one scan per sectioned block.  Each technician is
profiled from their whole history of scans; fast technicians' scans become
starts, and the others' scans are grouped into work batches whose start or
finish is inferred from the neighbouring batch.

One plan handles all technicians: scan-level windows are partitioned by
technician and time bucket, batch-level windows by technician and block of batch
numbers (see :mod:`histolog.operators.timeline`), and the exact median sorts only values near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histolog import config as C
from histolog.config import DEFAULT, Config
from histolog.functions.codes import map_codes
from histolog.functions.timefn import MICROS_PER_SECOND, add_seconds, hour_bucket, micros_between
from histolog.operators.emit import emit_event, emit_rules, event_struct, union_logs
from histolog.operators.joins import attach_batch_bounds
from histolog.operators.pick import order_key
from histolog.operators.stats import rows_at_rank
from histolog.operators.timeline import neighbour, neighbours, running_total
from histolog.schema import EVENT_COLUMNS
from histolog.session import materialize

DEC = "decimal(38,0)"


def _dec(c: Column) -> Column:
    return c.cast(DEC)


def scans(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Sectioning scans with a known technician and time; repeated rows stay."""
    return events.where(
        (F.col("eventcategory") == F.lit(cfg.sectioning_category))
        & (F.col("eventid") == F.lit(cfg.stop_code))
        & F.col("username").isNotNull()
        & F.col("happened_at").isNotNull()
    )


def profile(scan_rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per technician with two or more scans: mean gap, department, threshold and mode.

    The comparisons with 30 s and 15 min are made exactly on integer microseconds:
    ``mean < b`` is ``span < b * (scans - 1)``.
    """
    per_actor = scan_rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("scans"),
        F.min("happened_at").alias("_first"),
        F.max("happened_at").alias("_last"),
        F.min_by("status", order_key("happened_at", EVENT_COLUMNS, "first")).alias("dept"),
    )
    p = per_actor.where(F.col("scans") >= 2).withColumn("span_us", micros_between("_first", "_last"))
    gaps = _dec(F.col("scans") - 1)
    below = lambda seconds: _dec(F.col("span_us")) < F.lit(seconds * MICROS_PER_SECOND).cast(DEC) * gaps
    quick = below(cfg.quick_below_seconds)
    doubled = ~quick & below(cfg.doubling_below_seconds)
    multiplier = F.when(doubled, F.lit(cfg.threshold_multiplier)).otherwise(F.lit(1))
    mean = F.col("span_us") / F.lit(float(MICROS_PER_SECOND)) / (F.col("scans") - 1)
    mode = (
        F.when(F.col("dept") == F.lit(cfg.skip_department), F.lit("skip"))
        .when(quick, F.lit("quick"))
        .when(F.col("dept").isin(*cfg.open_start_departments), F.lit("open"))
        .otherwise(F.lit("closed"))
    )
    return p.select(
        "username",
        "scans",
        mean.alias("mean_gap_seconds"),
        "dept",
        (multiplier * mean).alias("threshold_seconds"),
        mode.alias("mode"),
        "span_us",
        multiplier.alias("multiplier"),
    )


def sectioning_profile(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return profile(scans(events, cfg), cfg).select(
        "username", "scans", "mean_gap_seconds", "dept", "threshold_seconds", "mode"
    )


def batched_scans(events: DataFrame, cfg: Config = DEFAULT, prof: DataFrame | None = None) -> DataFrame:
    """Every profiled technician's scans with ``batch``, numbered from 0 in time order.

    A scan opens a batch when its gap to the technician's previous scan is
    strictly above the threshold, decided exactly:
    ``gap * (scans - 1) > multiplier * span``.  Equal times share a batch.
    """
    s = scans(events, cfg)
    prof = profile(s, cfg) if prof is None else prof
    p = prof.select(
        "username", F.col("scans").alias("_n"), F.col("span_us").alias("_span"), F.col("multiplier").alias("_m"), "mode"
    )
    rows = s.join(p, "username", "inner").withColumn("_bucket", hour_bucket("happened_at", cfg.timeline_bucket_hours))
    rows = neighbour(rows, ["username"], ["happened_at"], ["happened_at"], "_bucket", "previous")
    gap = _dec(micros_between("prev_happened_at", "happened_at"))
    opens = gap * _dec(F.col("_n") - 1) > _dec(F.col("_m")) * _dec(F.col("_span"))
    rows = rows.withColumn("_opens", F.when(F.col("prev_happened_at").isNotNull() & opens, 1).otherwise(0))
    rows = running_total(rows, ["username"], ["happened_at"], "_opens", "_bucket", "batch", peers=True)
    return rows.withColumn("batch", F.col("batch").cast("int")).drop("_opens", "_bucket", "prev_happened_at", "_n", "_span", "_m")


def sectioning_batches(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return Sectioning(events, cfg).batched.select("username", "happened_at", "requisitionid", "tokenid", "batch")


def batch_summary(batched: DataFrame) -> DataFrame:
    """First and last scan, scan count and span of each (technician, batch)."""
    b = batched.groupBy("username", "batch").agg(
        F.first("mode").alias("mode"),
        F.min("happened_at").alias("first_at"),
        F.max("happened_at").alias("last_at"),
        F.count(F.lit(1)).alias("scans"),
    )
    span = micros_between("first_at", "last_at") / F.lit(float(MICROS_PER_SECOND))
    return b.withColumn("span_seconds", span).withColumn("seconds_per_scan", F.col("span_seconds") / F.col("scans"))


def sectioning_batch_summary(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return Sectioning(events, cfg).summary.select(
        "username", "batch", "first_at", "last_at", "scans", "span_seconds", "seconds_per_scan"
    )


BATCHES_PER_BUCKET = 1024


def _with_neighbours(summary: DataFrame) -> DataFrame:
    """Add the previous batch's last scan, the next batch's first and last scan, and the last batch number.

    Batches are windowed per (technician, block of batch numbers) with the block
    edges carried over, so a technician with very many batches is still split.
    """
    s = summary.withColumn("_bb", F.floor(F.col("batch") / F.lit(BATCHES_PER_BUCKET)).cast("long"))
    s = neighbours(s, ["username"], ["batch"], ["last_at"], ["first_at", "last_at"], "_bb")
    last = summary.groupBy("username").agg(F.max("batch").alias("_last_batch"))
    return s.join(last, "username", "inner").select(
        *summary.columns,
        F.col("prev_last_at").alias("prev_last"),
        F.col("next_first_at").alias("next_first"),
        F.col("next_last_at").alias("next_last"),
        "_last_batch",
    )


def _round_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, for integers ``num >= 0`` and ``den > 0``."""
    q = F.call_function("div", num, den)
    r2 = (num - q * den) * 2
    return F.when(r2 > den, q + 1).when(r2 < den, q).otherwise(q + F.pmod(q, F.lit(2)))


def median_time_per_item(summary: DataFrame, cfg: Config = DEFAULT, approximate: bool = False) -> DataFrame:
    """Per batching technician with two or more batches, the lower median time per item.

    Per batch value: open mode, ``(hi[g] - hi[g-1]) / n[g]`` for g > 0; closed
    mode, ``(lo[g+1] - lo[g]) / n[g]`` below the last batch.  ``raw_seconds`` is the
    ``ceil(k/2)``-th smallest of the k values; ``seconds`` rounds it half to even
    and caps it.  ``approximate=True`` takes ``percentile_approx`` instead.
    """
    nb = _with_neighbours(summary.where(F.col("mode").isin("open", "closed")))
    diff = (
        F.when(F.col("mode") == "open", micros_between("prev_last", "last_at"))
        .otherwise(micros_between("first_at", "next_first"))
    )
    vals = nb.select("username", "mode", diff.alias("diff_us"), "scans").where(F.col("diff_us").isNotNull())
    value = F.col("diff_us") / (F.col("scans") * F.lit(float(MICROS_PER_SECOND)))
    vals = vals.withColumn("raw_seconds", value)
    cap = F.lit(cfg.time_per_item_cap_seconds).cast("long")
    if approximate:
        med = vals.groupBy("username", "mode").agg(F.percentile_approx("raw_seconds", 0.5, 10000).alias("raw_seconds"))
        rounded = F.bround(F.col("raw_seconds"), 0).cast("long")
    else:
        med = rows_at_rank(vals, ["username", "mode"], ["raw_seconds", "diff_us", "scans"], [50])
        rounded = _round_half_even(F.col("diff_us"), F.col("scans") * F.lit(MICROS_PER_SECOND))
    return med.select(
        "username",
        "mode",
        "raw_seconds",
        F.least(rounded, cap).alias("seconds"),
        (rounded > cap).alias("capped"),
    )


def batch_bounds(summary: DataFrame, median: DataFrame, clean: bool = False) -> DataFrame:
    """Inferred start and finish of every open or closed batch.

    A technician with one batch keeps its first and last scan.  With
    ``clean=True`` a closed batch below the last finishes at the next batch's
    first scan instead of its last.
    """
    nb = _with_neighbours(summary.where(F.col("mode").isin("open", "closed")))
    nb = nb.join(median.select("username", F.col("seconds").alias("_x")), "username", "left")
    single = F.col("_last_batch") == 0
    is_open = F.col("mode") == "open"
    extrapolated = F.col("_x") * F.col("scans")
    start = (
        F.when(single, F.col("first_at"))
        .when(is_open & (F.col("batch") == 0), add_seconds("last_at", -extrapolated))
        .when(is_open, F.col("prev_last"))
        .otherwise(F.col("first_at"))
    )
    next_bound = F.col("next_first") if clean else F.col("next_last")
    finish = (
        F.when(single, F.col("last_at"))
        .when(is_open, F.col("last_at"))
        .when(F.col("batch") == F.col("_last_batch"), add_seconds("first_at", extrapolated))
        .otherwise(next_bound)
    )
    return nb.select("username", "batch", "mode", start.alias("batch_start"), finish.alias("batch_finish"), "scans")


def sectioning_median_time_per_item(events: DataFrame, cfg: Config = DEFAULT, approximate: bool = False) -> DataFrame:
    med = median_time_per_item(Sectioning(events, cfg).summary, cfg, approximate)
    if approximate:
        return med.select("username", "raw_seconds", "seconds", "capped")
    return med


def sectioning_batch_bounds(events: DataFrame, cfg: Config = DEFAULT, clean: bool = False) -> DataFrame:
    return Sectioning(events, cfg, clean).bounds


def _lab(cfg: Config) -> Column:
    return map_codes("status", cfg.department_labs, cfg.histology_lab)


def _emit_batched(batched: DataFrame, bounds: DataFrame, mode: str, cfg: Config) -> DataFrame:
    rows = attach_batch_bounds(
        batched.where(F.col("mode") == mode),
        bounds.where(F.col("mode") == mode).select("username", "batch", "batch_start", "batch_finish"),
        ["username", "batch"],
    )
    kw = dict(token="tokenid", token_type=C.BLOCK_TOKEN, lab_ref=_lab(cfg))
    rules = [
        (F.lit(True), event_struct(C.SECTIONING, C.START, at="batch_start", **kw)),
        (F.lit(True), event_struct(C.SECTIONING, C.FINISH, at="batch_finish", **kw)),
    ]
    return emit_rules(rows, rules)


def quick_starts(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return emit_event(rows, C.SECTIONING, C.START, token="tokenid", token_type=C.BLOCK_TOKEN, lab_ref=_lab(cfg))


class Sectioning:
    """The shared intermediate tables of activity 60, built once per translation.

    With ``materialized=True`` (the default) the batched scans are computed once
    and their lineage cut (:func:`histolog.session.materialize`): the summary,
    medians, bounds and all three modes then read that table instead of
    recomputing the scan-level windows for each use.
    """

    def __init__(self, events: DataFrame, cfg: Config = DEFAULT, clean: bool = False, materialized: bool = True):
        self.cfg = cfg
        self.scans = scans(events, cfg)
        self.profile = profile(self.scans, cfg)
        batched = batched_scans(events, cfg, self.profile)
        self.batched = materialize(batched, "sectioning_batches") if materialized else batched
        self.summary = batch_summary(self.batched)
        self.median = median_time_per_item(self.summary, cfg)
        self.bounds = batch_bounds(self.summary, self.median, clean)

    def quick(self) -> DataFrame:
        return quick_starts(self.batched.where(F.col("mode") == "quick"), self.cfg)

    def open_start(self) -> DataFrame:
        return _emit_batched(self.batched, self.bounds, "open", self.cfg)

    def open_end(self) -> DataFrame:
        return _emit_batched(self.batched, self.bounds, "closed", self.cfg)

    def log(self) -> DataFrame:
        return union_logs(self.quick(), self.open_start(), self.open_end())


def sectioning_quick(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every scan of a fast technician as a start; needs their profiles, not their batches."""
    found = scans(events, cfg)
    fast = profile(found, cfg).where(F.col("mode") == "quick").select("username")
    return quick_starts(found.join(fast, "username"), cfg)


def sectioning_open_start(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return Sectioning(events, cfg).open_start()


def sectioning_open_end(events: DataFrame, cfg: Config = DEFAULT, clean: bool = False) -> DataFrame:
    return Sectioning(events, cfg, clean).open_end()


def technician_weekly_throughput(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per profiled sectioning technician and UTC week (starting Monday): scans, distinct
    batches and blocks, and the first and last scan of the week."""
    b = Sectioning(events, cfg).batched
    day = F.to_date("happened_at")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return b.groupBy("username", "mode", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.countDistinct("batch").alias("batches"),
        F.countDistinct("tokenid").alias("blocks"),
        F.min("happened_at").alias("first_scan"),
        F.max("happened_at").alias("last_scan"),
    )
