"""Process-mining views of the event log: throughput, durations, directly-follows
graph, trace variants, handovers and volume.

Within-case order is time, then activity, type, token, token type, user,
workstation and lab, ascending with nulls first; rows without a time are left
out of orderings.  Case timelines are windowed per (case, time bucket) with
the bucket edges carried over (:mod:`histolog.operators.timeline`), so one very
long case never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histolog import config as C
from histolog.config import DEFAULT, Config
from histolog.functions.timefn import MICROS_PER_HOUR, MICROS_PER_SECOND, hour_bucket, micros_between
from histolog.operators.timeline import neighbour
from histolog.schema import LOG_COLUMNS
from histolog.session import materialize, spread

CASE_ORDER = ["happened_at", "event_name", "event_type", "token_id", "token_type", "username", "workstation", "lab_ref"]


def _timed_cases(log: DataFrame, cfg: Config) -> DataFrame:
    return log.where(F.col("requisitionid").isNotNull() & F.col("happened_at").isNotNull()).withColumn(
        "_bucket", hour_bucket("happened_at", cfg.timeline_bucket_hours)
    )


def case_throughput_times(log: DataFrame) -> DataFrame:
    """Per case: first and last event time, elapsed hours and event count."""
    per_case = log.where(F.col("requisitionid").isNotNull()).groupBy("requisitionid").agg(
        F.min("happened_at").alias("first_at"), F.max("happened_at").alias("last_at"), F.count(F.lit(1)).alias("events")
    )
    hours = micros_between("first_at", "last_at") / F.lit(float(MICROS_PER_HOUR))
    return per_case.select("requisitionid", "first_at", "last_at", hours.alias("hours"), "events")


def activity_durations(log: DataFrame) -> DataFrame:
    """Per activity and token: earliest start to latest finish, in seconds."""
    timed = log.where(
        F.col("happened_at").isNotNull()
        & F.col("event_name").isNotNull()
        & F.col("requisitionid").isNotNull()
        & F.col("token_id").isNotNull()
    )
    g = timed.groupBy("event_name", "requisitionid", "token_id").agg(
        F.min(F.when(F.col("event_type") == C.START, F.col("happened_at"))).alias("started_at"),
        F.max(F.when(F.col("event_type") == C.FINISH, F.col("happened_at"))).alias("finished_at"),
    )
    g = g.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    seconds = micros_between("started_at", "finished_at") / F.lit(float(MICROS_PER_SECOND))
    return g.select("event_name", "requisitionid", "token_id", "started_at", "finished_at", seconds.alias("seconds"))


def _consecutive(log: DataFrame, cfg: Config, values: list[str]) -> DataFrame:
    timed = _timed_cases(log, cfg).select("requisitionid", "_bucket", *CASE_ORDER)
    return neighbour(timed, ["requisitionid"], CASE_ORDER, values, "_bucket", "previous")


def directly_follows_counts(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """How often step (event_name, event_type) b directly follows step a within a case."""
    pairs = _consecutive(log, cfg, ["event_name", "event_type"]).where(F.col("prev_event_type").isNotNull())
    return pairs.groupBy(
        F.col("prev_event_name").alias("from_name"),
        F.col("prev_event_type").alias("from_type"),
        F.col("event_name").alias("to_name"),
        F.col("event_type").alias("to_type"),
    ).agg(F.count(F.lit(1)).alias("pairs"))


def handover_counts(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Consecutive events of a case done by two different known users."""
    pairs = _consecutive(log, cfg, ["username"]).where(
        F.col("prev_username").isNotNull() & F.col("username").isNotNull() & (F.col("prev_username") != F.col("username"))
    )
    return pairs.groupBy(F.col("prev_username").alias("from_user"), F.col("username").alias("to_user")).agg(
        F.count(F.lit(1)).alias("handovers")
    )


def trace_variants(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Cases per trace variant, the comma-joined sequence of ``event_name:event_type`` steps.

    Steps are first joined per (case, time bucket) in order, then the bucket
    strings per case in bucket order, so no single sort holds a whole case.
    Cases whose rows all lack a time have the empty variant.  Events that agree in
    time, activity and type are the same step, so no other column decides the order.
    """
    known = log.where(F.col("requisitionid").isNotNull()).withColumn("_bucket", hour_bucket("happened_at", 7 * cfg.timeline_bucket_hours))
    timed = F.col("_bucket").isNotNull()
    step = F.when(timed, F.struct("happened_at", "event_name", "event_type"))
    per_bucket = known.groupBy("requisitionid", "_bucket").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    text = lambda s: F.concat(s["event_name"].cast("string"), F.lit(":"), s["event_type"].cast("string"))
    part = F.struct("_bucket", F.concat_ws(",", F.transform("steps", text)).alias("part"))
    per_case = per_bucket.groupBy("requisitionid").agg(F.array_sort(F.collect_list(F.when(timed, part))).alias("parts"))
    variants = per_case.select(F.concat_ws(",", F.col("parts.part")).alias("variant"))
    return variants.groupBy("variant").agg(F.count(F.lit(1)).alias("cases"))


def activity_event_counts(log: DataFrame) -> DataFrame:
    """Rows, rows without a time and distinct cases per activity and event type."""
    return log.groupBy("event_name", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("happened_at").isNull(), 1)).alias("null_times"),
        F.countDistinct("requisitionid").alias("cases"),
    )


def lab_monthly_volume(log: DataFrame) -> DataFrame:
    """Events and distinct cases per laboratory and UTC month."""
    timed = log.where(F.col("happened_at").isNotNull())
    return timed.groupBy("lab_ref", F.trunc(F.to_date("happened_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("requisitionid").alias("cases")
    )


def case_turnaround_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of case throughput hours per month of first event.

    ``percentile_approx`` keeps a bounded sketch per month, with rank error at
    most ``n / accuracy``.
    """
    t = case_throughput_times(log).where(F.col("hours").isNotNull())
    g = t.groupBy(F.trunc(F.to_date("first_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("cases"), F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("p")
    )
    return g.select("month_start", "cases", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def open_case_backlog(log: DataFrame) -> DataFrame:
    """Per UTC date between the first and last registration: cases registered and not yet dispatched.

    Each case adds one on its registration date and removes one on its dispatch
    date (never before registration); a running sum over the calendar gives the
    backlog, so no case is joined to every day.
    """
    per_case = log.where(F.col("requisitionid").isNotNull()).groupBy("requisitionid").agg(
        F.min(F.when((F.col("event_name") == C.ACCESSIONING) & (F.col("event_type") == C.FINISH), F.col("happened_at"))).alias("registered"),
        F.min(F.when(F.col("event_name") == C.CASE_ASSIGNMENT, F.col("happened_at"))).alias("dispatched"),
    )
    cases = per_case.where(F.col("registered").isNotNull()).select(
        F.to_date("registered").alias("reg"), F.to_date("dispatched").alias("disp")
    )
    closes = cases.where(F.col("disp").isNotNull()).select(F.greatest("disp", "reg").alias("d"), F.lit(-1).alias("delta"))
    deltas = cases.select(F.col("reg").alias("d"), F.lit(1).alias("delta")).unionByName(closes)
    per_day = deltas.groupBy("d").agg(F.sum("delta").alias("delta"))
    span = cases.agg(F.min("reg").alias("lo"), F.max("reg").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    days = calendar.join(per_day, "d", "left").select("d", F.coalesce("delta", F.lit(0)).alias("delta"))
    # One row per calendar day: the window below orders days, not cases.
    running = F.sum("delta").over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(F.col("d").alias("backlog_date"), running.cast("long").alias("open_cases"))


def case_waiting_times(log: DataFrame) -> DataFrame:
    """Idle time between consecutive activities of each case.

    An activity of a case spans from its earliest to its latest timed event;
    activities are ordered by their first event, then activity code.  For each
    consecutive pair, ``waited_seconds`` is the next activity's first event minus
    this activity's last (negative when they overlap).  The window runs over a
    case's activities, at most one row per activity code.
    """
    spans = log.where(F.col("requisitionid").isNotNull() & F.col("happened_at").isNotNull()).groupBy(
        "requisitionid", "event_name"
    ).agg(F.min("happened_at").alias("began_at"), F.max("happened_at").alias("ended_at"))
    w = Window.partitionBy("requisitionid").orderBy("began_at", "event_name")
    pairs = spans.select(
        "requisitionid",
        F.col("event_name").alias("from_activity"),
        F.lead("event_name").over(w).alias("to_activity"),
        "ended_at",
        F.lead("began_at").over(w).alias("next_began_at"),
    ).where(F.col("to_activity").isNotNull())
    waited = micros_between("ended_at", "next_began_at") / F.lit(float(MICROS_PER_SECOND))
    return pairs.select("requisitionid", "from_activity", "to_activity", "ended_at", "next_began_at", waited.alias("waited_seconds"))


def process_order_deviations(log: DataFrame, percent: int = 90) -> DataFrame:
    """Cases that reached an activity without the activities that normally come before it.

    A case reaches an activity at its earliest timed event.  Another activity is normally needed before
    it if at least ``percent`` of all cases that reach it had reached the other strictly earlier, which is
    decided on whole numbers.  ``prior_at`` is when the case reached the needed activity after all, and
    ``normal_share`` the share of cases that kept the order.

    A case has one entry for each activity it reached, and there are at most as many rules as pairs of
    activity codes, so both fit into any task.
    """
    timed = log.where(F.col("requisitionid").isNotNull() & F.col("happened_at").isNotNull())
    reached = timed.groupBy("requisitionid", "event_name").agg(F.min("happened_at").alias("at"))
    cases = reached.groupBy("requisitionid").agg(F.collect_list(F.struct("event_name", "at")).alias("steps"))
    cases = materialize(cases, "case_steps")
    each = cases.select("requisitionid", "steps", F.inline("steps").alias("activity", "reached_at"))

    earlier = each.select("activity", F.explode(F.filter("steps", lambda s: s["at"] < F.col("reached_at"))["event_name"]).alias("prior_activity"))
    kept = earlier.groupBy("activity", "prior_activity").agg(F.count(F.lit(1)).alias("kept"))
    rules = kept.join(each.groupBy("activity").agg(F.count(F.lit(1)).alias("all")), "activity").where(100 * F.col("kept") >= percent * F.col("all"))
    rules = rules.groupBy("activity").agg(F.collect_list(F.struct("prior_activity", (F.col("kept") / F.col("all")).alias("normal_share"))).alias("needed"))

    needed = each.join(rules, "activity").select("requisitionid", "activity", "reached_at", "steps", F.inline("needed"))
    prior_at = F.get(F.filter("steps", lambda s: s["event_name"] == F.col("prior_activity")), F.lit(0))["at"]
    needed = needed.withColumn("prior_at", prior_at).where(F.col("prior_at").isNull() | (F.col("prior_at") >= F.col("reached_at")))
    return needed.select("requisitionid", "activity", "prior_activity", "reached_at", "prior_at", "normal_share")


def event_log_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Log rows whose number of copies differs between two versions of a log, with both numbers.

    Rows are the same if all ten columns are, null counting as equal to null.  An event that was revised
    therefore shows twice, as it was and as it is.  Few rows repeat within a version, so all are dealt
    out before they are counted.
    """
    count = lambda log, b, a: log.select(*LOG_COLUMNS, F.lit(b).alias("b"), F.lit(a).alias("a"))
    both = spread(count(before, 1, 0).unionAll(count(after, 0, 1)), *LOG_COLUMNS).groupBy(*LOG_COLUMNS)
    return both.agg(F.sum("b").alias("copies_before"), F.sum("a").alias("copies_after")).where("copies_before != copies_after")


def activity_queues(log: DataFrame) -> DataFrame:
    """Blocks and slides that wait in front of each activity at every full hour, and the longest wait so far.

    An item waits for an activity from its last event before it first gets there.  Waits that span the
    same hours are merged before they are spread over these, so the rows to spread depend on the length
    of the log in time, not on the number of items.
    """
    item = ["token_type", "token_id"]
    timed = log.where(F.col("token_type").isin(C.BLOCK_TOKEN, C.SLIDE_TOKEN) & F.col("token_id").isNotNull() & F.col("happened_at").isNotNull())
    entries = timed.groupBy(*item, "event_name").agg(F.min("happened_at").alias("entered"))
    entries = entries.groupBy(*item).agg(F.collect_list(F.struct("event_name", "entered")).alias("entries"))
    times = timed.select(*item, F.col("happened_at").alias("at")).distinct()
    later = F.filter("entries", lambda e: e["entered"] > F.col("at"))
    waits = times.join(entries, item).select(*item, "at", F.inline(later)).groupBy(*item, "event_name", "entered").agg(F.max("at").alias("since"))

    hour = lambda c: F.date_trunc("hour", c).cast("timestamp_ntz")
    full = lambda c: F.when(hour(c) == F.col(c), F.col(c)).otherwise(F.timestamp_add("HOUR", F.lit(1), hour(c)))
    spans = waits.select("event_name", "since", full("since").alias("first"), F.timestamp_add("HOUR", F.lit(-1), full("entered")).alias("last")).where("first <= last")
    spans = spans.groupBy("event_name", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.min("since").alias("since"))
    hours = spans.select("event_name", "n", "since", F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour_at"))
    queues = hours.groupBy("event_name", "hour_at").agg(F.sum("n").alias("waiting"), F.min("since").alias("since"))
    waited = micros_between("since", "hour_at") / F.lit(float(MICROS_PER_HOUR))
    return queues.select("event_name", "hour_at", "waiting", waited.alias("longest_wait_hours"))
