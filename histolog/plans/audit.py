"""Views of the raw audit tables: timestamps, actor timelines, workload, data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histolog.config import DEFAULT, Config
from histolog.functions.timefn import (
    NANOS_PER_DAY,
    add_seconds,
    convert_zone,
    local_timestamp,
    micros_between,
)
from histolog.operators.timeline import gap_to_next, previous_action
from histolog.schema import EVENT_COLUMNS
from histolog.session import spread


def event_timestamps(events: DataFrame) -> DataFrame:
    """Each audit row's local wall time and its UTC time."""
    return events.select("requisitionid", "eventid", local_timestamp("eventdate", "eventtime").alias("local_at"), "happened_at")


ACTOR_ORDER = ["happened_at"] + EVENT_COLUMNS


def actor_previous_action(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every action with the time and code of the same user's previous action."""
    rows = previous_action(events, "username", "happened_at", ["happened_at", "eventid"], ACTOR_ORDER, cfg.timeline_bucket_hours)
    return rows.select(
        "username",
        "happened_at",
        "requisitionid",
        "eventid",
        F.col("prev_happened_at").alias("prev_at"),
        F.col("prev_eventid").alias("prev_eventid"),
    )


def actor_gap_to_next(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every action with the microseconds until the same user's next action."""
    rows = gap_to_next(events, "username", "happened_at", ACTOR_ORDER, cfg.timeline_bucket_hours)
    return rows.select("username", "happened_at", "requisitionid", "eventid", "gap_us")


def actor_daily_workload(events: DataFrame) -> DataFrame:
    """Actions and distinct cases per user and local date."""
    return events.where(F.col("username").isNotNull()).groupBy("username", "eventdate").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("requisitionid").alias("cases")
    )


def workstation_hourly_load(events: DataFrame) -> DataFrame:
    """Actions and distinct users per workstation and local hour of day."""
    rows = events.where(F.col("workstation").isNotNull() & F.col("eventtime").isNotNull())
    hour = F.call_function("div", F.col("eventtime"), F.lit(3_600_000_000_000)).cast("int")
    return rows.groupBy("workstation", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("username").alias("users")
    )


def approx_distinct_cases_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cases per local date (HyperLogLog++, relative error ``rsd``)."""
    return events.groupBy("eventdate").agg(F.approx_count_distinct("requisitionid", rsd).alias("cases"))


def duplicate_rows(events: DataFrame, at_least: int = 1) -> DataFrame:
    """Distinct rows over the eleven columns (nulls equal) with their number of copies.

    Few rows repeat, so they are dealt out before they are counted: a task that counted the rows of
    its own files first would only hold them all in memory.
    """
    g = spread(events.select(*EVENT_COLUMNS), *EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= at_least) if at_least > 1 else g


def dedupe_lis_events(events: DataFrame) -> DataFrame:
    return duplicate_rows(events.select(*EVENT_COLUMNS))


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    return duplicate_rows(events.select(*EVENT_COLUMNS), at_least=2)


def _eq(c: str, v) -> Column:
    return F.col(c) == F.lit(v)


def rule_predicates(cfg: Config = DEFAULT) -> list[Column]:
    """The row filters of every activity rule (a null compared value fails)."""
    return [
        _eq("eventid", cfg.registration_code),
        _eq("eventid", cfg.manual_code) & _eq("eventcategory", cfg.manual_category),
        _eq("eventcategory", cfg.grossing_category),
        F.col("eventid").isin(cfg.archive_code, cfg.retrieval_code),
        _eq("eventcategory", cfg.processing_category) & _eq("eventid", cfg.start_code),
        _eq("eventcategory", cfg.decalcination_category),
        F.col("eventcategory").isin(*cfg.embedding_categories) & F.col("status").isNotNull(),
        _eq("eventcategory", cfg.coordination_category) & _eq("eventid", cfg.stop_code),
        _eq("eventcategory", cfg.sectioning_category) & _eq("eventid", cfg.stop_code),
        _eq("eventcategory", cfg.staining_category)
        & F.col("status").isin(cfg.automatic_staining_status, cfg.manual_staining_status, *cfg.ihc_statuses),
        _eq("eventcategory", cfg.scanning_category),
        F.col("eventid").isin(*cfg.dispatch_codes),
    ]


def unmatched_event_rows(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Audit rows that no activity rule selects."""
    any_rule = reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in rule_predicates(cfg)])
    return events.where(~any_rule).select(*EVENT_COLUMNS)


def validation_reason(cfg: Config = DEFAULT) -> Column:
    """The first check a raw audit row fails, or null if it passes."""
    padded = lambda c: F.col(c).isNotNull() & (F.col(c) != F.trim(F.col(c)))
    ws = r"^\s|\s$"
    return (
        F.when(F.col("requisitionid").isNull(), F.lit("null_case"))
        .when(F.col("eventdate").isNull() | F.col("eventtime").isNull(), F.lit("null_time"))
        .when((F.col("eventtime") < 0) | (F.col("eventtime") >= F.lit(NANOS_PER_DAY)), F.lit("bad_time"))
        .when(F.col("eventid").rlike(ws) | F.col("eventcategory").rlike(ws) | padded("eventid") | padded("eventcategory"), F.lit("padded_code"))
    )


def validate(events: DataFrame, cfg: Config = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (passing rows, failing rows with ``reason``)."""
    tagged = events.select(*EVENT_COLUMNS, validation_reason(cfg).alias("reason"))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def dst_local_times(events: DataFrame, access: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Local wall times that the zone skips ('gap') or shows twice ('overlap').

    ``e`` is the earlier instant showing the wall time.  A time is skipped when no
    instant shows it (``e`` shown back differs), and shown twice when one hour
    later shows it too; the zone's daylight-saving shift is one hour.
    """

    def kinds(df: DataFrame, name: str) -> DataFrame:
        rows = df.where(F.col("eventdate").isNotNull() & F.col("eventtime").isNotNull()).select(
            "eventdate", local_timestamp("eventdate", "eventtime").alias("l")
        )
        e = convert_zone("l", cfg.source_zone, "UTC")
        back = convert_zone(e, "UTC", cfg.source_zone)
        later = convert_zone(add_seconds(e, 3600), "UTC", cfg.source_zone)
        kind = F.when(back != F.col("l"), F.lit("gap")).when(later == F.col("l"), F.lit("overlap"))
        return rows.select(F.lit(name).alias("table_name"), kind.alias("kind"), "eventdate").where(F.col("kind").isNotNull())

    both = kinds(events, "lis_events").unionByName(kinds(access, "lis_access"))
    return both.groupBy("table_name", "kind", "eventdate").agg(F.count(F.lit(1)).alias("rows_found"))


def orphan_accesses(events: DataFrame, access_raw: DataFrame) -> DataFrame:
    """Access rows whose case is null or absent from the audit table, as stored."""
    cases = events.where(F.col("requisitionid").isNotNull()).select("requisitionid").distinct()
    return access_raw.join(cases, "requisitionid", "left_anti").select("requisitionid", "eventdate", "eventtime", "username")


def archive_retrieval_lag(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per case: latest archiving, first retrieval strictly after it, and the days between."""
    arch = events.where(
        F.col("requisitionid").isNotNull() & _eq("eventid", cfg.archive_code) & F.col("info").rlike(cfg.archive_pattern)
    ).groupBy("requisitionid").agg(F.max("happened_at").alias("archived_at"))
    arch = arch.where(F.col("archived_at").isNotNull())
    dela = events.where(F.col("requisitionid").isNotNull() & _eq("eventid", cfg.retrieval_code)).select(
        "requisitionid", F.col("happened_at").alias("t")
    )
    after = dela.join(arch, "requisitionid", "inner").where(F.col("t") > F.col("archived_at"))
    g = after.groupBy("requisitionid", "archived_at").agg(F.min("t").alias("retrieved_at"))
    days = micros_between("archived_at", "retrieved_at") / F.lit(86_400.0 * 1_000_000)
    return g.select("requisitionid", "archived_at", "retrieved_at", days.alias("days"))


def stored_rows_for(events: DataFrame, delivery: DataFrame) -> DataFrame:
    """Distinct stored rows on the local dates a delivery touches.

    Only those dates can hold a copy of a delivered row, so the rest of the
    store is never shuffled (the date list is small and is broadcast).
    """
    dates = delivery.select("eventdate").distinct()
    return events.join(dates, "eventdate", "left_semi").select(*EVENT_COLUMNS).distinct()


def late_arrival_report(events: DataFrame, late: DataFrame) -> DataFrame:
    """Per delivery date: rows delivered, re-sent, fresh, and the largest delay in hours."""
    stored = stored_rows_for(events, late).withColumn("_hit", F.lit(1))
    cond = [late[c].eqNullSafe(stored[c]) for c in EVENT_COLUMNS]
    rows = late.join(stored, cond, "left").select(late["delivered_at"], late["happened_at"], F.coalesce(F.col("_hit"), F.lit(0)).alias("_resent"))
    delay = micros_between("happened_at", "delivered_at") / F.lit(3600.0 * 1_000_000)
    g = rows.groupBy(F.to_date("delivered_at").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("delivered"), F.sum("_resent").cast("long").alias("resent"), F.max(delay).alias("max_delay_hours")
    )
    return g.select("delivery_date", "delivered", "resent", (F.col("delivered") - F.col("resent")).alias("fresh"), "max_delay_hours")
