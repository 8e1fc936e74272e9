"""Dispatch of cases to pathologists: assignment (80) and reassignment (81)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histolog import config as C
from histolog.config import DEFAULT, Config
from histolog.operators.emit import emit_event
from histolog.operators.joins import exclude_matching
from histolog.operators.pick import order_key, pick_record
from histolog.schema import EVENT_COLUMNS

PAYLOAD = EVENT_COLUMNS + ["happened_at"]


def first_per_recipient(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The first dispatch row per case and recipient (``info``, compared exactly).

    Null cases and a null recipient form their own groups.  Returns the whole
    chosen row plus ``recipient``.
    """
    rows = events.where(F.col("eventid").isin(*cfg.dispatch_codes)).withColumn("recipient", F.col("info"))
    return pick_record(rows, ["requisitionid", "recipient"], "happened_at", "first", EVENT_COLUMNS, [c for c in PAYLOAD if c != "requisitionid"])


def case_dispatch_recipients(events: DataFrame, cfg: Config = DEFAULT, firsts: DataFrame | None = None) -> DataFrame:
    """Per case and recipient, the first dispatch and the order recipients were reached.

    The window runs over one case's distinct recipients, not over its rows.
    """
    firsts = first_per_recipient(events, cfg) if firsts is None else firsts
    rank = F.row_number().over(Window.partitionBy("requisitionid").orderBy(order_key("happened_at", EVENT_COLUMNS, "first")))
    return firsts.select(
        "requisitionid",
        "recipient",
        F.col("happened_at").alias("first_at"),
        F.col("username").alias("dispatcher"),
        rank.cast("int").alias("recipient_rank"),
    )


def first_dispatch(events: DataFrame, cfg: Config = DEFAULT, firsts: DataFrame | None = None) -> DataFrame:
    """The first dispatch row of each case: the first of its per-recipient firsts."""
    firsts = first_per_recipient(events, cfg) if firsts is None else firsts
    return pick_record(firsts, ["requisitionid"], "happened_at", "first", EVENT_COLUMNS, ["happened_at", "username"])


def case_assignment(events: DataFrame, cfg: Config = DEFAULT, firsts: DataFrame | None = None) -> DataFrame:
    first = first_dispatch(events, cfg, firsts)
    return emit_event(first, C.CASE_ASSIGNMENT, C.INSTANT, token="requisitionid", token_type=C.CASE_TOKEN, workstation=None)


def case_reassignment(events: DataFrame, cfg: Config = DEFAULT, firsts: DataFrame | None = None, clean: bool = False) -> DataFrame:
    """An instant at the first dispatch to each recipient of a case.

    By default every such row is emitted twice and the first recipient is
    included.  With ``clean=True`` rows at the case's first dispatch (same case
    and time) are removed and the rest are emitted once.
    """
    firsts = first_per_recipient(events, cfg) if firsts is None else firsts
    kw = dict(token="requisitionid", token_type=C.CASE_TOKEN, workstation=None)
    if clean:
        first = first_dispatch(events, cfg, firsts).select("requisitionid", "happened_at")
        later = exclude_matching(firsts, first, ["requisitionid", "happened_at"])
        return emit_event(later, C.CASE_REASSIGNMENT, C.INSTANT, **kw)
    doubled = firsts.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("_copy"))
    return emit_event(doubled, C.CASE_REASSIGNMENT, C.INSTANT, **kw)


def dispatch_reassignment_rate(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per UTC month of a case's first dispatch: cases, cases with two or more recipients, and their share."""
    firsts = first_per_recipient(events, cfg)
    per_case = firsts.where(F.col("requisitionid").isNotNull()).groupBy("requisitionid").agg(
        F.min(F.struct(order_key("happened_at", EVENT_COLUMNS, "first").alias("k"), F.col("happened_at"))).alias("_f"),
        F.count(F.lit(1)).alias("recipients"),
    )
    per_case = per_case.select(F.col("_f.happened_at").alias("first_at"), "recipients").where(F.col("first_at").isNotNull())
    monthly = per_case.groupBy(F.trunc(F.to_date("first_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("cases"), F.sum(F.when(F.col("recipients") >= 2, 1).otherwise(0)).cast("long").alias("reassigned")
    )
    return monthly.select("month_start", "cases", "reassigned", (F.col("reassigned") / F.col("cases")).alias("rate"))
