"""Activities that look at a group of rows: grossing, archive, processing, embedding.

Each group rule is an aggregation, so partial results combine on the map side
and no group is gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolog import config as C
from histolog.config import DEFAULT, Config
from histolog.functions.codes import parse_duration_minutes
from histolog.functions.timefn import add_minutes
from histolog.operators.emit import emit_event, emit_rules, event_struct, union_logs
from histolog.operators.joins import attach_group_latest, earliest_preceding
from histolog.operators.pick import extreme_time, order_key, pick_record
from histolog.schema import EVENT_COLUMNS

ROW_COLUMNS = EVENT_COLUMNS + ["happened_at"]


def _eq(col: str, value):
    return F.col(col) == F.lit(value)


# --- grossing (30) -------------------------------------------------------------


def grossing_finish_rows(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Grossing finishes as ``requisitionid, username, workstation, happened_at``.

    A macro row finishes at its own time; a re-grossing row at the latest time of
    any grossing-category row of the same case and user.
    """
    gross = events.where(_eq("eventcategory", cfg.grossing_category))
    re = gross.where(_eq("eventid", cfg.grossing_code))
    cols = ["requisitionid", "username", "workstation", "happened_at"]
    macro = re.where(_eq("info", cfg.macro_info)).select(*cols)
    remacro = re.where(_eq("info", cfg.remacro_info)).select("requisitionid", "username", "workstation")
    remacro = attach_group_latest(remacro, gross, ["requisitionid", "username"], "happened_at", "happened_at")
    return union_logs(macro, remacro.select(*cols))


def grossing_finish(events: DataFrame, cfg: Config = DEFAULT, finishes: DataFrame | None = None) -> DataFrame:
    finishes = grossing_finish_rows(events, cfg) if finishes is None else finishes
    return emit_event(finishes, C.GROSSING, C.FINISH, token="requisitionid", token_type=C.CASE_TOKEN, lab_ref=cfg.histology_lab)


def grossing_start(events: DataFrame, access: DataFrame, cfg: Config = DEFAULT, finishes: DataFrame | None = None) -> DataFrame:
    """Per case, the earliest access by a user strictly before one of that user's finishes."""
    finishes = grossing_finish_rows(events, cfg) if finishes is None else finishes
    per_user = earliest_preceding(
        finishes.select("requisitionid", "username", "happened_at"),
        access.select("requisitionid", "username", "happened_at"),
        ["requisitionid", "username"],
        "happened_at",
        "happened_at",
        [],
    )
    first = per_user.groupBy("requisitionid").agg(F.min(F.struct("happened_at", "username")).alias("_s"))
    starts = first.select("requisitionid", F.col("_s.happened_at").alias("happened_at"), F.col("_s.username").alias("username"))
    return emit_event(
        starts, C.GROSSING, C.START, token="requisitionid", token_type=C.CASE_TOKEN, workstation=None, lab_ref=cfg.histology_lab
    )


# --- archive (31, 32) ------------------------------------------------------------


def container_archived(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One instant per case and user at the latest archiving of remaining material."""
    rows = events.where(_eq("eventid", cfg.archive_code) & F.col("info").rlike(cfg.archive_pattern))
    latest = extreme_time(rows, ["requisitionid", "username"], "happened_at", "max")
    return emit_event(latest, C.CONTAINER_ARCHIVED, C.INSTANT, token="requisitionid", token_type=C.CASE_TOKEN, workstation=None)


def container_retrieved(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One instant per case and user at the earliest retrieval from the archive."""
    rows = events.where(_eq("eventid", cfg.retrieval_code))
    earliest = extreme_time(rows, ["requisitionid", "username"], "happened_at", "min")
    return emit_event(earliest, C.CONTAINER_RETRIEVED, C.INSTANT, token="requisitionid", token_type=C.CASE_TOKEN, workstation=None)


# --- processing (40) -------------------------------------------------------------


def processing(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Start and finish per block from its last processing start row.

    The finish lies the program's duration later; with no readable duration it
    is still emitted, with a null time.
    """
    rows = events.where(_eq("eventcategory", cfg.processing_category) & _eq("eventid", cfg.start_code))
    last = pick_record(rows, ["requisitionid", "tokenid"], "happened_at", "last", EVENT_COLUMNS, ["happened_at", "status", "username", "workstation"])
    finish_at = add_minutes("happened_at", parse_duration_minutes("status", cfg.duration_pattern))
    kw = dict(token="tokenid", token_type=C.BLOCK_TOKEN, lab_ref=cfg.histology_lab)
    rules = [
        (F.lit(True), event_struct(C.PROCESSING, C.START, **kw)),
        (F.lit(True), event_struct(C.PROCESSING, C.FINISH, at=finish_at, **kw)),
    ]
    return emit_rules(last, rules)


def processing_durations(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Minutes of each distinct processing program text."""
    rows = events.where(
        _eq("eventcategory", cfg.processing_category) & _eq("eventid", cfg.start_code) & F.col("status").isNotNull()
    )
    return rows.select("status").distinct().select("status", parse_duration_minutes("status", cfg.duration_pattern).alias("minutes"))


def unreadable_processing_durations(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Program texts (null included) that give no duration, with their row counts."""
    rows = events.where(_eq("eventcategory", cfg.processing_category) & _eq("eventid", cfg.start_code))
    counts = rows.groupBy("status").agg(F.count(F.lit(1)).alias("rows_found"))
    return counts.where(parse_duration_minutes("status", cfg.duration_pattern).isNull())


# --- embedding (51, 59) ------------------------------------------------------------


def automatic_embedding(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per block, a start from its first start row and a finish from its last stop row."""
    rows = events.where(
        F.col("eventcategory").isin(*cfg.embedding_categories)
        & F.col("status").isNotNull()
        & (F.col("status") != F.lit(cfg.manual_embedding_status))
    )
    keys = ["requisitionid", "tokenid"]
    payload = ["happened_at", "username", "workstation"]
    kw = dict(token="tokenid", token_type=C.BLOCK_TOKEN, lab_ref=cfg.histology_lab)
    first = pick_record(rows.where(_eq("eventid", cfg.start_code)), keys, "happened_at", "first", EVENT_COLUMNS, payload)
    last = pick_record(rows.where(_eq("eventid", cfg.stop_code)), keys, "happened_at", "last", EVENT_COLUMNS, payload)
    return union_logs(
        emit_event(first, C.AUTOMATIC_EMBEDDING, C.START, **kw),
        emit_event(last, C.AUTOMATIC_EMBEDDING, C.FINISH, **kw),
    )


def embedding_coordination(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One instant per block (token alone) from its last coordination stop."""
    rows = events.where(_eq("eventcategory", cfg.coordination_category) & _eq("eventid", cfg.stop_code))
    last = pick_record(rows, ["tokenid"], "happened_at", "last", EVENT_COLUMNS, ["happened_at", "requisitionid", "username", "workstation"])
    return emit_event(last, C.EMBEDDING_COORDINATION, C.INSTANT, token="tokenid", token_type=C.BLOCK_TOKEN, lab_ref=cfg.histology_lab)


# --- fused forms for the full translation -----------------------------------------------


def block_activities(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Processing (40) and automatic embedding (51) in one aggregation per (case, block).

    Each picked row is a ``min_by`` whose ordering is null outside its rule, so
    one scan and one shuffle serve the three picks; results equal
    :func:`processing` and :func:`automatic_embedding`.
    """
    proc = _eq("eventcategory", cfg.processing_category) & _eq("eventid", cfg.start_code)
    emb = (
        F.col("eventcategory").isin(*cfg.embedding_categories)
        & F.col("status").isNotNull()
        & (F.col("status") != F.lit(cfg.manual_embedding_status))
    )
    rows = events.where(proc | emb)
    payload = F.struct(*[F.col(c) for c in ["happened_at", "status", "username", "workstation"]])
    pick = lambda cond, which: F.min_by(payload, F.when(cond, order_key("happened_at", EVENT_COLUMNS, which)))
    g = rows.groupBy("requisitionid", "tokenid").agg(
        pick(proc, "last").alias("_proc"),
        pick(emb & _eq("eventid", cfg.start_code), "first").alias("_emb_start"),
        pick(emb & _eq("eventid", cfg.stop_code), "last").alias("_emb_stop"),
    )
    kw = dict(token="tokenid", token_type=C.BLOCK_TOKEN, lab_ref=cfg.histology_lab)
    finish_at = add_minutes("_proc.happened_at", parse_duration_minutes("_proc.status", cfg.duration_pattern))

    def ev(activity, etype, row, at=None):
        return event_struct(activity, etype, at=at if at is not None else f"{row}.happened_at", user=f"{row}.username", workstation=f"{row}.workstation", **kw)

    rules = [
        (F.col("_proc").isNotNull(), ev(C.PROCESSING, C.START, "_proc")),
        (F.col("_proc").isNotNull(), ev(C.PROCESSING, C.FINISH, "_proc", finish_at)),
        (F.col("_emb_start").isNotNull(), ev(C.AUTOMATIC_EMBEDDING, C.START, "_emb_start")),
        (F.col("_emb_stop").isNotNull(), ev(C.AUTOMATIC_EMBEDDING, C.FINISH, "_emb_stop")),
    ]
    return emit_rules(g, rules)


def container_activities(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Archiving (31) and retrieval (32) in one aggregation per (case, user).

    Results equal :func:`container_archived` and :func:`container_retrieved`.
    """
    arch = _eq("eventid", cfg.archive_code) & F.col("info").rlike(cfg.archive_pattern)
    dela = _eq("eventid", cfg.retrieval_code)
    g = events.where(arch | dela).groupBy("requisitionid", "username").agg(
        F.max(F.when(arch, F.col("happened_at"))).alias("_archived"),
        F.count(F.when(arch, 1)).alias("_n_arch"),
        F.min(F.when(dela, F.col("happened_at"))).alias("_retrieved"),
        F.count(F.when(dela, 1)).alias("_n_dela"),
    )
    kw = dict(token="requisitionid", token_type=C.CASE_TOKEN, workstation=None)
    rules = [
        (F.col("_n_arch") > 0, event_struct(C.CONTAINER_ARCHIVED, C.INSTANT, at="_archived", **kw)),
        (F.col("_n_dela") > 0, event_struct(C.CONTAINER_RETRIEVED, C.INSTANT, at="_retrieved", **kw)),
    ]
    return emit_rules(g, rules)
