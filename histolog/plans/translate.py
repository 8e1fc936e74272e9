"""The full translation: sixteen activities as one event log.

By default the audit rows are first staged once, partitioned by rule family
(:mod:`histolog.plans.staging`), and each rule reads only its family's
partition.  Unstaged, row-level activities share one pass over the audit rows
and each grouped activity is its own aggregation over a filtered scan.  Intermediates that
several activities share (access starts, grossing finishes, per-recipient first
dispatches, sectioning tables) are built once and referenced by each user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolog.config import DEFAULT, Config
from histolog.operators.emit import union_logs
from histolog.plans import accessioning as acc
from histolog.plans import dispatch, grouped, rows
from histolog.plans.staging import Families, family_predicates, should_stage, staged_families
from histolog.plans.sectioning import Sectioning
from histolog.schema import LOG_COLUMNS


CASE_SCOPE = "case"
TOKEN_SCOPE = "token"
USER_SCOPE = "user"


def case_parts(
    events: DataFrame,
    access: DataFrame,
    cfg: Config = DEFAULT,
    clean: bool = False,
    fam: Families | None = None,
    starts: DataFrame | None = None,
) -> list[DataFrame]:
    """Activities whose rows for a case depend only on that case's rows and accesses.

    ``fam`` gives each rule its family of rows (staged partitions); without it
    every rule filters ``events`` itself and the row-level rules share one pass.
    """
    fam = fam or Families(events, None, cfg)
    acc_rows = fam("accessioning")
    starts = acc.start_access_rows(acc_rows, access, cfg) if starts is None else starts
    finishes = grouped.grossing_finish_rows(fam("grossing"), cfg)
    firsts = dispatch.first_per_recipient(fam("dispatch"), cfg)
    if fam.is_staged:
        row_level = [
            rows.accessioning_finish(acc_rows, cfg),
            rows.decalcination(fam("decalcination"), cfg, clean),
            rows.manual_embedding(fam("embedding"), cfg),
            rows.automatic_staining(fam("staining"), cfg),
            rows.manual_staining(fam("staining"), cfg),
            rows.ihc_staining(fam("staining"), cfg),
            rows.scanning(fam("scanning"), cfg),
        ]
    else:
        row_level = [rows.row_activities(events, cfg, clean)]
    return row_level + [
        acc.accessioning_start_access(acc_rows, access, cfg, starts),
        grouped.grossing_finish(fam("grossing"), cfg, finishes),
        grouped.grossing_start(fam("grossing"), access, cfg, finishes),
        *_container_and_block_parts(fam, cfg),
        dispatch.case_assignment(fam("dispatch"), cfg, firsts),
        dispatch.case_reassignment(fam("dispatch"), cfg, firsts, clean),
    ]


def _container_and_block_parts(fam: Families, cfg: Config) -> list[DataFrame]:
    """Archive/retrieval and processing/automatic embedding: one fused aggregation each over
    the whole table, or the separate rules over their staged partitions."""
    if fam.is_staged:
        return [
            grouped.container_archived(fam("archive"), cfg),
            grouped.container_retrieved(fam("archive"), cfg),
            grouped.processing(fam("processing"), cfg),
            grouped.automatic_embedding(fam("embedding"), cfg),
        ]
    return [grouped.container_activities(fam("archive"), cfg), grouped.block_activities(fam("processing"), cfg)]


def token_parts(events: DataFrame, cfg: Config = DEFAULT, fam: Families | None = None) -> list[DataFrame]:
    """Activities grouped by token alone."""
    fam = fam or Families(events, None, cfg)
    return [grouped.embedding_coordination(fam("coordination"), cfg)]


def user_parts(
    events: DataFrame, starts: DataFrame, cfg: Config = DEFAULT, clean: bool = False, fam: Families | None = None
) -> list[DataFrame]:
    """Activities that depend on a user's whole timeline: manual accessioning and sectioning.

    ``starts`` are the access starts (``requisitionid, happened_at, username``)
    that enter the users' accessioning timelines.
    """
    fam = fam or Families(events, None, cfg)
    return [
        acc.accessioning_start_manual(fam("accessioning"), None, cfg, starts),
        Sectioning(fam("sectioning"), cfg, clean).log(),
    ]


def _families(events: DataFrame, cfg: Config, stage) -> Families:
    if stage == "auto":
        stage = should_stage(events)
    return staged_families(events, cfg) if stage else Families(events, None, cfg)


def scoped_log(events: DataFrame, access: DataFrame, cfg: Config = DEFAULT, clean: bool = False, stage="auto") -> DataFrame:
    """The log with ``_scope`` and ``_key``: the case, token or user whose input rows determine the row."""
    fam = _families(events, cfg, stage)
    starts = acc.start_access_rows(fam("accessioning"), access, cfg)
    tag = lambda df, scope, key: df.select(*LOG_COLUMNS, F.lit(scope).alias("_scope"), F.col(key).alias("_key"))
    parts = (
        [tag(df, CASE_SCOPE, "requisitionid") for df in case_parts(events, access, cfg, clean, fam, starts)]
        + [tag(df, TOKEN_SCOPE, "token_id") for df in token_parts(events, cfg, fam)]
        + [tag(df, USER_SCOPE, "username") for df in user_parts(events, starts, cfg, clean, fam)]
    )
    return union_logs(*parts)


def translate_all(
    events: DataFrame,
    access: DataFrame,
    cfg: Config = DEFAULT,
    token_ids: str = "token",
    clean: bool = False,
    stage="auto",
) -> DataFrame:
    """Translate audit actions and case accesses into the event log.

    ``token_ids='case'`` writes the case id as token id on every row.
    ``clean=True`` switches on the corrected readings: one decalcification event
    per row, reassignments without the first dispatch and emitted once, and
    closed sectioning batches finishing at the next batch's first scan.
    ``stage=True`` first writes the rule-relevant rows once, partitioned by rule
    family (one job), so each rule reads only its partition; ``stage=False``
    keeps the whole translation one lazy plan over ``events``; ``"auto"`` stages
    when the audit files exceed :data:`histolog.plans.staging.STAGE_ABOVE_BYTES`.
    """
    fam = _families(events, cfg, stage)
    starts = acc.start_access_rows(fam("accessioning"), access, cfg)
    log = union_logs(
        *case_parts(events, access, cfg, clean, fam, starts),
        *token_parts(events, cfg, fam),
        *user_parts(events, starts, cfg, clean, fam),
    )
    if token_ids == "case":
        log = log.withColumn("token_id", F.col("requisitionid"))
    elif token_ids != "token":
        raise ValueError("token_ids must be 'token' or 'case'")
    return log.select(*LOG_COLUMNS)


def order_log(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sort ascending, nulls first, on ``by`` and then the remaining columns."""
    by = list(by or ["happened_at"])
    rest = [c for c in LOG_COLUMNS if c not in by]
    return log.orderBy(*[F.col(c).asc_nulls_first() for c in by + rest])


def head_log(log: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` events in time order (a top-k, not a full sort)."""
    return order_log(log).limit(n)


def case_trace(log: DataFrame, case_id: int) -> DataFrame:
    """All events of one case in time order; the id compares exactly as bigint."""
    return order_log(log.where(F.col("requisitionid") == F.lit(case_id).cast("long")))


def translate_case(events: DataFrame, access: DataFrame, case_id: int | None, cfg: Config = DEFAULT, clean: bool = False) -> DataFrame:
    """The log rows of one case, from no more input rows than these depend on.

    Most rules look at the case's own rows.  Coordination also needs the other rows of its blocks,
    sectioning all scans of the technicians who cut them, and a manual requisition the registrations
    of its user, with the first accesses of the cases that this user opened.  The log itself is not written.
    """
    case = F.lit(case_id).cast("long")
    of_case = F.col("requisitionid") == case
    own, own_access = events.where(of_case), access.where(of_case)
    among = lambda df, column, keys: df.join(keys.select(F.col(column).alias("_k")).distinct(), F.col(column) == F.col("_k"), "left_semi")
    family = lambda name: family_predicates(cfg)[name]

    coordinated = among(events.where(family("coordination")), "tokenid", own.where(family("coordination")))
    scans = among(events.where(family("sectioning")), "username", own.where(family("sectioning")))
    manual = own.where(F.col("eventid") == F.lit(cfg.manual_code)).where(family("accessioning"))
    opened = among(access, "username", manual)
    registered = events.where(family("accessioning"))
    starts = acc.start_access_rows(among(registered, "requisitionid", opened), among(access, "requisitionid", opened), cfg)
    timelines = among(registered, "username", manual)
    shared = union_logs(
        *token_parts(coordinated, cfg),
        acc.accessioning_start_manual(timelines, None, cfg, among(starts, "username", manual)),
        Sectioning(scans, cfg, clean).log(),
    )
    return union_logs(*case_parts(own, own_access, cfg, clean), shared.where(of_case)).select(*LOG_COLUMNS)


EXPORT_KEYS = ["happened_at", "requisitionid", "event_name", "event_type"]


def export_order() -> list:
    """Time, case, activity, type, then the remaining columns; ascending, nulls first."""
    rest = [c for c in LOG_COLUMNS if c not in EXPORT_KEYS]
    return [F.col(c).asc_nulls_first() for c in EXPORT_KEYS + rest]


def sort_for_export(log: DataFrame) -> DataFrame:
    """The log ordered for process-mining tools."""
    return log.orderBy(*export_order())


def largest_case(events: DataFrame) -> int | None:
    """The largest case id of the audit table (one scalar to the driver)."""
    row = events.agg(F.max("requisitionid").alias("m")).first()
    return None if row is None else row["m"]
