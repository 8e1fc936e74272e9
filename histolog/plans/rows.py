"""Activities that need only the audit row itself.

Each activity is a list of row rules ``(predicate, event)``.  A single activity
runs its rules alone; the full translation and the streaming translation run
all of them together in one pass over the audit table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histolog import config as C
from histolog.config import DEFAULT, Config
from histolog.functions.codes import lifecycle_from_code
from histolog.functions.timefn import add_minutes
from histolog.operators.emit import emit_rules, event_struct

Rule = tuple[Column, Column]


def _eq(col: str, value) -> Column:
    return F.col(col) == F.lit(value)


def accessioning_finish_rules(cfg: Config = DEFAULT) -> list[Rule]:
    """A finish for each registration row, and for each manual requisition row."""
    pred = _eq("eventid", cfg.registration_code) | (
        _eq("eventid", cfg.manual_code) & _eq("eventcategory", cfg.manual_category)
    )
    return [(pred, event_struct(C.ACCESSIONING, C.FINISH, token="requisitionid", token_type=C.CASE_TOKEN))]


def decalcination_rules(cfg: Config = DEFAULT, clean: bool = False) -> list[Rule]:
    """Every decalcification row finishes; a start row also starts.

    With ``clean=True`` a row gives one event, typed by its code.
    """
    pred = _eq("eventcategory", cfg.decalcination_category)
    kw = dict(token="tokenid", token_type=C.BLOCK_TOKEN, lab_ref=cfg.histology_lab)
    if clean:
        return [(pred, event_struct(C.DECALCINATION, lifecycle_from_code("eventid", cfg.start_code), **kw))]
    return [
        (pred & _eq("eventid", cfg.start_code), event_struct(C.DECALCINATION, C.START, **kw)),
        (pred, event_struct(C.DECALCINATION, C.FINISH, **kw)),
    ]


def manual_embedding_rules(cfg: Config = DEFAULT) -> list[Rule]:
    pred = F.col("eventcategory").isin(*cfg.embedding_categories) & _eq("status", cfg.manual_embedding_status)
    ev = event_struct(
        C.MANUAL_EMBEDDING,
        lifecycle_from_code("eventid", cfg.start_code),
        token="tokenid",
        token_type=C.BLOCK_TOKEN,
        lab_ref=cfg.histology_lab,
    )
    return [(pred, ev)]


def automatic_staining_rules(cfg: Config = DEFAULT) -> list[Rule]:
    """A finish at the row's time and a start a fixed number of minutes earlier."""
    pred = _eq("eventcategory", cfg.staining_category) & _eq("status", cfg.automatic_staining_status)
    kw = dict(token="tokenid", token_type=C.SLIDE_TOKEN, lab_ref=cfg.histology_lab)
    start_at = add_minutes("happened_at", -cfg.automatic_staining_minutes)
    return [
        (pred, event_struct(C.AUTOMATIC_STAINING, C.START, at=start_at, **kw)),
        (pred, event_struct(C.AUTOMATIC_STAINING, C.FINISH, **kw)),
    ]


def manual_staining_rules(cfg: Config = DEFAULT) -> list[Rule]:
    pred = _eq("eventcategory", cfg.staining_category) & _eq("status", cfg.manual_staining_status)
    ev = event_struct(C.MANUAL_STAINING, C.FINISH, token="tokenid", token_type=C.SLIDE_TOKEN, lab_ref=cfg.histology_lab)
    return [(pred, ev)]


def ihc_staining_rules(cfg: Config = DEFAULT) -> list[Rule]:
    pred = _eq("eventcategory", cfg.staining_category) & F.col("status").isin(*cfg.ihc_statuses)
    ev = event_struct(
        C.IHC_STAINING,
        lifecycle_from_code("eventid", cfg.start_code),
        token="tokenid",
        token_type=C.SLIDE_TOKEN,
        lab_ref=cfg.ihc_lab,
    )
    return [(pred, ev)]


def scanning_rules(cfg: Config = DEFAULT) -> list[Rule]:
    pred = _eq("eventcategory", cfg.scanning_category)
    kw = dict(token="tokenid", token_type=C.SLIDE_TOKEN, lab_ref=cfg.histology_lab)
    start_at = add_minutes("happened_at", -cfg.scanning_minutes)
    return [
        (pred, event_struct(C.SCANNING, C.START, at=start_at, **kw)),
        (pred, event_struct(C.SCANNING, C.FINISH, **kw)),
    ]


def row_activity_rules(cfg: Config = DEFAULT, clean: bool = False) -> list[Rule]:
    """The rules of every activity that needs only the row itself."""
    return (
        accessioning_finish_rules(cfg)
        + decalcination_rules(cfg, clean)
        + manual_embedding_rules(cfg)
        + automatic_staining_rules(cfg)
        + manual_staining_rules(cfg)
        + ihc_staining_rules(cfg)
        + scanning_rules(cfg)
    )


def accessioning_finish(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return emit_rules(events, accessioning_finish_rules(cfg))


def decalcination(events: DataFrame, cfg: Config = DEFAULT, clean: bool = False) -> DataFrame:
    return emit_rules(events, decalcination_rules(cfg, clean))


def manual_embedding(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return emit_rules(events, manual_embedding_rules(cfg))


def automatic_staining(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return emit_rules(events, automatic_staining_rules(cfg))


def manual_staining(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return emit_rules(events, manual_staining_rules(cfg))


def ihc_staining(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return emit_rules(events, ihc_staining_rules(cfg))


def scanning(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    return emit_rules(events, scanning_rules(cfg))


def row_activities(events: DataFrame, cfg: Config = DEFAULT, clean: bool = False) -> DataFrame:
    """All row-level activities in one pass over the audit rows."""
    return emit_rules(events, row_activity_rules(cfg, clean))
