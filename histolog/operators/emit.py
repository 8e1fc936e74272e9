"""Projection of audit rows onto the ten event-log columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.schema import EVENT_LOG, LOG_COLUMNS, LOG_TYPES
from histolog.config import REVISION


def _value(v, name: str) -> Column:
    """A column name, a Column or a literal (None for a typed null).

    Names and literals become one SQL expression each, which keeps plan
    construction to a single call per column.
    """
    sql_type = LOG_TYPES[name].simpleString()
    if isinstance(v, Column):
        return v.cast(LOG_TYPES[name]).alias(name)
    if isinstance(v, str):
        ident = ".".join(f"`{part}`" for part in v.split("."))
        return F.expr(f"CAST({ident} AS {sql_type}) AS `{name}`")
    if v is None:
        return F.expr(f"CAST(NULL AS {sql_type}) AS `{name}`")
    if isinstance(v, bool) or not isinstance(v, int):
        raise TypeError(f"unsupported literal for {name}: {v!r}")
    return F.expr(f"CAST({v} AS {sql_type}) AS `{name}`")


def event_columns(
    activity: int,
    event_type,
    at="happened_at",
    token="requisitionid",
    token_type: int = 0,
    user="username",
    workstation="workstation",
    lab_ref=None,
    case="requisitionid",
) -> list[Column]:
    """The ten log columns, typed, built from names, expressions or literals.

    Pass ``workstation=None`` or ``lab_ref=None`` for typed nulls.
    """
    values = {
        "event_name": activity,
        "event_type": event_type,
        "happened_at": at,
        "requisitionid": case,
        "token_id": token,
        "token_type": token_type,
        "revision": REVISION,
        "username": user,
        "workstation": workstation,
        "lab_ref": lab_ref,
    }
    return [_value(values[n], n) for n in LOG_COLUMNS]


def emit_event(df: DataFrame, activity: int, event_type, **kw) -> DataFrame:
    """One log row per input row."""
    return df.select(*event_columns(activity, event_type, **kw))


def event_struct(activity: int, event_type, **kw) -> Column:
    return F.struct(*event_columns(activity, event_type, **kw))


def emit_rules(df: DataFrame, rules: list[tuple[Column, Column]]) -> DataFrame:
    """Apply several row rules in one pass over ``df``.

    Each rule is ``(predicate, event_struct)``; a row yields one log row for every
    rule whose predicate holds, so one row can feed several activities.  The
    rows are generated with ``inline`` inside the same stage as the scan.
    """
    keep = reduce(lambda a, b: a | b, [p for p, _ in rules])
    events = F.array_compact(F.array(*[F.when(p, s) for p, s in rules]))
    return df.filter(keep).select(F.inline(events)).select(*LOG_COLUMNS)


def union_logs(*logs: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), logs)
