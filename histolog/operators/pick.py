"""Per-group selection of one whole row, or of an extreme time.

All of these are aggregations, so Spark combines partial results on the map side
before the shuffle; a key that holds a large share of the rows never gathers
its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histolog.functions.timefn import epoch_micros


def order_key(at: str, tiebreak: list[str], which: str = "first") -> Column:
    """Sort key of a row: time first (a null time loses to any other), then tie-breaks.

    ``which='first'`` prefers the earliest time, ``'last'`` the latest; equal times
    are decided by ``tiebreak`` ascending with nulls first.
    """
    t = epoch_micros(at) if which == "first" else -epoch_micros(at)
    return F.struct(F.col(at).isNull().alias("_null_at"), t.alias("_at"), *[F.col(c) for c in tiebreak])


def pick_record(
    df: DataFrame, keys: list[str], at: str, which: str, tiebreak: list[str], payload: list[str]
) -> DataFrame:
    """One row per ``keys`` group: the first or last row by time, whole.

    Returns ``keys`` plus ``payload`` taken from the chosen row.  Null key values
    form their own groups.
    """
    chosen = F.min_by(F.struct(*[F.col(c) for c in payload]), order_key(at, tiebreak, which))
    return df.groupBy(*keys).agg(chosen.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in payload])


def extreme_time(df: DataFrame, keys: list[str], at: str, which: str, out: str | None = None) -> DataFrame:
    """Earliest (``which='min'``) or latest time per key, ignoring null times."""
    agg = F.min if which == "min" else F.max
    return df.groupBy(*keys).agg(agg(at).alias(out or at))
