"""Temporal joins of the translation, planned so that no join fans out.

Every join here is many-to-one or one-to-one: both sides are first reduced by
aggregation to one row per join key, so a key with many rows on both sides
never produces all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_preceding(
    anchors: DataFrame,
    candidates: DataFrame,
    on: list[str],
    anchor_at: str,
    cand_at: str,
    tiebreak: list[str],
) -> DataFrame:
    """Per ``on`` key, the earliest candidate strictly before at least one anchor.

    A candidate precedes some anchor exactly when it precedes the latest anchor,
    and if any candidate does, the earliest candidate does.  So both sides reduce
    to one row per key (partial aggregation on the map side) before a one-to-one
    join.  Ties at the earliest time go to the smallest ``tiebreak`` values, nulls
    first.  Rows with a null key or time take no part.  Returns ``on``,
    ``cand_at`` and ``tiebreak``.
    """
    valid_a = anchors.where(F.col(anchor_at).isNotNull())
    valid_c = candidates.where(F.col(cand_at).isNotNull())
    for k in on:
        valid_a = valid_a.where(F.col(k).isNotNull())
        valid_c = valid_c.where(F.col(k).isNotNull())
    latest = valid_a.groupBy(*on).agg(F.max(anchor_at).alias("_latest"))
    first = valid_c.groupBy(*on).agg(F.min(F.struct(F.col(cand_at), *[F.col(c) for c in tiebreak])).alias("_first"))
    return (
        first.join(latest, on=on, how="inner")
        .where(F.col("_first")[cand_at] < F.col("_latest"))
        .select(*on, *[F.col("_first")[c].alias(c) for c in [cand_at, *tiebreak]])
    )


def attach_group_latest(rows: DataFrame, pool: DataFrame, keys: list[str], at: str, out: str) -> DataFrame:
    """Give each row the latest ``at`` of its key group in ``pool``.

    Null keys find no group and drop out; repeated rows stay repeated.
    """
    latest = pool.groupBy(*keys).agg(F.max(at).alias(out))
    return rows.join(latest, on=keys, how="inner")


def exclude_matching(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` with no equal ``keys`` in ``right`` (nulls never match)."""
    return left.join(right.select(*keys).distinct(), on=keys, how="left_anti")


def attach_batch_bounds(rows: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Many-to-one join of per-batch bounds onto the member rows (one bounds row per key)."""
    return rows.join(bounds, on=keys, how="inner")
