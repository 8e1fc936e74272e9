"""Ordered operations along one actor's timeline that stay bounded per task.

A plain ``Window.partitionBy(actor)`` puts every row of an actor in one task, and
one shared machine account can hold a large share of all rows.  These operators
partition by ``(actor, time bucket)`` instead and then carry the edge of each
bucket to its neighbour through a small table with one row per actor and bucket.
The results equal those of the unbucketed window.

``order`` is a list of column names that orders the timeline ascending with nulls
first; it must order rows completely, up to identical rows.  Rows with a null key
or null bucket should be removed by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour(
    df: DataFrame,
    key: list[str],
    order: list[str],
    values: list[str],
    bucket: str,
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: its value in the previous
    (or next) row of the same key's timeline; null at the timeline's edge."""
    keys = list(key) + [bucket]
    previous = direction == "previous"
    shift, back = (F.lag, F.lead) if previous else (F.lead, F.lag)
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.select(
        "*",
        *[shift(F.col(v)).over(w).alias(prefix + v) for v in values],
        shift(F.lit(True)).over(w).alias("_inside"),
        back(F.lit(True)).over(w).alias("_followed"),
    )
    fields = [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    if set(df.columns) <= {*keys, *order, *values}:
        # Both uses of ``out`` read the same columns, so they share the window's exchange.
        ends = out.where(F.col("_followed").isNull()).select(*keys, F.struct(*fields).alias("_end"))
    else:
        # The rows would be dealt out again for this; one row per bucket and task is less.
        edge = F.max if previous else F.min
        ends = df.groupBy(*keys).agg(edge(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *fields)).alias("_end"))
    wb = Window.partitionBy(*key).orderBy(bucket)
    carry = ends.select(*keys, shift(F.col("_end")).over(wb).alias("_carry"))
    out = out.join(carry, on=keys, how="left")
    for i, v in enumerate(values):
        out = out.withColumn(
            prefix + v, F.when(F.col("_inside").isNull(), F.col("_carry")[f"_v{i}"]).otherwise(F.col(prefix + v))
        )
    return out.drop("_inside", "_followed", "_carry")


def neighbours(
    df: DataFrame,
    key: list[str],
    order: list[str],
    previous: list[str],
    following: list[str],
    bucket: str,
) -> DataFrame:
    """Add ``prev_<v>`` for ``previous`` and ``next_<v>`` for ``following`` in one pass:
    one window, one edge aggregation, one carry window and one join."""
    keys = list(key) + [bucket]
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.select(
        "*",
        *[F.lag(F.col(v)).over(w).alias("prev_" + v) for v in previous],
        *[F.lead(F.col(v)).over(w).alias("next_" + v) for v in following],
        F.lag(F.lit(True)).over(w).alias("_has_prev"),
        F.lead(F.lit(True)).over(w).alias("_has_next"),
    )
    order_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    ends = out.groupBy(*keys).agg(
        F.max(F.struct(*order_fields, *[F.col(v).alias(f"_v{i}") for i, v in enumerate(previous)])).alias("_last"),
        F.min(F.struct(*order_fields, *[F.col(v).alias(f"_v{i}") for i, v in enumerate(following)])).alias("_first"),
    )
    wb = Window.partitionBy(*key).orderBy(bucket)
    carry = ends.select(*keys, F.lag("_last").over(wb).alias("_carry_prev"), F.lead("_first").over(wb).alias("_carry_next"))
    out = out.join(carry, on=keys, how="left")
    for i, v in enumerate(previous):
        out = out.withColumn("prev_" + v, F.when(F.col("_has_prev").isNull(), F.col("_carry_prev")[f"_v{i}"]).otherwise(F.col("prev_" + v)))
    for i, v in enumerate(following):
        out = out.withColumn("next_" + v, F.when(F.col("_has_next").isNull(), F.col("_carry_next")[f"_v{i}"]).otherwise(F.col("next_" + v)))
    return out.drop("_has_prev", "_has_next", "_carry_prev", "_carry_next")


def running_total(
    df: DataFrame, key: list[str], order: list[str], value: str, bucket: str, out: str, peers: bool = False
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` along the key's timeline.

    With ``peers=True`` rows equal in ``order`` share one total (a RANGE frame);
    the bucket must then be a function of the ``order`` columns.
    """
    keys = list(key) + [bucket]
    w = Window.partitionBy(*keys).orderBy(*order)
    if peers:
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = df.withColumn(out, F.sum(value).over(w))
    totals = within.groupBy(*keys).agg(F.sum(value).alias("_total"))
    wb = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_offset"))
    return (
        within.join(offsets, on=keys, how="left")
        .withColumn(out, F.col(out) + F.col("_offset"))
        .drop("_offset")
    )


def previous_action(df: DataFrame, actor: str, at: str, values: list[str], order: list[str] | None = None, bucket_hours: int = 24) -> DataFrame:
    """Add ``prev_<v>`` from the same actor's previous row in time order (null actors never match)."""
    from histolog.functions.timefn import hour_bucket

    rows = df.where(F.col(actor).isNotNull() & F.col(at).isNotNull()).withColumn("_bucket", hour_bucket(at, bucket_hours))
    return neighbour(rows, [actor], order or [at], values, "_bucket", "previous").drop("_bucket")


def gap_to_next(df: DataFrame, actor: str, at: str, order: list[str] | None = None, bucket_hours: int = 24, out: str = "gap_us") -> DataFrame:
    """Add ``out``: microseconds until the same actor's next row (null for the last)."""
    from histolog.functions.timefn import hour_bucket, micros_between

    rows = df.where(F.col(actor).isNotNull() & F.col(at).isNotNull()).withColumn("_bucket", hour_bucket(at, bucket_hours))
    nxt = neighbour(rows, [actor], order or [at], [at], "_bucket", "next", "_next_")
    return nxt.withColumn(out, micros_between(at, f"_next_{at}")).drop("_bucket", f"_next_{at}")


def sessionize(df: DataFrame, actor: str, at: str, gap_us, out: str = "session", bucket_hours: int = 24) -> DataFrame:
    """Number each actor's runs of rows from 0: a gap strictly above ``gap_us`` opens a new one.

    ``gap_us`` is a constant or a per-row column of microseconds; rows at equal
    times share a run.
    """
    from histolog.functions.timefn import hour_bucket, micros_between

    limit = gap_us if isinstance(gap_us, Column) else F.lit(int(gap_us))
    rows = df.where(F.col(actor).isNotNull() & F.col(at).isNotNull()).withColumn("_bucket", hour_bucket(at, bucket_hours))
    rows = neighbour(rows, [actor], [at], [at], "_bucket", "previous", "_prev_")
    opens = F.col(f"_prev_{at}").isNotNull() & (micros_between(f"_prev_{at}", at) > limit)
    rows = rows.withColumn("_opens", F.when(opens, 1).otherwise(0))
    rows = running_total(rows, [actor], [at], "_opens", "_bucket", out, peers=True)
    return rows.withColumn(out, F.col(out).cast("int")).drop("_opens", "_bucket", f"_prev_{at}")
