"""Exact percentiles of groups, however many rows one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bound of the estimate's rank error, one part in so many; the margin searched around it is larger.
ACCURACY = 10_000
MARGIN = 0.001


def rows_at_rank(rows: DataFrame, keys: list[str], order: list[str], percents: list[int]) -> DataFrame:
    """For each group of ``keys`` and each percentage, the row number ceil(n * percent / 100) of its n rows.

    Rows are ordered by the columns in ``order``, of which the first must be a number and not null.
    An estimate of the percentile narrows the search to a small share of the group.  Rows below it
    are only counted, and equal rows count as one, so no task has to sort a whole group.
    Returns ``keys``, ``percent`` and the ``order`` columns.
    """
    value = order[0]
    near = [min(max(p / 100 + m, 0.0), 1.0) for p in percents for m in (-MARGIN, MARGIN)]
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, near, ACCURACY).alias("_near"))
    wanted = [
        F.struct(F.lit(p).alias("percent"), F.call_function("div", F.col("_n") * p + 99, F.lit(100)).alias("_rank"), F.col("_near")[2 * i].alias("_low"), F.col("_near")[2 * i + 1].alias("_high"))
        for i, p in enumerate(percents)
    ]
    groups = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], F.inline(F.array(*wanted)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    inside = rows.join(groups, same).where(F.col(value) <= F.col("_high"))
    at = F.when(F.col(value) >= F.col("_low"), F.struct(*order)).alias("_at")
    counted = inside.groupBy(*keys, "percent", "_rank", at).agg(F.count(F.lit(1)).alias("_same"))
    upto = F.sum("_same").over(Window.partitionBy(*keys, "percent").orderBy("_at"))
    found = counted.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_same") < F.col("_rank")))
    return found.select(*keys, "percent", *[f"_at.{c}" for c in order])
