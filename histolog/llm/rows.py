"""Row identity and document tables, shared by the operators of this package."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
KEY = ["_row_a", "_row_b"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(*columns: str) -> list:
    """Two hashes that identify a row by its content, never null; repeated rows share them."""
    return [F.xxhash64(*columns).alias(KEY[0]), F.xxhash64(F.lit(1), *reversed(columns)).alias(KEY[1])]


def keyed(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the row key over ``columns`` in front of its own columns."""
    return df.select(*row_key(*columns), *[F.col(f"`{c}`") for c in df.columns])


def once(df: DataFrame) -> DataFrame:
    """One row for each row key."""
    w = Window.partitionBy(*KEY).orderBy(*KEY)
    return df.withColumn("_nth", F.row_number().over(w)).where("_nth = 1").drop("_nth")


def lower_ascii(column):
    """Lower-cases A-Z alone, whatever the language."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bind(value, body):
    """``body`` of a value that is computed once, also where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values, mix):
    """Each element mixed with all before it, in steps that double their reach; ``mix`` must be associative."""
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    reach = lambda step: F.call_function("shiftleft", F.lit(1), step)
    longer = lambda all_, step: F.transform(all_, lambda x, k: F.when(k >= reach(step), mix(F.get(all_, k - reach(step)), x)).otherwise(x))
    return F.aggregate(steps, values, longer)


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that are written out and that nothing refers to any more.

    Spark does so only when the garbage of its driver is collected, which can take half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
