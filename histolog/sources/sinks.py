"""Writers of audit tables and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolog.schema import LOG_COLUMNS
from histolog.session import shares


def repartition_write(
    df: DataFrame,
    path: str,
    keys=("eventid", "requisitionid"),
    partitions: int | None = None,
    mode: str = "errorifexists",
) -> str:
    """Hash-partition on the first of ``keys`` present and write a Parquet dataset.

    Each file holds rows of few key values, so readers filtering on the key skip
    most files.  Adaptive execution splits a partition that is measured to be too
    large for one task, so a very common key value becomes several files.  With
    none of the keys present the rows are written as they are.  An existing ``path`` is an error unless the caller
    passes ``mode="overwrite"``.
    """
    key = next((k for k in keys if k in df.columns), None)
    if key is not None:
        df = df.hint("rebalance", *([partitions] if partitions else []), F.col(key))
    df.write.mode(mode).parquet(path)
    return path


def write_log(log: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write the ten log columns as a Parquet dataset."""
    log.select(*LOG_COLUMNS).write.mode(mode).parquet(path)
    return path


def with_event_date(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS, F.to_date("happened_at").alias("event_date"))


def write_partitioned_log(log: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write the log partitioned by ``event_name`` and UTC ``event_date``.

    With ``mode="overwrite"`` dynamic partition overwrite replaces only the
    partitions present in ``log``; rows without a time go to the null-date
    partition.  Rows are range-partitioned on (activity, date, case) first, so
    each task writes a contiguous run of folders (about one file per folder) and
    a busy activity-day is split between tasks by case.  A larger log means more
    tasks, as each sorts its rows by folder and should do so in memory.
    """
    out = with_event_date(log).repartitionByRange(shares(log), "event_name", "event_date", "requisitionid")
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_name", "event_date")
        .parquet(path)
    )
    return path


def write_sorted(df: DataFrame, path: str, order: list, mode: str = "errorifexists") -> str:
    """Write ``df`` globally sorted: range-partitioned, so file i holds keys below file i+1."""
    df.orderBy(*order).write.mode(mode).parquet(path)
    return path
