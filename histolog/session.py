"""Session settings and the shared folder for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.histolog.workspace"


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "histolog", extra: dict | None = None) -> SparkSession:
    """A session with the settings the translation relies on.

    UTC session time zone, adaptive execution with skew-join splitting and
    partition coalescing, and no web UI.
    """
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")  # Plans are built faster without call sites.
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    Taken from ``spark.histolog.workspace`` if set, else from the cluster's
    checkpoint folder (``spark.checkpoint.dir``).  One of them must name a folder
    that every executor can reach.
    """
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if ws:
        return ws
    cp = spark.conf.get("spark.checkpoint.dir", None)
    if not cp:
        cp = spark.sparkContext.getCheckpointDir()
    if not cp:
        raise RuntimeError(
            f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared folder for written tables"
        )
    return os.path.join(cp, "histolog")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), name, uuid.uuid4().hex)


def materialize(df, name: str):
    """Compute ``df`` once and cut its lineage.

    Writes a Parquet table under the shared folder and reads it back: one job,
    and the table survives the loss of executors (an eager ``checkpoint()`` would
    compute ``df`` twice unless it were also cached).
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_bytes(df) -> int:
    """Catalyst's size estimate of ``df`` in bytes, from the file listing it already made."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def table_bytes(df) -> list[int]:
    """Size of each table that ``df`` reads, once for each time; tables of unknown size are left out."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size())]
    return [size for size in sizes if size < 1 << 60]


def files_bytes(df) -> int:
    """Size of the tables that ``df`` reads, whatever it does with them; tables of unknown size do not count."""
    return sum(table_bytes(df))


#: Size, as stored, of the rows that one task gets from :func:`spread`.
SHARE_BYTES = 4 << 20


def spread(df, *keys):
    """Hash-partition ``df`` by ``keys``, so that a larger table means more tasks, not larger ones.

    The session's number of shuffle partitions is the least.  The number is always given, as Spark would
    otherwise put small partitions together again, by their size when compressed.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = files_bytes(df) // SHARE_BYTES
    return df.repartition(max(wanted, least), *keys)


def shares(df) -> int:
    """Number of tasks for the rows of ``df`` if these are about as many as in the largest table it reads.

    A table that is read several times counts once.  The session's number of shuffle partitions is the least.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(max(table_bytes(df), default=0) // SHARE_BYTES, least)
