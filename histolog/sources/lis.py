"""Readers of the audit tables with declared schemas.

Nothing is inferred: each table is read with its declared schema, so Parquet
files that disagree fail loudly instead of changing types silently.  The
readers stay lazy; filters and column choices of later rules reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog import schema as S
from histolog.config import DEFAULT, Config
from histolog.functions.timefn import digits_to_long, local_timestamp, utc_from_local


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_source(spark: SparkSession, path: str, schema, columns=None) -> DataFrame:
    """Read a Parquet table with a declared schema, keeping ``columns`` if given."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def with_event_time(df: DataFrame, config: Config = DEFAULT, out: str = "happened_at") -> DataFrame:
    """Add the UTC time of each row from its local date and nanosecond time of day."""
    return df.withColumn(
        out, utc_from_local("eventdate", "eventtime", config.source_zone, config.target_zone)
    )


def with_local_time(df: DataFrame, out: str = "local_at") -> DataFrame:
    return df.withColumn(out, local_timestamp("eventdate", "eventtime"))


def read_events(spark: SparkSession, path: str, config: Config = DEFAULT) -> DataFrame:
    """Audit actions with ``happened_at`` (UTC) added."""
    return with_event_time(read_source(spark, path, S.LIS_EVENTS), config)


def normalize_access(raw: DataFrame) -> DataFrame:
    """Turn the access table's digit-string time of day into bigint nanoseconds."""
    return raw.select(
        "requisitionid",
        "eventdate",
        digits_to_long(F.col("eventtime")).alias("eventtime"),
        "username",
    )


def read_access(spark: SparkSession, path: str, config: Config = DEFAULT) -> DataFrame:
    """Case accesses with bigint ``eventtime`` and ``happened_at`` (UTC) added."""
    raw = read_source(spark, path, S.LIS_ACCESS_RAW)
    return with_event_time(normalize_access(raw), config)


def read_late(spark: SparkSession, path: str, config: Config = DEFAULT) -> DataFrame:
    """A late delivery of audit actions, with ``delivered_at`` and ``happened_at``."""
    return with_event_time(read_source(spark, path, S.LIS_EVENTS_LATE), config)


def read_tables(spark: SparkSession, data_dir: str, config: Config = DEFAULT):
    """The audit actions and accesses of a folder of tables, ready for translation."""
    events = read_events(spark, table_path(data_dir, "lis_events"), config)
    access = read_access(spark, table_path(data_dir, "lis_access"), config)
    return events, access
