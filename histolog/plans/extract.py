"""Ingest of a whole raw extract: both tables appear together, or the earlier ones stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog import schema as S
from histolog.sources.convert import read_time_files
from histolog.sources.lis import read_source
from histolog.sources.sinks import repartition_write
from histolog.sources.store import TableVersions

#: Folder of the extract, its columns, and the key that its rows are dealt by.
SOURCES = {"events": (S.LIS_EVENTS, "eventid"), "access": (S.LIS_ACCESS, "requisitionid")}


def ingest_extract(spark: SparkSession, extract: str, root: str) -> str:
    """Write the folders ``events`` and ``access`` of a raw extract as tables of the same names.

    Times of day become nanoseconds whatever their unit in each file, and rows are hash-partitioned by
    action code and by case.  The number of rows written is compared with what the files' footers say.
    Only then do the new tables take the place of those of an earlier run, both in one step.  Returns
    the folder that now holds them.
    """
    versions, counts = TableVersions(spark, root), {}
    folder = versions.new_folder()
    for name, (schema, key) in SOURCES.items():
        rows, expected = read_time_files(spark, f"{extract}/{name}", schema)
        repartition_write(rows, f"{folder}/{name}", keys=(key,))
        counts[name] = read_source(spark, f"{folder}/{name}", schema).count()
        if counts[name] != expected:
            raise RuntimeError(f"{name}: {expected} rows in the files, {counts[name]} written")
    versions.commit(folder, {"rows": counts})
    return folder


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of both tables as last ingested, with their ``source``; accesses lack most columns."""
    folder = TableVersions(spark, root).current()["folder"]
    tables = [read_source(spark, f"{folder}/{name}", schema).withColumn("source", F.lit(name)) for name, (schema, _) in SOURCES.items()]
    return tables[0].unionByName(tables[1], allowMissingColumns=True).select("source", *S.EVENT_COLUMNS)
