"""The nightly job: from an extract and a late delivery to cleaned tables and an event log, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histolog import schema as S
from histolog.config import DEFAULT, Config
from histolog.plans.audit import validate
from histolog.plans.translate import translate_all
from histolog.session import spread
from histolog.sources.lis import normalize_access, read_source, with_event_time
from histolog.sources.sinks import write_partitioned_log
from histolog.sources.store import TableVersions, content_id


def run_nightly(spark: SparkSession, deliveries: list[DataFrame], access: DataFrame, root: str, cfg: Config = DEFAULT) -> dict:
    """Clean and translate all ``deliveries`` of audit rows and the raw ``access`` rows, and publish the result.

    Rows that no rule based on time can use go to ``quarantine`` with the reason.  Of the others, equal
    rows count once (``events``, ``access``).  The ``log`` made from them is partitioned by activity and
    UTC date.  All four tables become visible in one step, at the very end, so a run that stops
    leaves the tables of the run before.  If the cleaned tables are what they were, they and their log
    stay in place.

    Returns what was published: folders of the ``tables``, and a ``report`` of the rows read,
    quarantined, repeated and kept.
    """
    versions = TableVersions(spark, root)
    folder, before = versions.new_folder(), (versions.current() or {"meta": None})["meta"]
    rows = deliveries[0].select(*S.EVENT_COLUMNS)
    for more in deliveries[1:]:
        rows = rows.unionByName(more.select(*S.EVENT_COLUMNS))
    passing, failing = validate(rows, cfg)
    tables = {name: f"{folder}/{name}" for name in ("quarantine", "events", "access", "log")}
    failing.write.parquet(tables["quarantine"])
    distinct_rows(passing).write.parquet(tables["events"])
    access.select(*S.LIS_ACCESS_RAW.fieldNames()).distinct().write.parquet(tables["access"])

    events = read_source(spark, tables["events"], S.LIS_EVENTS)
    accesses = read_source(spark, tables["access"], S.LIS_ACCESS_RAW)
    counts = {"read": rows.count(), "quarantined": spark.read.parquet(tables["quarantine"]).count(), "kept": events.count()}
    counts["repeated"] = counts["read"] - counts["quarantined"] - counts["kept"]
    counts |= {"accesses_read": access.count(), "accesses_kept": accesses.count()}
    content = [content_id(events), content_id(accesses)]
    if before and before["content"] == content:
        tables |= {name: before["tables"][name] for name in ("events", "access", "log")}
    else:
        log = translate_all(with_event_time(events, cfg), with_event_time(normalize_access(accesses), cfg), cfg)
        write_partitioned_log(log, tables["log"])
    published = {"tables": tables, "report": counts, "content": content}
    versions.commit(folder, published)
    return published


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Equal rows once.  Few repeat, so they are dealt out first, and no task holds more than its share."""
    return spread(rows, *rows.columns).distinct()


def published_log(spark: SparkSession, root: str) -> DataFrame:
    """The event log of the last run that ended."""
    tables = TableVersions(spark, root).current()["meta"]["tables"]
    return read_source(spark, tables["log"], S.EVENT_LOG).select(*S.LOG_COLUMNS)
