"""Allow and block rules for web addresses.

An address is written out as all pairs of a host suffix and a path prefix that a rule
could name.  These meet the rules on the first digits of their digests; the full digest
and the rule's exact path confirm, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.rows import lower_ascii, read_table

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HASH_DIGITS = 8


def host_and_path(url) -> list:
    """``host`` and ``path`` of a url column; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit(""))
    return [lower_ascii(part(1)).alias("host"), part(2).alias("path")]


def _expressions(host, path, labels: int, folders: int):
    """All pairs of a suffix of the host and a part of the path that ends in a slash, or is empty."""
    names, steps = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.slice(names, 1, F.least(F.size(names), F.lit(labels))), lambda _, k: F.call_function("substring_index", host, F.lit("."), -(k + 1)))
    folders_of = F.transform(F.slice(steps, 1, F.least(F.size(steps) - 1, F.lit(folders))), lambda _, k: F.concat(F.array_join(F.slice(steps, F.lit(1), k + 1), "/"), F.lit("/")))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(F.concat(F.array(F.lit("")), folders_of), lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judges every ``url`` of ``pages`` by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains where the path starts with the rule's.  The rule
    of the most characters wins, then the one with the longer host, then ``block``.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` for every
    row, repeated ones included; a null url has an empty host and path.  Rules with a null
    are ignored, and so are other columns.
    """
    given = rules.where("host is not null and path is not null and verdict is not null")
    folder = F.regexp_extract("path", "(?s)^.*/", 0)
    digest = F.sha2(F.concat("host", folder), 256)
    given = given.select(F.concat("host", "path").alias("rule"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict", digest.alias("digest"), F.substring(digest, 1, HASH_DIGITS).alias("short"))
    most = given.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    sites = pages.select("page_id", *host_and_path("url"))
    written = sites.select("host", "path").distinct().withColumn("text", F.explode(_expressions(F.col("host"), F.col("path"), most[0] or 0, most[1] or 0)))
    digest = F.sha2("text", 256)
    asked = written.select("host", "path", digest.alias("asked"), F.substring(digest, 1, HASH_DIGITS).alias("short"))
    fits = asked.join(given, "short").where("asked = digest and startswith(path, rule_path)")
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", "rule", "verdict")
    best = fits.groupBy("host", "path").agg(F.max(order).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return sites.join(best, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
