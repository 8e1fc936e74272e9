"""Lines of documents: a normal form to compare them by, and their removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolog.llm.rows import KEY, bind


#: White space inside a line that is more or other than a single space.
UNEVEN = r"[\x09\x0B-\x0D][\x20\x09\x0B-\x0D]*|\x20[\x20\x09\x0B-\x0D]+"


def normal_lines(text):
    """The ``\\n``-separated lines of a text in lower case, other white space as single spaces."""
    return F.split(F.regexp_replace(F.lower(text), UNEVEN, " "), "\n", -1)


def word_count(line):
    """Words of a line in normal form."""
    line = F.trim(line)
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1)


def without_lines(texts: DataFrame, gone: DataFrame) -> DataFrame:
    """``texts`` (with row keys) less the lines at the positions ``pos`` that ``gone`` lists by row key.

    Adds ``_removed``, the number of lines taken out.
    """
    lists = gone.groupBy(*KEY).agg(F.array_sort(F.collect_set("pos")).alias("_gone"))
    before = lambda gone, k: F.when(k == 0, 0).otherwise(F.get(gone, k - 1) + 1)
    until = lambda lines, gone, k: F.coalesce(F.get(gone, k), F.size(lines))
    parts = lambda lines, gone: F.transform(F.sequence(F.lit(0), F.size(gone)), lambda k: F.slice(lines, before(gone, k) + 1, until(lines, gone, k) - before(gone, k)))
    kept = bind(F.split("text", "\n", -1), lambda lines: F.array_join(F.flatten(parts(lines, F.col("_gone"))), "\n"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text")
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("_removed")
    return texts.join(lists, KEY, "left").select(*[text if c == "text" else F.col(f"`{c}`") for c in texts.columns], removed)
