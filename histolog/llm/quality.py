"""Quality rules for documents: length, repetition, and lines that a host puts on many documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.lines import normal_lines, without_lines, word_count
from histolog.llm.rows import KEY, WORD, bind, keyed, read_table
from histolog.session import materialize

SPACE = r"[\x20\x09-\x0D]"


def _repeated_words(words):
    """Words inside three-word windows that occur twice or more."""
    grams = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)))
    same = lambda placed, p, k: F.coalesce(p["g"] == F.get(placed, k)["g"], F.lit(False))
    again = lambda placed: F.filter(placed, lambda p, k: same(placed, p, k - 1) | same(placed, p, k + 1))
    width = lambda starts: F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1), s + 3) - s))
    covered = lambda starts: F.aggregate(width(starts), F.lit(0), lambda s, w: s + w)
    placed = lambda g: F.sort_array(F.transform(g, lambda x, k: F.struct(x.alias("g"), k.alias("k"))))
    starts = lambda g: bind(placed(g), lambda p: F.sort_array(F.transform(again(p), lambda x: x["k"])))
    return bind(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), bind(starts(g), covered)).otherwise(0))


def text_measures(texts: DataFrame) -> DataFrame:
    """Adds counts over the whole ``text`` and ``base_failed``; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in three-word windows found twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    words = lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("again"))
    out = texts.withColumns({
        "word_chars": (F.length(text) - count(SPACE)).cast("long"),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "_words": bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), words),
    })
    out = out.withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.again")}).drop("_words")
    return out.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def boilerplate(texts: DataFrame, host: str, min_documents: int = 20, share: float = 0.01) -> DataFrame:
    """Row key, position and word count of lines that stand on too many documents of their host.

    That is on more than ``min_documents`` different ones, and more than ``share`` of all.  Documents with
    the same set of lines are copies and count as one, or a copied document would lose all its lines.
    """
    line = F.transform(normal_lines("text"), lambda x: F.trim(x))
    of = F.col(host).cast("string").alias("host")
    hashes = F.transform(F.filter(line, lambda x: x != ""), lambda x: F.xxhash64(of, F.xxhash64(x)))
    pages = texts.select(of, F.array_sort(F.array_distinct(hashes)).alias("lines")).where("size(lines) > 0").distinct()
    counts = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_documents)
    sizes = texts.groupBy(F.col(host).cast("string").alias("of")).agg(F.greatest(F.lit(min_documents), share * F.count(F.lit(1))).alias("limit"))
    common = materialize(counts.join(sizes, F.col("host").eqNullSafe(F.col("of"))).where("n > limit").select("line"), "common_lines")
    placed = texts.select(*KEY, of, F.posexplode(line).alias("pos", "text")).where("text != ''")
    placed = placed.select(*KEY, "pos", word_count("text").alias("words"), F.xxhash64("host", F.xxhash64("text")).alias("line"))
    return materialize(placed.join(common, "line").select(*KEY, "pos", "words"), "common_line_places")


def _judge(texts: DataFrame, common: DataFrame, left: float) -> DataFrame:
    """``texts`` with their measures and ``kept``, given the places of common lines."""
    lost = common.distinct().groupBy(*KEY).agg(F.sum("words").alias("_lost"))
    depleted = F.coalesce("_lost", F.lit(0)) > (1 - left) * F.col("n_words")
    return text_measures(texts).join(lost, KEY, "left").withColumn("kept", ~F.col("base_failed") & ~depleted).drop("_lost")


def judge_quality(documents: DataFrame, host: str = "source", left: float = 0.2, **limits) -> DataFrame:
    """Measures every document and decides whether it is ``kept``.

    A document fails with fewer than 50 words, with over half of them in repeated windows, or
    if its host's common lines (see ``boilerplate``) leave less than ``left`` of its words.
    Returns for every row its key (over ``doc_id``, ``text`` and the host), ``doc_id``, the
    measures, ``base_failed`` and ``kept``.  A null host is a host of its own; repeated rows
    are copies of each other; other columns are ignored.
    """
    texts = keyed(documents.select("doc_id", "text", host), "doc_id", "text", host)
    return _judge(texts, boilerplate(texts, host, **limits), left).drop("text", host)


def keep_good_documents(documents: DataFrame, host: str = "source", left: float = 0.2, **limits) -> DataFrame:
    """The kept documents, with all their columns and without the lines common on their host."""
    texts = keyed(documents, "doc_id", "text", host)
    common = boilerplate(texts, host, **limits)
    kept = _judge(texts.select(*KEY, "text"), common, left).where("kept").select(*KEY).distinct()
    return without_lines(texts, common).join(kept, KEY, "left_semi").drop(*KEY, "_removed")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document, its source taken as its host."""
    return judge_quality(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
