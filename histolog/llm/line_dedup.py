"""Lines that repeat an earlier line of any document, exactly or but for one word.

Exact repeats are found for every line that has a word.  Only lines of some length are compared
but for one word, as short ones say other things then.  Of these only lines that share their
first or second half with another can be one word apart, so the others are settled without more work.  The rest
are filed under a hash of themselves and of what is left without each of their words in turn.  Of lines
that meet under a hash, the place in the collection and the text are looked up, and the earliest stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.lines import normal_lines, without_lines, word_count
from histolog.llm.rows import KEY, WORD, bind, drop_finished_shuffles, keyed, read_table, running
from histolog.session import materialize

LINE = ["line_a", "line_b"]


def _words(line, n):
    """The first n words of a line, or the last -n."""
    return F.call_function("substring_index", line, F.lit(" "), n)


def _variants(words):
    """``i`` and ``hash`` of a line without its word number i, for each word, and of the whole line with i = -1.

    A hash mixes the words with their places, so a word after the gap counts one place further up.
    """
    tagged = lambda up: running(F.transform(words, lambda w, k: F.xxhash64(w, k - up)), lambda a, b: a.bitwiseXOR(b))
    upto = lambda running, k: F.coalesce(F.get(running, k - 1), F.lit(0))
    filed = lambda i, hash_: F.struct(i.cast("int").alias("i"), hash_.alias("hash"))
    without = lambda t, i: upto(t["here"], i).bitwiseXOR(F.element_at(t["up"], -1)).bitwiseXOR(F.get(t["up"], i))
    each = lambda t: F.transform(words, lambda _, i: filed(i, without(t, i)))
    return bind(F.struct(tagged(0).alias("here"), tagged(1).alias("up")), lambda t: F.concat(F.array(filed(F.lit(-1), F.element_at(t["here"], -1))), each(t)))


def _one_word_apart(line, other):
    """Whether two different lists of words, at most one word different in length, are equal but for one word."""
    at = F.array_position(F.zip_with(line, other, lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("int")
    after = lambda words, longer: F.slice(words, at + F.when(longer, 1).otherwise(0), F.size(words))
    return after(line, F.size(line) >= F.size(other)) == after(other, F.size(other) >= F.size(line))


def repeated_lines(texts: DataFrame, min_words: int = 5) -> DataFrame:
    """Row keys and positions ``pos`` of lines that repeat an earlier one (see ``dedupe_lines``)."""
    lines = texts.select(*KEY, "doc_id", F.posexplode(normal_lines("text")).alias("pos", "line"))
    lines = lines.withColumn("line", F.trim("line")).withColumn("n", word_count("line")).where("n > 0")
    halves = []
    for n in (F.col("n"), F.col("n") - 1):
        left = F.floor(n / 2).cast("int")
        halves += [F.xxhash64(n, F.lit("first"), _words(F.col("line"), left)), F.xxhash64(n, F.lit("second"), _words(F.col("line"), (left - n).cast("int")))]
    line = [F.xxhash64("line").alias(LINE[0]), F.xxhash64(F.lit(1), "line").alias(LINE[1])]
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *KEY, "pos").alias("place")
    halves = F.when(F.col("n") >= min_words, F.array(*halves)).alias("halves")
    found = materialize(lines.select(*line, place, halves), "lines")

    kinds = materialize(found.groupBy(*LINE).agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("place", "halves")).alias("m")).select(*LINE, "times", "m.*"), "line_kinds")
    half = kinds.select(*LINE, F.explode(F.array_distinct("halves")).alias("half"))
    common = half.groupBy("half").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("half")
    close = half.join(common, "half").select(*LINE).distinct()
    wanted = kinds.join(close, LINE).select(*LINE, "place", *[F.col(f"place.{k}").alias(k) for k in KEY], "place.pos")
    per_text = wanted.groupBy(*KEY).agg(F.collect_list(F.struct(*LINE, "place", "pos")).alias("wanted"))
    with_text = lambda all_: F.transform("wanted", lambda w: F.struct(*[w[c].alias(c) for c in (*LINE, "place")], F.trim(F.get(all_, w["pos"])).alias("line")))
    cut = texts.join(per_text, KEY).select(F.explode(bind(normal_lines("text"), with_text)).alias("w")).select("w.*")
    cut = materialize(cut.withColumn("id", F.monotonically_increasing_id()), "close_lines")
    drop_finished_shuffles(texts.sparkSession)

    filed = cut.repartition("id").select("id", F.explode(bind(F.split("line", " "), _variants)).alias("v")).select("id", "v.*")
    filed = materialize(filed, "line_variants")
    shared = materialize(filed.groupBy("hash").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("hash"), "shared_variants")
    met = materialize(filed.join(shared, "hash").join(cut.select("id", "place"), "id"), "met_variants")
    # Lines without the same word number differ by that word; a whole line differs from all the others by one.
    gaps = met.groupBy("hash", "i").agg(F.min("place").alias("same"))
    whole = gaps.where("i = -1").select("hash", F.col("same").alias("whole"))
    any_ = gaps.groupBy("hash").agg(F.min("same").alias("any"))
    earliest = F.when(F.col("i") == -1, F.col("any")).when(F.col("whole") < F.col("same"), F.col("whole")).otherwise(F.col("same"))
    first = gaps.join(any_, "hash").join(whole, "hash", "left").select("hash", "i", earliest.alias("earliest"))
    pairs = met.join(first, ["hash", "i"]).where("earliest < place").select("id", "earliest").distinct()
    words = F.split("line", " ")
    pairs = pairs.join(cut.select("id", *LINE, words.alias("words")), "id").join(cut.select(F.col("place").alias("earliest"), words.alias("other")), "earliest")
    near = pairs.where(_one_word_apart(F.col("words"), F.col("other"))).select(*LINE).distinct().withColumn("near", F.lit(True))
    near = materialize(near, "near_lines")
    drop_finished_shuffles(texts.sparkSession)

    marks = kinds.join(near, LINE, "left").where("times > 1 or near").select(*LINE, F.col("place").alias("earliest"), "near")
    gone = found.select(*LINE, "place").join(marks, LINE).where("near or place != earliest")
    return gone.select(*[F.col(f"place.{k}").alias(k) for k in KEY], "place.pos")


def dedupe_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """The documents without lines that repeat an earlier one, exactly or but for one word.

    Lines are compared in lower case with white space collapsed; one word may be changed,
    added or missing if both lines have ``min_words`` words or more.  Earlier means of a smaller
    ``doc_id`` (null last), then higher up.  Lines without a word stay.  All rows and columns are kept, with the
    number of removed lines as ``_removed``; a text can become empty.  Of repeated rows none
    is earlier, so they lose the same lines.  A null text stays null.
    """
    texts = keyed(documents, "doc_id", "text")
    return without_lines(texts, repeated_lines(texts, min_words)).drop(*KEY)


def drop_repeated_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """Like ``dedupe_lines``, without the documents that have lost all their words."""
    left = dedupe_lines(documents, min_words).where((F.col("_removed") == 0) | F.col("text").rlike(WORD))
    return left.select(*[F.col(f"`{c}`") for c in documents.columns])


def documents_with_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with only those lines that no earlier line repeats."""
    return dedupe_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", F.col("_removed").alias("n_removed"))
