"""Personal data in texts: plain patterns, and identifiers learnt from the words before them.

What the plain patterns find are the seeds.  The two words before a seed are a lexical
pattern.  A pattern that mostly precedes one kind of seed is trusted and makes the other
identifier-like values after it known; these in turn support further patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.rows import KEY, bind, keyed, read_table, running
from histolog.session import materialize

KINDS = ["email", "ip", "card", "phone"]
#: Each equals the simple form beside it, but never tries the same characters twice.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])(?:[A-Za-z0-9.-](?<!\.(?![A-Za-z0-9-])))++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-](?![0-9])))++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A run without white space that has a digit.
VALUE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
SPAN = "struct<kind: int, first: int, last: int, value: string>"


def _luhn(digits):
    odd = F.length(digits) % 2
    value = lambda c, k: F.when(k % 2 == odd, 2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int"))
    return F.aggregate(F.transform(F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)), value), F.lit(0), lambda s, x: s + x) % 10 == 0


def _valid(kind: str, value):
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda: F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False),
        "phone": lambda: F.length(digits).between(10, 15),
    }[kind]()


def spans_of(text, pattern: str, kind: int):
    """All matches of a pattern, with their places in characters."""
    ends = lambda p: running(F.transform(p["hits"], lambda h, k: F.length(F.get(p["gaps"], k)) + F.length(h)), lambda a, b: a + b)
    span = lambda h, last: F.struct(F.lit(kind).alias("kind"), (last - F.length(h)).alias("first"), last.alias("last"), h.alias("value")).cast(SPAN)
    placed = lambda p: bind(ends(p), lambda last: F.transform(p["hits"], lambda h, k: span(h, F.get(last, k))))
    return bind(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")), placed)


def _apart(spans, known):
    """Those of the unknown spans that overlap none of the known ones."""
    never = F.lit(2**31 - 1)
    value = lambda field, other: lambda m: F.when(m["x"]["kind"] >= 0, m["x"][field]).otherwise(other)
    upto = lambda marks: running(F.transform(marks, value("last", F.lit(0))), F.greatest)
    from_ = lambda marks: F.reverse(running(F.reverse(F.transform(marks, value("first", never))), F.least))
    free = lambda b: F.filter(b["marks"], lambda m, k: (m["x"]["kind"] < 0) & (F.get(b["upto"], k) <= m["x"]["first"]) & (F.get(b["from"], k) >= m["x"]["last"]))
    both = lambda marks: F.struct(marks.alias("marks"), upto(marks).alias("upto"), from_(marks).alias("from"))
    # By their first character, what ends before a span and what starts after it are neighbours in this order.
    marks = lambda all_: F.array_sort(F.transform(all_, lambda x: F.struct(x["first"].alias("a"), x.alias("x"))))
    left = bind(bind(marks(F.concat(spans, known)), both), lambda b: F.transform(free(b), lambda m: m["x"]))
    return F.when((F.size(known) == 0) | (F.size(spans) == 0), spans).otherwise(left)


def plain_spans(text):
    """What the plain patterns find, by start and then kind."""
    none = F.array().cast(f"array<{SPAN}>")
    hint = {"email": "@", "phone": r"\+[0-9]"}
    valid = lambda kind: lambda x: _valid(kind, x["value"])
    found = [F.when(text.rlike(hint.get(k, "[0-9]")), F.filter(spans_of(text, PATTERNS[k], n), valid(k))).otherwise(none) for n, k in enumerate(KINDS)]
    order = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda x: F.struct(x["first"].alias("a"), x["kind"].alias("b"), x.alias("x")))), lambda x: x["x"])
    return order(F.concat(*found))


def learnt_values(mentions: DataFrame, support: int = 5, trust: float = 0.8) -> DataFrame:
    """``value`` and ``kind`` of identifiers that trusted patterns introduce.

    ``mentions`` has ``pattern``, ``value`` and ``kind`` (null if unknown).  In each round a
    pattern's trust in a kind is the share of its different values known as that kind; it
    needs ``support`` known values.  A value takes the kind of its most trusted pattern and
    keeps it; rounds go on until one learns nothing new.
    """
    edges = materialize(mentions.where("pattern != ''").groupBy("pattern", "value").agg(F.min("kind").alias("seed")), "pattern_values")
    size = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
    known = edges.where("seed is not null").select("value", F.col("seed").alias("kind")).distinct()
    learnt = None
    while True:
        votes = edges.join(known, "value").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support)
        good = votes.join(size, "pattern").where(F.col("n") >= trust * F.col("values")).select("pattern", "kind", (F.col("n") / F.col("values")).alias("score"))
        new = edges.where("seed is null").join(good, "pattern").groupBy("value").agg(F.max(F.struct("score", -F.col("kind"), "kind")).alias("b")).select("value", "b.kind")
        new = materialize(new.join(known, "value", "left_anti"), "learnt_values")
        if new.isEmpty():
            return new if learnt is None else learnt
        learnt = new if learnt is None else learnt.unionByName(new)
        known = known.unionByName(new)


def find_personal_data(documents: DataFrame, **limits) -> DataFrame:
    """Adds nothing to a text but says where its personal data stands.

    Learnt patterns are the two words before a value, as far as they stand within 60 characters of it.

    Returns for every row its key, ``doc_id``, ``plain`` (spans of the plain patterns) and
    ``spans`` (these and the learnt ones that do not overlap them), each sorted by start and
    kind, places in characters.  A null text counts as empty; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    unknown = F.filter(spans_of(text, VALUE, -1), lambda x: (F.length(x["value"]) >= 6) & (F.length(F.regexp_replace(x["value"], "[^0-9]", "")) >= 4))
    before = lambda x: F.lower(F.regexp_extract(F.substring(text, F.greatest(x["first"] - 59, F.lit(1)), F.least(x["first"], F.lit(60))), r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1))
    with_pattern = lambda spans: F.transform(spans, lambda x: F.struct(x.alias("x"), before(x).alias("pattern")))
    both = lambda plain: F.struct(plain.alias("plain"), with_pattern(F.concat(plain, _apart(unknown, plain))).alias("mentions"))
    rows = keyed(documents.select("doc_id", "text"), "doc_id", "text")
    found = materialize(rows.select(*KEY, "doc_id", bind(plain_spans(text), both).alias("f")).select(*KEY, "doc_id", "f.*"), "mentions")
    mentions = found.select(*KEY, F.explode("mentions").alias("m")).select(*KEY, "m.x.*", "m.pattern")
    learnt = learnt_values(mentions.select("pattern", "value", F.when(F.col("kind") >= 0, F.col("kind")).alias("kind")), **limits)
    more = mentions.where("kind < 0").select(*KEY, "first", "last", "value").distinct().join(learnt, "value").groupBy(*KEY).agg(F.collect_list(F.struct("first", "kind", "last", "value")).alias("more"))
    as_rows = lambda spans: F.transform(spans, lambda x: F.struct(x["first"].alias("first"), x["kind"].alias("kind"), x["last"].alias("last"), x["value"].alias("value")))
    spans = F.array_sort(F.concat(as_rows("plain"), F.coalesce("more", F.array())))
    return found.drop("mentions").join(more, KEY, "left").select(*KEY, "doc_id", as_rows("plain").alias("plain"), spans.alias("spans"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses, cards and phone numbers each document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["first"].cast("string"), x["last"].cast("string"))), ",")
    count = lambda n: F.size(F.filter("spans", lambda x: x["kind"] == n)).cast("long")
    return found.select("doc_id", *[count(n).alias(f"n_{k}") for n, k in enumerate(KINDS)], F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
