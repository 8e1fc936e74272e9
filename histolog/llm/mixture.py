"""Mixing documents so that their sources reach target shares of the words.

Each document is due a number of copies, mostly not a whole one.  Pivotal rounding pairs
two documents of a source and moves words between their fractions, at random but without
changing the sum, until one of them is whole.  What stays open of each block of documents
is paired again in the next round, so a source of any size ends with one open document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histolog.llm.rows import KEY, WORD, keyed, read_table, row_key
from histolog.session import materialize

BLOCK = 64
UNIT = f"struct<{KEY[0]}: bigint, {KEY[1]}: bigint, size: double, mass: double>"

#: ``s.open`` meets the next document ``x``.  ``t.up`` words can move from x to it, ``t.down`` the other way.
PAIR_SQL = f"""
aggregate(slice(units, 2, size(units)), named_struct('open', units[0], 'done', cast(array() as array<struct<a: bigint, b: bigint, whole: int>>)), (s, x) ->
  transform(array(named_struct(
    'up', least(s.open.size - s.open.mass, x.mass),
    'down', least(s.open.mass, x.size - x.mass),
    'chance', pmod(xxhash64(s.open.{KEY[0]}, x.{KEY[0]}, 'pair'), 9007199254740992) / 9007199254740992D)), t ->
    CASE
      WHEN t.chance * (t.up + t.down) < t.down AND s.open.size - s.open.mass <= x.mass THEN
        named_struct('open', {{x_left}} x.mass - t.up), 'done', array_append(s.done, {{open_done}} 1)))
      WHEN t.chance * (t.up + t.down) < t.down THEN
        named_struct('open', {{open_left}} s.open.mass + t.up), 'done', array_append(s.done, {{x_done}} 0)))
      WHEN s.open.mass <= x.size - x.mass THEN
        named_struct('open', {{x_left}} x.mass + t.down), 'done', array_append(s.done, {{open_done}} 0)))
      ELSE
        named_struct('open', {{open_left}} s.open.mass - t.down), 'done', array_append(s.done, {{x_done}} 1)))
    END)[0])
""".format(**{
    f"{name}_{part}": f"named_struct({', '.join(f'{k!r}, {of}.{c}' for k, c in fields)}, {last!r},"
    for name, of in (("x", "x"), ("open", "s.open"))
    for part, fields, last in (("left", [(KEY[0], KEY[0]), (KEY[1], KEY[1]), ("size", "size")], "mass"), ("done", [("a", KEY[0]), ("b", KEY[1])], "whole"))
})


def round_fractions(units: DataFrame) -> DataFrame:
    """Rounds ``mass`` out of ``size`` words to none or all, keeping each source's sum to within one document.

    ``units`` has ``source``, the row key, ``size`` over zero and ``mass``.  Returns the row key and ``whole``, 0 or 1.
    """
    counts = units.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    left = units.withColumnRenamed("source", "of").join(counts, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    most = counts.agg(F.max("n")).first()[0] or 0
    settled, width = [], BLOCK
    while True:
        block = F.pmod(F.xxhash64(*KEY, F.lit(width)), F.ceil(F.col("n") / width)).alias("block")
        unit = F.struct(F.xxhash64(KEY[1], F.lit(width)).alias("by"), F.struct(*KEY, "size", "mass").cast(UNIT).alias("unit"))
        groups = left.groupBy("source", "n", block).agg(F.transform(F.array_sort(F.collect_list(unit)), lambda u: u["unit"]).alias("units"))
        paired = materialize(groups.select("source", "n", F.expr(PAIR_SQL).alias("r")), "rounding")
        settled.append(paired.select(F.explode("r.done").alias("d")).select(F.col("d.a").alias(KEY[0]), F.col("d.b").alias(KEY[1]), "d.whole"))
        left = paired.select("source", "n", "r.open.*")
        if width >= most:
            break
        width *= BLOCK
    chance = F.pmod(F.xxhash64(*KEY, F.lit("last")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    out = left.select(*KEY, (chance * F.col("size") < F.col("mass")).cast("int").alias("whole"))
    for part in settled:
        out = out.unionByName(part)
    return out


def with_positions(sources: DataFrame) -> DataFrame:
    """Adds ``position``, from 0 in code-point order of ``source`` with null last, without sorting all in one task."""
    order = [F.col("source").isNull(), F.col("source")]
    parts = materialize(sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sources")
    before = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return parts.join(before, "part").select(*sources.columns, (nth + F.col("before")).alias("position"))


def share_out(sources: DataFrame, words: float, most: float) -> DataFrame:
    """Adds ``target``: ``words`` shared by ``weight``, none above ``most`` times its ``source_size``, the excess shared again."""
    cap = F.col("source_size") * most
    level, capped = 0.0, F.lit(False)
    while True:
        fixed, weight = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        if not weight or (words - (fixed or 0)) / weight <= level:
            return sources.withColumn("target", F.when(capped, cap).otherwise(F.least(cap, F.lit(level) * F.col("weight"))).cast("double"))
        level = (words - (fixed or 0)) / weight
        capped = cap <= F.lit(level) * F.col("weight")


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words.  The sources, in code-point order with null
    last, weigh ``weights`` in turn and share ``share`` times all words, each at most ``most``
    times its own.  Returns for every row its key (over ``doc_id``, ``text`` and ``source``),
    ``doc_id``, ``size``, ``source_size``, the source's ``target`` and ``copies``.  The choice
    depends on the rows alone, so reruns agree.  Repeated rows are taken together; null and
    empty texts have size 0 and no copies; other columns are ignored.

    Documents with over a 64th of their source's words are rounded first, and the others'
    fractions then make up the difference, so that one long text does not shift the total.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = materialize(documents.select(*row_key("doc_id", "text", "source"), "doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    sources = with_positions(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = materialize(share_out(sources, share * words, most).select(F.col("source").alias("of"), "source_size", "target"), "targets")
    due = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("due", due)
    units = rows.where("size > 0").groupBy("source", *KEY).agg(F.sum("size").cast("double").alias("size"), F.first("source_size").alias("source_size"), F.first("due").alias("due"))
    units = units.withColumn("fraction", F.col("due") - F.floor("due"))
    long_ = units.where(F.col("size") * BLOCK > F.col("source_size"))
    first = materialize(round_fractions(long_.select("source", *KEY, "size", (F.col("fraction") * F.col("size")).alias("mass"))), "long_documents")
    taken = long_.join(first, KEY).groupBy("source").agg(F.sum("size").alias("long_size"), F.sum(F.col("whole") * F.col("size")).alias("long_taken")).withColumnRenamed("source", "of")
    rest = units.where(F.col("size") * BLOCK <= F.col("source_size")).join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
    open_ = F.col("fraction") * F.col("source_size") - F.coalesce("long_taken", F.lit(0.0))
    fraction = F.least(F.lit(1.0), F.greatest(F.lit(0.0), open_ / (F.col("source_size") - F.coalesce("long_size", F.lit(0.0)))))
    chosen = first.unionByName(round_fractions(rest.select("source", *KEY, "size", (fraction * F.col("size")).alias("mass"))))
    copies = F.when(F.col("size") > 0, F.floor("due") + F.coalesce("whole", F.lit(0))).otherwise(0).cast("long")
    return rows.join(chosen, KEY, "left").select(*KEY, "doc_id", "size", "source_size", "target", copies.alias("copies"))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with all their columns and the number of ``copies`` to train on."""
    taken = mix(documents, **options).where("copies > 0").select(*KEY, F.col("copies").alias("_copies")).distinct()
    others = [F.col(f"`{c}`") for c in documents.columns if c != "copies"]
    return keyed(documents, "doc_id", "text", "source").join(taken, KEY).select(*others, F.col("_copies").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
