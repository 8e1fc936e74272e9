"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Fingerprints are 64 bits.  Two of them that differ in at most ``radius`` bits agree
on all but ``radius`` of eight bytes, so each fingerprint is filed once for every
choice of the other bytes; fingerprints filed together are compared.  With a radius
of two, such a bucket can hold no more than 65,536 different fingerprints, however
many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.rows import KEY, keyed, once, read_table, row_key
from histolog.plans.graph import component_roots
from histolog.session import materialize

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: The n lowest bits set, for n from 0 to 64.
LOW_BITS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text: each bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, the row key and the fingerprint of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py() or b"", shingle) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in (*KEY, "doc_id")), found], names=[*KEY, "doc_id", "fp"])

    rows = documents.select(*row_key("doc_id", "text"), "doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, rows.drop("text").withColumn("fp", F.lit(0).cast("long")).schema)


def close_lanes(planes: np.ndarray, words: np.ndarray, values: np.ndarray, lanes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each value, which of the 64 fingerprints in its plane word are within the radius.

    ``planes[b]`` holds bit b of 64 fingerprints in each word, so one step adds one bit's
    difference to 64 distances.  The distances are kept as bit planes too and start so high
    that the first difference too many carries out of them.  Values whose lanes are all
    beyond the radius are dropped on the way.
    """
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius
    rows, over = np.arange(len(values)), ~lanes
    counters = [np.full(len(values), ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    for bit in range(64):
        carry = planes[bit, words] ^ (np.uint64(0) - (values >> np.uint64(bit) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7 and not (alive := over != ALL).all():
            rows, over, words, values = rows[alive], over[alive], words[alive], values[alive]
            counters = [c[alive] for c in counters]
    return rows, ~over


def spanning_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes, the smallest node that the links reach from it."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root


def linked(buckets: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within the radius inside each run of equal buckets: fewer than there are values."""
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[starts, len(values)])
    together = np.repeat(sizes > 1, sizes)
    values, sizes = values[together], sizes[sizes > 1]
    n = len(values)
    if not n:
        return values, values
    ends = np.repeat(np.cumsum(sizes), sizes)
    bits = np.zeros((64, -(-n // 64) * 64), np.uint8)
    bits[:, :n] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    left, right = [], []
    at = np.arange(n)
    word = at >> 6
    while len(at):
        lanes = LOW_BITS[np.minimum(ends[at] - 64 * word, 64)] & ~LOW_BITS[np.clip(at + 1 - 64 * word, 0, 64)]
        rows, near = close_lanes(planes, word, values[at], lanes, radius)
        hit, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left.append(at[rows[hit]])
        right.append(64 * word[rows[hit]] + lane)
        more = ends[at] > 64 * (word + 1)
        at, word = at[more], word[more] + 1
    root = spanning_roots(np.concatenate(left), np.concatenate(right), n)
    moved = np.flatnonzero(root != np.arange(n))
    return values[moved], values[root[moved]]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all fingerprints ``fp`` differing in at most ``radius`` bits."""
    byte_masks = [0xFF << 8 * k for k in range(8)]
    masks = [sum(kept) for kept in combinations(byte_masks, 8 - radius)]
    filed = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("kept")) for k, m in enumerate(masks)
    ])).alias("b")).select("b.*", "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch[c].to_numpy() for c in ("choice", "kept", "fp")]).astype(np.int64)], axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            yield links(rows[:, :cut])
            rest = rows[:, cut:]
        yield links(rest)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        new = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        a, b = linked(np.r_[0, np.cumsum(new)][: rows.shape[1]], rows[2].view(np.uint64) if rows.shape[1] else rows[2], radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return filed.repartition("choice", "kept").sortWithinPartitions("choice", "kept").mapInArrow(run, "a long, b long").distinct()


def simhash_groups(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns for every document its row key, ``doc_id``, ``fp`` (the fingerprint as a signed
    long) and ``component_id``, the smallest ``doc_id`` of its group.  A null or empty text
    has fingerprint zero and is linked like any other; repeated rows each stay a row; a
    group without any ``doc_id`` has a null ``component_id``; other columns are ignored.
    """
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = component_roots(near_links(first.select("fp"), radius), "a", "b").withColumnRenamed("node", "fp")
    placed = first.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    of = placed.join(named, "root").select("fp", "root", "component_id")
    return prints.join(of, "fp").select(*KEY, "doc_id", "fp", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Of rows that repeat in both ``doc_id`` and text, one stays; a row without a ``doc_id``
    stays only if its whole group has none.
    """
    groups = simhash_groups(documents, shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *KEY)
    kept = groups.groupBy("root").agg(F.min(order).alias("k")).select(*[f"k.{c}" for c in KEY])
    return once(keyed(documents, "doc_id", "text").join(kept, KEY)).drop(*KEY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most two differing bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
