"""Short codes for vectors: each part of a vector is replaced by the number of the nearest codebook entry.

The nearest entry is found by Orchard's search.  Every entry has a list of all others, the closest
first.  A vector walks down the list of the best entry so far and changes to the list of a better one
as soon as it finds it.  Entries more than twice as far from the best one as the vector is cannot be
nearer, which ends the walk.  The vectors of a batch take their steps together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.rows import read_table
from histolog.session import materialize

#: The largest size of a scaled component for which squared distances stay exact.
LARGEST = 1 << 26


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest entry of the book, the first of equally near ones, and the squared distance."""
    apart = distances(book[:, None], book[None])
    near = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, near, axis=1)
    best = np.zeros(len(points), np.int64)
    least = distances(points, book[best])
    seen = np.zeros((len(points), len(book)), bool)
    seen[:, 0] = True
    walking, step = np.arange(len(points)), np.zeros(len(points), np.int64)
    while len(walking):
        at = best[walking]
        walking = walking[apart[at, step[walking]] <= 4 * least[walking]]
        entry = near[best[walking], step[walking]]
        step[walking] += 1
        new = ~seen[walking, entry]
        point, entry = walking[new], entry[new]
        seen[point, entry] = True
        found = distances(points[point], book[entry])
        better = (found < least[point]) | (found == least[point]) & (entry < best[point])
        point = point[better]
        best[point], least[point], step[point] = entry[better], found[better], 0
        walking = walking[step[walking] < len(book)]
    return best, least


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the components times ``scale``, rounded down, of the vectors that can be coded."""
    value = lambda x: F.floor(x.cast("double") * scale)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * scale > LARGEST))
    kept = vectors.where(F.col("embedding").isNotNull() & ~bad)
    return kept.select("vec_id", "label", F.transform("embedding", value).alias("x"))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors by part: part, vector, component."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1).transpose(1, 0, 2)


def assign(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, the nearest entry of each part's book as ``entries``, and the total ``error``."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(x, book) for x, book in zip(_matrix(batch["x"], parts), books)]
            entries = np.stack([e for e, _ in found], axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts), pa.array(entries.ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], lists, pa.array(sum(d for _, d in found))], names=["vec_id", "label", "entries", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, entries array<int>, error long")


def improved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """The books with every entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in batches:
            for k, x in enumerate(_matrix(batch["x"], parts)):
                entry = nearest_entries(x, books[k])[0]
                np.add.at(count[k], entry, 1)
                np.add.at(total[k], entry, x)
        k, e = np.nonzero(count)
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(k) + 1, dtype=np.int32) * width), pa.array(total[k, e].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(e), pa.array(count[k, e]), sums], names=["part", "entry", "n", "total"])

    # One row for each entry of the books comes to the driver, however many vectors there are.
    found = whole.select("x").mapInArrow(run, "part long, entry long, n long, total array<long>")
    exact = [F.sum(F.get("total", F.lit(c)).cast("decimal(38,0)")).alias(f"c{c}") for c in range(width)]
    out = books.copy()
    for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *exact).collect():
        out[part, entry] = [int(t) // n for t in total]
    return out


def encode_vectors(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks (part, entry, component) that they point into.

    A vector is cut into ``parts`` equal parts, so its length must be a multiple of them and the same in
    all rows.  The books start from the ``size`` vectors with the smallest ``vec_id`` (null first) and
    are improved ``rounds`` times over all vectors; a table with fewer vectors gives smaller books.

    Returns ``vec_id``, ``label``, ``entries`` (one number a part) and ``error`` (the squared distance).
    Null vectors and those with null, non-finite or over-large components (see ``LARGEST``) are left
    out.  Repeated rows each count; other columns are ignored.  An empty table gives no codes and empty books.
    """
    whole = materialize(whole_vectors(vectors, scale), "whole_vectors")
    first = whole.orderBy("vec_id", "x").limit(size).select("x").toArrow()["x"].combine_chunks()
    if not len(first):
        return whole.select("vec_id", "label", F.array().cast("array<int>").alias("entries"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = np.ascontiguousarray(_matrix(first, parts))
    for _ in range(rounds):
        books = improved(whole, books)
    return assign(whole, books), books


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, its error, and the error of all vectors with its label."""
    codes, books = encode_vectors(read_table(spark, data_dir, "embeddings"))
    codes = materialize(codes, "vector_codes")
    label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).select(F.col("label").alias("of"), "label_error")
    text = F.lower(F.array_join(F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0")), ""))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    out = codes.join(label, F.col("label").eqNullSafe(F.col("of")))
    return out.select("vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
