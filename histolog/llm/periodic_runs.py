"""Stretches of text that repeat the same few words over and over, and texts without the repeats.

Periods are treated by octave: from ``scale`` up to twice that.  Texts are cut into overlapping tiles for
each octave, each solved by itself.  Inside a run of four periods or more stands a word whose number is a
multiple of the scale and from which twice the scale repeats.  At such a word the Z-function of what
follows gives the smallest period and how far it goes on.  The fragments of a document with the same
period are then stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histolog.llm.rows import KEY, row_key

#: Words of a tile that are its own; what it shares with its neighbours comes on top.
TILE = 4096
WORDS_AT_ONCE = 1 << 19


def cut_tiles(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """Tiles of every text for each octave: row key, ``scale``, number of the ``first`` word, and ``words``.

    Equal words of a text have equal numbers, 32 bits each.  A tile starts one scale before its own
    words and ends five after them.
    """

    def numbers(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
        words = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode().indices.to_numpy()
        return iter(np.split(words.astype(np.int32), np.cumsum([len(t) for t in texts])[:-1]))

    def tiles(words: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        scale = 1
        while 4 * scale <= len(words):
            own = max(tile, 16 * scale)
            for at in range(0, len(words) - 3 * scale + 1, own):
                first = max(0, at - scale)
                yield scale, first, words[first : at + own + 5 * scale].tobytes()
            scale *= 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, size = [], [], 0
            for row, text in enumerate(batch["text"]):
                words = text.as_py().split()
                if len(words) >= 4:
                    rows.append(row)
                    texts.append(words)
                    size += len(words)
                if texts and (size >= WORDS_AT_ONCE or row == len(batch) - 1):
                    out, held = [], 0
                    for r, words in zip(rows, numbers(texts)):
                        for found in tiles(words):
                            out.append((r, *found))
                            held += len(found[-1])
                            if held >= 8 * WORDS_AT_ONCE:
                                yield made(batch, out)
                                out, held = [], 0
                    if out:
                        yield made(batch, out)
                    rows, texts, size = [], [], 0

    def made(batch: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
        row, scale, first, words = zip(*out)
        keys = [batch[c].take(pa.array(row)) for c in KEY]
        return pa.RecordBatch.from_arrays([*keys, pa.array(scale, pa.int64()), pa.array(first, pa.int64()), pa.array(words, pa.binary())], names=[*KEY, "scale", "first", "words"])

    texts = documents.where(F.col("text").isNotNull()).select(*row_key("doc_id", "text"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in (*KEY, "scale", "first")) + ", words binary")


def z_function(words: list[int], until: int) -> Iterator[int]:
    """For each place from 1 up to ``until``, how many words from there on equal the first ones."""
    z, left, right = [0], 0, 0
    for k in range(1, until):
        n = min(right - k, z[k - left]) if k < right else 0
        while k + n < len(words) and words[n] == words[k + n]:
            n += 1
        if k + n > right:
            left, right = k, k + n
        z.append(n)
        yield n


def marked_places(words: np.ndarray, scale: int) -> np.ndarray:
    """Multiples of the scale from which twice the scale seems to come again after one to two scales."""
    value, width = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < 2 * scale and len(value) > width:
        value = (value[:-width] ^ (value[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + value[width:]
        width *= 2
    places = np.arange(0, len(value) - scale, scale)
    later = np.minimum(places[:, None] + scale + np.arange(scale), len(value) - 1)
    return places[(value[places][:, None] == value[later]).any(axis=1)]


def fragments(words: np.ndarray, scale: int, places: list[int]) -> list[list[int]]:
    """``[period, low, high]``: each word from low to before high equals the one a period later."""
    out: list[list[int]] = []
    for at in places:
        part = words[at : at + 5 * scale].tolist()
        period, length = next(((k, n) for k, n in enumerate(z_function(part, 2 * scale), 1) if n >= 2 * scale), (0, 0))
        if period < scale:
            continue
        low = at
        while low > max(0, at - scale) and words[low - 1] == words[low - 1 + period]:
            low -= 1
        if out and out[-1][0] == period and out[-1][2] >= low:
            out[-1][2] = max(out[-1][2], at + length)
        else:
            out.append([period, low, at + length])
    return out


def solve(tiles: list[np.ndarray], scale: int) -> Iterator[tuple[int, int, int, int]]:
    """The fragments of tiles of one scale, each with the number of its tile."""
    # Tiles side by side, each from a multiple of the scale on.
    starts = np.cumsum([0, *(-(-len(w) // scale) * scale for w in tiles)])
    side = np.full(starts[-1], -1, np.int32)
    for at, words in zip(starts, tiles):
        side[at : at + len(words)] = words
    marked = marked_places(side, scale)
    tile = np.searchsorted(starts, marked, side="right") - 1
    for k in np.unique(tile).tolist():
        for found in fragments(tiles[k], scale, (marked[tile == k] - starts[k]).tolist()):
            yield k, *found


def solve_tiles(tiles: DataFrame) -> DataFrame:
    """Fragments of repetition in each tile: row key, ``period``, ``low`` and ``high`` (see ``fragments``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            scales, firsts = batch["scale"].to_numpy(), batch["first"].to_numpy()
            sizes = pc.binary_length(batch["words"]).to_numpy() // 4
            for scale in np.unique(scales).tolist():
                rows = np.flatnonzero(scales == scale)
                for some in np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes[rows]) // WORDS_AT_ONCE)) + 1):
                    words = [np.frombuffer(batch["words"][int(r)].as_buffer(), np.int32) for r in some]
                    for k, period, low, high in solve(words, scale):
                        found.append((int(some[k]), period, int(firsts[some[k]]) + low, int(firsts[some[k]]) + high))
            row, *columns = zip(*found) if found else ((),) * 4
            keys = [batch[c].take(pa.array(row, pa.int64())) for c in KEY]
            yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c, pa.int64()) for c in columns)], names=[*KEY, "period", "low", "high"])

    return tiles.mapInArrow(run, ", ".join(f"{c} long" for c in (*KEY, "period", "low", "high")))


def stitch(found: DataFrame, periods: int = 4, words: int = 6) -> DataFrame:
    """Row key and ``runs``: ``start``, ``length`` and ``period`` of each whole run, in this order."""
    along = Window.partitionBy(*KEY, "period").orderBy("low", "high")
    before = F.max("high").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.when(F.col("low") <= before, 0).otherwise(1))
    whole = apart.withColumn("island", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    whole = whole.groupBy(*KEY, "period", "island").agg(F.min("low").alias("start"), F.max("high").alias("high"))
    whole = whole.withColumn("length", F.col("high") - F.col("start") + F.col("period"))
    whole = whole.where(F.col("length") >= F.greatest(F.lit(words), periods * F.col("period")))
    return whole.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, the periodic ``runs`` of every text, and its words with each run cut to its first period.

    Words are what stands between ASCII white space, numbered from 0.  A run is a stretch of at least
    six words and four periods in which words one period apart are equal, as long as it can be, with
    its smallest period.  ``text`` has the words left, joined by single spaces.  A null text has no
    words and gives an empty one.  Repeated rows each have the same runs; other columns are ignored.
    """
    runs = stitch(solve_tiles(cut_tiles(documents)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, own in zip(batch["text"], batch["runs"]):
                words, left, at = (text.as_py() or b"").split(), [], 0
                for first, end in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in own.as_py() or ()):
                    left += words[at:first]
                    at = max(at, end)
                texts.append(b" ".join(left + words[at:]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["runs"], pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(*row_key("doc_id", "text"), "doc_id", F.col("text").cast("binary").alias("text")).join(runs, KEY, "left")
    out = texts.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
    return out.withColumn("runs", F.coalesce("runs", F.array()))
