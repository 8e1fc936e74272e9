"""Long byte strings that occur more than once in a collection of documents.

1. Every window of ``length`` bytes contains an anchor, chosen by its content alone: the
   ``gram`` bytes with the smallest hash.  Equal windows have equal anchors at equal places,
   so only stretches of text around equal anchors need comparing.  A stretch that occurs
   twice as a whole is settled by its hash.
2. The different stretches around one anchor are laid over each other and sorted by
   backward extension, column by column, as a positional Burrows-Wheeler transform.  Common
   prefixes grow by one byte with each column; those that reach ``length`` are repeats.
3. Each document drops the union of its repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histolog.llm.rows import KEY, read_table, row_key
from histolog.session import materialize

BASE = 0x9E3779B97F4A7C15
SCAN_BYTES = 1 << 20
STRETCHES_AT_ONCE = 8192
PLACE = np.uint64(0xFFFFFFFF)
#: Bits for a distance inside a window.
SHORT = 12


def low(place):
    return F.shiftright(place, 2 * SHORT)


def high(place):
    return low(place) + (F.shiftright(place, SHORT).bitwiseAND(F.lit((1 << SHORT) - 1)))


def shift(place):
    return F.col(place).bitwiseAND(F.lit((1 << SHORT) - 1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def anchors(data: bytes, length: int, gram: int) -> np.ndarray:
    """For each window of the data, where its anchor starts; the first of equal ones."""
    raw = np.frombuffer(data, np.uint8)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _powers(BASE, len(raw)), out=total[1:])
    value = (total[gram:] - total[:-gram]) * _powers(pow(BASE, -1, 1 << 64), len(raw) - gram + 1)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    best = value & ~PLACE | np.arange(len(value), dtype=np.uint64)
    choices, done = length - gram + 1, 1
    while done < choices:
        step = min(done, choices - done)
        best = np.minimum(best[: len(best) - step], best[step:])
        done += step
    return (best & PLACE).astype(np.int64)


def find_stretches(documents: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of windows with a common anchor: row key, place and hashes.

    ``place`` packs the first start, the number of further starts and the anchor's distance
    from the first (see ``low``, ``high`` and ``shift``).
    """
    columns = (*KEY, "place", "anchor", "stretch")

    def scan(rows: list[int], offsets: list[int], pieces: list[bytes]) -> list[np.ndarray]:
        data = b"".join(pieces)
        if len(data) < length:
            return [np.empty(0, np.int64)] * 4
        at = anchors(data, length, gram)
        sizes = np.array([len(p) for p in pieces])
        begin = np.cumsum(sizes) - sizes
        piece = np.repeat(np.arange(len(pieces)), sizes)[: len(at)]
        inside = np.arange(len(at)) + length <= (begin + sizes)[piece]
        low = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1])])
        high = np.r_[low[1:], len(at)] - 1
        low, high = low[inside[low]], high[inside[low]]
        hashes = [np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(x.tolist(), y.tolist())), np.uint64, len(low)).view(np.int64) for x, y in ((at[low], at[low] + gram), (low, high + length))]
        local = np.array(offsets)[piece[low]] - begin[piece[low]]
        return [np.array(rows)[piece[low]], (low + local) << 2 * SHORT | (high - low) << SHORT | (at[low] - low), *hashes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, offsets, pieces, size = [], [], [], 0
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                for at in range(0, len(text) - length + 1, SCAN_BYTES):
                    rows.append(row)
                    offsets.append(at)
                    pieces.append(text[at : at + SCAN_BYTES + length - 1])
                    size += len(pieces[-1])
                    if size >= SCAN_BYTES:
                        yield out(batch, scan(rows, offsets, pieces))
                        rows, offsets, pieces, size = [], [], [], 0
            yield out(batch, scan(rows, offsets, pieces))

    def out(batch: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(found[0])) for c in KEY), *map(pa.array, found[1:])], names=columns)

    texts = documents.select(*row_key("doc_id", "text"), F.col("text").cast("binary").alias("text")).where(F.length("text") >= length)
    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def repeated_starts(group: np.ndarray, texts: list[bytes], shifts: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Which windows of each text occur in another text of its group.

    The texts of a group are different and have a common anchor, ``shifts`` bytes from their
    starts; columns are counted so that it falls into the same ones.  Going left from the last
    column, the rows of a group are kept sorted by what stands from the current column on, and
    ``common`` holds the length of the prefix that a row shares with the row above it.
    Returns a row for each text and a column for each window start, the last being the anchor's.
    """
    n, last = len(texts), length - gram
    cells = np.zeros((last + length, n), np.uint8)
    for k, (text, shift) in enumerate(zip(texts, shifts)):
        cells[last - shift : last - shift + len(text), k] = np.frombuffer(text, np.uint8) + 1
    same_group = np.r_[False, group[1:] == group[:-1]]
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    found = np.zeros((n, last + 1), bool)
    for column in range(last + length - 1, -1, -1):
        cell = cells[column, order]
        to = np.argsort(group * 256 + cell, kind="stable")
        cell, order = cell[to], order[to]
        between = np.stack([np.r_[0, to[:-1] + 1], to + 1], axis=1).ravel()
        least = np.minimum.reduceat(common, between)[::2]
        equal = same_group & (cell > 0) & (cell == np.r_[0, cell[:-1]])
        common[:n] = np.where(equal, least + 1, 0)
        if column <= last:
            found[order, column] = np.maximum(common[:n], common[1:]) >= length
    return found


def compare_stretches(stretches: DataFrame, length: int, gram: int) -> DataFrame:
    """Repeated windows, as runs from ``low`` to ``high``, of different stretches around equal anchors."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        if not len(rows):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 4, names=[*KEY, "low", "high"])
        group = np.cumsum(np.r_[0, np.diff(rows["anchor"].to_numpy()) != 0])
        shift = rows["shift"].to_numpy()
        found = repeated_starts(group, rows["text"].to_pylist(), shift, length, gram)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        start = (rows["low"].to_numpy() + shift - (length - gram))[row]
        return pa.RecordBatch.from_arrays([*(rows[c].take(pa.array(row)).combine_chunks() for c in KEY), pa.array(start + first), pa.array(start + end - 1)], names=[*KEY, "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) < STRETCHES_AT_ONCE or waiting[0]["anchor"][0] == batch["anchor"][-1]:
                continue
            rows = pa.Table.from_batches(waiting)
            anchor = rows["anchor"].to_numpy()
            cut = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1
            yield settle(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, ", ".join(f"{c} long" for c in (*KEY, "low", "high")))


def cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` stretches with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch["text"]):
                text, own = text.as_py(), batch["wanted"][k].values
                low, end = own.field("low").to_pylist(), own.field("end").to_pylist()
                part = pa.array([text[a:b] for a, b in zip(low, end)], pa.binary())
                keys = [pa.repeat(batch[c][k], len(low)) for c in KEY]
                yield pa.RecordBatch.from_arrays([*keys, own.field("low"), own.field("shift"), own.field("anchor"), part], names=[*KEY, "low", "shift", "anchor", "text"])

    per_document = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("low", "end", "shift", "anchor")).alias("wanted"))
    return texts.join(per_document, KEY).mapInArrow(run, ", ".join(f"{c} long" for c in (*KEY, "low", "shift", "anchor")) + ", text binary")


def repeated_windows(documents: DataFrame, texts: DataFrame, length: int = 400, gram: int = 128) -> DataFrame:
    """Runs of starts, ``low`` to ``high``, at which a string of ``length`` bytes stands that also starts elsewhere.

    ``texts`` holds the documents under their row keys.  It is joined here with the same
    columns as by the caller, so that Spark moves the texts only once.
    """
    found = materialize(find_stretches(documents, length, gram), "stretches")
    around = Window.partitionBy("anchor")
    counted = found.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"))
    marked = counted.withColumn("open", (F.count(F.lit(1)).over(around) > 1) & (F.min("n").over(around) == 1)).where("open or n > 1")
    shared = found.join(marked, ["anchor", "stretch"])
    one = shared.where("open").groupBy("anchor", "stretch").agg(F.min(F.struct(*KEY, "place")).alias("at")).select("anchor", "at.*")
    wanted = one.select("anchor", *KEY, low("place").alias("low"), (high("place") + length).alias("end"), shift("place").alias("shift"))
    compared = compare_stretches(cut_out(texts, wanted), length, gram)
    return shared.where("n > 1").select(*KEY, low("place").alias("low"), high("place").alias("high")).unionByName(compared)


def remove_repeats(documents: DataFrame, length: int = 400, gram: int = 128) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes, matches never cross documents, and what is repeated is judged
    on the input.  Returns for every row ``doc_id``, ``n_bytes``, the removed ``spans`` (first
    byte and the byte after the last) and the remaining bytes as ``kept``, which can end inside
    a character.  A null text counts as empty; repeated rows repeat each other's whole text;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch["text"], batch["runs"]):
                text, own, left, at = text.as_py() or b"", [], [], 0
                for run_ in sorted((r["low"], r["high"] + length) for r in runs.as_py() or ()):
                    if own and run_[0] <= own[-1]["last"]:
                        own[-1]["last"] = max(own[-1]["last"], run_[1])
                    else:
                        own.append({"first": run_[0], "last": run_[1]})
                for span in own:
                    left.append(text[at : span["first"]])
                    at = span["last"]
                spans.append(own)
                kept.append(b"".join([*left, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    texts = documents.select(*row_key("doc_id", "text"), "doc_id", size, F.col("text").cast("binary").alias("text"))
    runs = repeated_windows(documents, texts, length, gram).groupBy(*KEY).agg(F.collect_set(F.struct("low", "high")).alias("runs"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(runs, KEY, "left").mapInArrow(run, f"doc_id {kind}, n_bytes long, spans array<struct<first: long, last: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once strings of 400 bytes that occur again are removed."""
    out = remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["last"] - x["first"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
