"""Benchmark passages inside training documents, found through a positional inverted index.

Every task indexes the documents it reads: for each benchmark word, the sorted places
where it stands.  A phrase is looked up from its rarest word: that word's places, moved
back by its offset in the phrase, are the possible starts, and each further word's list,
rarest first, removes the starts that it does not confirm.  The index is split by
document, so common words and copied passages gather nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.rows import KEY, keyed, lower_ascii, read_table, row_key

#: Runs of digits, lower-case letters and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same for UTF-8 bytes: letters in lower case, all that separates words as spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
INDEX_BYTES = 4 << 20
STARTS_AT_ONCE = 1 << 21
MATCH = "item string, first long, last long, exact boolean"


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Phrases:
    """The distinct windows of a set of items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.words: dict[bytes, int] = {}
        of: dict[tuple[int, ...], set[int]] = {}
        for k, (_, text) in enumerate(items):
            ids = [self.words.setdefault(t, len(self.words)) for t in terms(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                of.setdefault(tuple(ids[at : at + window]), set()).add(k)
        self.names = pa.array([name for name, _ in items], pa.string())
        self.length = np.array([len(w) for w in of], np.int64)
        self.term = np.array([(*w, *[-1] * (window - len(w))) for w in of], np.int64).reshape(len(of), window)
        self.item = np.array([k for own in of.values() for k in own], np.int64)
        self.items_end = np.cumsum([len(own) for own in of.values()], dtype=np.int64)

    def find(self, places: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows, their starts, and a place of one of their words, for words numbered in the order of the text."""
        known = np.flatnonzero(places >= 0)
        n = len(places) + 2 * slop + self.term.shape[1] + 1
        index = np.sort(places[known] * n + known)
        count = np.bincount(places[known], minlength=len(self.words) + 1)
        begin = np.cumsum(count) - count
        often = np.where(self.term >= 0, count[self.term], np.iinfo(np.int64).max)
        rarest = np.argsort(often, axis=1, kind="stable")
        lists = count[self.term[np.arange(len(rarest)), rarest[:, 0]]]
        todo = np.flatnonzero(often.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
        share = np.cumsum(lists[todo]) // STARTS_AT_ONCE
        for w in np.split(todo, np.flatnonzero(np.diff(share)) + 1):
            nth = np.arange(lists[w].sum()) - np.repeat(np.cumsum(lists[w]) - lists[w], lists[w])
            w = np.repeat(w, lists[w])
            place = index[begin[self.term[w, rarest[w, 0]]] + nth] % n
            start = place - rarest[w, 0]
            if slop:
                shift = np.arange(-slop, slop + 1)
                w, place, start = np.repeat(w, len(shift)), np.repeat(place, len(shift)), (start[:, None] + shift).ravel()
            for k in range(1, self.term.shape[1]):
                wanted = self.term[w, rarest[w, k]] * n + start + rarest[w, k]
                at = np.searchsorted(index, wanted - slop)
                there = (k >= self.length[w]) | ((at < len(index)) & (index[np.minimum(at, len(index) - 1)] <= wanted + slop))
                w, place, start = w[there], place[there], start[there]
            yield w, start, place


def _search(phrases: Phrases, texts: list[bytes], slop: int) -> tuple[np.ndarray, ...]:
    """Document, item, first and last word (exclusive) and exactness of each match; overlapping ones of a kind are joined."""
    ids, begin, gap = [], [], [-1] * (2 * slop + 2)
    for text in texts:
        begin.append(len(ids))
        ids.extend(phrases.words.get(t, -1) for t in terms(text))
        ids.extend(gap)
    places, begin = np.array(ids, np.int64), np.array([*begin, len(ids)])
    parts = list(phrases.find(places, slop))
    w, start, place = (np.concatenate([p[k] for p in parts]) for k in range(3))
    doc = np.searchsorted(begin, place, side="right") - 1
    exact = np.ones(len(w), bool)
    for k in range(phrases.term.shape[1] if slop else 0):
        exact &= (k >= phrases.length[w]) | (places[np.clip(start + k, 0, len(places) - 1)] == phrases.term[w, k])
    first = np.maximum(start - begin[doc], 0)
    last = np.minimum(start + phrases.length[w], begin[doc + 1] - len(gap)) - begin[doc]
    many = np.diff(phrases.items_end, prepend=0)[w]
    own = np.repeat(phrases.items_end[w], many) - 1 - (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many))
    doc, first, last, exact, item = *(np.repeat(x, many) for x in (doc, first, last, exact)), phrases.item[own]
    order = np.lexsort((first, exact, item, doc))
    doc, item, first, last, exact = (x[order] for x in (doc, item, first, last, exact))
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (first[1:] > last[:-1])
    heads = np.flatnonzero(new)
    return doc[heads], item[heads], first[heads], last[np.r_[heads[1:], len(doc)][: len(heads)] - 1], exact[heads]


def find_matches(documents: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, block_bytes: int = 16 << 20) -> DataFrame:
    """Where windows of ``window`` consecutive item words occur in the documents.

    An item with fewer words is one window.  With a ``slop``, a window also matches where
    every word stands within that many words of its place.  Returns the row key of the
    document (``rows.row_key`` over ``doc_id`` and ``text``), the ``item_id`` as a string,
    the first word of the match, the word after its last, and whether it is exact.
    Documents and items without words match nothing; repeated rows repeat their matches.
    The items are searched in blocks of about ``block_bytes``, each in one pass over the documents.
    """
    asked = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    rows = documents.select(*row_key("doc_id", "text"), F.col("text").cast("binary").alias("text")).where("text is not null")

    def one_pass(block: int) -> DataFrame:
        phrases = Phrases([(r.item_id, bytes(r.text)) for r in asked.where(F.col("block") == block).collect()], window)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(phrases.length):
                    continue
                size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
                for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // INDEX_BYTES)) + 1):
                    texts = batch["text"].slice(part[0] if len(part) else 0, len(part)).to_pylist()
                    doc, item, first, last, exact = _search(phrases, texts, slop)
                    keys = [batch[c].take(pa.array(part[doc])) for c in KEY]
                    yield pa.RecordBatch.from_arrays([*keys, phrases.names.take(pa.array(item)), pa.array(first), pa.array(last), pa.array(exact)], names=[*KEY, "item", "first", "last", "exact"])

        return rows.mapInArrow(run, f"{KEY[0]} long, {KEY[1]} long, {MATCH}")

    found = one_pass(0)
    for block in range(1, blocks):
        found = found.unionByName(one_pass(block))
    return found


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each document its row key, ``doc_id``, number of words, words inside exact matches, and the matching items.

    A null text has no words.  An item without an ``item_id`` marks words but is not listed.
    """
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["end"], x["first"]))).alias("n"), F.greatest(s["end"], x["last"]).alias("end")),
        lambda s: s["n"],
    )
    hits = find_matches(documents, items, window).groupBy(*KEY).agg(spans.alias("spans"), F.array_sort(F.collect_set("item")).alias("items")).select(*KEY, covered.alias("n_hit"), "items")
    words = F.coalesce(F.regexp_count(lower_ascii("text"), F.lit(TERM)), F.lit(0)).cast("long")
    base = documents.select(*row_key("doc_id", "text"), "doc_id", words.alias("n_words"))
    none = F.array().cast("array<string>")
    return base.join(hits, KEY, "left").select(*KEY, "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with all their columns, in which no window of any item occurs."""
    return keyed(documents, "doc_id", "text").join(find_matches(documents, items, window).select(*KEY), KEY, "left_anti").drop(*KEY)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside benchmark passages of ten words, and in which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
