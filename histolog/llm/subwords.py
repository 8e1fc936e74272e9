"""Texts to subword ids and back, equal to what the sentencepiece library gives for a BPE model.

A text is cut into words before each run of word marks, since no piece reaches across one.  The
different words of a batch lie in one flat array of symbols.  Each round looks up the best pair of
every word, merges all of them at once and closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.rows import read_table

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CHARACTERS = 0x110000
LAST = np.iinfo(np.int32).max
#: Characters that are split into words at a time, and words whose ids a task remembers.
CHARACTERS_AT_ONCE = 1 << 21
REMEMBERED_WORDS = 1 << 19


class Vocabulary(NamedTuple):
    """A BPE model as arrays; symbols are piece ids or, without a piece of their own, ``size`` + code point."""

    size: int
    pairs: np.ndarray  # left symbol << 32 | right symbol, sorted
    joined: np.ndarray  # the piece that each pair makes
    rank: np.ndarray  # of a piece among merges, the best first; LAST for no piece
    alone: np.ndarray  # pieces that may join a neighbour before others like them are merged
    single: dict[int, int]  # pieces of one character
    longest: int
    spread: int  # word marks in the longest piece of them, if long runs always fill such pieces from the left
    filler: bytes  # the id of that piece
    byte_ids: list[int]
    surface: list[bytes]
    spaced: frozenset[int]  # pieces that begin with a word mark


def read_vocabulary(model_file: str) -> Vocabulary:
    """Reads a sentencepiece BPE model with byte fallback that leaves texts as they are."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    probe = " ﬁ①  a\t"
    if model.normalize(probe) != MARK + probe.replace(" ", MARK):
        raise ValueError("the model rewrites texts; only models that keep them are supported")
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the model has no pieces for single bytes")
    plain = {p: i for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    score = {p: model.get_score(i) for p, i in plain.items()}
    order = {s: k for k, s in enumerate(sorted(set(score.values()), reverse=True))}
    symbol = lambda part: plain.get(part, size + ord(part) if len(part) == 1 else None)
    rank, alone, pairs = np.full(size + 1, LAST, np.int32), np.zeros(size + 1, bool), {}
    times = Counter(score[p] for p in plain if len(p) > 1)
    for piece, i in plain.items():
        rank[i] = order[score[piece]]
        alone[i] |= times[score[piece]] > 1
        for cut in range(1, len(piece)):
            left, right = symbol(piece[:cut]), symbol(piece[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = i
                for part in (piece[:cut], piece[cut:]):
                    if len(part) > 1 and score[piece] >= score[part]:
                        alone[plain[part]] = True
    marks = sorted((p for p in plain if set(p) == {MARK} and len(p) > 1), key=len)
    if any(MARK in p.lstrip(MARK) for p in plain):
        raise ValueError("a piece reaches across a word mark")
    keys = np.array(sorted(pairs), np.int64)
    surface = [p.replace(MARK, " ").encode() if p in plain else b"" for p in pieces]
    for b, i in enumerate(byte_ids):
        surface[i] = bytes([b])
    surface[model.unk_id()] = model.decode([model.unk_id()]).encode()
    single = {ord(p): i for p, i in plain.items() if len(p) == 1}
    spaced = frozenset(i for p, i in plain.items() if p[0] == MARK)
    joined = np.array([pairs[k] for k in keys.tolist()], np.int32)
    vocabulary = Vocabulary(size, keys, joined, rank, alone, single, max(map(len, plain)), 0, b"", byte_ids, surface, spaced)
    if marks and {score[p] for p in marks} == {min(score.values())}:
        # Marks are then merged last and strictly from the left.
        full, two = plain[marks[-1]], np.full(2 * len(marks[-1]), plain[MARK])
        if merge_words(vocabulary, two, np.array([len(two)]))[0].tolist() == [full, full]:
            return vocabulary._replace(spread=len(marks[-1]), filler=np.int32(full).tobytes())
    return vocabulary


def _pair(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The piece that two symbols make, or ``size`` for none."""
    key = left.astype(np.int64) << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[at] == key, vocabulary.joined[at], vocabulary.size)


def merge_words(vocabulary: Vocabulary, symbol: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges the symbols of words, which have the given ``sizes``; returns the symbols left and the word of each.

    In each word the pair with the best rank is merged, the leftmost first.  All equal pairs are merged
    at once, unless the new piece might take in a neighbour first.  A long word is looked at in blocks,
    longer than a piece and all it can touch: a block goes ahead if none beside it has a better pair.
    """
    block_size, word = 4 * vocabulary.longest, np.repeat(np.arange(len(sizes)), sizes)
    joined = np.append(_pair(vocabulary, symbol[:-1], symbol[1:]), vocabulary.size)
    joined[np.cumsum(sizes) - 1] = vocabulary.size
    done = []
    while len(symbol):
        at, rank = np.arange(len(symbol)), vocabulary.rank[joined]
        begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[begins, len(word)])
        ended = np.repeat(np.minimum.reduceat(rank, begins) == LAST, lengths)
        if ended.any():
            done.append((symbol[ended], word[ended]))
            symbol, word, joined = symbol[~ended], word[~ended], joined[~ended]
            continue
        starts = np.flatnonzero((at - np.repeat(begins, lengths)) % block_size == 0)
        block = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(word)]))
        best = np.minimum.reduceat(rank, starts)
        beside = word[starts][1:] == word[starts][:-1]
        left = np.r_[LAST, np.where(beside, best[:-1], LAST)]
        right = np.r_[np.where(beside, best[1:], LAST), LAST]
        hit = (rank == best[block]) & (rank < LAST) & ((best <= left) & (best <= right))[block]
        since = np.maximum.accumulate(np.where(np.r_[False, joined[1:] == joined[:-1]], 0, at))
        merge = hit & hit[since] & ((at - since) % 2 == 0) & ~vocabulary.alone[joined]
        first = np.flatnonzero(hit)
        first = first[np.r_[True, block[first[1:]] != block[first[:-1]]]]
        merge[first] |= vocabulary.alone[joined[first]] & (best < left)[block[first]]
        made = np.flatnonzero(merge)
        symbol[made] = joined[made]
        kept = np.ones(len(symbol), bool)
        kept[made + 1] = False
        ends = np.r_[word[1:] != word[:-1], True]
        ends[made] = ends[made + 1]
        symbol, word, joined, ends = symbol[kept], word[kept], joined[kept], ends[kept]
        new = made - np.arange(len(made))
        joined[new[ends[new]]] = vocabulary.size
        changed = np.r_[new[~ends[new]], new[new > 0] - 1]
        changed = changed[~ends[changed]]
        joined[changed] = _pair(vocabulary, symbol[changed], symbol[changed + 1])
    if not done:
        return symbol, word
    symbol, word = map(np.concatenate, zip(*done))
    order = np.argsort(word, kind="stable")
    return symbol[order], word[order]


def encode_words(vocabulary: Vocabulary, of_character: np.ndarray, words: list[str]) -> list[bytes]:
    """The ids of each word, as the bytes of 32-bit integers."""
    full = vocabulary.spread
    filled = [(len(w) - len(w.lstrip(MARK)) - 1) // full if full and w[0] == MARK else 0 for w in words]
    rest = [w[n * full :] if n else w for w, n in zip(words, filled)]
    sizes = np.fromiter(map(len, rest), np.int64, len(rest))
    symbol, word = merge_words(vocabulary, of_character[np.frombuffer("".join(rest).encode("utf-32-le"), np.uint32)], sizes)
    unknown = symbol >= vocabulary.size
    if unknown.any():
        coded = [chr(c).encode() for c in (symbol[unknown] - vocabulary.size).tolist()]
        counts = np.ones(len(symbol), np.int64)
        counts[unknown] = list(map(len, coded))
        symbol, word, unknown = (np.repeat(x, counts) for x in (symbol, word, unknown))
        symbol[unknown] = np.array(vocabulary.byte_ids)[np.frombuffer(b"".join(coded), np.uint8)]
    data, ends = symbol.astype(np.int32).tobytes(), 4 * np.cumsum(np.bincount(word, minlength=len(words)))
    ids = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    return [vocabulary.filler * n + i if n else i for n, i in zip(filled, ids)]


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and the ``ids`` of every text, in order, without marks for its begin or end.

    A null or empty text has no ids.  Ids are those of ``sentencepiece``, whatever the length of the
    text and of its words.  Repeated rows each get theirs; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_character = np.arange(CHARACTERS, dtype=np.int64) + vocabulary.size
        of_character[list(vocabulary.single)] = list(vocabulary.single.values())
        known: dict[str, bytes] = {}

        def encode(texts: list[str]) -> pa.Array:
            nonlocal known
            split = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
            new = list(set().union(*split).difference(known))
            if len(known) + len(new) > REMEMBERED_WORDS:
                known, new = {}, list(set().union(*split))
            known.update(zip(new, encode_words(vocabulary, of_character, new)))
            ids = [b"".join(map(known.__getitem__, words)) for words in split]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        for batch in batches:
            first, texts, size = 0, [], 0
            for k, text in enumerate(batch["text"]):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHARACTERS_AT_ONCE or k == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), encode(texts)], names=["doc_id", "ids"])
                    first, texts, size = k + 1, [], 0

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for; null ids count as none.

    The space that encoding puts before a text is taken off again.  Bytes that form no character
    become U+FFFD each.  Marks for begin and end stand for nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("each_byte", _each_byte)
        surface = vocabulary.surface.__getitem__
        for batch in batches:
            texts, ends = [], np.cumsum(np.r_[0, batch["ids"].value_lengths().fill_null(0).to_numpy()])
            flat = batch["ids"].flatten().to_numpy()
            for a, b in zip(ends[:-1], ends[1:]):
                ids = flat[a:b].tolist()
                text = b"".join(map(surface, ids)).decode("utf-8", "each_byte")
                first = next(filter(surface, ids), None)
                texts.append(text[1:] if first in vocabulary.spaced else text)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of subword ids of every document, with digests of the ids and of the text they decode to.

    ``model_file`` is by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    digest = lambda text: F.sha2(text, 256)
    ids = digest(F.array_join(F.col("ids").cast("array<string>"), ","))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), digest(F.col("text")).alias("decoded_sha256"))
