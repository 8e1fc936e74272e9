import os
import random

import pytest
import sentencepiece

from histolog.llm import subwords

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return subwords.read_vocabulary(model_file)


def odd_texts(model):
    rng = random.Random(5)
    pieces = [model.id_to_piece(i).replace(subwords.MARK, " ") for i in range(259, model.get_piece_size())]
    parts = ["a", "aa", "=", "-", "the", "ab", "\n", "\t", "é", "漢字", "🙂", "\0", subwords.MARK, " ", "<s>", "<0x0A>"]
    for _ in range(150):
        yield "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 60)))
        yield "".join(rng.choices("abcdeth ", k=rng.randrange(400)))
        yield "".join(rng.choice(parts) * rng.randrange(40) for _ in range(8))
        yield "".join(rng.choices("etaoinshr", k=rng.randrange(1500)))
        yield "".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(32, 127)])) for _ in range(60))
        yield " " * rng.randrange(90) + rng.choice(["", "the", "x"]) + " " * rng.randrange(40)
    yield from ["x" * 200_000, " " * 200_000, "ab" * 100_000, "".join(rng.choices("etaoinshrdluETAOIN0123", k=60_000))]


def test_same_ids_and_texts_as_the_library(spark, model_file, vocabulary, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_WORDS", 2000)
    monkeypatch.setattr(subwords, "CHARACTERS_AT_ONCE", 5000)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = [(k, text, "x") for k, text in enumerate(odd_texts(model))] + [(None, "a b", "x"), (-1, None, "x"), (-2, "", "x"), (-3, "twice", None), (-3, "twice", None)]
    encoded = subwords.encode_texts(spark.createDataFrame(docs, SCHEMA), vocabulary)
    got = subwords.decode_ids(encoded, vocabulary).collect()
    want = [(d, ids := model.encode(t or ""), model.decode(ids)) for d, t, _ in docs]
    assert sorted(((str(r.doc_id), r.ids, r.text) for r in got)) == sorted((str(d), *rest) for d, *rest in want)


def test_any_ids_decode_as_in_the_library(spark, model_file, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(2)
    some = lambda: [rng.choice([0, rng.randrange(3, 259), rng.randrange(3, 32_000)]) for _ in range(rng.randrange(30))]
    rows = [(k, [1] * (k % 3) + some() + [2] * (k % 2)) for k in range(500)]
    got = subwords.decode_ids(spark.createDataFrame([*rows, (-1, None)], "doc_id long, ids array<int>"), vocabulary)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {-1: "", **{k: model.decode(ids) for k, ids in rows}}


def test_empty_table(spark, vocabulary):
    none = subwords.encode_texts(spark.createDataFrame([], SCHEMA), vocabulary)
    assert subwords.decode_ids(none, vocabulary).count() == 0
