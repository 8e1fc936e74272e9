import random
import re

import pytest

from histolog.llm import decontaminate as d

DOC, ITEM = "doc_id long, text string, first int", "item_id long, text string"


def words(text):
    return re.findall(d.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window):
    out = []
    for i, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for k, item in items:
            w = words(item)
            for phrase in {tuple(w[a : a + window]) for a in range(max(1, len(w) - window + 1))} if w else ():
                for at in range(len(own) - len(phrase) + 1):
                    if tuple(own[at : at + len(phrase)]) == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        found.add(k)
        out.append((i, len(own), len(hit), sorted(str(k) for k in found if k is not None)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices(["the", "of", "Été", "nine9", "a-b", "X"], k=n))
    items = [(k, text(rng.choice([3, 4, 7, 12]))) for k in range(25)] + [(3, "rare words"), (None, "of of of of"), (90, None), (91, "?!"), (92, "solo")]
    docs = [(k, text(rng.choice([0, 2, 30, 200])), 1) for k in range(60)]
    docs += [(100, None, 1), (101, "", 1), (102, "SOLO", 1), (103, "rare, WORDS", 1), (103, "rare, WORDS", 1), (None, "x rare words solo", 1), (104, "the of " * 20_000, 1)]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_equals_plain_search(spark, tables, block_bytes, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(d.find_matches, "__defaults__", (10, 0, block_bytes))
    got = d.contamination(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, ITEM), 5).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == plain(docs, items, 5)


def test_clean_documents_stay(spark, tables):
    docs, items = tables
    kept = d.drop_contaminated(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, ITEM), 5)
    assert kept.columns == ["doc_id", "text", "first"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(x[0]) for x in plain(docs, items, 5) if not x[2])


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "one two x three four", 1), (2, "one two three four", 1), (3, "two one four three", 1), (4, "one two", 1), (5, "three four", 1)], DOC)
    items = spark.createDataFrame([(7, "one two three four")], ITEM)
    key = d.keyed(docs, "doc_id", "text").select(*d.KEY, "doc_id")
    near = d.find_matches(docs, items, 10, slop=1).join(key, d.KEY).collect()
    assert {r.doc_id for r in near} == {1, 2, 3} and {r.doc_id for r in near if r.exact} == {2}
    assert {r.doc_id for r in d.find_matches(docs, items, 10).join(key, d.KEY).collect()} == {2}


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(t, s) for t, s in zip(tables, (DOC, ITEM)))
    assert d.contamination(docs.limit(0), items).count() == 0
    assert d.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
