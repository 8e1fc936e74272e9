import random

import pytest

from histolog.llm import periodic_runs

SCHEMA = "doc_id long, text string, low string"


def plain_runs(words):
    """All runs, by comparing the words at every distance."""
    out = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k - start + period >= max(6, 4 * period):
                    out.setdefault((start, k - start + period), period)
                start = k + 1
    return sorted((start, length, period) for (start, length), period in out.items())


def plain_text(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("tile", [16, 4096])
def test_equals_comparing_at_every_distance(spark, tile, monkeypatch):
    monkeypatch.setattr(periodic_runs.cut_tiles, "__defaults__", (tile,))
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 3000)
    rng = random.Random(tile)
    some = lambda n, v="abcdefgh": rng.choices(v, k=n)
    docs = []
    for k in range(400):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = some(rng.choice([1, 2, 3, 4, 5, 7, 8, 15, 16, 17, 31, 40]), rng.choice(["ab", "abcdefgh"]))
            words += (part * 9)[: rng.randrange(len(part) * 9)] + some(rng.randrange(12))
        docs.append((k, rng.choice([" ", "\n ", "\t"]).join(words), "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, " \n", "x"), (503, "a a a a a", "x"), (504, "a " * 5000, "x"), (505, "é b " * 6, "x")]
    docs += [(506, " ".join(some(700) * 4), "x"), (None, "b " * 7, "x"), (507, "c d " * 4, "x"), (507, "c d " * 4, "x")]
    got = periodic_runs.collapse_runs(spark.createDataFrame(docs, SCHEMA)).collect()
    want = []
    for doc_id, text, _ in docs:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = plain_runs(words)
        want.append((str(doc_id), runs, plain_text(words, runs)))
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.text) for r in got) == sorted(want)


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
