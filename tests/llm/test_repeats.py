import random
from collections import Counter

import pytest

from histolog.llm import repeats

SCHEMA = "doc_id long, text string, low int"


def plain(docs, length):
    texts = [(t or "").encode() for _, t, _ in docs]
    seen = Counter(t[a : a + length] for t in texts for a in range(len(t) - length + 1))
    out = []
    for (doc_id, *_), t in zip(docs, texts):
        gone = [False] * len(t)
        for a in range(len(t) - length + 1):
            if seen[t[a : a + length]] > 1:
                gone[a : a + length] = [True] * length
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out.append((str(doc_id), len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("length,gram", [(40, 12), (40, 30), (33, 5)])
def test_equals_counting_all_windows(spark, length, gram, monkeypatch):
    monkeypatch.setattr(repeats, "SCAN_BYTES", 700)
    rng = random.Random(length + gram)
    text = lambda n: "".join(rng.choices("abcdeé ", k=n))
    passages = [text(rng.choice([length - 1, length, length + 1, 90])) for _ in range(6)]
    docs = []
    for k in range(120):
        parts = [text(rng.randrange(60)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randrange(6))]
        docs.append((k, "".join(parts), 1))
    for k in range(60):
        near = list(docs[k % 7][1] + passages[3] * 2)
        near[rng.randrange(len(near))] = "#"
        docs.append((200 + k, "".join(near), 1))
    docs += [(300, None, 1), (301, "", 1), (302, "x" * 3000, 1), (303, "ab" * 900, 1), (None, docs[3][1] + "y" * 50, 1), (304, text(2500), 1), (304, text(20), 1)]
    docs += [(305, text(100), 1)] * 2
    got = repeats.remove_repeats(spark.createDataFrame(docs, SCHEMA), length, gram).collect()
    assert sorted((str(r.doc_id), r.n_bytes, sum(s.last - s.first for s in r.spans), len(r.spans), bytes(r.kept)) for r in got) == plain(docs, length)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
