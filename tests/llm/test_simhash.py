import random

import numpy as np
import pytest
import xxhash

from histolog.llm import simhash

SCHEMA = "doc_id long, text string, size int"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t ", "One", "ONE two", "one two", "É é", "x" * 100_000, "a b " * 30_000]
    for _ in range(20):
        base = rng.choices(words, k=150)
        texts.append(" ".join(base))
        for _ in range(4):
            near = list(base)
            near[rng.randrange(150)] = "changed"
            texts.append(" ".join(near))
    texts += texts[9:12]
    return [(k, t, 1) for k, t in enumerate(texts)]


def test_groups_equal_pairwise_comparison(spark, rows):
    got = {r.doc_id: r for r in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    assert [got[k].fp % 2**64 for k, _, _ in rows] == prints
    group = plain_components(prints)
    least = {}
    for k, g in enumerate(group):
        least.setdefault(g, k)
    assert [got[k].component_id for k, _, _ in rows] == [least[g] for g in group]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "size"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "same text here now", 1)] * 3 + [(None, "same text here now", 1), (None, "another text of its own", 1)], SCHEMA)
    assert simhash.simhash_groups(df).count() == 5
    assert sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(df).collect()) == [(0, "another text of its own"), (1, "same text here now")]
    assert simhash.simhash_groups(df.limit(0)).count() == 0


def test_large_bucket_links_all_that_is_close():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64) << np.uint64(20))
    a, b = simhash.linked(np.zeros(len(values), int), values, 2)
    assert len(a) < len(values)
    group = plain_components([int(v) for v in values])
    place = {int(v): k for k, v in enumerate(values)}
    roots = simhash.spanning_roots(np.array([place[int(v)] for v in a], int), np.array([place[int(v)] for v in b], int), len(values))
    assert len(set(zip(group, roots.tolist()))) == len(set(group)) == len(set(roots.tolist()))
