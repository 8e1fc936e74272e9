import math
import random
from collections import defaultdict

import numpy as np
import pytest

from histolog.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(rows, parts, size, rounds):
    """Codes by comparing every part with every entry."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e30 for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[k * width : (k + 1) * width] for k in range(parts)]
    first = sorted(kept, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))[:size]
    books = [[cut(v)[k] for _, v in first] for k in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for _, v in kept:
                members[best(cut(v)[k], book)].append(cut(v)[k])
            books[k] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if members[e] else entry for e, entry in enumerate(book)]
    codes = [(i, [best(p, b) for p, b in zip(cut(v), books)]) for i, v in kept]
    return sorted((str(i), c, sum(far(p, b[e]) for p, b, e in zip(cut(v), books, c))) for (i, v), (_, c) in zip(kept, codes)), books


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_equals_comparing_with_every_entry(spark, spread):
    rng = random.Random(4)
    rows = [(k, [rng.gauss(0, spread) for _ in range(12)], rng.choice([1, 2, None]), "x") for k in range(300)]
    rows = [(i, np.float32(v).tolist(), *r) for i, v, *r in rows]
    rows += [(1000, None, 1, "x"), (1001, [0.5] * 11 + [None], 1, "x"), (1002, [float("nan")] * 12, 1, "x"), (1003, [float("-inf")] + [0.0] * 11, 1, "x"), (1005, [3e38] * 12, 1, "x")]
    rows += [(-1, [0.25] * 12, 1, "x"), (-2, [0.25] * 12, 1, "x"), (None, [1.0] * 12, 1, "x"), (1004, [3.5] * 12, 1, "x"), (1004, [3.5] * 12, 1, "x")]
    rng.shuffle(rows)
    codes, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA), parts=4, size=20)
    want, want_books = plain_codes(rows, 4, 20, 2)
    assert books.tolist() == want_books
    assert sorted((str(r.vec_id), r.entries, r.error) for r in codes.collect()) == want


def test_few_vectors_and_empty_table(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], 1, "x"), (2, [1.0, 1.0], 1, "x")], SCHEMA)
    codes, books = vector_codes.encode_vectors(two, parts=2)
    assert books.shape == (2, 2, 1) and {r.vec_id: r.entries for r in codes.collect()} == {1: [0, 0], 2: [1, 0]}
    assert vector_codes.encode_vectors(two.limit(0), parts=2)[0].count() == 0
