import random

from histolog.llm import mixture

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    words, capped = 1.5 * sum(sizes.values()), set()
    while True:
        open_ = [s for s in names if s not in capped]
        level = (words - sum(2 * sizes[s] for s in capped)) / (sum(weight[s] for s in open_) or 1)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in capped else level * weight[s] for s in names}
        capped |= over


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    docs = [(k, "w " * rng.choice([0, 1, 40, 100, 900]), rng.choice(["a", "b", "b", "b", "É", "z", None]), "x") for k in range(3000)]
    docs += [(9001, "w\u00a0w " * 20_000, "b", "x"), (9002, None, "b", "x"), (None, "w w", "a", "x"), (9003, "w", "only", "x")] + [(9004, "w w w", "a", "x")] * 3
    df = spark.createDataFrame(docs, SCHEMA)
    got = mixture.mix(df).collect()
    size = lambda t: len((t or "").replace("\u00a0", "_").split())
    sizes = {}
    for _, t, s, _ in docs:
        sizes[s] = sizes.get(s, 0) + size(t)
    targets = plain_targets(sizes)
    assert len(got) == len(docs)
    source = {d[0]: d[2] for d in docs}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size(next(d[1] for d in docs if d[0] == r.doc_id)), sizes[s])
        assert abs(r.target - targets[s]) < 1e-6 * (1 + targets[s]) and 0 <= r.copies <= 2
        taken[s] += r.copies * r.size
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 900, s
    again = mixture.mix(df.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    mixed = mixture.take_mix(df)
    assert mixed.columns == ["doc_id", "text", "source", "size", "copies"]
    assert mixed.count() == sum(r.copies > 0 for r in got)


def test_rounding_is_unbiased(spark):
    units = spark.range(4000).selectExpr("cast(id % 400 as string) source", "xxhash64(id) _row_a", "xxhash64(id, 1) _row_b", "1 + id % 7D size", "0.3D * (1 + id % 7D) mass")
    total = mixture.round_fractions(units).join(units, mixture.KEY).selectExpr("sum(whole * size)", "sum(mass)", "count(*)").first()
    assert total[2] == 4000 and abs(total[0] - total[1]) < 0.05 * total[1]


def test_empty_table(spark):
    assert mixture.mix(spark.createDataFrame([], SCHEMA)).count() == 0
