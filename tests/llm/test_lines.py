import random
from collections import Counter

from histolog.llm import line_dedup, quality

SCHEMA = "doc_id long, text string, source string, pos string, n int"


def one_apart(a, b):
    """Whether two word lists differ by at most one changed, added or missing word."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:] or a == b


def plain_dedupe(docs, least):
    seen, out = [], {}
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            w = line.lower().split()
            if not w or not any(w == s or min(len(w), len(s)) >= least and one_apart(w, s) for s in seen):
                kept.append(line)
            seen.append(w)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_lines_equal_pairwise_comparison(spark):
    rng = random.Random(8)
    line = lambda: " ".join(rng.choices("abcdefghij", k=rng.choice([0, 1, 4, 5, 6, 7, 9])))
    pool = [line() for _ in range(60)]
    docs = []
    for k in range(90):
        lines = []
        for _ in range(rng.randrange(7)):
            w = rng.choice(pool).split() if rng.random() < 0.7 else line().split()
            if w and rng.random() < 0.5:
                at = rng.randrange(len(w))
                w[at : at + rng.randrange(2)] = rng.choice([[], ["New"]])
            lines.append("  ".join(w) + rng.choice(["", " ", "\t"]))
        docs.append((k, "\n".join(lines), "s", "x", 1))
    docs += [(200, None, "s", "x", 1), (201, "", "s", "x", 1), (202, "long " * 3000 + "end", None, "x", 1), (203, "long " * 3000 + "End.", None, "x", 1)]
    df = spark.createDataFrame(docs, SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.dedupe_lines(df, 5).collect()}
    assert got == plain_dedupe(docs, 5)
    left = line_dedup.drop_repeated_lines(df, 5)
    assert left.columns == df.columns and left.where("doc_id = 203").count() == 0 and left.where("doc_id in (200, 201)").count() == 2
    twice = spark.createDataFrame([(None, "one two three four five", "s", "x", 1)] * 2 + [(1, "one two three four FIVE", "s", "x", 1)], SCHEMA)
    assert sorted(r.text for r in line_dedup.dedupe_lines(twice).collect()) == ["", "", "one two three four FIVE"]
    assert line_dedup.dedupe_lines(df.limit(0)).count() == 0


def test_short_lines_go_only_if_repeated_exactly(spark):
    df = spark.createDataFrame([(1, "Read more\n\nShare", "s", "x", 1), (2, "read  more\n\nRead this\nshare", "s", "x", 1)], SCHEMA)
    assert {r.doc_id: r.text for r in line_dedup.dedupe_lines(df).collect()} == {1: "Read more\n\nShare", 2: "\nRead this"}


def plain_measures(text):
    spaces = " \t\n\x0b\f\r"
    words = "".join(" " if c in spaces else c for c in text or "").split(" ")
    words = [w for w in words if w]
    grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = Counter(grams)
    hit = {k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(spaces)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit), failed)


def plain_verdicts(docs, least=20, share=0.01, left=0.2):
    lines = lambda text: [" ".join(x.lower().split()) for x in (text or "").split("\n")]
    common = {}
    for host in {d[2] for d in docs}:
        own = [d for d in docs if d[2] == host]
        pages = {frozenset(lines(d[1])) - {""} for d in own}
        common[host] = {x for x, n in Counter(x for p in pages for x in p).items() if n > max(least, share * len(own))}
    for doc_id, text, host, *_ in docs:
        words, lost = plain_measures(text), sum(len(x.split()) for x in lines(text) if x in common[host])
        yield str(doc_id), not words[-1] and lost <= (1 - left) * words[0]


def test_quality_measures_and_common_lines(spark):
    rng = random.Random(6)
    text = lambda n, v=900: " ".join(f"é{rng.randrange(v)}" + rng.choice(["", "#", "."]) for _ in range(n))
    docs = [(k, text(rng.choice([3, 60, 90])) + "\n" + text(70), "a", "x", 1) for k in range(60)]
    docs += [(100 + k, text(80, 5), "a", "x", 1) for k in range(5)]
    bar = text(400)
    docs += [(200 + k, bar + "\n" + text(30), "b", "x", 1) for k in range(60)]
    docs += [(300 + k, bar + "\n" + text(30), "c", "x", 1) for k in range(5)]
    menu = [text(4) for _ in range(20)]
    # Pages that leave out their own entry of a menu, and copies of one document.
    docs += [(400 + k, "\n".join([*menu[: k % 20], *menu[k % 20 + 1 :], text(9)]), "d", "x", 1) for k in range(300)]
    docs += [(800 + k, menu[0] + "\n" + bar, "d", "x", 1) for k in range(40)]
    docs += [(500, None, None, "x", 1), (501, "", "a", "x", 1), (502, "a b \x0b\f\r\n\n c", "a", "x", 1), (503, "w " * 50_000, "a", "x", 1), (None, text(60), None, "x", 1), (None, text(60), None, "x", 1)]
    df = spark.createDataFrame(docs, SCHEMA)
    got = quality.judge_quality(df).collect()
    measured = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
    assert sorted(((str(r.doc_id), *measured(r)) for r in got)) == sorted((str(d[0]), *plain_measures(d[1])) for d in docs)
    assert sorted((str(r.doc_id), r.kept) for r in got) == sorted(plain_verdicts(docs))
    verdicts = {r.doc_id: r.kept for r in got}
    assert not any(verdicts[k] for k in (*range(200, 260), *range(400, 700))) and all(verdicts[k] for k in (*range(300, 305), *range(800, 840)))
    kept = quality.keep_good_documents(df)
    assert kept.columns == df.columns and kept.count() == sum(r.kept for r in got)
    assert quality.judge_quality(df.limit(0)).count() == 0


def test_menus_go_and_copies_stay(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    menu, copied = [text(40) for _ in range(10)], text(80) + "\n" + text(20)
    docs = [(k, "\n".join([*menu, text(20), text(20)]), "a", "x", 1) for k in range(100)]
    docs += [(1000 + k, copied, "a", "x", 1) for k in range(150)]
    docs += [(3000 + k, "\n".join([*menu, *[text(60) for _ in range(12)]]), "a", "x", 1) for k in range(30)]
    df = spark.createDataFrame(docs, SCHEMA)
    assert {r.doc_id for r in quality.judge_quality(df).where("not kept").collect()} == set(range(100))
    removed = {r.doc_id: r.text.count("\n") + 1 for r in quality.keep_good_documents(df).collect()}
    assert all(removed[3000 + k] == 12 for k in range(30)) and removed[1000] == 2
