import random
import re

from histolog.llm import personal_data as p

#: All addresses and numbers here are made up for the test.
SIMPLE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "card":
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")), "phone": 10 <= len(digits) <= 15}[kind]


def plain(text):
    return sorted((m.start(), k, m.end(), m[0]) for k, kind in enumerate(p.KINDS) for m in re.finditer(SIMPLE[kind], text or "") if fits(kind, m[0]))


def test_plain_patterns_and_learnt_values(spark):
    rng = random.Random(1)
    bits = ["a@b.c", "_x@y-z.de.", "@", ".", "..", "1.2.3.4", "256.1.1.1", "001.02.3.4", "+1 (743) 555-3824", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "-", " ", "é", "7", "5.6", "x%y@q.r..s", "4381893557741609", "\n"]
    texts = [None, "", "9" * 30_000, "a.b" * 20_000 + "@c" + ".d" * 5000, "1." * 5000] + ["".join(rng.choices(bits, k=12)) for _ in range(300)]
    texts += [f"word customer mail: user{k}@mail.example.org end" for k in range(20)] + ["word customer mail: user99(at)example1234.org end", "other words here: user98(at)example1234.org end"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, value string")
    got = {r.doc_id: r for r in p.find_personal_data(df).collect()}
    for k, t in enumerate(texts):
        assert [tuple(x) for x in got[k].plain] == plain(t), t[:200]
        assert {tuple(x) for x in got[k].plain} <= {tuple(x) for x in got[k].spans}
    assert [tuple(x)[:3] for x in got[len(texts) - 2].spans] == [(20, 0, 20 + len("user99(at)example1234.org"))] and not got[len(texts) - 1].spans
    assert p.find_personal_data(df.limit(0)).count() == 0


def test_values_are_learnt_along_a_long_chain_of_patterns(spark):
    # Identifiers made up for the test: each pattern introduces one value of the pattern before it.
    rows = [(f"p{k}", f"v{k + j}", 0 if k + j == 0 else None) for k in range(7) for j in (0, 1)]
    mentions = spark.createDataFrame(rows, "pattern string, value string, kind int")
    got = p.learnt_values(mentions, support=1, trust=0.5).collect()
    assert sorted((r.value, r.kind) for r in got) == [(f"v{k}", 0) for k in range(1, 8)]


def test_long_table_of_numbers(spark):
    text = " ".join(f"10.0.{k % 300}.{k % 7}" for k in range(12_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = p.find_personal_data(df).first().plain
    assert len(spans) == sum(k % 300 < 256 for k in range(12_000)) and all(text[s.first : s.last] == s.value for s in spans)
