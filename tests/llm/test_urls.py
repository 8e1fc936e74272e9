from histolog.llm import urls

URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1", "https://example.com/en/", "https://a.b.example.com/en/x?y=/z", "https://a.com", "https://a.com/",
    "http://x.net/es/1", "http://x.net/es", "http://x.net/esp/1", "http://net/fr/", "http://example.com?x=/en/", "http://example.com#/en/", "http://É.com/É", "a://b://c.com/",
    "http://" + "a." * 2000 + "com/" + "b/" * 2000, "http://shop.org/sale-now", "http://shop.org/sal",
]
RULES = [*urls.RULES, ("shop.org", "/sale", "block"), ("shop.org", "/sale", "allow"), (None, "/", "block"), ("com", None, "block")]


def plain(url, rules):
    rest = (url or "").partition("://")[2]
    host = rest
    for c in "/?#":
        host = host.split(c)[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if h and p and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[4]) if fits else (host, path, None, "allow")


def test_equals_trying_every_rule(spark):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    for rules in (RULES, []):
        got = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
        assert {r.page_id: tuple(r)[1:] for r in got} == {k: plain(u, rules) for k, u in enumerate(URLS * 2)}
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0
