import time

from histolog.llm import warc

PAGE = """<html><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head>
<body><!-- no --><p>One  <b>two</b> &lt;three&gt; 2 < 3</p><a href="/x?a=1&amp;b=2">link</a><div>é</div></body></html>"""


def test_records_point_back_and_round_trip(spark):
    rows = [(1, "http://a.example/", PAGE, "x"), (2, None, None, "x"), (3, "http://b.example/", "", "x"), (3, "http://b.example/", "", "x"), (4, "u", "<p>" * 50_000 + "end", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, headers string")
    got = warc.derive_records(df).collect()
    assert len(got) == 2 * len(rows)
    by = {(r.page_id, r.record_type): r for r in got}
    meta, text = by[1, "metadata"], by[1, "conversion"]
    assert text.content == "A & B\nOne two <three> 2 < 3\nlink\né"
    assert meta.content == "title: A & B\r\noutlink: /x?a=1&b=2\r\n"
    assert meta.refers_to == text.refers_to and meta.record_id != text.record_id
    fields = dict(x.split(": ", 1) for x in text.headers.split("\r\n")[1:-2])
    assert fields["WARC-Refers-To"] == text.refers_to and int(fields["Content-Length"]) == len(text.content.encode())
    assert fields["WARC-Block-Digest"] == warc.digest(text.content.encode()) and fields["WARC-Source-Payload-Digest"] == warc.digest(PAGE.encode())
    assert by[2, "conversion"].content == "" and "Target-URI" not in by[2, "conversion"].headers
    assert by[4, "conversion"].content == "end" and warc.derive_records(df.limit(0)).count() == 0


def test_known_ids_and_headers_are_kept(spark):
    rows = [(1, "u", PAGE, "<urn:uuid:1>", "Content-Type: text/html\r\nServer: a:b\r\n"), (2, "u", PAGE, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, rid string, http string")
    by = {(r.page_id, r.record_type): r for r in warc.derive_records(df, "rid", "http").collect()}
    assert by[1, "metadata"].refers_to == by[1, "conversion"].refers_to == "<urn:uuid:1>" != by[2, "metadata"].refers_to
    assert by[1, "metadata"].content == by[2, "metadata"].content + "http-content-type: text/html\r\nhttp-server: a:b\r\n"


def test_broken_pages_of_megabytes_take_seconds():
    began = time.time()
    for part in ("<a ", "<title>", "<a href=", "<p", "<!--", "<script>", "<a href=\">"):
        warc.derivatives("1", "u", part * 1_000_000 + "x")
        warc.derivatives("1", "u", part * 1_000_000 + ">")
    assert time.time() - began < 60
