"""Derivatives of captured web pages: metadata and plain-text records that point back to their response."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histolog.llm.rows import read_table

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|title|body|head)\b[^>]*>", re.I)
TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>", re.I)
TITLE_END = re.compile(r"</title\s*>", re.I)
LINK = re.compile(r"<a\b[^>]*>", re.I)
HREF = re.compile(r"\bhref\s*=\s*", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)")
COLUMNS = "page_id, record_type, record_id, refers_to, target_uri, block_digest, source_digest, headers, content"


def split_end(page: str) -> tuple[str, str]:
    """The page up to its last ``>``, and the rest, in which no tag can end.

    Before a ``>`` every tag that begins also ends, so patterns for tags never search in vain.
    """
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def plain_text(page: str) -> str:
    """The visible text: one line for each block, white space collapsed, entities decoded."""
    tags, rest = split_end(HIDDEN.sub(" ", page))
    tags, more = split_end(BREAK.sub("\n", tags))
    text = html.unescape(TAG.sub("", tags) + more + rest)
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split())))


def title_and_links(page: str) -> list[tuple[str, str]]:
    """The first title of a page, if it ends, and the targets of its links."""
    tags = split_end(HIDDEN.sub(" ", page))[0]
    begin = TITLE.search(tags)
    end = begin and TITLE_END.search(tags, begin.end())
    fields = [("title", html.unescape(tags[begin.end() : end.start()]))] if end else []
    for link in LINK.finditer(tags):
        href = HREF.search(tags, link.start(), link.end())
        value = href and VALUE.match(tags, href.end())
        if value:
            fields.append(("outlink", html.unescape("".join(x or "" for x in value.groups()))))
    return fields


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def derivatives(page_id: str | None, url: str | None, page: str, response: str | None = None, sent: str | None = None) -> list[dict]:
    """The metadata and the conversion record of one response, whose own id and HTTP headers may be known."""
    source = digest(page.encode())
    record = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {page_id} {url} {source}')}>"
    response = response or record("response")
    fields = title_and_links(page) + [(f"http-{k.strip().lower()}", v) for k, colon, v in (x.partition(":") for x in (sent or "").splitlines()) if colon]
    made = [
        ("metadata", "application/warc-fields", "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    ]
    out = []
    for kind, mime, content in made:
        block = content.encode()
        headers = {"WARC-Type": kind, "WARC-Record-ID": record(kind), "WARC-Refers-To": response, "WARC-Target-URI": url, "Content-Type": mime, "WARC-Block-Digest": digest(block), "WARC-Source-Payload-Digest": source, "Content-Length": len(block)}
        lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
        out.append({"record_type": kind, "record_id": headers["WARC-Record-ID"], "refers_to": headers["WARC-Refers-To"], "target_uri": url, "block_digest": headers["WARC-Block-Digest"], "source_digest": source, "headers": f"WARC/1.1\r\n{lines}\r\n", "content": content})
    return out


def derive_records(responses: DataFrame, record_id: str | None = None, headers: str | None = None) -> DataFrame:
    """Two WARC records for every response (``page_id``, ``url``, ``html``): metadata and plain text.

    Both refer to the response by its own id in column ``record_id``, or where that is not given or
    null by one that follows from the response alone.  The lines of HTTP headers in column ``headers``
    become fields of the metadata.  Record ids also follow from the response, so reruns give the same
    ones and repeated rows the same records.  A null page counts as empty; a null url leaves out its header; other
    columns are ignored.
    """
    names = COLUMNS.split(", ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [{"page_id": i, **r} for i, u, h, *known in zip(*(part[c].to_pylist() for c in part.schema.names)) for r in derivatives(i, u, h or "", *known)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.string()) for c in names]))

    known = [(F.col(c) if c else F.lit(None)).cast("string").alias(name) for name, c in (("response", record_id), ("sent", headers))]
    pages = responses.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", *known)
    made = pages.mapInArrow(run, ", ".join(f"{c} string" for c in names))
    return made.withColumn("page_id", F.col("page_id").cast(responses.schema["page_id"].dataType))


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records for every crawled page."""
    return derive_records(read_table(spark, data_dir, "pages"))
