"""Derived WARC records: metadata and plain text for each archived web response.

Every response gives a ``metadata`` record (source headers, digests, title, links)
and, where it holds text, a ``conversion`` record with the readable text. Both name
the response in WARC-Refers-To and each other in WARC-Concurrent-To. Ids come from
the response's own id, so a task that runs again makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("record_id string, record_type string, refers_to string, concurrent_to string, target_uri string, "
          "date string, content_type string, block_digest string, source_digest string, content_length long, "
          "block string")

# Content that isn't read as text, and tags that end a line of it.
UNREAD = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
LINE_TAGS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li"
                       r"|main|nav|ol|p|pre|section|table|title|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(text: str) -> str:
    return " ".join(text.split())


def plain_text(markup: str) -> str:
    """Readable text, a line for each block, without empty lines."""
    text = TAG.sub("", LINE_TAGS.sub("\n", UNREAD.sub(" ", markup).replace("\r", " ").replace("\n", " ")))
    return "\n".join(line for line in map(one_line, html.unescape(text).split("\n")) if line)


def links(markup: str, base: str) -> list[str]:
    """Targets of the page's links, absolute, in order, each once."""
    found = {}
    for parts in LINK.findall(UNREAD.sub(" ", markup)):
        try:
            found[urljoin(base, one_line(html.unescape("".join(parts))))] = None
        except ValueError:  # not an address
            continue
    return list(found)


def derived(record_id: str, uri: str, date: str, block: str) -> list[tuple]:
    """The metadata and conversion rows of one response, HTTP head and body in ``block``."""
    head, _, body = block.partition("\r\n\r\n")
    status, *headers = head.split("\r\n")
    kind = next((h.partition(":")[2].strip() for h in headers if h.lower().startswith("content-type:")), "")
    readable = bool(re.match(r"text/|application/xhtml", kind, re.I))
    is_page = bool(re.match(r"text/html|application/xhtml", kind, re.I))
    ids = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {k}')}>" for k in ("metadata", "conversion")}
    source = digest(body.encode())
    fields = [("source-status", status), *(("source-header", h) for h in headers), ("source-payload-digest", source)]
    if is_page:
        if title := TITLE.search(body):
            fields.append(("title", one_line(html.unescape(title[1]))))
        fields += [("outlink", link) for link in links(body, uri)]
    blocks = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    if readable:
        blocks.append(("conversion", "text/plain; charset=UTF-8", plain_text(body) if is_page else body))
    return [(ids[name], name, record_id, ids["conversion" if name == "metadata" else "metadata"] if readable else None,
             uri, date, content_type, digest(data := text.encode()), source, len(data), text)
            for name, content_type, text in blocks]


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of response records.

    ``responses`` has record_id, target_uri, date and block (the HTTP response as
    text). A null block counts as empty and gives a metadata record alone, as does a
    response that isn't text; a null address or date counts as ''. Rows without a
    record id can't be referred to and are left out; repeated responses give repeated
    records; an empty table gives no rows.
    """
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for source in zip(*(column.to_pylist() for column in batch.columns)) for row in derived(*source)]
            for start in range(0, len(rows), 2000):
                columns = zip(*rows[start:start + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "content_length" else pa.string())
                                                  for n, c in zip(names, columns)], names)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("target_uri", "date", "block")]
    return responses.where("record_id is not null").select("record_id", *text).mapInArrow(derive, SCHEMA)


def warc_text(records: DataFrame) -> DataFrame:
    """Each record as WARC/1.1 text: its header lines, an empty line and its block."""
    header = lambda name, column: F.concat(F.lit(f"{name}: "), F.col(column).cast("string"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header("WARC-Type", "record_type"), header("WARC-Record-ID", "record_id"),
        header("WARC-Refers-To", "refers_to"), header("WARC-Concurrent-To", "concurrent_to"),
        header("WARC-Target-URI", "target_uri"), header("WARC-Date", "date"), header("WARC-Block-Digest", "block_digest"),
        header("Content-Type", "content_type"), header("Content-Length", "content_length"))
    return records.select(F.concat(lines, F.lit("\r\n\r\n"), F.col("block")).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write gzipped WARC files; two line ends close each record."""
    warc_text(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
