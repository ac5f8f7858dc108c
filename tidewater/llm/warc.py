"""Derived WARC records: for every response, a metadata and a plain-text
conversion record that refer to it and to each other."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices

HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|$)", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|section|article|header|footer|nav|aside|main|"
                    r"title|blockquote|pre|form|figure|body|head|html)\b[^>]*>", re.I)
CELLS = re.compile(r"</?t[dh]\b[^>]*>", re.I)
TAGS = re.compile(r"</?[a-zA-Z!?][^>]*>")
SPACES = re.compile(r"[^\S\n]+")
EMPTY_LINES = re.compile(r" ?\n\s*")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

DERIVED = ("source_key long, record_type string, record_id string, refers_to string, concurrent_to string, "
           "target_uri string, block_digest string, record string, problem string")


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page: one line per block, entities decoded."""
    page = SPACES.sub(" ", HIDDEN.sub(" ", page.replace("\r", "")).replace("\n", " "))
    end = page.rfind(">") + 1  # behind it no tag is closed; looking for ends there would take quadratic time
    page = TAGS.sub("", CELLS.sub(" ", BREAKS.sub("\n", page[:end]))) + page[end:]
    return EMPTY_LINES.sub("\n", SPACES.sub(" ", html.unescape(page))).strip()


def parse_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers (names in lower case, folded lines joined, repeated
    ones joined by a comma) and what follows the empty line."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return first, headers, body


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def decoded(payload: bytes, charset: str | None) -> str:
    """The text in the named charset, or in UTF-8 if there is none of that name that
    decodes it; what no UTF-8 text can hold is replaced."""
    try:
        text = payload.decode(charset or "utf-8", "replace")
    except (LookupError, ValueError):
        text = payload.decode("utf-8", "replace")
    return text.encode("utf-8", "replace").decode()


def _record(kind: str, record_id: str, other: str, source: dict[str, str], content_type: str, block: str) -> tuple:
    body = block.encode()
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}",
             f"WARC-Refers-To: {source['warc-record-id']}"]
    if kind != "conversion":  # which the standard gives no such field
        lines.append(f"WARC-Concurrent-To: {other}")
    for name, as_name in (("warc-target-uri", "WARC-Target-URI"), ("warc-date", "WARC-Date"),
                          ("warc-warcinfo-id", "WARC-Warcinfo-ID")):
        if name in source:
            lines.append(f"{as_name}: {source[name]}")
    lines += [f"WARC-Block-Digest: {digest(body)}", f"Content-Type: {content_type}", f"Content-Length: {len(body)}"]
    return (kind, record_id, source["warc-record-id"], other, source.get("warc-target-uri"), digest(body),
            "\r\n".join(lines) + "\r\n\r\n" + block, None)


def derive(record: bytes | None) -> list[tuple]:
    """The derived records of one response, or one row that names the problem."""
    problem = lambda kind, why: [(kind, None, None, None, None, None, None, why)]
    if not record:
        return problem(None, "empty record")
    version, source, block = parse_headers(record)
    if not version.startswith("WARC/"):
        return problem(None, "no WARC version line")
    if source.get("warc-type") != "response":
        return problem(source.get("warc-type"), "not a response")
    if "warc-record-id" not in source:
        return problem("response", "no record id")
    length = source.get("content-length", "")
    if not length.isdigit() or len(block) < int(length):
        return problem("response", "cut short or without length")
    block = block[:int(length)]
    status, http, payload = parse_headers(block)
    kind = http.get("content-type", "")
    named = CHARSET.search(kind) or CHARSET.search(payload[:2048].decode("latin-1"))
    text = decoded(payload, named and named[1])
    text = plain_text(text) if "html" in kind.lower() or not kind else text
    own = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + part)}>"
           for part in ("#metadata", "#conversion")]
    fields = [("http-status", status), *((f"http-{k}", v) for k, v in http.items()),
              *((f"source-{k}", v) for k, v in source.items()),
              ("payload-digest", digest(payload)), ("derived-text", own[1])]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return [_record("metadata", own[0], own[1], source, "application/warc-fields", about),
            _record("conversion", own[1], own[0], source, "text/plain; charset=utf-8", text)]


def derive_records(responses: DataFrame, record_col: str = "record", key_col: str = "page_id") -> DataFrame:
    """Metadata and conversion records of every WARC response record.

    ``record_col`` holds one whole record as bytes.  Both derived records keep
    the response's id as ``WARC-Refers-To``, its URI and date, and name each other in
    ``concurrent_to``; the metadata record lists every WARC and HTTP header of the source
    with its digests and adds the digest of the payload.  Ids follow from the
    response's id, so a repeated run or row gives the same records.  A record
    that is null, no response, broken or cut short gives one row with a
    ``problem`` and no record.  Pages are read whole, whatever their length, also with unclosed
    tags; an unknown or unusable charset is read as UTF-8.  An empty table gives an empty
    result, and other columns, whatever their names, play no part.
    """
    names = [f.split()[0] for f in DERIVED.split(", ")]
    kinds = [pa.int64()] + [pa.string()] * (len(names) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(key, *row) for key, record in zip(*(c.to_pylist() for c in batch.columns)) for row in derive(record)]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)

    return responses.select(F.col(key_col).cast("long"), F.col(record_col).cast("binary")).mapInArrow(run, DERIVED)


def write_records(derived: DataFrame, folder: str) -> None:
    """The records as gzipped WARC files, one per partition, in a new folder."""
    (derived.filter("record IS NOT NULL").select("record").write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))
