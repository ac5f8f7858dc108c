import gzip
import os
import time

from tidewater.llm.warc import derive, derive_records, parse_headers, plain_text, write_records


def response(record_id, body, kind="text/html; charset=utf-8", extra=b""):
    """A made-up response record."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: " + kind.encode() + b"\r\nX-Note: a\r\n b\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Target-URI: http://a/{record_id}\r\n"
    return head.encode() + extra + f"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http


def test_records_link_and_keep_headers(spark, scratch_dir):
    good = response("urn:uuid:1", "<title>T</title><p>caf\u00e9 &amp; <b>x</b><script>no()</script>".encode("latin-1"), "text/html; charset=latin-1",
                    b"WARC-Payload-Digest: sha1:ABC\r\n")
    rows = [(1, good), (1, good), (2, None), (3, b""), (4, b"junk"), (5, good[:-9]), (None, response("urn:uuid:6", b"")),
            (7, response("urn:uuid:7", b"<p>" + b"word " * 300_000)), (8, good.replace(b"response", b"request"))]
    out = derive_records(spark.createDataFrame(rows, "page_id long, record binary"))
    got = out.collect()
    assert sorted(r.source_key for r in got if r.problem) == [2, 3, 4, 5, 8] and len(got) == 5 + 2 * 4
    about, text = (next(r for r in got if r.source_key == 1 and r.record_type == t) for t in ("metadata", "conversion"))
    assert about.refers_to == text.refers_to == "<urn:uuid:1>"
    assert about.concurrent_to == text.record_id and text.concurrent_to == about.record_id
    _, headers, block = parse_headers(text.record.encode())
    assert block.decode() == "T\ncaf\u00e9 & x" and int(headers["content-length"]) == len(block)
    assert "warc-concurrent-to" not in headers and "WARC-Concurrent-To: " + text.record_id in about.record
    assert headers["warc-refers-to"] == "<urn:uuid:1>" and headers["warc-target-uri"] == "http://a/urn:uuid:1"
    fields = dict(line.split(": ", 1) for line in parse_headers(about.record.encode())[2].decode().split("\r\n") if line)
    assert fields["source-warc-payload-digest"] == "sha1:ABC" and fields["http-x-note"] == "a b"
    assert len(next(r for r in got if r.source_key == 7 and r.record_type == "conversion").record) > 1_400_000

    write_records(out.filter("source_key = 7").coalesce(1), f"{scratch_dir}/warc")
    name = next(n for n in os.listdir(f"{scratch_dir}/warc") if n.endswith(".gz"))
    data, types = gzip.open(f"{scratch_dir}/warc/{name}").read(), []
    while data:
        _, headers, rest = parse_headers(data)
        types.append(headers["warc-type"])
        length = int(headers["content-length"])
        assert rest[length:length + 4] == b"\r\n\r\n"
        data = rest[length + 4:]
    assert types == ["metadata", "conversion"]


def test_plain_text():
    assert plain_text("a<br>b<!-- c --><td>d</td><td>e</td> 1 < 2 &lt;i&gt;<style>x") == "a\nb d e 1 < 2 <i>"


def test_empty_table(spark):
    assert derive_records(spark.createDataFrame([], "page_id long, record binary")).count() == 0


def test_odd_charsets_and_unclosed_tags_end_no_job():
    """Pages made up for the test."""
    for charset in ("undefined", "idna", "unicode_escape", "base64", "punycode", "utf-7", "no such", "utf-16"):
        _, text = derive(response("urn:uuid:1", b"caf\\ud800 +2AA- x", f"text/plain; charset={charset}"))
        assert text[-1] is None and text[6].encode()
    began = time.process_time()
    assert plain_text("<p>a" + "<a" * 500_000).startswith("a<a<a")
    assert plain_text("<p" * 300_000 + ">b") == "b"
    assert time.process_time() - began < 3
