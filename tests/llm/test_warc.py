from __future__ import annotations

import glob
import gzip
import hashlib

from pyspark.sql import functions as F

from rillflow.llm import warc

PAGE = (
    "<html><head><title>A &amp; B</title><style>p{x:1}</style><script>var t='</p><p>no';</script></head>"
    "<body><!-- gone --><h1>Head</h1><p>one <b>bo</b>ld\n é 漢</p><br>5 < 6 &lt;7</body></html>"
)
ROWS = [
    ("<urn:a>", "http://x.org/", "2026-01-02T03:04:05Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", PAGE),
    ("<urn:b>", None, None, None, ""),
    ("<urn:c>", "http://x.org/\r\nInjected: y", "2026-01-02T03:04:05Z", "", None),
    (None, "http://lost.org/", None, None, "text"),
    ("<urn:d>", "u", "t", "h", "<script>never closed " * 2_000),
]


def parse(data: bytes):
    """Records read by their stated lengths, as a WARC reader does."""
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
        yield headers, rest[:size]
        data = rest[size + 4 :]


def test_written_files_round_trip(spark, tmp_path):
    source = spark.createDataFrame(ROWS, "record_id string, target_uri string, date string, http_headers string, body string")
    records = warc.derive(source.withColumn("text", F.lit("clash")).withColumn("headers", F.lit(1)))
    warc.write(records, f"{tmp_path}/out")
    found = [r for f in glob.glob(f"{tmp_path}/out/*.gz") for r in parse(gzip.open(f).read())]
    assert len(found) == records.count() == 7
    by = {(h["WARC-Refers-To"], h["WARC-Type"]): (h, block) for h, block in found}
    for headers, block in found:
        assert headers["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(block).hexdigest()
    text, about = by["<urn:a>", "conversion"], by["<urn:a>", "metadata"]
    assert text[1].decode() == "A & B\nHead\none bold\né 漢\n5 < 6 <7"
    fields = about[1].decode().split("\r\n")
    assert fields[:2] == ["source-header: HTTP/1.1 200 OK", "source-header: Server: s"]
    assert f"source-payload-digest: sha256:{hashlib.sha256(PAGE.encode()).hexdigest()}" in fields
    assert f"conversion: {text[0]['WARC-Record-ID']}" in fields
    assert by["<urn:b>", "conversion"][1] == b"" and ("<urn:c>", "conversion") not in by
    assert by["<urn:c>", "metadata"][0]["WARC-Target-URI"] == "http://x.org/ Injected: y"
    assert warc.derive(source.limit(0)).collect() == []


def test_stored_digests_are_kept(spark):
    rows = [("<urn:a>", "u", "t", "h", "<p>x</p>", "sha1:PAYLOAD", "sha1:BLOCK"), ("<urn:b>", "u", "t", "h", "<p>x</p>", None, None)]
    columns = "record_id string, target_uri string, date string, http_headers string, body string, payload_digest string, block_digest string"
    found = {r.refers_to: r.block for r in warc.derive(spark.createDataFrame(rows, columns)).where("record_type = 'metadata'").collect()}
    assert "source-payload-digest: sha1:PAYLOAD\r\nsource-block-digest: sha1:BLOCK" in found["<urn:a>"]
    own = hashlib.sha256(b"<p>x</p>").hexdigest()
    assert f"source-payload-digest: sha256:{own}" in found["<urn:b>"] and "block-digest" not in found["<urn:b>"]
