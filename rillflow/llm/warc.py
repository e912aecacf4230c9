"""WARC derivatives: metadata and plain-text conversion records of page responses.

Both kinds name the response that they come from, and each other.  The
metadata record keeps the source's HTTP headers and digest.  Record ids follow
from the response's, so that a repeated run gives the same records.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.tables import bound_batches

RECORD_END = "\r\n\r\n"
DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
LINE_BREAKS = re.compile(
    r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|tr|table|title|section|article|header|footer|nav|aside|blockquote|pre|body)\b[^<>]*>",
    re.I,
)
TAGS = re.compile(r"<[a-zA-Z/!?][^<>]*>")


def plain_text(page: str) -> str:
    """Text of an HTML page: a line for each block, without markup, scripts and styles."""
    text = TAGS.sub("", LINE_BREAKS.sub("\n", DROPPED.sub("", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([plain_text(v.as_py()) if v.is_valid else None for v in batch.column(0)], pa.string())
        yield pa.RecordBatch.from_arrays([texts, *batch.columns[1:]], ["text", *batch.schema.names[1:]])


def one_line(value: Column) -> Column:
    return F.regexp_replace(value, r"\s*[\r\n]+\s*", " ")


def derived_id(source: Column, kind: str) -> Column:
    digest = F.md5(F.concat(source, F.lit(f" {kind}")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def derive(responses: DataFrame) -> DataFrame:
    """Derived records ``(record_id, record_type, refers_to, headers, block)`` of response records.

    ``responses`` has record_id, target_uri, date (text), http_headers (their
    lines) and body (HTML), and may have the digests that its crawler stored,
    payload_digest and block_digest.  These are kept as they are; a missing
    payload digest is worked out from the body.  Every response with an id gives a metadata record,
    and a conversion record unless its body is null.  Other nulls leave their
    header out.  Repeated responses give repeated records; other columns are
    ignored.
    """
    bound_batches(responses.sparkSession)
    stored = {
        name: F.col(name).cast("string") if name in responses.columns else F.lit(None).cast("string")
        for name in ("payload_digest", "block_digest")
    }
    source = responses.where("record_id is not null").select(
        F.col("body").cast("string"), *(F.col(c).cast("string") for c in ("record_id", "target_uri", "date", "http_headers")),
        F.coalesce(stored["payload_digest"], F.concat(F.lit("sha256:"), F.sha2("body", 256))).alias("payload_digest"),
        stored["block_digest"].alias("block_digest"),
    )
    source = source.mapInArrow(
        _converted, "text string, record_id string, target_uri string, date string, http_headers string, payload_digest string, block_digest string"
    )
    conversion = F.when(F.col("text").isNotNull(), derived_id(F.col("record_id"), "conversion"))
    headers = F.filter(F.split("http_headers", r"\r?\n"), lambda h: F.trim(h) != "")
    fields = F.concat(
        F.coalesce(F.transform(headers, lambda h: F.concat(F.lit("source-header: "), h)), F.array().cast("array<string>")),
        F.array_compact(F.array(
            F.concat(F.lit("source-payload-digest: "), one_line(F.col("payload_digest"))),
            F.concat(F.lit("source-block-digest: "), one_line(F.col("block_digest"))),
            F.concat(F.lit("conversion: "), conversion),
        )),
    )
    about = F.concat(F.array_join(fields, "\r\n"), F.lit("\r\n"))
    metadata = record("metadata", derived_id(F.col("record_id"), "metadata"), "application/warc-fields", about)
    text = record("conversion", conversion, "text/plain; charset=utf-8", F.col("text"))
    both = F.filter(F.array(metadata, text), lambda r: r["record_id"].isNotNull())
    return source.select(F.inline(both))


def record(kind: str, record_id: Column, content_type: str, block: Column) -> Column:
    """One record; its headers are (name, value) pairs in writing order."""
    values = {
        "WARC-Type": F.lit(kind),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("record_id"),
        "WARC-Refers-To-Target-URI": F.col("target_uri"),
        "WARC-Refers-To-Date": F.col("date"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit(content_type),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    pairs = F.array(*(F.struct(F.lit(n).alias("name"), one_line(v).alias("value")) for n, v in values.items()))
    return F.struct(
        record_id.alias("record_id"), F.lit(kind).alias("record_type"), F.col("record_id").alias("refers_to"),
        F.filter(pairs, lambda p: p["value"].isNotNull()).alias("headers"), block.alias("block"),
    )


def write(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC 1.1 files, one for each partition."""
    lines = F.transform("headers", lambda h: F.concat_ws(": ", h["name"], h["value"]))
    head = F.array_join(F.concat(F.array(F.lit("WARC/1.1")), lines), "\r\n")
    whole = records.select(F.concat(head, F.lit(RECORD_END), F.col("block")))
    whole.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
