r"""Web archives: writing captures as WARC files and assembling them again.

Each capture is a transaction of three records. The response holds the page, or
is a revisit that refers to an earlier response with the same payload. The
request and the metadata name the response in ``WARC-Concurrent-To``.

A WARC record ends with two line breaks, so an archive is written by Spark's
own text writer with ``\r\n\r\n`` between rows, to any file system and with
Spark's commit. Reading follows the lengths that the records state, so payloads
may contain anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm.rows import read_table
from daypulse.sources.workspace import fresh_path

# Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 0
# Records in a file, so that one task can read it.
FILE_RECORDS = 60_000
BATCH_RECORDS = 500
BREAK = "\r\n"
DATE = "2024-01-01T00:00:00Z"
# States that a revisit was recognised by the digest of its payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as archives state it."""
    digest = F.sha1(data)
    # Twenty bits at a time: five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, headers: dict[str, Column], block: Column) -> Column:
    """A record without the line breaks that end it; NULL headers are left out."""
    stated = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, **headers}
    stated["WARC-Date"], stated["Content-Length"] = F.lit(DATE), F.octet_length(block)
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in stated.items()]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(2 * BREAK), block)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as compressed WARC files.

    Of pages with equal payloads the smallest id is stored as a response and
    the others revisit it. A NULL page is empty, and a NULL address is left
    out. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), html.alias("html"))
    captures = captures.withColumn("digest", base32_sha1(F.encode("html", "UTF-8"))).withColumn("size", F.octet_length("html"))
    first = captures.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "size").agg(F.min("page_id").alias("first"))
    captures = captures.join(first, ["digest", "size"], "left")
    revisits = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))

    def name(part: str, page: str = "page_id") -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(f":{part}>"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("size"), F.lit(2 * BREAK)
    )
    response = _record(
        F.when(revisits, "revisit").otherwise("response"),
        {
            "WARC-Record-ID": name("response"),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Refers-To": F.when(revisits, name("response", "first")),
            "WARC-Profile": F.when(revisits, F.lit(SAME_PAYLOAD)),
            "Content-Type": F.lit("application/http;msgtype=response"),
        },
        F.when(revisits, http).otherwise(F.concat(http, F.col("html"))),
    )
    beside = {"WARC-Target-URI": F.col("url"), "WARC-Concurrent-To": name("response")}
    request = _record("request", {"WARC-Record-ID": name("request"), **beside}, F.lit(f"GET / HTTP/1.1{2 * BREAK}"))
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(BREAK))
    metadata = _record("metadata", {"WARC-Record-ID": name("metadata"), **beside}, about)
    records = captures.select(F.explode(F.array(request, response, metadata)).alias("value"))
    writer = records.write.option("lineSep", 2 * BREAK).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS)
    writer.text(path)


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _fields(stream)
        block = stream.read(int(fields["content-length"]))
        record = {
            "kind": fields["warc-type"],
            "id": fields["warc-record-id"],
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "uri": fields.get("warc-target-uri"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "block": block,
            "payload_bytes": None,
        }
        if record["kind"] in ("response", "revisit"):
            http = io.BytesIO(block)
            http.readline()
            record["payload_bytes"] = int(_fields(http)["content-length"])
            record["block"] = http.read()
            if record["kind"] == "response":
                found = base64.b32encode(hashlib.sha1(record["block"]).digest()).decode()
                if found != record["digest"] or len(record["block"]) != record["payload_bytes"]:
                    raise ValueError(f"the payload of {record['id']} does not match its digest")
        yield record


_SCHEMA = pa.schema(
    [(c, pa.string()) for c in ("kind", "id", "concurrent_to", "refers_to", "uri", "digest")]
    + [("block", pa.binary()), ("payload_bytes", pa.int64())]
)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            with gzip.open(io.BytesIO(content.as_py())) as stream:
                for record in _records(stream):
                    rows.append(record)
                    if len(rows) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture of an archive: its nested ``response`` and the arrays ``request`` and ``metadata``.

    Requests and metadata find their response by its identifier, and the arrays
    hold all different ones in the order of their own identifiers; without any
    they are empty. If an identifier repeats, every response is kept and gets
    all records that name it.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    kind = "kind string, id string, concurrent_to string, refers_to string, uri string, digest string, block binary, payload_bytes long"
    records = files.mapInArrow(_parsed, kind)

    def beside(part: str) -> DataFrame:
        own = F.struct("id", F.col("block").cast("string").alias("text"))
        return records.where(F.col("kind") == part).groupBy(F.col("concurrent_to").alias("of")).agg(F.array_sort(F.collect_set(own)).alias(part))

    payload = F.struct("id", "kind", "uri", "refers_to", "digest", "payload_bytes", F.col("block").alias("payload"))
    captures = records.where("kind in ('response', 'revisit')").select("id", payload.alias("response"))
    for part in ("request", "metadata"):
        captures = captures.join(beside(part), F.col("id") == F.col("of"), "left").drop("of")
        captures = captures.withColumn(part, F.coalesce(part, F.array()))
    return captures.drop("id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and report each capture."""
    path = fresh_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    page = F.regexp_extract(F.get("metadata", F.lit(0))["text"], r"page-id: (-?\d+)", 1)
    refers_to = F.regexp_extract("response.refers_to", r"page:(-?\d+):", 1)
    return read_captures(spark, path).select(
        F.when(page != "", page).cast("long").alias("page_id"),
        "response.payload_bytes",
        F.col("response.digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
    )
