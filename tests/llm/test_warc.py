"""The pages here are made up for the tests."""

import base64
import gzip
import hashlib

from daypulse.llm.warc import archive_pages, read_captures, write_archive
from daypulse.sources.workspace import fresh_path


def test_captures_survive_the_round_trip(spark):
    tricky = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(5, "http://a", tricky), (3, "http://b c\r\nX: 1", tricky), (4, None, None), (9, "http://d", ""), (7, "http://e", "x" * 300_000)]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    path = fresh_path(spark, "pages") + "/pages.parquet"
    df.write.parquet(path)
    got = {r["page_id"]: tuple(r)[1:] for r in archive_pages(spark, path.removesuffix("/pages.parquet")).collect()}
    first = {5: 3, 9: 4}
    for page, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got.pop(page) == (len(data), digest, "revisit" if page in first else "response", first.get(page))
    assert not got

    archive = fresh_path(spark, "archive")
    write_archive(df, archive)
    capture = read_captures(spark, archive).where("response.id = '<urn:page:3:response>'").first()
    assert bytes(capture["response"]["payload"]).decode() == tricky
    assert [r["text"][:3] for r in capture["request"]] == ["GET"]
    assert [m["text"] for m in capture["metadata"]] == ["page-id: 3\r\n"]


def test_repeated_ids_and_no_pages(spark):
    schema = "page_id long, url string, html string"
    for rows in ([(1, "u", "a"), (1, "u", "a"), (None, "u", "b")], []):
        path = fresh_path(spark, "archive")
        write_archive(spark.createDataFrame(rows, schema), path)
        assert read_captures(spark, path).count() == len(rows)


def test_all_records_beside_a_response_are_kept(spark, tmp_path):
    def record(kind, name, block, *headers):
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *headers, f"Content-Length: {len(block)}"]
        return "\r\n".join([*lines, "", block, "", ""])

    digest = base64.b32encode(hashlib.sha1(b"hi").digest()).decode()
    http = "HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"
    beside = "WARC-Concurrent-To: <a>"
    records = [record("metadata", f"<m{i}>", f"note {i}", beside) for i in (2, 1, 1)]
    records += [record("response", name, http, f"WARC-Payload-Digest: sha1:{digest}") for name in ("<a>", "<b>")]
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress("".join(records).encode()))
    got = {r["response"]["id"]: ([m["text"] for m in r["metadata"]], r["request"]) for r in read_captures(spark, str(tmp_path)).collect()}
    assert got == {"<a>": (["note 1", "note 2"], []), "<b>": ([], [])}
