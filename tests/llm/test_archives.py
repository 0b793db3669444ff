"""Web archives written and read back. All pages are made up for the test."""

import base64
import gzip
import hashlib
import pathlib

from pyspark.sql import functions as F

from chairside.llm.archives import archived_pages, captures, read_archives, write_archives

PAGE = "<p>é \U0001F600</p>" * 30
PAGES = [(5, "https://a.example/x?q=1#top", PAGE), (3, "http://b.example", PAGE), (9, None, PAGE), (None, "no url\r\nX: y", PAGE), (1, "http://c.example/", None),
         (2, "http://c.example/", ""), (4, "http://d.example/", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.WARC/1."),
         (7, "http://e.example/", "x" * 300_000), (7, "http://e.example/", "x" * 300_000), (8, "", "\r\n\r\n")]


def expected(least: int) -> list[tuple]:
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        alike = [i for i, _, h in PAGES if (h or "").encode() == payload and i is not None]
        first = min(alike) if len(payload) >= least else page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(("response", None) if first == page_id else ("revisit", first))


def test_pages_come_back_from_their_archives(spark, scratch):
    rows = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    for least in (0, 256):
        rows.write.parquet(f"{scratch}/{least}/pages.parquet")
        got = archived_pages(spark, f"{scratch}/{least}", least).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected(least), key=str)
    rows.limit(0).write.parquet(f"{scratch}/none/pages.parquet")
    assert archived_pages(spark, f"{scratch}/none").count() == 0


def test_archives_hold_whole_payloads_and_valid_record_ends(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), f"{scratch}/warc", 1 << 30)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in sorted(pathlib.Path(scratch, "warc").glob("*.gz")))
    n = 0
    while data:  # records end exactly where their length says
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        data, n = rest[length + 4:], n + 1
    assert n == 3 * len(PAGES)
    rows = captures(read_archives(spark, f"{scratch}/warc")).collect()
    assert sorted(r.content.payload.decode() for r in rows) == sorted(h or "" for _, _, h in PAGES)
    assert all(r.request.http_head.startswith("GET /") and r.metadata.kind == "metadata" for r in rows)


def test_records_join_whichever_names_the_other(spark):
    records = [("r1", "response", ["q1"]), ("q1", "request", []), ("m1", "metadata", ["q1"]),
               ("r2", "revisit", []), ("q2", "request", ["r2"]), ("m2", "metadata", ["r2"]), ("m3", "metadata", ["r2"]),
               ("q4", "request", ["gone"]), ("i", "warcinfo", []), ("r5", "resource", [])]
    table = spark.createDataFrame(records, "record_id string, kind string, concurrent_to array<string>")
    for name, kind in (("date", "string"), ("target_uri", "string"), ("http_head", "string"), ("payload_bytes", "long"), ("payload_digest", "string"), ("payload", "binary")):
        table = table.withColumn(name, F.lit(None).cast(kind))
    got = {tuple(x and x.record_id for x in row) for row in captures(table).collect()}
    assert got == {("r1", "q1", "m1"), ("r2", "q2", "m2"), (None, None, "m3"), (None, "q4", None), ("r5", None, None)}
