"""Web archives (WARC): pages written as captures, archives read back, and captures put together from their records.

A capture is three records: the request, the response (or a revisit, if an earlier page had the same payload) and metadata.
They name each other by ``WARC-Concurrent-To``; ``captures`` joins them by these identifiers into one nested row per capture.

Archives are gzip files that Spark writes and reads like text, so they may lie wherever Spark can reach. Reading cuts a
file at each ``WARC/1.`` and takes a record's end from its ``Content-Length``, so payloads may hold any bytes, and
memory depends on the longest record, not on the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.storage import written
from chairside.session import run_folder

LEAST_REVISIT_BYTES = 256
UNDATED = "1970-01-01T00:00:00Z"
MOST_FREQUENT = 10_000
CONTENT = ("response", "revisit", "resource")
ABOUT = ("request", "metadata")
RECORD = ["record_id", "kind", "date", "target_uri", "http_head", "payload_bytes", "payload_digest", "payload"]
_FIELDS = [("record_id", pa.string()), ("kind", pa.string()), ("date", pa.string()), ("target_uri", pa.string()), ("http_head", pa.string()),
           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("concurrent_to", pa.list_(pa.string()))]
_DDL = ("record_id string, kind string, date string, target_uri string, http_head string, payload_bytes long, payload_digest string, "
        "payload binary, concurrent_to array<string>")
_VERSION = b"WARC/1."


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base32. Five hexadecimal digits are four base-32 digits."""
    digest = F.sha1(content)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with ``payload``, its digest, and ``first``: id and address of the page with the smallest id among those with an
    equal payload of at least ``least_bytes`` bytes, or null if no other page has it."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"), F.xxhash64(payload).alias("check"))
    same = ["digest", "check"]
    least = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first")
    shared = written(pages.where(F.octet_length("payload") >= least_bytes).groupBy(*same).agg(least, F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    # Payloads that make up more than 1 / MOST_FREQUENT of all copies are fewer than MOST_FREQUENT: a copy of them goes to every task.
    hot = F.col("n") * MOST_FREQUENT > (shared.agg(F.sum("n")).first()[0] or 0)
    rows = pages.join(F.broadcast(shared.where(hot).select(*same, F.col("first").alias("hot"))), same, "left")
    rest = shared.where(~hot).select(F.col("digest").alias("d"), F.col("check").alias("c"), "first")
    spread = F.when(F.col("hot").isNull(), F.col("check")).otherwise(F.xxhash64("page_id"))
    return rows.join(rest, (F.col("digest") == F.col("d")) & (spread == F.col("c")), "left").select(
        "page_id", "url", "payload", "digest", F.coalesce("hot", "first").alias("first"))


def _record(kind: Column | str, record_id: str, block: Column, *headers: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <urn:uuid:"), F.col(record_id), F.lit(">\r\n"), *headers,
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null. White space in the value is percent-encoded."""
    for sign, code in ((" ", "%20"), ("\r", "%0D"), ("\n", "%0A"), ("\t", "%09")):
        value = F.replace(value, F.lit(sign), F.lit(code))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES, date: str = UNDATED) -> None:
    """Write a capture for every row of ``pages`` (``page_id``, ``url``, ``html``) as gzip archives in a new folder.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, that with the smallest id is a response and the
    others revisit it; smaller payloads are always responses. Null payloads are empty. Rows that repeat both the smallest id and
    the payload are all responses. A page without an id revisits like any other, but is never revisited.
    """
    rows = with_first_copies(pages, least_revisit_bytes).select(
        "*", *(F.uuid().alias(c) for c in ("content_id", "request_id", "metadata_id")),
        (F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))).alias("revisits"))
    revisits, end = F.col("revisits"), F.lit("\r\n")
    stamp, target = F.lit(f"WARC-Date: {date}\r\n"), _header("WARC-Target-URI", F.col("url"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), F.col("content_id"), F.lit(">\r\n"))
    http = F.lit("Content-Type: application/http\r\n")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"), F.when(revisits, F.lit("")).otherwise(F.col("payload")))
    profile = F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
                       _header("WARC-Refers-To-Target-URI", F.col("first.url")), F.lit(f"WARC-Refers-To-Date: {date}\r\n"))
    asked = F.concat(F.lit("GET "), F.coalesce(F.nullif(F.try_parse_url("url", F.lit("FILE")), F.lit("")), F.lit("/")), F.lit(" HTTP/1.1\r\n"),
                     _header("Host", F.try_parse_url("url", F.lit("HOST"))), end)
    notes = F.concat(_header("page-id", F.col("page_id").cast("string")),
                     F.when(revisits, _header("same-payload-as", F.col("first.page_id").cast("string"))).otherwise(F.lit("")))
    records = (_record("request", "request_id", asked, stamp, target, concurrent, http),
               _record(F.when(revisits, F.lit("revisit")).otherwise(F.lit("response")), "content_id", answer, stamp, target, http,
                       F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), end, F.when(revisits, profile).otherwise(F.lit(""))),
               _record("metadata", "metadata_id", notes, stamp, target, concurrent, F.lit("Content-Type: application/warc-fields\r\n")))
    # The text writer ends each row with the line feed that the last record still lacks.
    rows.select(F.concat_ws("\n", *records).alias("value")).write.option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip archives in a folder: the columns ``RECORD`` and ``concurrent_to``.

    ``payload`` is the body of an HTTP message, else the whole block; its size and digest are worked out from it. A revisit has none, so
    they come from its headers. A record cut off by the end of its file is returned as far as it goes.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, wanted, last, rows, size = b"", 0, None, [], 0
        for batch in batches:
            for value, file in zip(batch.column("value"), batch.column("file")):
                chunk, file = value.as_py(), file.as_py()
                if held and file == last and len(held) < wanted:
                    held += _VERSION + chunk  # the cut was inside a payload
                else:
                    if held:
                        rows.append(_parsed(held))
                    held, wanted = chunk, _length(chunk)
                last, size = file, size + len(chunk)
                if size > 1 << 22:
                    yield _table(rows)
                    rows, size = [], 0
        yield _table([*rows, _parsed(held)] if held else rows)

    chunks = spark.read.option("lineSep", _VERSION.decode()).text(folder)
    return chunks.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file")).mapInArrow(parse, _DDL)


def _length(chunk: bytes) -> int:
    """Bytes from a record's version number to the end of its block."""
    head, _, _ = chunk.partition(b"\r\n\r\n")
    found = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
    return len(head) + 4 + int(found[1]) if found else 0


def _parsed(record: bytes) -> tuple:
    head, _, block = record[:_length(record) or None].partition(b"\r\n\r\n")
    headers: dict[str, list[str]] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers.setdefault(name.strip().lower(), []).append(value.strip())
    one = lambda name: headers.get(name, [None])[0]
    kind, http_head, payload = one("warc-type"), None, block
    if (one("content-type") or "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        http_head = http.decode("utf-8", "replace")
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        told = re.search(r"(?i)\ncontent-length:\s*(\d+)", http_head or "")
        size, digest = int(told[1]) if told else None, (one("warc-payload-digest") or "").removeprefix("sha1:") or None
    bare = lambda ids: [i.strip("<>") for i in ids]
    return (*bare([one("warc-record-id") or ""]), kind, one("warc-date"), one("warc-target-uri"), http_head, size, digest, payload,
            bare(headers.get("warc-concurrent-to", [])))


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, (_, t) in zip(columns, _FIELDS)], [n for n, _ in _FIELDS])


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``content`` (a response, revisit or resource), ``request`` and ``metadata``, each a nested record or null.

    Either record may name the other; metadata may also name the request. If a capture has several requests or metadata records, that
    with the smallest identifier joins it. The others get rows of their own, as do records whose content isn't there, so no
    record is lost and no list grows. Records of other kinds are left out.
    """
    content, about = (records.where(F.col("kind").isin(*kinds)) for kinds in (CONTENT, ABOUT))
    named = lambda rows, capture: rows.select(F.explode(F.concat(F.array("record_id"), "concurrent_to")).alias("name"), F.col(capture).alias("capture"))
    known = named(content, "record_id")
    owned = None
    for kind in ABOUT:
        rows = about.where(F.col("kind") == kind)
        asked = named(rows, "record_id").withColumnRenamed("capture", "record_id")
        found = asked.join(known, "name").groupBy("record_id").agg(F.min("capture").alias("capture"))
        known = known.union(found)
        found = found.withColumn("kind", F.lit(kind))
        owned = found if owned is None else owned.union(found)
    record = F.struct(*RECORD)
    least = owned.groupBy("capture", "kind").agg(F.min("record_id").alias("record_id"))
    joined = written(about.join(least.select("capture", "record_id"), "record_id", "left")
                     .groupBy("record_id", "capture", "kind").agg(F.min(record).alias("record")), "capture-records")
    result = content.withColumn("capture", F.col("record_id"))
    for kind in ABOUT:
        result = result.join(joined.where(F.col("kind") == kind).select("capture", F.col("record").alias(kind)), "capture", "left")
    nothing = F.lit(None).cast(joined.schema["record"].dataType)
    own = lambda kind: F.when(F.col("kind") == kind, F.col("record")).alias(kind)
    # Nested only here, so that a payload nobody asks for isn't shuffled.
    return result.select(record.alias("content"), *ABOUT).union(joined.where("capture is null").select(nothing.alias("content"), *map(own, ABOUT)))


def archived_pages(spark: SparkSession, data_dir: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages of a data folder, read the archives back and tell for each page what its capture holds."""
    folder = f"{run_folder(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, least_revisit_bytes)
    found = captures(written(read_archives(spark, folder), "archive-records"))
    note = lambda name: F.regexp_extract(F.decode("metadata.payload", "utf-8"), rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")
    return found.select(note("page-id").alias("page_id"), "content.payload_bytes", "content.payload_digest",
                        F.col("content.kind").alias("record_type"), note("same-payload-as").alias("refers_to"))
