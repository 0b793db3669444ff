"""Secret scan: find credentials in texts and tell live-looking ones from widely copied examples.

Patterns find assignments of secrets, cloud access keys and long hexadecimal strings, which are always reported,
and further long strings that mix letters and digits at random. Each value is then judged by the whole corpus: its hash is
counted over distinct owners (column ``source``) and distinct documents. A value is an example out of a manual or a tutorial only
if it is widespread: more than ``MAX_OWNERS_OF_LIVE`` owners or ``MAX_DOCUMENTS_OF_LIVE`` documents have it. A real key that was
quoted or mirrored a few times stays live, because leaving it in a text harms more than masking an example. Values known as
placeholders, or with too few different characters to be a secret, are never live. Further strings are reported only if they look live.

Only hashes and positions of candidates leave the scan. Documents are counted per owner before owners are counted, so a
value copied into a third of all documents makes no large group.

Null texts are empty. A null ``source`` is an owner of its own. Repeated rows get equal results.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.storage import written
from chairside.llm.words import slices

MAX_OWNERS_OF_LIVE = 9
MAX_DOCUMENTS_OF_LIVE = 999
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
MIN_CHARACTERS = 5
MASK = "[SECRET]"

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
NAMES = ("passw", "secret", "token", "api")  # one of them begins every assignment
SHORTEST = 20
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}[0-9])[A-Za-z0-9+/_=-]{24,}")
PLACEHOLDER = re.compile(r".*EXAMPLE.*|(?i:your[_-][a-z_-]+|change[_-]?me|placeholder)")
_CANDIDATES = "array<struct<start:long,rank:int,end:long,from:long,value:long,secret:boolean>>"


def _looks_random(value: str) -> bool:
    """Upper case, lower case and digits, changing often."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    return {"d", "u", "l"} <= set(kinds) and 3 * sum(a != b for a, b in zip(kinds, kinds[1:])) >= len(value)


def candidates(text: str) -> list[tuple[int, int, int, int, int, bool]]:
    """Spans in code points: start, rank of the kind, end, start of the secret value, hash of the value and whether the value can
    be a secret: it has at least ``MIN_CHARACTERS`` different characters and is no known placeholder."""
    lower = text.lower()
    named = any(name in lower for name in NAMES)
    spans = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6] if named else []
    if max(map(len, text.split()), default=0) < SHORTEST:  # all other kinds need a longer word; most texts have none
        return _judged(text, spans)
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    covered = sorted((s[0], s[2]) for s in spans)
    starts, furthest = [a for a, _ in covered], [0, *accumulate((b for _, b in covered), max)]
    spans += [(m.start(), 3, m.end(), m.start()) for m in RANDOM.finditer(text)
              if _looks_random(m.group()) and furthest[bisect_left(starts, m.end())] <= m.start()]
    return _judged(text, spans)


def _judged(text: str, spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int, int, bool]]:
    digest = lambda s: int.from_bytes(hashlib.blake2b(text[s[3]:s[2]].encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)
    secret = lambda value: len(set(value)) >= MIN_CHARACTERS and not PLACEHOLDER.fullmatch(value)
    return sorted((*s, digest(s), secret(text[s[3]:s[2]])) for s in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"start": pa.int64(), "rank": pa.int32(), "end": pa.int64(), "from": pa.int64(), "value": pa.int64(), "secret": pa.bool_()}
    names, kind = list(kinds), pa.list_(pa.struct(list(kinds.items())))
    for batch in slices(batches, "text"):
        found = [[dict(zip(names, c)) for c in candidates(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "row_key")), pa.array(found, kind)],
                                         ["doc_id", "source", "row_key", "found"])


def find_secrets(documents: DataFrame, max_owners: int = MAX_OWNERS_OF_LIVE, max_documents: int = MAX_DOCUMENTS_OF_LIVE) -> DataFrame:
    """Per document row: ``doc_id``, ``row_key`` (hash of id and text) and ``secrets``, an array by start of structs
    ``start``, ``end`` (code points, end exclusive), ``kind``, ``from`` (start of the value itself), ``owners`` and ``live``."""
    docs = documents.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    types = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "source")}
    scanned = written(docs.mapInArrow(_scan, f"doc_id {types['doc_id']}, source {types['source']}, row_key long, found {_CANDIDATES}"), "secrets")
    each = scanned.where(F.size("found") > 0).select("source", "row_key", F.explode("found").alias("c"))
    owners = (each.select("source", "row_key", F.col("c.value").alias("value")).distinct()
              .groupBy("value", "source").agg(F.count("*").alias("documents"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents")))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("c.rank") + 1)
    judged = (each.join(owners, each.c.value == owners.value)
              .withColumn("live", (F.col("owners") <= max_owners) & (F.col("documents") <= max_documents) & F.col("c.secret"))
              .where(F.col("live") | (F.col("c.rank") < len(BASE_KINDS)))
              .groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct(
                  "c.start", "c.rank", "c.end", "c.from", kind.alias("kind"), "owners", "live"))).alias("secrets")))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return scanned.select("doc_id", "row_key").join(judged, "row_key", "left").withColumn("secrets", F.coalesce("secrets", none))


def mask_live_secrets(documents: DataFrame, max_owners: int = MAX_OWNERS_OF_LIVE, max_documents: int = MAX_DOCUMENTS_OF_LIVE) -> DataFrame:
    """The documents with the value of every live-looking secret replaced by ``MASK``; all else is unchanged.

    ``n_chars``, if there, follows the new text of documents that change.
    """
    live = (find_secrets(documents, max_owners, max_documents).select("row_key", F.filter("secrets", lambda s: s["live"]).alias("live"))
            .where(F.size("live") > 0).distinct())
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    joined = rows.join(live.hint("shuffle_hash"), "row_key", "left")
    # Pieces between the values, back to front: spans of several kinds may overlap, so each piece starts at the furthest end.
    piece = F.aggregate(
        "live", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto")),
        lambda done, s: F.when(s["end"] <= done["upto"], done).otherwise(F.struct(
            F.concat(done["text"],
                     F.when(s["from"] >= done["upto"], F.concat(_between(done["upto"], s["from"]), F.lit(MASK))).otherwise(F.lit("")))
            .alias("text"), s["end"].alias("upto"))))
    text = F.when(F.col("live").isNull(), F.col("row.text")).otherwise(
        F.concat(F.col("piece.text"), F.substring(F.col("row.text"), F.col("piece.upto").cast("int") + 1, F.lit(2**31 - 1))))
    out = joined.withColumn("piece", piece).withColumn("new", text)
    changed = {"text": F.col("new"), "n_chars": F.when(F.col("live").isNull(), F.col("row.n_chars")).otherwise(F.length("new"))
               if "n_chars" in documents.columns else None}
    return out.select(*[(changed[c].cast(documents.schema[c].dataType) if c in changed else F.col("row")[c]).alias(c) for c in documents.columns])


def _between(a: Column, b: Column) -> Column:
    return F.substring(F.col("row.text"), a.cast("int") + 1, (b - a).cast("int"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of a data folder: counts, positions and how many look live."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of_kind, BASE_KINDS),
        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"), count(lambda s: s["live"]).alias("n_live"))
