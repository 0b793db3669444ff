"""Personal data in texts: exact formats, and boosted trees that judge other number-like candidates.

Everything runs as DataFrame expressions and Spark's own tree learner, inside the JVM.

1. Patterns with checks (IP parts, card check digits, numbers of digits) find e-mail addresses, IP addresses, payment
   cards and phone numbers. These spans are always reported.
2. A second, far looser pattern proposes every longer group of digits, overlapping the first ones. Gradient-boosted trees judge
   them by format and context alone: digits, groups, separators, words in front. Numbers that the checks accepted are examples of
   personal data, and so is each accepted phone number as it is written within its country, without plus sign and country code. Other
   candidates are counter-examples, unless a word like "call" stands before them: those may be real, so they teach nothing. All
   examples train the trees. Equal ones are counted and weigh as much, so the trees see few rows however many texts there are.
3. All candidates are dealt into two halves, and each half is scored by trees that learned from the other. The scores of all
   examples set the threshold: the lowest one from which on at least ``PRECISION`` of them are personal data. Candidates above it are
   reported as ``number``. With no such score, or without examples of both kinds in each half, none are.

Long runs of repeated groups would exhaust the pattern matcher's stack. So a first step marks single separators
between digits and dots inside host names with unused characters, which leaves positions as they are.

Null texts are empty. Each row is judged by itself; repeated rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.storage import written

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number")
PRECISION = 0.98
_GAP, _DOT, _OTHER = "\uFDD0", "\uFDD1", "\uFDD2"  # code points that Unicode keeps out of texts; texts that hold them all the same get the last
_CHUNK = 32

EMAIL = rf"(?:\G|(?<![A-Za-z0-9._%+{_DOT}-]))[A-Za-z0-9._%+{_DOT}-]++@[A-Za-z0-9-]++{_DOT}[A-Za-z0-9{_DOT}-]++"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = rf"[0-9][0-9{_GAP}]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"[+(]?[0-9][0-9().\x20/-]{5,}[0-9]"
CONTEXT_WORDS = "phone|tel|call|fax|mobile|card|visa|account|iban|mail|contact|address|ssn|passport|id"
_CONTEXT = rf"\b({CONTEXT_WORDS})\b"

_SPAN = "array<struct<start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their positions in code points, from the texts between them.

    Positions are added up within chunks of matches first, so the time for a text grows with its matches and not with their square.
    """
    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value")))
        return F.when(pair["hit"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["found"], found).alias("found")))

    def shifted(chunks: Column) -> Column:
        before = F.aggregate(chunks, F.array(F.lit(0)), lambda upto, c: F.concat(upto, F.array(F.element_at(upto, -1) + c["at"])))
        return F.flatten(F.zip_with(chunks, F.slice(before, 1, F.size(chunks)), lambda c, at: F.transform(
            c["found"], lambda s: F.struct((s["start"] + at).alias("start"), (s["end"] + at).alias("end"), s["value"].alias("value")))))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    chunks = lambda all_pairs: F.transform(F.sequence(F.lit(1), F.size(all_pairs), F.lit(_CHUNK)), lambda i: F.aggregate(F.slice(all_pairs, i, F.lit(_CHUNK)), none, add))
    return _bound(_bound(pairs, chunks), shifted)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    short = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(short(p)) <= 3) & (F.coalesce(F.substring(short(p), 1, 3).try_cast("int"), F.lit(999)) <= 255))


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose sum, every second one from the right doubled and reduced to one digit, ends in 0."""
    digits = F.reverse(_digits(value))
    def weight(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
        return F.when(d > 9, d - 9).otherwise(d)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + weight(i))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _scanned(documents: DataFrame) -> DataFrame:
    """Accepted spans of each base kind and all loose candidates with the text around them."""
    docs = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    text, none = F.col("text"), F.array().cast(_SPAN)
    unmarked = F.replace(F.replace(text, F.lit(_GAP), F.lit(_OTHER)), F.lit(_DOT), F.lit(_OTHER))
    dotted = F.regexp_replace(unmarked, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    gapped = F.regexp_replace(unmarked, r"(?<=[0-9])[\x20-](?=[0-9])", _GAP)
    numeric = text.rlike("[0-9][^A-Za-z]{4,}[0-9]")
    only = lambda found, test: F.filter(found, lambda s: test(s["value"]))
    bare = lambda found: F.transform(found, lambda s: F.struct(s["start"], s["end"]))
    around = lambda found: F.transform(found, lambda s: F.struct(
        s["start"], s["end"], s["value"],
        F.lower(F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(1)).alias("after")))
    return docs.select(
        "doc_id", "row_key",
        bare(F.when(text.contains("@"), _matches(dotted, EMAIL)).otherwise(none)).alias("email"),
        bare(only(F.when(numeric, _matches(text, IP)).otherwise(none), _is_ip)).alias("ip"),
        bare(only(F.when(numeric, _matches(gapped, CARD)).otherwise(none), _is_card)).alias("card"),
        bare(only(F.when(text.contains("+"), _matches(text, PHONE)).otherwise(none),
                  lambda v: F.length(_digits(v)).between(9, 15))).alias("phone"),
        around(F.when(numeric, _matches(text, CANDIDATE)).otherwise(none)).alias("loose"))


def _features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    return {
        "digits": count("[0-9]"), "groups": count("[0-9]+"), "blanks": count(r"\x20"), "dashes": count("-"), "dots": count(r"\."),
        "slashes": count("/"), "brackets": count("[()]"), "longest": F.array_max(F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.length)),
        "named": before.rlike(_CONTEXT).cast("int"), "glued": (before.rlike(r"[\p{L}0-9_]$") | after.rlike(r"[\p{L}0-9_]")).cast("int"),
        "in_table": before.rlike(r"[0-9]\s*$|[|;\t]\s*$").cast("int"),
    }


def _selected(scanned: DataFrame) -> DataFrame | None:
    """Loose candidates that the checks passed over and the trees select: ``row_key``, ``start``, ``end``."""
    checked = F.concat("ip", "card", "phone")
    rows = scanned.where(F.size("loose") > 0).select("row_key", checked.alias("checked"), F.explode("loose").alias("c"))
    overlaps = F.exists("checked", lambda s: (s["start"] < F.col("c.end")) & (F.col("c.start") < s["end"]))
    rows = rows.select("row_key", "c.*", overlaps.alias("accepted"))

    features = {n: f.cast("double").alias(n) for n, f in _features(F.col("value"), F.col("before"), F.col("after")).items()}
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform

    at_home = rows.where(F.col("accepted") & F.col("value").startswith("+")).withColumn("value", F.regexp_replace("value", r"^\+[0-9]{1,3}[\x20.-]*(?=.{6})", ""))
    examples = rows.where(F.col("accepted") | ~F.col("before").rlike(_CONTEXT)).union(at_home)
    half = F.pmod(F.xxhash64("row_key", "start"), F.lit(2)).alias("half")
    examples = written(assembled(examples.select(F.col("accepted").cast("int").alias("label"), half, *features.values())
                                 .groupBy("label", "half", *features).agg(F.count("*").cast("double").alias("weight"))), "examples")
    kinds = examples.groupBy("label", "half").count().collect()
    if len(kinds) < 4:
        return None
    bins = max(32, math.isqrt(sum(r["count"] for r in kinds)) + 1)  # with fewer, Spark looks for splits in a part of the rows
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=7, labelCol="label", weightCol="weight", maxBins=bins)
    models = [trees.fit(examples.where(F.col("half") == k).coalesce(1).sortWithinPartitions("label", *features)) for k in (0, 1)]
    scored = lambda some: models[1].transform(some.where("half = 0")).union(models[0].transform(some.where("half = 1")))
    score = F.floor(vector_to_array("probability")[1] * 100)
    steps = sorted(((r["step"], r["n"], r["good"]) for r in scored(examples).groupBy(score.alias("step")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("good")).collect()), reverse=True)
    threshold, n, good = None, 0, 0
    for step, more, more_good in steps:
        n, good = n + more, good + more_good
        if good >= PRECISION * n:
            threshold = step
    if threshold is None:
        return None
    return scored(assembled(rows.where("NOT accepted").select("row_key", "start", "end", half, *features.values()))).where(score >= threshold).select("row_key", "start", "end")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document row: ``doc_id`` and arrays of spans (``start``, ``end`` in code points, end exclusive) named ``email``,
    ``ip``, ``card``, ``phone`` and ``number``, each in order of position."""
    scanned = written(_scanned(documents), "personal-data")
    selected = _selected(scanned)
    base = scanned.drop("loose")
    none = F.array().cast(base.schema["ip"].dataType)
    if selected is None:
        return base.drop("row_key").withColumn("number", none)
    added = selected.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("number"))
    return base.join(added, "row_key", "left").withColumn("number", F.coalesce("number", none)).drop("row_key")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of a data folder: counts, positions and a digest of the checked spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = {k: _listed(k) for k in KINDS}
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.array_join(F.concat(*(listed[k] for k in BASE_KINDS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*listed.values()), ",").alias("spans"))


def _listed(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
