"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text is lower-cased, every stretch of characters that are no letters becomes one blank, and all runs of two and
three characters are hashed into a fixed number of features. The table of log-probabilities (features x languages)
is broadcast; a batch of texts is scored as a sparse matrix, one row of feature indices per text.

Training counts the n-grams of all labelled rows. Prediction uses the text alone. Both read whole texts, in pieces of
bounded size.

Null texts and texts without a letter are ``und`` with score 0, as is every text if no labelled text was given. Of
equally likely languages the first by name is predicted. Each row is judged by itself.

The probability only compares the learned languages, so some language is likely for any text. Whether a text is in that
language at all shows in its fit, the mean log-probability of its n-grams: texts in other languages lie far below what
labelled texts reach that the model hasn't seen. To measure that on every labelled row, n-grams are counted by halves of the
rows, and each half is judged by a model of the other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.storage import written
from chairside.llm.words import slices

FEATURE_BITS = 16
SMOOTHING = 0.5
PIECE = 1 << 17
MIN_SCORE = 0.5
LEAST_LABELLED = 100
FAR_BELOW = 2.0  # each n-gram about seven times less likely than usual
FAR = 3.0
STEADY_GRAMS = 1000
UNKNOWN = "und"
_SIZES = (2, 3)


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts cut into pieces of bounded length and gathered to about that length, with each piece's text index."""
    at, held, size = [], [], 0
    for i, text in enumerate(texts):
        for a in range(0, len(text or ""), PIECE):
            piece = text[a:a + PIECE]
            if held and size + len(piece) > PIECE:
                yield at, held
                at, held, size = [], [], 0
            at.append(i)
            held.append(piece)
            size += len(piece)
    if held:
        yield at, held


def _features(pieces: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature of the n-gram that starts at each character, for each n-gram size, and each piece's first position.

    An n-gram that would reach into the next piece has the feature after the last one, which weighs nothing."""
    padded = [f" {p.lower()} " for p in pieces]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    first = np.concatenate([[0], np.cumsum([len(p) for p in padded])])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[first[:-1]] = True
    codes = np.where(letter, codes, np.uint32(32))[keep]
    first = np.concatenate([[0], np.cumsum(keep)])[first]
    found = []
    for n in _SIZES:
        h = np.full(len(codes), n, dtype=np.uint32)
        for k in range(n):
            h[:len(h) - k] = (h[:len(h) - k] ^ codes[k:]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        h >>= np.uint32(32 - FEATURE_BITS)
        for k in range(1, n):
            h[np.maximum(first[1:] - k, first[:-1])] = 1 << FEATURE_BITS
        found.append(h)
    return found, first[:-1]


class LanguageModel:
    """Languages in name order and the log-probability of each feature in each of them."""

    def __init__(self, languages: list[str], counts: np.ndarray, rows: np.ndarray):
        self.languages = languages
        weights = np.log(counts + SMOOTHING) - np.log((counts + SMOOTHING).sum(0, keepdims=True))
        self.weights = np.vstack([weights, np.zeros(len(languages))]).astype(np.float32).T.copy()
        self.prior = np.log(rows / rows.sum()) if len(rows) else rows

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The most likely language of each text, its probability, the text's fit and its number of n-grams."""
        known = np.array([bool(self.languages) and t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
        odds, n_grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        if known.any():
            for at, pieces in _pieces(texts):
                grams, first = _features(pieces)
                for g in grams:
                    for k, weights in enumerate(self.weights):
                        np.add.at(odds[:, k], at, np.add.reduceat(weights[g], first, dtype=np.float64))
                    np.add.at(n_grams, at, np.add.reduceat(g < 1 << FEATURE_BITS, first, dtype=np.int64))
            sums = odds
            odds = odds / len(_SIZES) + self.prior  # n-grams of both sizes tell much the same
            best = odds.argmax(1)
            score = 1 / np.exp(odds - odds.max(1, keepdims=True)).sum(1)
            fit = sums[np.arange(len(texts)), best] / np.maximum(n_grams, 1)
            return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0), fit, n_grams
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)), n_grams


def _half() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(2))


class _Counts:
    """Rows and n-grams of labelled texts by half of the rows and by language. Equal texts are in the same half."""

    def __init__(self, labelled: DataFrame):
        labelled = labelled.where("lang is not null and text is not null").select("text", "lang", _half().cast("int").alias("half"))
        found = labelled.groupBy("half", "lang").count().collect()
        self.languages = languages = sorted({r["lang"] for r in found})
        place = {k: i for i, k in enumerate(languages)}
        self.rows = np.zeros((2, len(languages)))
        for r in found:
            self.rows[r["half"], place[r["lang"]]] = r["count"]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2 * len(languages), (1 << FEATURE_BITS) + 1), dtype=np.int64)
            for batch in slices(batches, "text"):
                group = batch.column("half").to_numpy() * len(languages) + np.array([place[x] for x in batch.column("lang").to_pylist()])
                for at, pieces in _pieces(batch.column("text").to_pylist()):
                    grams, first = _features(pieces)
                    for g in grams:
                        np.add.at(counts.reshape(-1), np.repeat(group[at] * counts.shape[1], np.diff(np.append(first, len(g)))) + g, 1)
            k, feature = np.nonzero(counts[:, :-1])
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(feature), pa.array(counts[k, feature])], ["k", "feature", "n"])

        self.n_grams = np.zeros((2 * len(languages), 1 << FEATURE_BITS))
        if languages:
            seen = labelled.mapInArrow(count, "k long, feature long, n long").groupBy("k", "feature").agg(F.sum("n").alias("n")).toArrow()
            self.n_grams[seen["k"].to_numpy(), seen["feature"].to_numpy()] = seen["n"].to_numpy()
        self.n_grams = self.n_grams.reshape(2, len(languages), 1 << FEATURE_BITS)

    def model(self, halves: list[int]) -> LanguageModel:
        """A model of the languages that these halves hold."""
        rows = self.rows[halves].sum(0)
        there = np.flatnonzero(rows)
        return LanguageModel([self.languages[k] for k in there], self.n_grams[halves].sum(0)[there].T, rows[there])


def train(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in column ``lang``; rows without ``lang`` or ``text`` are passed over."""
    return _Counts(labelled).model([0, 1])


def with_language(spark: SparkSession, texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``texts`` with ``lang_pred``, ``score`` (0 to 1), ``fit`` and ``n_grams`` in place of the column ``text``."""
    shared = spark.sparkContext.broadcast(model)
    others = [c for c in texts.columns if c != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs, *numbers = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(langs, pa.string()), *map(pa.array, numbers)],
                                             [*others, "lang_pred", "score", "fit", "n_grams"])

    kept = texts.select(others).schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("fit", "double"), ("n_grams", "long")):
        kept = kept.add(name, kind)
    return texts.mapInArrow(predict, kept)


def least_fits(spark: SparkSession, labelled: DataFrame, counts: _Counts) -> dict[str, tuple[float, float]]:
    """Per language the least fit of long texts, and how far below it shorter ones may lie, in units of ``_unsteadiness``.

    Measured on all labelled rows, each judged by a model of the half it isn't in. With fewer than ``LEAST_LABELLED`` of them
    nothing can be told and no language has a limit.
    """
    if counts.rows.sum() < LEAST_LABELLED:
        return {}
    half = lambda k: with_language(spark, labelled.where(F.col("lang").isNotNull() & (_half() == k)).select("lang", "text"), counts.model([1 - k]))
    found = written(half(0).union(half(1)).where("lang = lang_pred and n_grams > 0").select("lang", "fit", "n_grams"), "language-fits")
    # Percentiles are exact but for this rounding, which leaves few different values to keep.
    usual = {r["lang"]: r["fit"] for r in found.groupBy("lang").agg(F.percentile(F.round("fit", 3), F.lit(0.5)).alias("fit")).collect()}
    if not usual:
        return {}
    usual_fit = F.create_map(*(F.lit(x) for pair in usual.items() for x in pair))[F.col("lang")]
    away = F.round(F.abs(F.col("fit") - usual_fit) / _unsteadiness(F.col("n_grams")), 2)
    spread = {r["lang"]: r["away"] for r in found.rollup("lang").agg(F.percentile(away, F.lit(0.95)).alias("away")).collect()}
    return {k: (fit - FAR_BELOW, FAR * max(spread[None], spread[k])) for k, fit in usual.items()}


def _unsteadiness(n_grams):
    """How much the fit of clean texts varies: short texts by chance, long ones by their subject. For arrays and columns."""
    return (1 / n_grams + 1 / STEADY_GRAMS) ** 0.5


def keep_known_languages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages that ``lang`` names, all columns unchanged.

    Texts without letters go, and so do texts whose most likely language is less likely than ``MIN_SCORE`` or whose fit lies
    far below that of labelled texts in that language.
    """
    counts = _Counts(documents)
    shared = spark.sparkContext.broadcast((counts.model([0, 1]), least_fits(spark, documents, counts)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, limits = shared.value
        for batch in slices(batches, "text"):
            langs, score, fit, n_grams = model.predict(batch.column("text").to_pylist())
            least, far = np.array([limits.get(k, (-np.inf, 0.0)) for k in langs]).T
            known = np.array(langs) != UNKNOWN
            yield batch.filter(pa.array(known & (score >= MIN_SCORE) & (fit >= least - far * _unsteadiness(np.maximum(n_grams, 1)))))

    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of a data folder, from a model that never saw every fourth document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return with_language(spark, rows, model).select("doc_id", "held_out", "lang_pred", "score")
