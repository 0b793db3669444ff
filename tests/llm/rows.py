"""Small document tables for the tests of the training-data operators; all texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, component string"
ALPHABETS = {"en": ["the", "and", "thing", "with", "house", "river"], "de": ["der", "und", "nicht", "über", "straße", "haus"]}


def documents(spark: SparkSession, texts: list, sources: list | None = None, langs: list | None = None) -> DataFrame:
    """One row per text with ids from 0, and extra columns whose names operators use for their own results."""
    rows = [(i, t, (langs or [None] * len(texts))[i], (sources or ["a"] * len(texts))[i], len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(ALPHABETS[lang]) + str(draw.randrange(60)) * (draw.random() < 0.7) for _ in range(n))


ODD = [None, "", "   \n\t", ".", "one", "ÀÉ 漢字 \U0001F600 ok", "a" * 50_000, "x " * 3000, "same text again", "same text again"]
