"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, data folder) and returns the documents it keeps, with the same columns; the last
returns packed token sequences. Stages are joined by written tables, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.decontaminate import remove_benchmark_text
from chairside.llm.languages import keep_known_languages
from chairside.llm.near_duplicates import near_duplicates
from chairside.llm.packing import TOKENIZER, pack
from chairside.llm.secrets import mask_live_secrets
from chairside.llm.storage import written


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_known_languages(spark, docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the first of those with the smallest id. Documents without an id stay.

    Rows are compared by their texts, so a row delivered twice is kept once, and a text stays if only its id stands elsewhere
    too. Texts without words are alike only if their ids are equal.
    """
    columns = [F.col(c) for c in docs.columns]
    rows = written(docs.select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    ids = rows.where("doc.doc_id is not null").select("row", "doc.doc_id")
    found = near_duplicates(spark, rows.select(F.when(F.col("doc.doc_id").isNotNull(), F.col("row")).alias("doc_id"), "doc.text"))
    found = found.where("doc_id is not null").select(F.col("doc_id").alias("row"), "component_id", (F.col("n_shingles") == 0).alias("wordless"))
    members = written(found.join(ids, "row"), "near-duplicate-rows")
    group = F.when(F.col("wordless"), F.col("doc_id")).otherwise(F.col("component_id"))
    first = members.groupBy("wordless", group.alias("group")).agg(F.min(F.struct("doc_id", "row")).alias("least")).select("least.row")
    others = members.select("row").join(first, "row", "left_anti")
    return rows.join(others.hint("shuffle_hash"), "row", "left_anti").select("doc.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return remove_benchmark_text(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials that look live."""
    return mask_live_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training; the tokenizer file is looked for in the folder ``TOKENIZER_DIR``."""
    return pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("languages", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("secrets", without_live_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
