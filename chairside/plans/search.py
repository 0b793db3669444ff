"""Patient search over an index, for registers too large to scan for every search.

The search table is a narrow copy of the register in slots of neighbouring ids, with an index of three-letter pieces beside it. A search
looks its pieces up, reads only the slots that hold candidates, and applies the register's own search condition to them, so
it finds what a search of the whole register finds.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.pieces import candidates, pieces_of
from chairside.plans.registry import ASCII_LOWER, ASCII_UPPER, PATIENT_SEARCH_SQL, is_number_query, search_patients
from chairside.session import run_folder
from chairside.sources.tables import Tables

SLOT_IDS = 1 << 16


def write_search_table(patients: DataFrame, folder: str, slot_ids: int = SLOT_IDS) -> None:
    """Write names and phones of all patients and their index to a new folder."""
    slot = F.floor(F.coalesce("id", F.lit(0)) / slot_ids).alias("slot")
    people = patients.select("id", "full_name", "phone", "is_deleted", slot)
    people.repartition("slot").write.partitionBy("slot").parquet(f"{folder}/people")
    folded = [F.translate(c, ASCII_UPPER, ASCII_LOWER) for c in ("full_name", "phone")]
    keyed = people.where("id is not null").withColumn("place", F.struct("slot", "id"))
    pieces = pieces_of(keyed, "place", folded).select("piece", "place.*")
    pieces.repartitionByRange("piece", "id").sortWithinPartitions("piece", "id").write.parquet(f"{folder}/pieces")


def search(spark: SparkSession, folder: str, q: str, slot_ids: int = SLOT_IDS) -> DataFrame:
    """Live patients that match ``q``, as ``search_patients`` finds them in the whole register."""
    people = spark.read.parquet(f"{folder}/people")
    if is_number_query(q):
        return search_patients(people.where(F.col("slot") == int(q) // slot_ids), q)
    parts = [p for p in re.split("[%_]", q.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))) if p]
    index = spark.read.parquet(f"{folder}/pieces").withColumn("place", F.struct("slot", "id"))
    found = candidates(index, "place", parts)
    if found is None:
        return search_patients(people, q)
    found = found.select("place.*")
    slots = [r["slot"] for r in found.select("slot").distinct().collect()]  # at most one per folder of the search table
    return search_patients(people.where(F.col("slot").isin(slots)).join(found, ["slot", "id"], "left_semi"), q)


def indexed_patient_search(spark: SparkSession, data_dir: str, q: str = "Ka", folder: str | None = None) -> DataFrame:
    """Write the search table of the register and search it."""
    folder = folder or run_folder(spark, "patient-search")
    write_search_table(Tables(spark, data_dir).patients, folder)
    return search(spark, folder, q)


# The index must find what a scan of the whole register finds.
INDEXED_PATIENT_SEARCH_SQL = PATIENT_SEARCH_SQL
