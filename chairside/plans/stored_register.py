"""The patient register as a stored table that registrations, edits and purges change in place of a full rewrite.

The numbers still free are stored as runs, worked out once when the register starts. How many of them are used up is noted with each
version of the register, so new patients get the smallest free numbers without a look at the register's ids, and an interrupted
registration takes none. Numbers of purged patients come back and are given out first where they are smaller.

Each row keeps the ``entry_id`` of its registration form (NULL for older patients): a form counts once as long as its patient is there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.operators.gaps import free_runs, numbers_of
from chairside.operators.numbering import global_position
from chairside.plans import changes
from chairside.session import run_folder
from chairside.sources.parted import Parted
from chairside.sources.snapshots import publish
from chairside.sources.tables import TABLES, Tables

TAKEN, RETURNED = "taken_numbers", "returned_numbers"


class StoredRegister:
    """The register under ``folder``. It has one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.table = Parted(spark, f"{self.folder}/patients", "id")

    def _new(self, name: str) -> str:
        """A new folder beside the patients for numbers that later versions refer to."""
        return f"{self.folder}/numbers/{name}-{uuid.uuid4().hex[:12]}"

    def start(self, patients: DataFrame, parts: int | None = None) -> None:
        """Store ``patients`` and the numbers free among them. A register that was started already stays as it is."""
        if self.table.exists():
            return
        used = patients.select(F.col("id").cast("bigint").alias("id")).where("id > 0").distinct()
        runs = self._new("free")
        publish(free_runs(used).repartitionByRange("c").sortWithinPartitions("c"), runs)
        self.table.create(patients.withColumn("entry_id", F.lit(None).cast("bigint")), parts, {"runs": runs, TAKEN: "0", RETURNED: ""})

    def patients(self) -> DataFrame:
        return self.table.read().drop("entry_id")

    def patient(self, number: int) -> DataFrame:
        """One patient's row, read from the one part that can hold it."""
        return self.table.rows_of(number).drop("entry_id")

    def _returned(self, notes: dict[str, str]) -> DataFrame:
        return self.spark.read.parquet(notes[RETURNED]) if notes[RETURNED] else self.spark.createDataFrame([], "free_id bigint")

    def next_numbers(self, m: int) -> DataFrame:
        """The ``m`` smallest free numbers: ``rank`` (1..m), ``free_id``, and whether each was ``returned`` by a purge."""
        notes = self.table.notes()
        fresh = numbers_of(self.spark.read.parquet(notes["runs"]), int(notes[TAKEN]), m)
        both = fresh.select("free_id", F.lit(False).alias("returned")).union(self._returned(notes).select("free_id", F.lit(True)))
        return global_position(both, [F.col("free_id").asc()], "rank").where(F.col("rank") <= m)

    def register(self, entries: DataFrame) -> DataFrame:
        """Add the patients of all valid forms that aren't in yet, in order of arrival; returns them with their ``entry_id``."""
        known = self.table.read().where("entry_id IS NOT NULL").select(F.col("entry_id").alias("_known"))
        forms = changes.clean_registrations(entries).where("reason IS NULL")
        forms = forms.join(known, F.col("entry_id") == F.col("_known"), "left_anti")
        forms = publish(global_position(forms, [F.col("submitted_at").asc(), F.col("entry_id").asc()], "_seq"), run_folder(self.spark, "forms"))
        m = forms.count()
        numbers = publish(self.next_numbers(m), run_folder(self.spark, "numbers"))
        added = forms.join(numbers, forms["_seq"] == numbers["rank"]).select(
            F.col("free_id").alias("id"), *changes.PROFILE_FIELDS, F.coalesce("gender", F.lit("male")).alias("gender"), F.lit(0).alias("is_deleted"),
            F.lit(None).cast("timestamp_ntz").alias("deleted_at"), F.col("submitted_at").alias("created_at"), "entry_id")
        added = publish(added.select(*TABLES["patients"].schema.fieldNames(), "entry_id"), run_folder(self.spark, "registered"))
        if m:
            notes = self.table.notes()
            reused = numbers.where("returned")
            n_reused = reused.count()
            if n_reused:
                left = self._returned(notes).join(reused.select("free_id"), "free_id", "left_anti")
                notes[RETURNED] = self._new("returned")
                publish(left, notes[RETURNED])
            self.table.change(added, lambda rows: rows.unionByName(added), notes | {TAKEN: str(int(notes[TAKEN]) + m - n_reused)})
        return added

    def edit(self, edits: DataFrame) -> int:
        """Apply profile edits by id, the last one of a patient winning; returns the number of parts written."""
        def edited(rows: DataFrame) -> DataFrame:
            new, _ = changes.update_patients(rows.drop("entry_id"), edits)
            return new.join(rows.select("id", "entry_id"), "id")
        return self.table.change(edits, edited)

    def purge(self, ids: DataFrame) -> int:
        """Remove the patients named by ``ids`` for good; their numbers are free again. Returns the number of parts written."""
        notes = self.table.notes()
        named = ids.select(F.col("id").cast("bigint").alias("_gone")).distinct()
        gone = self.table.read().select(F.col("id").cast("bigint").alias("free_id")).where("free_id > 0").distinct()
        gone = gone.join(named, F.col("free_id") == F.col("_gone"), "left_semi")
        folder = self._new("returned")
        publish(self._returned(notes).union(gone), folder)
        return self.table.change(ids, lambda rows: rows.join(named, F.col("id") == F.col("_gone"), "left_anti"), notes | {RETURNED: folder})


def register_in_place(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Register the day's forms in a stored register: who was added, under which number."""
    t = Tables(spark, data_dir)
    register = StoredRegister(spark, state_dir or run_folder(spark, "register"))
    register.start(t.patients)
    return register.register(t.patient_entries).withColumnRenamed("id", "patient_id").drop("deleted_at").select(
        "entry_id", "patient_id", "full_name", "phone", "email", "date_of_birth", "gender", "address", "notes", "is_deleted", "created_at")


REGISTER_IN_PLACE_SQL = changes.REGISTER_PATIENTS_SQL
