"""Tables that are kept in parts by a hash of their key, so that a small change rewrites only the parts it touches.

Each version of a table is a short list that names the folder of every part. A change writes the touched parts to new folders and then
the next list; readers go over to it at once, and all other parts stay the files they were. Rows of one key lie in one part, sorted by
key, so a lookup opens one part only. Nothing is overwritten: earlier versions stay readable, and what a crash leaves is never read.
A table has one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.session import matching_names
from chairside.sources.snapshots import complete, newest_version, next_version

ROWS_PER_PART = 2_000_000


@dataclass
class _Version:
    name: str | None
    parts: int
    schema: T.StructType
    folders: dict[int, str]
    notes: dict[str, str] = field(default_factory=dict)


class Parted:
    """The table under ``path``, kept by the column ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def exists(self) -> bool:
        return newest_version(self.spark, self.path) is not None

    def create(self, rows: DataFrame, parts: int | None = None, notes: dict[str, str] | None = None) -> None:
        """Store ``rows`` as the first version, in ``parts`` parts or as many as their number calls for."""
        if self.exists():
            raise ValueError(f"there is a table in {self.path} already")
        parts = parts or rows.count() // ROWS_PER_PART + 1
        self._commit(_Version(None, parts, rows.schema, {}), rows, list(range(parts)), notes)

    def _version(self) -> _Version:
        name = newest_version(self.spark, self.path)
        if name is None:
            raise ValueError(f"no table in {self.path}")
        rows = self.spark.read.parquet(f"{self.path}/versions/{name}").collect()  # one short row per part
        head = json.loads(next(r["folder"] for r in rows if r["part"] < 0))
        return _Version(name, head["parts"], T.StructType.fromJson(head["schema"]), {r["part"]: r["folder"] for r in rows if r["part"] >= 0}, head["notes"])

    def _part(self, value: Column, version: _Version) -> Column:
        """The part of a key. Equal numbers of different types hash differently, so the table's own type counts."""
        return F.pmod(F.xxhash64(value.cast(version.schema[self.key].dataType)), F.lit(version.parts)).cast("int")

    def _rows(self, version: _Version, parts: list[int]) -> DataFrame:
        folders = [f"{self.path}/data/{version.folders[p]}" for p in parts if p in version.folders]
        return self.spark.read.schema(version.schema).parquet(*folders) if folders else self.spark.createDataFrame([], version.schema)

    def _commit(self, before: _Version, rows: DataFrame, touched: list[int], notes: dict[str, str] | None) -> None:
        name, columns = next_version(before.name), before.schema.fieldNames()
        part = self._part(F.col(self.key), before)
        elsewhere = F.raise_error(F.lit("a changed row belongs to a part that the given keys don't touch")).cast("int")
        dealt = rows.select(*columns, (part if len(touched) == before.parts else F.when(part.isin(touched), part).otherwise(elsewhere)).alias("_part"))
        # Rebalancing splits a part that holds a very common key over several tasks and files.
        dealt.hint("rebalance", "_part").sortWithinPartitions("_part", self.key).write.partitionBy("_part").parquet(f"{self.path}/data/{name}")
        folders = {p: f for p, f in before.folders.items() if p not in set(touched)}
        folders |= {int(f.split("=")[1]): f"{name}/{f}" for f in matching_names(self.spark, f"{self.path}/data/{name}/_part=*")}
        head = json.dumps({"parts": before.parts, "schema": before.schema.jsonValue(), "notes": before.notes | (notes or {})})
        self.spark.createDataFrame([(-1, head), *folders.items()], "part int, folder string").coalesce(1).write.parquet(f"{self.path}/versions/{name}")
        complete(self.spark, self.path, name)

    def read(self) -> DataFrame:
        """All rows."""
        version = self._version()
        return self._rows(version, list(version.folders))

    def notes(self) -> dict[str, str]:
        """Short texts that were stored together with the newest version."""
        return self._version().notes

    def rows_of(self, value: object) -> DataFrame:
        """The rows whose key is ``value``, from the one part that can hold them."""
        version = self._version()
        part = self.spark.range(1).select(self._part(F.lit(value), version).alias("part")).first()["part"]
        return self._rows(version, [part]).where(F.col(self.key) == value)

    def change(self, keys: DataFrame, changed: Callable[[DataFrame], DataFrame], notes: dict[str, str] | None = None) -> int:
        """Replace the parts that hold any of ``keys`` (a column named like the table's key) by what ``changed`` makes of their rows.

        ``changed`` gets all rows of these parts and returns those to keep, altered and new ones included. A row whose key lies in
        another part stops the change. ``notes`` are stored in the same step. Returns the number of parts written.
        """
        version = self._version()
        touched = sorted(r["part"] for r in keys.select(self._part(F.col(self.key), version).alias("part")).distinct().collect())
        if touched or notes:
            self._commit(version, changed(self._rows(version, touched)), touched, notes)
        return len(touched)
