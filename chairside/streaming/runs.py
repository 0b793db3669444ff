"""What a stream's micro-batches wrote, kept as few runs that are merged while the stream goes on.

Each batch writes a run of its own. Before every ``FAN``-th batch the last ``FAN`` runs are merged into one, before every ``FAN * FAN``-th the
merged ones again, and so on, so each row is rewritten a few times and readers open few runs, however long the stream lasts.

A run counts once a mark with its name exists, and a mark is set after all of its files are there. Readers take the largest marked run that
starts where the last one ended, so they go over to a merged run at once. A crash leaves at most a folder without a mark; the replayed
batch writes a new one. Nothing is overwritten or deleted: ``left_over`` names the folders that no reader needs any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chairside.session import matching_names, set_mark

FAN = 32
_LEVELS = 6


class Runs:
    """The runs under ``path``. ``merge`` reduces the rows of several runs to those still needed."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = (), fan: int = FAN):
        self.spark, self.path, self.merge, self.partition_by, self.fan = spark, path.rstrip("/"), merge, partition_by, fan

    def _marked(self, level: int, start: int) -> str | None:
        """The folder of the run of ``fan ** level`` batches from ``start``, if it is complete."""
        names = matching_names(self.spark, f"{self.path}/marks/{level}-{start}-*")
        return min(names) if names else None

    def _cover(self, start: int, end: int | None) -> list[str]:
        """Folders of the fewest runs that hold all batches from ``start`` up to ``end``, or up to the last one."""
        return [f"{self.path}/runs/run={name}" for name in self._walk(start, end)[0] if not name.endswith("-empty")]

    def next_batch(self) -> int:
        """The number after that of the last batch."""
        return self._walk(0, None)[1]

    def _walk(self, start: int, end: int | None) -> tuple[list[str], int]:
        found = []
        while end is None or start < end:
            for level in range(_LEVELS, -1, -1):
                size = self.fan ** level
                if start % size == 0 and (end is None or start + size <= end) and (name := self._marked(level, start)):
                    found.append(name)
                    start += size
                    break
            else:
                break
        return found, start

    def _put(self, rows: DataFrame, level: int, start: int) -> None:
        name = f"{level}-{start}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/runs/run={name}"
        rows.write.partitionBy(*self.partition_by).parquet(folder)
        if self.partition_by and not matching_names(self.spark, f"{folder}/{self.partition_by[0]}=*"):
            name += "-empty"  # without rows there are no partitions
        set_mark(self.spark, f"{self.path}/marks/{name}")

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.path}/runs").parquet(*folders).drop("run")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The rows of all batches, or of those before batch ``before``; None if there are none."""
        folders = self._cover(0, before)
        return self._rows(folders) if folders else None

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a batch, after merging earlier runs if it is time. A batch that is replayed counts once."""
        missing = batch - 1
        while missing >= 0 and not self._marked(0, missing):  # batches that had nothing to write
            set_mark(self.spark, f"{self.path}/marks/0-{missing}-empty")
            missing -= 1
        for level in range(1, _LEVELS + 1):
            size = self.fan ** level
            if batch % size or not batch:
                break
            if not self._marked(level, batch - size):
                folders = self._cover(batch - size, batch)
                if folders:
                    self._put(self.merge(self._rows(folders)), level, batch - size)
                else:
                    set_mark(self.spark, f"{self.path}/marks/{level}-{batch - size}-empty")
        if not self._marked(0, batch):
            self._put(rows, 0, batch)

    def left_over(self) -> list[str]:
        """Folders that aren't read any more: runs since merged, and what interrupted batches left."""
        needed = set(self._cover(0, None))
        return sorted({f"{self.path}/runs/{name}" for name in matching_names(self.spark, f"{self.path}/runs/*")} - needed)
