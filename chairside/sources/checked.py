"""A manifest of checked table files, so that a table of many files is checked once and then read in one go.

Spark fills columns that a file lacks with nulls or declared defaults and doesn't say so. Whether every file holds the required columns
with the declared types is therefore checked on the files' footers. One distributed job reads the footers of files that
the manifest doesn't list yet; a load of known files only compares the folder's listing with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.session import kept_folder, path_exists
from chairside.sources.snapshots import append

_FILE = ["path", "modificationTime", "length"]


class SchemaMismatch(ValueError):
    """A stored column has another type than the declared one, or a required column is absent."""


def problem(table: str, stored: T.StructType, declared: T.StructType, required: tuple[str, ...]) -> str | None:
    """What keeps stored columns from being read as declared, or None."""
    present = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in present:
            if field.name in required:
                return f"{table}: required column {field.name} is missing"
        elif present[field.name] != field.dataType:
            return f"{table}.{field.name}: stored {present[field.name].simpleString()}, declared {field.dataType.simpleString()}"
    return None


def _stored_columns(path: str) -> T.StructType:
    """The columns that a file's footer names; types that Spark doesn't know are null types."""
    from pyspark.sql.pandas.types import from_arrow_type

    if path.startswith("file:"):
        system, name = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        system, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    columns = T.StructType()
    for field in parquet.read_schema(name, filesystem=system):
        try:
            columns = columns.add(field.name, from_arrow_type(field.type, prefer_timestamp_ntz=True))
        except Exception:  # any type without a counterpart
            columns = columns.add(field.name, T.NullType())
    return columns


def check_files(spark: SparkSession, path: str, table: str, declared: T.StructType, required: tuple[str, ...]) -> None:
    """Raise ``SchemaMismatch`` if a file of the table at ``path`` can't be read as declared.

    A file counts as known while its name, size and time of change stay the same.
    """
    key = hashlib.sha256(f"{path}\n{declared.simpleString()}\n{required}".encode()).hexdigest()[:24]
    folder = f"{kept_folder(spark, 'checked-files')}/{key}"
    files = spark.read.format("binaryFile").load(path).select(*_FILE)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [problem(table, _stored_columns(p), declared, required) for p in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _FILE), pa.array(found, pa.string())], [*_FILE, "problem"])

    def add(new: DataFrame) -> None:
        append(new.mapInArrow(check, "path string, modificationTime timestamp, length long, problem string"), folder)

    if not path_exists(spark, folder):
        add(files)
    state = _state(files, spark.read.parquet(folder))
    if state["unknown"]:
        add(files.join(spark.read.parquet(folder), _FILE, "left_anti"))
        state = _state(files, spark.read.parquet(folder))
    if state["problem"]:
        raise SchemaMismatch(state["problem"])


def _state(files: DataFrame, manifest: DataFrame) -> dict:
    known = manifest.groupBy(*_FILE).agg(F.min("problem").alias("problem"), F.lit(True).alias("known"))
    return files.join(known, _FILE, "left").agg(F.count_if(F.col("known").isNull()).alias("unknown"), F.min("problem").alias("problem")).first().asDict()
