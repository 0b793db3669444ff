"""Declared schemas of the practice's raw tables and the loader that enforces them.

Every table is read with its declared schema. Columns the store treats as optional may be
absent from older files; Spark's reader fills them with the column default the store declares. A column
that is present with another type fails the load instead of being coerced silently.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairside.session import is_file
from chairside.sources.checked import SchemaMismatch, check_files, problem

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    # Column defaults of the store, applied to optional columns missing from a file.
    defaults: dict[str, object] = field(default_factory=dict)

    def reading_schema(self) -> T.StructType:
        """The schema with its defaults in the form in which Spark's reader applies them to files without the column."""
        return T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": repr(default)} if default is not None else {})
                             for f in self.schema.fields for default in [self.defaults.get(f.name)]])


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "patients",
            _schema(("id", L), ("full_name", S), ("phone", S), ("email", S), ("date_of_birth", S),
                    ("gender", S), ("address", S), ("notes", S), ("is_deleted", I), ("deleted_at", TS),
                    ("created_at", TS)),
            ("id", "full_name", "phone", "created_at"),
            {"gender": "male", "is_deleted": 0},
        ),
        TableSpec(
            "treatment_plans",
            _schema(("id", L), ("patient_id", L), ("description", S), ("total_cost", D),
                    ("initial_payment", D), ("installments_count", I), ("amount_paid", D), ("status", S),
                    ("created_at", TS)),
            ("id", "patient_id", "description", "total_cost", "created_at"),
            {"initial_payment": 0.0, "installments_count": 1, "amount_paid": 0.0, "status": "active"},
        ),
        TableSpec(
            "payments",
            _schema(("id", L), ("patient_id", L), ("treatment_plan_id", L), ("amount", D),
                    ("payment_date", S), ("payment_method", S), ("notes", S), ("created_at", TS)),
            ("id", "patient_id", "amount", "created_at"),
            {"payment_method": "cash", "treatment_plan_id": None},
        ),
        TableSpec(
            "payment_entries",
            _schema(("entry_id", L), ("patient_id", L), ("treatment_plan_id", L), ("amount_text", S),
                    ("payment_date", S), ("payment_method", S), ("notes", S), ("submitted_at", TS)),
            ("entry_id", "submitted_at"),
            {"payment_method": "cash"},
        ),
        TableSpec(
            "patient_entries",
            _schema(("entry_id", L), ("full_name", S), ("phone", S), ("email", S), ("date_of_birth", S),
                    ("gender", S), ("address", S), ("notes", S), ("submitted_at", TS)),
            ("entry_id", "submitted_at"),
            {"gender": "male"},
        ),
        TableSpec(
            "appointments",
            _schema(("id", L), ("patient_id", L), ("appointment_date", S), ("appointment_time", S),
                    ("duration_minutes", I), ("status", S), ("notes", S), ("guest_name", S),
                    ("guest_phone", S), ("is_deleted", I), ("deleted_at", TS)),
            ("id",),
            {"duration_minutes": 30, "status": "scheduled", "is_deleted": 0, "guest_name": None,
             "guest_phone": None, "deleted_at": None},
        ),
        TableSpec(
            "tooth_changes",
            _schema(("patient_id", L), ("tooth_num", S), ("status", S), ("notes", S), ("updated_at", TS)),
            ("patient_id", "tooth_num", "status", "updated_at"),
            {"status": "healthy"},
        ),
        TableSpec(
            "prescriptions",
            _schema(("id", L), ("patient_id", L), ("rx_number", I), ("patient_age", S),
                    ("prescription_date", S), ("drugs", S), ("created_at", TS)),
            ("id", "patient_id", "created_at"),
        ),
        TableSpec(
            "activity_log",
            _schema(("id", L), ("user_id", L), ("username", S), ("action", S), ("details", S),
                    ("ip_address", S), ("created_at", TS)),
            ("id", "action", "created_at"),
        ),
        TableSpec("clinic_settings", _schema(("key", S), ("value", S)), ("key",)),
        TableSpec(
            "staff_users",
            _schema(("id", L), ("username", S), ("full_name", S), ("role", S), ("created_at", TS)),
            ("id", "username", "full_name", "created_at"),
            {"role": "staff"},
        ),
        TableSpec(
            "ortho_patients",
            _schema(("id", L), ("full_name", S), ("phone", S), ("start_date", S), ("notes", S),
                    ("created_at", TS)),
            ("id", "full_name", "created_at"),
        ),
        TableSpec(
            "ortho_installments",
            _schema(("id", L), ("ortho_patient_id", L), ("due_date", S), ("amount", D), ("paid", I),
                    ("paid_date", S), ("notes", S), ("created_at", TS)),
            ("id", "ortho_patient_id", "due_date", "amount"),
            {"paid": 0},
        ),
    ]
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in declared order, adding absent optional ones with defaults."""
    wrong = problem(spec.name, df.schema, spec.schema, spec.required)
    if wrong:
        raise SchemaMismatch(wrong)
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name)
                       for f in spec.schema.fields))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema.

    A table may be a folder of files written at different times. New files are checked by one job, and all are read together;
    an optional column gets its default only in files that lack it.
    """
    spec = TABLES[table]
    path = table_path(data_dir, table)
    files = spark.read.schema(spec.reading_schema()).parquet(path)
    if len(files.inputFiles()) < 2:
        stored = spark.read.parquet(path)
        same = [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in spec.schema]
        return stored if same else conform(stored, spec)
    check_files(spark, path, table, spec.schema, spec.required)
    return _without_defaults(files)


def _without_defaults(df: DataFrame) -> DataFrame:
    """Drop the reader's defaults from the schema, so that tables written from ``df`` don't carry them on."""
    return df.select(*(F.col(f.name).alias(f.name, metadata={}) if f.metadata else F.col(f.name) for f in df.schema.fields))


class Snapshot:
    """A consistent set of tables: some given as DataFrames (new versions made by a job), the
    rest read from ``data_dir``. Jobs accept it wherever they take a data folder."""

    def __init__(self, data_dir: str, tables: dict[str, DataFrame]):
        self.data_dir = data_dir
        self.tables = dict(tables)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, dir).payments``."""

    def __init__(self, spark: SparkSession, data_dir: "str | Snapshot"):
        self.spark = spark
        self._cache: dict[str, DataFrame] = {}
        if isinstance(data_dir, Snapshot):
            self._cache.update(data_dir.tables)
            data_dir = data_dir.data_dir
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.data_dir, name)
        return self._cache[name]


def stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of new files with its declared schema; files without an optional column get its default.

    A table stored as a folder streams its files; a table stored as one file streams from its
    parent folder filtered to that file name.
    """
    spec = TABLES[table]
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(spec.reading_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return _without_defaults(reader.option("pathGlobFilter", name).parquet(folder))
    return _without_defaults(reader.parquet(path))
