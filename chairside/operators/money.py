"""Money sums and patient joins shared by the ledger and report jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def money_sum(c: Column) -> Column:
    """Exact sum of amounts, as a double.

    Amounts are summed as decimals with ten places, so parts of a cent count, the sum does not depend
    on the order partial sums are combined in, and totals have room for 28 digits before the point. The
    double is formed once at the end. Amounts that are no numbers are left out.
    """
    return F.sum(c.try_cast("decimal(38,10)")).cast("double")


def money_sum0(c: Column) -> Column:
    """``money_sum`` with 0.0 for an empty input."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def patient_names(patients: DataFrame, with_phone: bool = False, prefix: str = "patient_") -> DataFrame:
    """Id, name (and phone) of every patient, soft-deleted ones included, for joining on."""
    cols = [F.col("id").alias("_pid"), F.col("full_name").alias(f"{prefix}name")]
    if with_phone:
        cols.append(F.col("phone").alias(f"{prefix}phone"))
    return patients.select(*cols)


def with_patient(df: DataFrame, patients: DataFrame, fk: str = "patient_id", with_phone: bool = False,
                 prefix: str = "patient_", how: str = "inner") -> DataFrame:
    """Attach the patient's stored name (and phone); inner drops rows whose patient is missing.

    The patients side is not hinted: adaptive execution broadcasts it when its measured size is
    under the broadcast threshold and otherwise splits skewed join keys of a sort-merge join.
    """
    people = patient_names(patients, with_phone, prefix)
    return df.join(people, df[fk] == people["_pid"], how).drop("_pid")


def only_known_patients(df: DataFrame, patients: DataFrame, fk: str = "patient_id") -> DataFrame:
    """Rows whose ``fk`` matches a patient id (semi join, soft-deleted patients count)."""
    ids = patients.select(F.col("id").alias("_pid"))
    return df.join(ids, df[fk] == ids["_pid"], "left_semi")
