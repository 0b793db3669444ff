"""Backups that copy only changed parts."""

import pytest
from pyspark.sql import functions as F

from chairside.sources.versions import back_up, difference, restore, restored


def test_a_second_backup_copies_only_changes_and_both_restore(spark, scratch):
    first = spark.createDataFrame([(i % 300, str(i) if i % 7 else None, None) for i in range(400)] + [(None, None, None)] * 2, "id long, a string, b string")
    none = spark.createDataFrame([], "key string")
    # One row changes: its value moves to the next column.
    second = first.withColumn("b", F.when(F.col("id") == 5, F.col("a"))).withColumn("a", F.when(F.coalesce(F.col("id"), F.lit(0)) != 5, F.col("a")))
    report = {ts: {r.table_name: (r.parts, r.copied, r.rows) for r in back_up({"t": df, "none": none}, scratch, ts).collect()}
              for ts, df in (("1", first), ("2", second), ("3", first))}
    assert report["1"] == {"t": (16, 16, 402), "none": (0, 0, 0)}
    assert report["2"]["t"] == (16, 1, 402) and report["3"]["t"] == (16, 0, 402)
    for ts, df in (("1", first), ("2", second), ("3", first)):
        assert tuple(difference(restored(spark, scratch, ts, "t"), df).first()) == (0, 0)
    assert tuple(difference(first, second).first()) == (2, 2)
    assert restored(spark, scratch, "2", "none").columns == ["key"]
    with pytest.raises(ValueError):
        back_up({"t": first}, scratch, "2")
    with pytest.raises(ValueError):
        restored(spark, scratch, "9", "t")


def test_restoring_reports_losses_and_reads_each_table_once_to_compare(spark, scratch):
    rows = spark.createDataFrame([(1, "a")] * 3 + [(2, None), (None, None), (None, None), (4, "")], "id long, a string")
    none = spark.createDataFrame([], "key string")
    back_up({"t": rows, "same": rows, "none": none}, f"{scratch}/backups", "1")
    damaged = spark.createDataFrame([(1, "a"), (2, "b"), (None, None), (4, "")], "id long, a string")
    report = restore(spark, f"{scratch}/backups", "1", {"t": damaged, "same": rows, "none": none}, f"{scratch}/restored")
    assert report._jdf.queryExecution().analyzed().toString().count("parquet") == 3  # the three restored tables
    assert sorted(map(tuple, report.collect())) == [("none", 0, 0, 0), ("same", 7, 0, 0), ("t", 7, 4, 1)]
    assert tuple(difference(spark.read.parquet(f"{scratch}/restored/t"), rows).first()) == (0, 0)
