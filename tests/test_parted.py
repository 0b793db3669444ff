"""Tables in parts: small changes leave other files alone, lookups open one part, interrupted changes don't count."""

import pytest
from pyspark.sql import functions as F

from chairside.sources.parted import Parted


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_change_rewrites_only_the_parts_it_touches(spark, scratch):
    table = Parted(spark, f"{scratch}/t", "id")
    first = spark.range(500).selectExpr("id", "cast(id AS string) AS a").union(spark.createDataFrame([(None, None), (7, "again")], "id long, a string"))
    table.create(first, parts=16)
    assert rows_of(table.read()) == rows_of(first)
    before = set(table.read().inputFiles())

    keys = spark.createDataFrame([(7,), (1000,)], "id int")  # a narrower type than the table's
    new = spark.createDataFrame([(1000, "new")], "id long, a string")
    written = table.change(keys, lambda rows: rows.where("id IS NULL OR id != 7").union(new), {"step": "1"})
    assert written in (1, 2) and table.notes() == {"step": "1"}
    assert rows_of(table.read()) == rows_of(first.where("id IS NULL OR id != 7").union(new))
    assert len(before - set(table.read().inputFiles())) <= 2

    one = table.rows_of(1000)
    assert rows_of(one) == [(1000, "new")] and len(one.inputFiles()) == 1
    assert table.rows_of(7).isEmpty()


def test_rows_of_other_parts_and_interrupted_changes_leave_the_table_as_it_was(spark, scratch):
    table = Parted(spark, f"{scratch}/t", "id")
    table.create(spark.range(100), parts=8)
    with pytest.raises(Exception, match="belongs to a part"):
        table.change(spark.createDataFrame([(1,)], "id long"), lambda rows: rows.union(spark.range(100, 200)))
    assert table.read().count() == 100
    assert table.change(spark.createDataFrame([], "id long"), lambda rows: rows) == 0
    with pytest.raises(ValueError):
        table.create(spark.range(3))


def test_an_emptied_and_an_empty_table_keep_their_columns(spark, scratch):
    table = Parted(spark, f"{scratch}/t", "name")
    table.create(spark.createDataFrame([], "name string, n int"))
    assert table.read().columns == ["name", "n"] and table.rows_of("x").isEmpty()
    row = spark.createDataFrame([("x", 1)], "name string, n int")
    table.change(row, lambda rows: rows.union(row))
    assert rows_of(table.rows_of("x")) == [("x", 1)]
    table.change(row, lambda rows: rows.where(F.lit(False)))
    assert table.read().isEmpty() and table.read().columns == ["name", "n"]
