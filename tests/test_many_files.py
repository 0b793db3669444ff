"""Tables that consist of many files, written at different times."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chairside.sources.tables import SchemaMismatch, load, stream


def write(folder, names, **columns):
    folder.mkdir(parents=True, exist_ok=True)
    for name in names:
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def jobs_of(spark, group, run):
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_files_are_checked_together_and_old_ones_get_their_defaults(spark, tmp_path):
    folder = tmp_path / "staff_users.parquet"
    stamp = pa.array([0], pa.timestamp("us"))
    write(folder, range(200), id=[1], username=["a"], full_name=["A"], created_at=stamp)
    write(folder, ["it's new"], id=[2], username=["b"], full_name=["B"], created_at=stamp, role=pa.array([None], pa.string()))
    write(folder, ["x"], role=["doctor"], id=[3], username=["c"], full_name=["C"], created_at=stamp, extra=[1])
    table, first = jobs_of(spark, "first load", lambda: load(spark, str(tmp_path), "staff_users"))
    assert {(r["role"], r["count"]) for r in table.groupBy("role").count().collect()} == {("staff", 200), (None, 1), ("doctor", 1)}
    assert table.where("role = 'staff'").count() == 200 and not any(f.metadata for f in table.schema.fields)
    _, again = jobs_of(spark, "second load", lambda: load(spark, str(tmp_path), "staff_users"))
    assert again <= first <= 12

    write(folder, ["later"], id=["4"], username=["d"], full_name=["D"], created_at=stamp)
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="id: stored string"):
            load(spark, str(tmp_path), "staff_users")
    write(folder, ["later"], id=[4], username=["d"], full_name=["D"])
    with pytest.raises(SchemaMismatch, match="created_at is missing"):
        load(spark, str(tmp_path), "staff_users")
    write(folder, ["later"], id=[4], username=["d"], full_name=["D"], created_at=stamp)
    assert load(spark, str(tmp_path), "staff_users").count() == 203


def test_streams_fill_absent_columns_too(spark, tmp_path):
    write(tmp_path / "tooth_changes.parquet", range(3), patient_id=[1], tooth_num=["11"], updated_at=pa.array([0], pa.timestamp("us")))
    query = stream(spark, str(tmp_path), "tooth_changes").writeStream.format("memory").queryName("filled").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r.status for r in spark.table("filled").collect()} == {"healthy"}
