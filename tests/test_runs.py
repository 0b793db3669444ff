"""Runs of a stream: merged on the way, whole after a crash at any point."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

import chairside.streaming.runs as module
from chairside.streaming.runs import Runs


def latest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def batch(spark, n):
    return spark.createDataFrame([(n % 5, n), (100 + n, n)], "k long, v long").coalesce(1)


def expected(n):
    return sorted([(k, max(i for i in range(n) if i % 5 == k)) for k in range(min(n, 5))] + [(100 + i, i) for i in range(n)])


def held(log, before=None):
    rows = log.read(before)
    return [] if rows is None else sorted(map(tuple, latest(rows).collect()))


def test_runs_are_merged_and_hold_every_batch(spark, scratch):
    log = Runs(spark, scratch, latest, fan=3)
    for n in range(12):
        log.write(batch(spark, n), n)
    assert held(log) == expected(12) and held(log, 10) == expected(10)
    assert len(log._cover(0, None)) == 4  # batches 0 to 8, then 9, 10 and 11 until batch 12 merges them
    log.write(batch(spark, 12), 12)
    assert held(log) == expected(13)
    assert not set(log.left_over()) & set(log._cover(0, None)) and log.left_over()


def test_a_batch_counts_once_and_skipped_ones_leave_no_gap(spark, scratch):
    log = Runs(spark, scratch, latest, fan=2)
    assert log.read() is None
    for n in (0, 0, 3, 3, 4):
        log.write(batch(spark, n), n)
    assert {r.v for r in log.read().collect()} == {0, 3, 4}
    assert log.read().where("k = 103").count() == 1


@pytest.mark.parametrize("step", range(6))
def test_a_crash_between_any_two_steps_loses_nothing(spark, scratch, monkeypatch, step):
    log = Runs(spark, scratch, latest, fan=2)
    for n in range(4):
        log.write(batch(spark, n), n)
    left = [step]

    def failing(real):
        def run(*args):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            return real(*args)
        return run

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", failing(DataFrameWriter.parquet))
        m.setattr(module, "set_mark", failing(module.set_mark))
        with pytest.raises(RuntimeError):
            log.write(batch(spark, 4), 4)
    assert held(log, 4) == expected(4) and held(log) == expected(4)
    log.write(batch(spark, 4), 4)
    assert held(log) == expected(5)


def test_partitioned_runs_without_rows(spark, scratch):
    log = Runs(spark, scratch, lambda rows: rows, ("month",), fan=2)
    rows = spark.createDataFrame([(1, "2026-12"), (2, "none")], "k long, month string")
    for n, some in enumerate((rows.limit(0), rows.limit(0), rows, rows.limit(0))):
        log.write(some, n)
        assert (log.read() is None) == (n < 2)
    log.write(rows, 4)
    assert sorted(map(tuple, log.read().collect())) == [(1, "2026-12")] * 2 + [(2, "none")] * 2
