"""Each stream, fed a table in several files over two runs (a stop and a restart from the same
checkpoint, with replayed rows in a later file), ends in the same result as its batch job."""

from pyspark.sql import functions as F

from chairside.plans import postings
from chairside.plans.chart import classify_changes, latest_teeth
from chairside.sources.tables import load, stream
from chairside.streaming import activity, chart, payments


def stage(spark, df, folder, first, chunks=4):
    """Write ``df`` as ``chunks`` files (plus one file replaying a sample of rows) into ``folder``;
    ``first`` chooses which files exist before the first run."""
    parts = df.randomSplit([1.0] * chunks, seed=11)
    files = parts + [df.sample(fraction=0.2, seed=5)]
    for i, part in enumerate(files):
        if (i < first) == stage.first_round:
            part.coalesce(1).write.mode("append").parquet(folder)


def feed(spark, df, folder, run):
    """Run ``run`` once with the first files, then again after the rest arrived."""
    stage.first_round = True
    stage(spark, df, folder, first=2)
    run()
    stage.first_round = False
    stage(spark, df, folder, first=2)
    run()


def test_activity_stream_equals_distinct_ids(spark, sf0001, scratch):
    src = f"{scratch}/src"
    log = load(spark, sf0001, "activity_log")
    out = f"{scratch}/out"

    def run():
        source = stream(spark, src, "activity_log", max_files_per_trigger=1)
        activity.start_activity_append(source, f"{out}/audit", f"{out}/ck").awaitTermination()

    feed(spark, log, f"{src}/activity_log.parquet", run)
    got = activity.audit_table(spark, f"{out}/audit").drop("month")
    assert got.count() == got.select("id").distinct().count() == log.select("id").distinct().count()
    assert got.exceptAll(log.dropDuplicates(["id"])).count() == 0
    days = log.select(F.to_date("created_at")).distinct().count()
    assert len(activity.audit_table(spark, f"{out}/audit").inputFiles()) < days  # ten batches, each of many days


def test_tooth_stream_equals_batch_chart(spark, sf0001, scratch):
    src = f"{scratch}/src"
    changes_df = load(spark, sf0001, "tooth_changes")
    patients = load(spark, sf0001, "patients")
    out = f"{scratch}/out"

    def run():
        source = stream(spark, src, "tooth_changes", max_files_per_trigger=1)
        chart.start_latest_tooth(source, patients, f"{out}/log", f"{out}/ck").awaitTermination()

    feed(spark, changes_df, f"{src}/tooth_changes.parquet", run)
    got = chart.current_chart(spark, f"{out}/log")
    expect = latest_teeth(classify_changes(changes_df, patients))
    assert got.count() == expect.count()
    assert got.exceptAll(expect.select(*got.columns)).count() == 0


def test_payment_stream_equals_batch_posting(spark, sf0001, scratch):
    src = f"{scratch}/src"
    entries = load(spark, sf0001, "payment_entries")
    plans, patients = load(spark, sf0001, "treatment_plans"), load(spark, sf0001, "patients")
    ledger = load(spark, sf0001, "payments")
    state = f"{scratch}/state"
    base = postings.payment_id_base(spark, ledger, state)

    def run():
        source = stream(spark, src, "payment_entries", max_files_per_trigger=1)
        payments.start_payment_posting(source, plans, patients, base, state).awaitTermination()

    feed(spark, entries, f"{src}/payment_entries.parquet", run)
    got = payments.plan_balances(spark, state, plans)
    batch = postings.post_entries(spark, entries, plans, patients, ledger, f"{scratch}/batch", "once")
    expect = batch.plans
    assert got.count() == expect.count()
    joined = got.alias("g").join(expect.alias("e"), "plan_id")
    assert joined.filter((F.abs(F.col("g.amount_paid") - F.col("e.amount_paid")) > 1e-6)
                         | (F.col("g.status") != F.col("e.status"))
                         | (F.col("g.posted_entries") != F.col("e.posted_entries"))).count() == 0
    sink = spark.read.parquet(f"{state}/payments")
    assert sink.count() == sink.select("entry_id").distinct().count() == batch.payments.count()
    rejected = spark.read.parquet(f"{state}/rejected")
    assert rejected.count() == rejected.select("entry_id").distinct().count() == batch.rejects.count()
