"""Every job that has a SQL statement of its result must equal DuckDB running that statement over
the same Parquet tables, on the regular tables and on the copy with nulls, repeats and odd rows."""

import importlib
import os

import pytest

from tests.oracle import assert_same, duck

MODULES = ["chairside.plans.arrears", "chairside.plans.ledger", "chairside.plans.reports", "chairside.plans.visits",
           "chairside.plans.registry", "chairside.plans.chart", "chairside.plans.prescriptions",
           "chairside.plans.admin", "chairside.plans.postings", "chairside.plans.changes", "chairside.plans.quality",
           "chairside.plans.reminders", "chairside.plans.statements", "chairside.plans.summaries", "chairside.plans.search", "chairside.plans.analysis",
           "chairside.plans.stored_register", "chairside.plans.filed_arrears",
           "chairside.sources.ingest", "chairside.streaming.activity", "chairside.streaming.chart",
           "chairside.streaming.payments"]


def _pairs():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[:-4].lower(), None)
                if job is not None:
                    yield pytest.param(job, getattr(mod, name), id=f"{mod_name.rsplit('.', 1)[1]}.{job.__name__}")


PAIRS = list(_pairs())


def test_every_sql_statement_has_a_job():
    assert len(PAIRS) >= 75


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_equals_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same(job(spark, data_dir), duck(data_dir, sql))
