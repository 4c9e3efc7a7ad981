"""Plan checks: jobs stay JVM-side, never pair rows blindly, and push their
filters and column choices into the Parquet scan."""

import contextlib
import io
import os
import re

import pytest

from receivo.plans import changes, collections, documents, insight, reporting

MODULES = (reporting, collections, changes, insight, documents)
JOBS = [(m.__name__.rsplit(".", 1)[1], name) for m in MODULES for name in dir(m)
        if name.endswith("_job")]
PYTHON_NODES = r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_and_no_blind_pairing(spark, data_dir, module, name):
    job = getattr({m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module], name)
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(PYTHON_NODES, plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(reporting.filter_payments_job(spark, os.path.join(data_dir, "sf0.001")))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for column in ("status", "customer_id", "due_date"):
        assert column in pushed


def test_only_needed_columns_are_read(spark, data_dir):
    plan = _plan(reporting.portfolio_summary_job(spark, os.path.join(data_dir, "sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"amount", "due_date", "status"}


def test_top_k_stays_in_the_plan(spark, data_dir):
    plan = _plan(reporting.top_debtors_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
