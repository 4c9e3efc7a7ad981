"""A snapshot written partitioned (payments by due month, logs by day) gives
the same results, and period jobs read only the months they need."""

import contextlib
import io
import os
import re
import tempfile

import pytest

from receivo.plans import collections, collections_sql, reporting, reporting_sql
from receivo.sources.ledger import load_ledger, read_table
from receivo.sources.writers import write_ledger
from tests.oracle import TABLES, assert_same, duck

FEEDS = [t for t in TABLES if t not in
         ("customers", "payments", "recurrences", "pix_links", "message_logs")]


@pytest.fixture(scope="module")
def partitioned(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "snapshot")
    write_ledger(spark, load_ledger(spark, source), out)
    for name in FEEDS:
        read_table(spark, source, name).write.parquet(f"{out}/{name}.parquet")
    return out, duck(source)


CASES = [(m, name, sql) for m, sqls in ((reporting, reporting_sql), (collections, collections_sql))
         for name, sql in sqls.ORACLES.items()]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_same_results(spark, partitioned, module, name, sql):
    path, con = partitioned
    assert_same(getattr(module, f"{name}_job")(spark, path), con, sql)


def test_period_reads_only_its_months(spark, partitioned):
    path, _ = partitioned
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reporting.period_summary_job(spark, path).explain("formatted")
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", out.getvalue()).group(1)
    assert "due_month" in filters and "2025-01" in filters and "2025-06" in filters
