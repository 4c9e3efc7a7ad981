"""Every job with an SQL statement of its expected result agrees with it row for row.

Run at sf0.01 and on the ``odd`` tables (nulls, repeated rows and keys).
"""

import os

import pytest

from receivo.plans import (changes, changes_sql, collections, collections_sql, insight,
                           insight_sql, reporting, reporting_sql)
from tests.oracle import assert_same, duck

CASES = [(name, module, sql)
         for module, sqls in ((reporting, reporting_sql), (collections, collections_sql),
                              (changes, changes_sql), (insight, insight_sql))
         for name, sql in sqls.ORACLES.items()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, module, sql):
    path, con = folder
    job = getattr(module, f"{name}_job")
    assert_same(job(spark, path), con, sql)


TIME_SENSITIVE = ["live_links", "localize_ledger", "payment_aging", "suppress_already_sent",
                  "dunning_backfill", "settle_gateway_events", "payment_status_changes",
                  "collections_worklist", "daily_recurring_billing"]


@pytest.mark.parametrize("name", [n for n in TIME_SENSITIVE if any(c[0] == n for c in CASES)])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    path = os.path.join(data_dir, "sf0.01")
    module, sql = next((m, s) for n, m, s in CASES if n == name)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same(getattr(module, f"{name}_job")(spark, path), duck(path), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
