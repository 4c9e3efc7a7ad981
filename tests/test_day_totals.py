"""Reports from stored totals equal those from all charges, whatever changed in between."""

import os

from pyspark.sql import functions as F

from receivo.operators import day_totals, reports
from receivo.sources.ledger import read_table
from tests.helpers import D, frame, payment

AS_OF = D(2025, 6, 30)


def _assert_same_reports(table, payments):
    start, end = D(2025, 1, 10), D(2025, 6, 20)
    for found, expected in (
            (day_totals.portfolio_summary(table, AS_OF), reports.portfolio_summary(payments, AS_OF)),
            (day_totals.trailing_monthly(table, AS_OF), reports.trailing_monthly(payments, AS_OF)),
            (day_totals.period_monthly(table, start, end), reports.period_monthly(payments, start, end)),
            (day_totals.period_monthly(table), reports.period_monthly(payments))):
        assert found.dtypes[0] == expected.dtypes[0] and found.collect() == expected.collect()


def test_reports_follow_inserts_changes_and_deletes(spark, data_dir, tmp_path):
    payments = read_table(spark, os.path.join(data_dir, "sf0.001"), "payments")
    table = day_totals.totals_table(spark, str(tmp_path))
    day_totals.refresh(table, payments)
    _assert_same_reports(table, payments)
    before = table.folders()

    month = F.date_format("due_date", "yyyy-MM")
    new = frame(spark, "payments", [payment(10**9, 1, "12.34", D(2031, 2, 28), "pending")])
    changed = (payments.where(month != "2025-03")                                           # deleted
               .withColumn("status", F.when(month == "2025-05", "paid").otherwise(F.col("status")))
               .unionByName(new))
    day_totals.refresh(table, changed, {"2025-03", "2025-05", "2031-02"})
    _assert_same_reports(table, changed)
    after = table.folders()
    assert {m for m in before.keys() | after.keys() if before.get(m) != after.get(m)} == {"2025-03", "2025-05", "2031-02"}
    day_totals.refresh(table, changed.limit(0))
    assert table.read().count() == 0 and day_totals.portfolio_summary(table, AS_OF).first().total_payments == 0
