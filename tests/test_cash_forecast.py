"""The cash forecast: its laws, its error against the known outcome, and no look ahead."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from receivo.operators import cash_forecast
from receivo.plans import insight
from receivo.sources.ledger import read_table
from tests.helpers import D, TS, frame, payment

DAY = dt.date(2025, 3, 31)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chances_beat_the_mean_outcome(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    payments = read_table(spark, path, "payments")
    found = insight.cash_forecast_job(spark, path).toPandas()
    assert found.payment_id.is_unique
    assert ((0 <= found.p30) & (found.p30 <= found.p60) & (found.p60 <= found.p90) & (found.p90 <= 1)).all()
    paid = payments.where("status = 'paid'").select(
        F.col("id").alias("payment_id"), F.datediff(F.to_date("paid_at"), F.lit(DAY)).alias("after")).toPandas()
    joined = found.merge(paid, on="payment_id", how="left")
    for days in (30, 60, 90):
        outcome = (joined.after <= days).astype(float)
        error = ((joined[f"p{days}"] - outcome) ** 2).mean()
        assert error < 0.65 * ((outcome - outcome.mean()) ** 2).mean()
        assert abs(joined[f"p{days}"].mean() - outcome.mean()) < 0.03


def test_later_events_change_nothing(spark):
    rows = [payment(i, i % 3, 10 + i, DAY - dt.timedelta(i), "paid" if i % 2 else "overdue",
                    TS(2025, 3, 31, 23) - dt.timedelta(i % 5) if i % 2 else None, created_at=TS(2024, 11, 1))
            for i in range(1, 60)]
    still_open = [payment(100 + i, i % 4, 5, DAY + dt.timedelta(i - 5), "pending", created_at=TS(2025, 3, 1)) for i in range(9)]
    later = [(*p[:4], "paid", p[5], TS(2025, 4, 2), *p[7:]) for p in still_open]
    new = [payment(200, 1, 5, D(2025, 4, 1), "paid", TS(2025, 4, 1), created_at=TS(2025, 4, 1))]
    then = {r.payment_id: r for r in cash_forecast.payment_chances(frame(spark, "payments", rows + still_open), DAY).collect()}
    now = {r.payment_id: r for r in cash_forecast.payment_chances(frame(spark, "payments", rows + later + new), DAY).collect()}
    assert then == now and len(then) == 29 + 9


def test_expected_cash_and_an_empty_ledger(spark):
    chances = spark.createDataFrame([(1, 1, 100, .1, .2, .5), (2, 1, 10, 1.0, 1.0, 1.0)],
                                    "payment_id long, customer_id long, amount int, p30 double, p60 double, p90 double")
    found = {r.days: round(r.expected, 6) for r in cash_forecast.expected_cash(chances).collect()}
    assert found == {30: 20, 60: 30, 90: 60}
    assert cash_forecast.payment_chances(frame(spark, "payments", []), DAY).count() == 0
