"""Approximate and learned jobs, and the distributed numbering helpers,
checked against exact brute-force versions."""

import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from receivo.operators import audit, late_model
from receivo.operators.ids import assign_ids
from receivo.operators.ranking import with_position
from receivo.plans import defaults as D
from receivo.sources.ledger import read_table


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_position_equals_row_number(spark, coalesce):
    df = spark.range(0, 300_000, 7, numPartitions=7).select(
        "id", F.date_add(F.lit("2025-01-01"), (F.col("id") * 7919 % 97).cast("int")).alias("day"),
        F.repeat(F.lit("x"), 20).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        for day, order in (("day", [F.desc("day"), "id"]), (None, ["id"])):
            got = {r.id: r.position for r in with_position(df, "id", day).select("id", "position").collect()}
            wanted = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
            assert got == {r.id: r.position for r in wanted.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_assign_ids_laws(spark):
    rows = spark.range(0, 1000, numPartitions=4).select((F.col("id") * 3).alias("seq"))
    first = assign_ids(rows, ["seq"], 500, buckets=16)
    again = assign_ids(rows.repartition(9), ["seq"], 500, buckets=16)
    a = {r.seq: r.id for r in first.collect()}
    b = {r.seq: r.id for r in again.collect()}
    assert a == b and len(set(a.values())) == 1000 and min(a.values()) > 500


def test_days_to_pay_quantiles_rank_error(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.month: r for r in audit.days_to_pay_quantiles(read_table(spark, path, "payments"))
           .collect()}
    exact = duckdb.sql(f"""
        SELECT strftime(due_date, '%Y-%m') AS month,
               list(CAST(paid_at AS DATE) - due_date ORDER BY CAST(paid_at AS DATE) - due_date) AS d
        FROM read_parquet('{path}/payments.parquet')
        WHERE status = 'paid' AND paid_at IS NOT NULL GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for month, days in exact:
        row = got[month]
        assert row.paid_count == len(days)
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            lo = sum(1 for d in days if d < value)
            hi = sum(1 for d in days if d <= value)
            target = q * len(days)
            slack = 0.01 * len(days) + 1
            assert lo - slack <= target <= hi + slack, (month, value, q)


def test_distinct_customers_within_tolerance(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.day: r for r in audit.distinct_reminded_customers_daily(
        read_table(spark, path, "message_logs"), read_table(spark, path, "payments")).collect()}
    exact = duckdb.sql(f"""
        SELECT CAST(m.sent_at AS DATE), count(*), count(DISTINCT p.customer_id)
        FROM read_parquet('{path}/message_logs.parquet') m
        JOIN read_parquet('{path}/payments.parquet') p ON p.id = m.payment_id
        GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for day, messages, customers in exact:
        assert got[day].messages == messages
        assert abs(got[day].customers - customers) <= 0.05 * customers + 0.5


def test_late_model_beats_base_rate_on_held_out_charges(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    payments = read_table(spark, path, "payments")
    labeled = late_model.labeled_charges(payments, D.AS_OF)
    held = F.col("id") % 5 == 0
    model, history, base = late_model.train(labeled.where(~held))
    scored = late_model.score(model, history, base, labeled.where(held)) \
        .join(labeled.select(F.col("id").alias("payment_id"), "late"), "payment_id")
    rows = [(r.p_late, r.late) for r in scored.collect()]
    assert rows and all(0.0 <= p <= 1.0 for p, _ in rows)
    import math
    pos = [p for p, y in rows if y == 1.0]
    neg = [p for p, y in rows if y == 0.0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    auc = wins / (len(pos) * len(neg))
    eps = 1e-9

    def logloss(ps):
        return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps))
                    for p, (_, y) in zip(ps, rows)) / len(rows)

    assert auc >= 0.5
    assert logloss([p for p, _ in rows]) <= logloss([base] * len(rows))
    again = late_model.late_payment_scores(payments, D.AS_OF).orderBy("payment_id").collect()
    once = late_model.late_payment_scores(payments, D.AS_OF).orderBy("payment_id").collect()
    assert [round(r.p_late, 9) for r in again] == [round(r.p_late, 9) for r in once]
