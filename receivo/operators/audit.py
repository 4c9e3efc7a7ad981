"""Ledger health and collection-speed analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.functions import formatting as fmt
from receivo.functions import predicates as P
from receivo.functions.text import whatsapp_number
from receivo.operators.links import is_live
from receivo.operators.listings import aging_tier
from receivo.sources.ledger import Ledger


def _problem(df: DataFrame, table: str, problem: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id"),
                     F.lit(problem).alias("problem"))


def integrity_audit(ledger: Ledger) -> DataFrame:
    """Every broken reference and inconsistency, one row per (table, id, problem)."""
    customer_ids = ledger.customers.select(F.col("id").alias("customer_id"))
    payment_ids = ledger.payments.select(F.col("id").alias("payment_id"))
    plan_ids = ledger.recurrences.select(F.col("id").alias("recurrence_id"))
    p, r, l, m = ledger.payments, ledger.recurrences, ledger.pix_links, ledger.message_logs
    per_charge = l.groupBy("payment_id").agg(F.count(F.lit(1)).alias("_links"))
    duplicated = l.join(per_charge.where(F.col("_links") > 1), "payment_id", "left_semi")
    parts = [
        _problem(p.join(customer_ids, "customer_id", "left_anti"), "payments", "orphan_customer"),
        _problem(r.join(customer_ids, "customer_id", "left_anti"), "recurrences",
                 "orphan_customer"),
        _problem(p.where(F.col("recurrence_id").isNotNull())
                 .join(plan_ids, "recurrence_id", "left_anti"), "payments", "dangling_recurrence"),
        _problem(l.join(payment_ids, "payment_id", "left_anti"), "pix_links", "orphan_payment"),
        _problem(m.join(payment_ids, "payment_id", "left_anti"), "message_logs",
                 "orphan_payment"),
        _problem(duplicated, "pix_links", "duplicate_link"),
        _problem(p.where(P.paid() & F.col("paid_at").isNull()), "payments",
                 "paid_without_paid_at"),
        _problem(p.where(F.col("paid_at").isNotNull() & ~P.paid()), "payments",
                 "paid_at_not_paid"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def collections_worklist(customers: DataFrame, payments: DataFrame, links: DataFrame,
                         as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Per existing customer with late charges: debt, age, tier, number and
    how many of those charges have a live link."""
    live = links.where(is_live(now)).select(F.col("payment_id").alias("id")).distinct() \
        .withColumn("_live", F.lit(True))
    late = (payments.where(P.late(as_of))
            .select("id", "customer_id", "amount", "due_date")
            .join(live, "id", "left"))
    per = late.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("late_count"),
        F.sum("amount").alias("late_amount"),
        F.min("due_date").alias("oldest_due_date"),
        F.count_if(F.coalesce(F.col("_live"), F.lit(False))).alias("live_links"))
    days = F.datediff(F.lit(as_of), F.col("oldest_due_date"))
    return (per.join(customers.select(F.col("id").alias("customer_id"), "name", "phone"),
                     "customer_id")
            .select("customer_id", "name", "late_count", "late_amount", "oldest_due_date",
                    days.alias("max_days_overdue"), aging_tier(days).alias("tier"),
                    whatsapp_number(F.col("phone")).alias("whatsapp"), "live_links"))


def days_to_pay_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per due month: number paid, and approximate median and 90th percentile
    of days from due date to payment (rank error about 1/accuracy)."""
    days = F.datediff(F.to_date("paid_at"), F.col("due_date"))
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (payments.where(P.paid() & F.col("paid_at").isNotNull())
            .groupBy(fmt.month_key(F.col("due_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("paid_count"), q.alias("_q"))
            .select("month", "paid_count", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def distinct_reminded_customers_daily(logs: DataFrame, payments: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """Per day: exact messages and approximate distinct customers (HyperLogLog++)."""
    charges = payments.select(F.col("id").alias("payment_id"), "customer_id")
    return (logs.join(charges, "payment_id")
            .groupBy(F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers")))


def receivables_aging(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Open charges (pending or flagged) by days-overdue tier as of a day:
    number of charges, amount and number of customers per tier."""
    days = F.greatest(F.datediff(F.lit(as_of), F.col("due_date")), F.lit(0))
    return (payments.where(P.open_())
            .groupBy(aging_tier(days).alias("tier"))
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.sum("amount").alias("amount"),
                 F.countDistinct("customer_id").alias("customers")))


def collection_rate_monthly(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per due month before ``as_of``: amount billed (not cancelled), amount
    paid, amount paid by the due date, and the on-time share of the billed
    amount, to track how well collections keep up."""
    on_time = P.paid() & (F.to_date("paid_at") <= F.col("due_date"))
    monthly = (payments.where(F.col("due_date") < F.lit(as_of))
               .groupBy(F.date_format("due_date", "yyyy-MM").alias("month"))
               .agg(P.sum_if(P.billed()).alias("billed"),
                    P.sum_if(P.paid()).alias("paid"),
                    P.sum_if(on_time).alias("paid_on_time")))
    rate = F.when(F.col("billed") > 0,
                  F.round(F.col("paid_on_time").cast("double") / F.col("billed").cast("double"),
                          4))
    return monthly.withColumn("on_time_rate", rate)


def recurring_revenue_forecast(recurrences: DataFrame, as_of: dt.date,
                               months: int = 6) -> DataFrame:
    """What active plans will bill in each of the next ``months`` billing
    months, starting with the month the next daily run bills."""
    from receivo.operators.maintenance import billing_due_date
    first = F.trunc(billing_due_date(F.lit(as_of), F.col("day_of_month")), "MM")
    plans = (recurrences.where(F.col("active"))
             .select("id", "amount",
                     F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_k"), first
                     .alias("_first")))
    return (plans.groupBy(F.date_format(F.add_months("_first", F.col("_k")), "yyyy-MM")
                          .alias("month"))
            .agg(F.count(F.lit(1)).alias("plans"), F.sum("amount").alias("amount")))
