"""What happened to charges over time: monthly accounts, status changes, reminders that worked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivo.functions import predicates as P
from receivo.sources import gateway


def monthly_statement(customers: DataFrame, payments: DataFrame, links: DataFrame) -> DataFrame:
    """Per customer and due month: the charges with their links, the sums and the open balance so far.

    A large customer is spread over its months, so no row or task holds its whole history.
    """
    urls = links.groupBy("payment_id").agg(F.collect_list("url").alias("_urls"))
    per_link = F.transform(
        F.coalesce("_urls", F.array(F.lit(None).cast("string"))),
        lambda url: F.struct("due_date", "id", url.alias("pix_url"), "amount", "status",
                             "description", "paid_at"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0)).cast("decimal(28,2)")

    status = F.col("status")
    months = (payments.join(urls, F.col("id") == F.col("payment_id"), "left")
              .groupBy("customer_id", F.date_format("due_date", "yyyy-MM").alias("month"))
              .agg(F.array_sort(F.flatten(F.collect_list(per_link))).alias("_items"),
                   total(status != "cancelled").alias("billed"),
                   total(status == "paid").alias("received"),
                   total(status.isin("pending", "overdue")).alias("open")))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    charges = F.transform("_items", lambda c: F.struct(*[
        c[name].alias(name) for name in ("id", "amount", "due_date", "status", "description",
                                         "paid_at", "pix_url")]))
    named = customers.select(F.col("id").alias("customer_id"), "name")
    return (months.withColumn("balance", F.sum("open").over(so_far).cast("decimal(28,2)"))
            .join(named, "customer_id")
            .select("customer_id", "month", "name", charges.alias("charges"), "billed",
                    "received", "open", "balance"))


def status_history(payments: DataFrame, events: DataFrame, changes: DataFrame,
                   since: dt.datetime) -> DataFrame:
    """One row per charge and unbroken stretch of one status, from the snapshot time ``since`` on.

    ``changes`` are valid manual changes (seq, id, new_status, received_at).  Of several changes
    at one moment the last counts, where gateway events come before manual changes.
    """
    settled = gateway.received_payments(events).select(
        "payment_id", F.lit("paid").alias("status"), "received_at", F.lit(None).cast("bigint").alias("seq"))
    manual = changes.select(F.col("id").alias("payment_id"), F.col("new_status").alias("status"),
                            "received_at", "seq")
    order = F.struct(F.col("seq").isNotNull(), F.col("seq"))
    later = (settled.unionByName(manual).where(F.col("received_at") > P.moment(since))
             .groupBy("payment_id", F.col("received_at").alias("valid_from"))
             .agg(F.max_by("status", order).alias("status"))
             .join(payments.select(F.col("id").alias("payment_id")), "payment_id", "left_semi"))
    first = payments.select(F.col("id").alias("payment_id"), P.moment(since).alias("valid_from"), "status")
    in_time = Window.partitionBy("payment_id").orderBy("valid_from")
    return (first.unionByName(later)
            .withColumn("_before", F.lag("status").over(in_time))
            .where(F.col("_before").isNull() | (F.col("_before") != F.col("status")))
            .select("payment_id", "status", "valid_from",
                    F.lead("valid_from").over(in_time).alias("valid_to")))


def reminder_response(logs: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month and reminder type: reminders, charges, and those that were followed by payment.

    A reminder is one charge, type and day, sent at its earliest log row.  A paid charge credits
    the last reminder before its payment.
    """
    charges = payments.select(F.col("id").alias("payment_id"), "amount",
                              F.when(F.col("status") == "paid", F.col("paid_at")).alias("paid_at"))
    reminders = (logs.where(F.col("sent_at").isNotNull())
                 .groupBy("payment_id", "type", F.to_date("sent_at").alias("day"))
                 .agg(F.min("sent_at").alias("sent_at")).join(charges, "payment_id"))
    before = F.coalesce(F.col("sent_at") <= F.col("paid_at"), F.lit(False))
    last_first = Window.partitionBy("payment_id").orderBy(
        F.col("_before").desc(), F.col("sent_at").desc(), "type")
    credited = F.col("_before") & (F.col("_rank") == 1)
    return (reminders.withColumn("_before", before)
            .withColumn("_rank", F.row_number().over(last_first))
            .groupBy(F.date_format("day", "yyyy-MM").alias("month"), "type")
            .agg(F.count(F.lit(1)).alias("reminders"), F.count_distinct("payment_id").alias("charges"),
                 F.count_if(credited).alias("paid"),
                 F.sum(F.when(credited, F.col("amount")).otherwise(0)).cast("decimal(28,2)").alias("paid_amount"),
                 F.avg(F.when(credited, F.date_diff(F.to_date("paid_at"), "day"))).alias("avg_days")))
