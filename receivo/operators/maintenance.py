"""Table maintenance: flag, settle, change, toggle, patch, delete and bill.

Each job maps (snapshot, changes) to a new snapshot.  A batch of changes is
first reduced to one row per target key (last change wins, parity of
toggles, latest receipt), then joined to the table once, so the cost is one
shuffle of the table no matter how many changes a key received.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo import schemas
from receivo.functions import jsonfields as J
from receivo.functions import predicates as P
from receivo.operators.ids import assign_ids, high_water
from receivo.sources import gateway
from receivo.sources import requests as R
from receivo.sources.ledger import Ledger

RECURRING_DESCRIPTION = "Cobrança recorrente"


def mark_overdue(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Every pending charge due before ``as_of`` becomes overdue (idempotent)."""
    status = F.when(P.lapsed(as_of), F.lit("overdue")).otherwise(F.col("status"))
    return payments.withColumn("status", status).select(*schemas.PAYMENT_COLUMNS)


def count_lapsed(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: how many charges the overdue flagging changes."""
    return payments.agg(P.count_if(P.lapsed(as_of)).alias("flagged"))


def settle_payments(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Mark charges named by received-payment events paid at the latest receipt.

    Settlement is unconditional (cancelled charges and any amount), unknown
    ids are ignored, and replaying the same events gives the same table.
    """
    latest = (gateway.received_payments(events)
              .groupBy("payment_id").agg(F.max("received_at").alias("_settled_at")))
    return apply_settlements(payments, latest)


def apply_settlements(payments: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply (payment_id, _settled_at) rows to payments."""
    joined = payments.join(latest.withColumnRenamed("payment_id", "id"), "id", "left")
    hit = F.col("_settled_at").isNotNull()
    return (joined
            .withColumn("status", F.when(hit, F.lit("paid")).otherwise(F.col("status")))
            .withColumn("paid_at", F.when(hit, F.col("_settled_at")).otherwise(F.col("paid_at")))
            .select(*schemas.PAYMENT_COLUMNS))


def settlement_reconciliation(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Per charge id named by received-payment events: what settlement would do."""
    per = (gateway.received_payments(events)
           .groupBy("payment_id")
           .agg(F.count(F.lit(1)).alias("events"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
                F.collect_set("value").alias("_values")))
    charges = payments.select(F.col("id").alias("payment_id"),
                              F.col("status").alias("status_before"), "amount")
    joined = per.join(charges, "payment_id", "left")
    mismatch = F.exists(F.col("_values"), lambda v: v != F.col("amount"))
    issue = (F.when(F.col("status_before").isNull(), "unknown_charge")
             .when(F.col("status_before") == "cancelled", "cancelled_paid")
             .when(F.col("status_before") == "paid", "already_paid")
             .when(mismatch, "amount_mismatch")
             .when(F.col("events") > 1, "repeated")
             .otherwise("ok"))
    return joined.select("payment_id", "events", "first_received_at", "last_received_at",
                         "status_before", "amount", issue.alias("issue"))


def status_change_requests(api_requests: DataFrame) -> DataFrame:
    """Status-change requests with ``valid`` = an exact known status."""
    reqs = R.route_requests(api_requests, R.CHANGE_STATUS)
    status = J.string_value(F.col("doc"), "status")
    return reqs.select("seq", F.col("target_id").alias("id"), "received_at",
                       status.alias("new_status"),
                       F.coalesce(status.isin(*P.STATUSES), F.lit(False)).alias("valid"))


def apply_status_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply (seq, id, new_status, received_at) changes: per charge the highest
    seq wins; paid_at is the change time when paid, else NULL."""
    last = (changes.groupBy("id")
            .agg(F.max_by(F.struct("new_status", "received_at"), F.col("seq")).alias("_c")))
    joined = payments.join(last, "id", "left")
    hit = F.col("_c").isNotNull()
    new_paid_at = F.when(F.col("_c.new_status") == "paid", F.col("_c.received_at"))
    return (joined
            .withColumn("status", F.when(hit, F.col("_c.new_status")).otherwise(F.col("status")))
            .withColumn("paid_at", F.when(hit, new_paid_at).otherwise(F.col("paid_at")))
            .select(*schemas.PAYMENT_COLUMNS))


def toggle_recurrences(recurrences: DataFrame, toggles: DataFrame) -> DataFrame:
    """Flip ``active`` once per toggle request (``toggles`` has one row per
    request with the plan ``id``); an even count cancels out."""
    parity = toggles.groupBy("id").agg((F.count(F.lit(1)) % 2 == 1).alias("_flip"))
    joined = recurrences.join(parity, "id", "left")
    flip = F.coalesce(F.col("_flip"), F.lit(False))
    return (joined.withColumn("active", F.when(flip, ~F.col("active")).otherwise(F.col("active")))
            .select(*schemas.RECURRENCE_COLUMNS))


def delete_recurrences(recurrences: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove plans; their charges keep the now dangling recurrence_id."""
    return recurrences.join(ids.select("id"), "id", "left_anti")


@dataclass(frozen=True)
class Deletion:
    """New tables after a cascading delete, and the removed (table_name, id) rows."""

    ledger: Ledger
    removed: DataFrame
    unknown: DataFrame


def _removed(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), F.col("id"))


def remove_recurrences(ledger: Ledger, ids: DataFrame) -> Deletion:
    """Remove plans from the ledger and report the ids that name none."""
    doomed = ledger.recurrences.select("id").join(ids.select("id").distinct(), "id", "left_semi")
    unknown = ids.select("id").distinct().join(ledger.recurrences.select("id"), "id", "left_anti")
    left = delete_recurrences(ledger.recurrences, ids)
    return Deletion(ledger.with_tables(recurrences=left), _removed("recurrences", doomed), unknown)


def delete_payments(ledger: Ledger, ids: DataFrame) -> Deletion:
    """Remove charges with their message logs and payment links."""
    doomed = ledger.payments.select("id").join(ids.select("id").distinct(), "id", "left_semi")
    by_payment = doomed.select(F.col("id").alias("payment_id"))
    logs_gone = ledger.message_logs.join(by_payment, "payment_id", "left_semi")
    links_gone = ledger.pix_links.join(by_payment, "payment_id", "left_semi")
    new = ledger.with_tables(
        payments=ledger.payments.join(doomed, "id", "left_anti"),
        message_logs=ledger.message_logs.join(by_payment, "payment_id", "left_anti"),
        pix_links=ledger.pix_links.join(by_payment, "payment_id", "left_anti"))
    removed = (_removed("payments", doomed).unionByName(_removed("message_logs", logs_gone))
               .unionByName(_removed("pix_links", links_gone)))
    unknown = ids.select("id").distinct().join(ledger.payments.select("id"), "id", "left_anti")
    return Deletion(new, removed, unknown)


def delete_customers(ledger: Ledger, ids: DataFrame) -> Deletion:
    """Remove customers with their plans, charges, and those charges' logs and links.

    Rows that were orphans before stay; nothing else is touched.
    """
    doomed = ledger.customers.select("id").join(ids.select("id").distinct(), "id", "left_semi")
    by_customer = doomed.select(F.col("id").alias("customer_id"))
    plans_gone = ledger.recurrences.join(by_customer, "customer_id", "left_semi")
    charges_gone = ledger.payments.join(by_customer, "customer_id", "left_semi").select("id")
    by_payment = charges_gone.select(F.col("id").alias("payment_id"))
    logs_gone = ledger.message_logs.join(by_payment, "payment_id", "left_semi")
    links_gone = ledger.pix_links.join(by_payment, "payment_id", "left_semi")
    new = ledger.with_tables(
        customers=ledger.customers.join(doomed, "id", "left_anti"),
        recurrences=ledger.recurrences.join(by_customer, "customer_id", "left_anti"),
        payments=ledger.payments.join(by_customer, "customer_id", "left_anti"),
        message_logs=ledger.message_logs.join(by_payment, "payment_id", "left_anti"),
        pix_links=ledger.pix_links.join(by_payment, "payment_id", "left_anti"))
    removed = (_removed("customers", doomed)
               .unionByName(_removed("recurrences", plans_gone))
               .unionByName(_removed("payments", charges_gone))
               .unionByName(_removed("message_logs", logs_gone))
               .unionByName(_removed("pix_links", links_gone)))
    unknown = ids.select("id").distinct().join(ledger.customers.select("id"), "id", "left_anti")
    return Deletion(new, removed, unknown)


PATCHABLE = ("name", "phone", "email", "document", "notes")


def customer_patch_requests(api_requests: DataFrame) -> DataFrame:
    """(seq, id, name, phone, email, document, notes): a field is set only when
    the body holds it as a non-empty string."""
    reqs = R.route_requests(api_requests, R.PATCH_CUSTOMER)
    fields = [F.when(J.string_value(F.col("doc"), f) != "", J.string_value(F.col("doc"), f))
              .alias(f) for f in PATCHABLE]
    return reqs.select("seq", F.col("target_id").alias("id"), *fields)


def patch_customers(customers: DataFrame, patches: DataFrame) -> DataFrame:
    """Per field, the value of the highest seq that sets it replaces the stored one."""
    last = patches.groupBy("id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}")
        for f in PATCHABLE])
    joined = customers.join(last, "id", "left")
    return joined.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c)
                           if c in PATCHABLE else F.col(c) for c in schemas.CUSTOMER_COLUMNS])


def billing_due_date(as_of: Column, day_of_month: Column) -> Column:
    """Due date of a plan's next charge: this month when day(as_of) <= day,
    otherwise next month."""
    month_start = F.add_months(F.trunc(as_of, "MM"),
                               F.when(F.dayofmonth(as_of) > day_of_month, 1).otherwise(0))
    return F.date_add(month_start, day_of_month - 1)


def _already_billed(payments: DataFrame) -> DataFrame:
    return (payments.where(F.col("recurrence_id").isNotNull())
            .select(F.col("recurrence_id"), F.trunc("due_date", "MM").alias("_month"))
            .distinct())


def recurring_charges(recurrences: DataFrame, payments: DataFrame, as_of: dt.date,
                      now: dt.datetime, payment_high: int | None = None) -> DataFrame:
    """The daily billing run: one new pending charge per active plan that has
    no charge (any status) in its target month.  Running it again on the
    result adds nothing."""
    due = billing_due_date(F.lit(as_of), F.col("day_of_month"))
    plans = (recurrences.where(F.col("active"))
             .select(F.col("id").alias("recurrence_id"), "customer_id", "amount",
                     "description", due.alias("due_date"))
             .withColumn("_month", F.trunc("due_date", "MM")))
    fresh = plans.join(_already_billed(payments), ["recurrence_id", "_month"], "left_anti")
    high = high_water(payments) if payment_high is None else payment_high
    described = F.coalesce(F.when(F.col("description") != "", F.col("description")),
                           F.lit(RECURRING_DESCRIPTION))
    return (assign_ids(fresh, ["recurrence_id"], high, "payment_id")
            .select("recurrence_id", "payment_id", "customer_id", "amount", "due_date",
                    described.alias("description"), F.lit("pending").alias("status"),
                    P.moment(now).alias("created_at")))


def as_payment_rows(new_charges: DataFrame) -> DataFrame:
    """New charges in the payments schema."""
    return new_charges.select(
        F.col("payment_id").alias("id"), "customer_id", "amount", "due_date", "status",
        "description", F.lit(None).cast("timestamp_ntz").alias("paid_at"),
        F.col("recurrence_id").cast("bigint"), "created_at")


def recurring_backfill(recurrences: DataFrame, payments: DataFrame, start: dt.date,
                       end: dt.date) -> DataFrame:
    """Replay the daily billing for each day of [start, end] in order.

    A plan's target month only moves forward with the day, and each new charge
    blocks its own month, so the replay is: for every target month a plan
    reaches in the range, bill it on the first day that reaches it unless the
    plan already had a charge in that month.
    """
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("_day")
    plans = (recurrences.where(F.col("active"))
             .select(F.col("id").alias("recurrence_id"), "customer_id", "amount",
                     "day_of_month", days))
    targets = (plans.withColumn("due_date", billing_due_date(F.col("_day"), F.col("day_of_month")))
               .groupBy("recurrence_id", "customer_id", "amount", "due_date")
               .agg(F.min("_day").alias("created_on"))
               .withColumn("_month", F.trunc("due_date", "MM")))
    fresh = targets.join(_already_billed(payments), ["recurrence_id", "_month"], "left_anti")
    return fresh.select("recurrence_id", "due_date", "created_on", "customer_id", "amount")
