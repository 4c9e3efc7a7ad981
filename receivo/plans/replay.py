"""Replay the change-request log against a snapshot.

Requests are routed to their jobs and applied as creates, then updates, then
deletes.  This gives the same final tables as applying them one by one in seq
order, because a request can only name rows that existed before the log (the
ids of rows created by the log are assigned here):

* creates are checked against the snapshot's customers; a create for a
  customer deleted in the same log is removed by that delete's cascade, as if
  it had been created before the delete;
* patches, status changes and toggles reach only rows of the snapshot, each
  reduced to one effect per row (highest seq, or parity of toggles);
* deletes cascade over the snapshot and the created rows alike.

The plan is flat: the log is parsed once, created rows get their ids in one
pass per kind of request (each kind above the ids of the one before), and
each final table is one expression over the snapshot and the created rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo import schemas
from receivo.functions import jsonfields as J
from receivo.operators import intake, links, maintenance
from receivo.operators.ids import high_water
from receivo.plans import defaults as D
from receivo.sources import requests as R
from receivo.sources.ledger import Ledger, load_ledger, read_table
from receivo.sources.writers import materialize



def _null_ts():
    return F.lit(None).cast("timestamp_ntz")


@dataclass(frozen=True)
class ReplayResult:
    ledger: Ledger
    outcomes: DataFrame   # route, requests, accepted, rejected


def _route(parsed: DataFrame, route: str) -> DataFrame:
    return parsed.where(F.col("route") == route)


def replay_log(ledger: Ledger, api_requests: DataFrame, base_url: str = D.BASE_URL,
               secret: str | None = None) -> ReplayResult:
    spark = ledger.payments.sparkSession
    once = (api_requests.dropDuplicates(["seq"])
            .withColumn("doc", J.parse(F.col("body"))))
    # The log is small next to the ledger; it is parsed and stored once.
    parsed = materialize({"requests": once.drop("doc")}, "replay-log")["requests"] \
        .withColumn("doc", J.parse(F.col("body")))
    customer_high = high_water(ledger.customers)
    payment_high = high_water(ledger.payments)
    plan_high = high_water(ledger.recurrences)

    onboarded = intake.onboard_customers(_route(parsed, R.CREATE_CUSTOMER), customer_high,
                                         payment_high)
    onboarded = materialize({"onboarded": onboarded}, "replay-onboarded")["onboarded"]
    customer_high = max(customer_high, high_water(onboarded, "customer_id"))
    payment_high = max(payment_high, high_water(onboarded, "payment_id"))
    imported, import_errors = intake.import_rows(_route(parsed, R.IMPORT_CUSTOMERS),
                                                 customer_high)
    charged, charge_rejects = intake.append_payment_requests(
        _route(parsed, R.CREATE_PAYMENT), ledger.customers, payment_high)
    charged = materialize({"charged": charged}, "replay-charged")["charged"]
    payment_high = max(payment_high, high_water(charged, "payment_id"))
    planned, plan_rejects = intake.add_recurrence_requests(
        _route(parsed, R.CREATE_RECURRENCE), ledger.customers, plan_high, payment_high)

    new_customers = onboarded.select(
        F.col("customer_id").alias("id"), "name", "phone", "email", "document", "notes",
        F.col("received_at").alias("created_at")).unionByName(
        imported.select(*schemas.CUSTOMER_COLUMNS))
    new_payments = (
        onboarded.where(F.col("payment_id").isNotNull()).select(
            F.col("payment_id").alias("id"), "customer_id", "amount", "due_date",
            F.lit("pending").alias("status"), "description", _null_ts().alias("paid_at"),
            F.lit(None).cast("bigint").alias("recurrence_id"),
            F.col("received_at").alias("created_at"))
        .unionByName(charged.select(
            F.col("payment_id").alias("id"), "customer_id", "amount", "due_date", "status",
            "description", _null_ts().alias("paid_at"),
            F.lit(None).cast("bigint").alias("recurrence_id"), "created_at"))
        .unionByName(planned.select(
            F.col("payment_id").alias("id"), "customer_id", "amount",
            F.col("first_due_date").alias("due_date"), F.lit("pending").alias("status"),
            F.col("charge_description").alias("description"), _null_ts().alias("paid_at"),
            F.col("recurrence_id").cast("bigint"), F.col("received_at").alias("created_at"))))
    new_plans = planned.select(
        F.col("recurrence_id").alias("id"), "customer_id", "amount", "description",
        "day_of_month", F.lit(True).alias("active"), F.col("received_at").alias("created_at"))
    created = materialize({"customers": new_customers, "payments": new_payments,
                           "recurrences": new_plans}, "replay-created")
    issued = links.issue_links(
        ledger.pix_links,
        created["payments"].select(F.col("id").alias("payment_id"),
                                   F.col("created_at").alias("issued_at")),
        None, base_url, secret)

    # Updates of snapshot rows.
    patches = maintenance.customer_patch_requests(api_requests)
    status = (maintenance.status_change_requests(api_requests).where(F.col("valid"))
              .join(ledger.payments.select("id"), "id", "left_semi"))
    toggles = (_route(parsed, R.TOGGLE_RECURRENCE).where(F.col("target_id").isNotNull())
               .select(F.col("target_id").alias("id")))
    customers = maintenance.patch_customers(ledger.customers, patches) \
        .unionByName(created["customers"])
    payments = maintenance.apply_status_changes(ledger.payments, status) \
        .unionByName(created["payments"])
    recurrences = maintenance.toggle_recurrences(ledger.recurrences, toggles) \
        .unionByName(created["recurrences"])
    pix_links = links.upsert_links(ledger.pix_links, issued)

    # Deletes with their cascades.
    updated = Ledger(customers=customers, payments=payments,
                     recurrences=maintenance.delete_recurrences(
                         recurrences, R.target_ids(api_requests, R.DELETE_RECURRENCE)),
                     pix_links=pix_links, message_logs=ledger.message_logs)
    after_payments = maintenance.delete_payments(
        updated, R.target_ids(api_requests, R.DELETE_PAYMENT)).ledger
    final = maintenance.delete_customers(
        after_payments, R.target_ids(api_requests, R.DELETE_CUSTOMER)).ledger

    outcomes = _outcomes(parsed, ledger, onboarded, imported, charged, planned)
    return ReplayResult(final, outcomes)


def _outcomes(parsed: DataFrame, ledger: Ledger, onboarded: DataFrame, imported: DataFrame,
              charged: DataFrame, planned: DataFrame) -> DataFrame:
    """Per route: requests (once per seq), accepted and rejected.

    A request for a row that an earlier one deleted, directly or with its customer, is rejected.
    """
    def deleted(route: str, key: str, at: str) -> DataFrame:
        return _route(parsed, route).groupBy(F.col("target_id").alias(key)).agg(F.min("seq").alias(at))

    def lives(table: DataFrame, route: str) -> DataFrame:
        return (table.select("id", "customer_id").join(deleted(route, "id", "_at"), "id", "left")
                .join(customers_gone, "customer_id", "left")
                .select("id", F.least("_at", "_customer_at").alias("gone_at")))

    customers_gone = deleted(R.DELETE_CUSTOMER, "customer_id", "_customer_at")
    customers = ledger.customers.select("id").join(deleted(R.DELETE_CUSTOMER, "id", "gone_at"), "id", "left")
    payments = lives(ledger.payments, R.DELETE_PAYMENT)
    plans = lives(ledger.recurrences, R.DELETE_RECURRENCE)
    totals = parsed.groupBy("route").agg(F.count(F.lit(1)).alias("requests"))

    def accepted_seqs(route: str, rows: DataFrame) -> DataFrame:
        return rows.select("seq").distinct().withColumn("route", F.lit(route))

    def in_time(rows: DataFrame, route: str, table: DataFrame) -> DataFrame:
        return (rows.join(table, "id").where(F.col("gone_at").isNull() | (F.col("seq") <= F.col("gone_at")))
                .select("seq", F.lit(route).alias("route")))

    def known_targets(route: str, table: DataFrame) -> DataFrame:
        return in_time(_route(parsed, route).select("seq", F.col("target_id").alias("id")), route, table)

    def for_customers(route: str, rows: DataFrame) -> DataFrame:
        return in_time(rows.select("seq", F.col("customer_id").alias("id")), route, customers)

    valid_status = in_time(maintenance.status_change_requests(parsed.drop("doc")).where(F.col("valid"))
                           .select("seq", "id"), R.CHANGE_STATUS, payments)
    accepted = (accepted_seqs(R.CREATE_CUSTOMER, onboarded)
                .unionByName(accepted_seqs(R.IMPORT_CUSTOMERS, imported))
                .unionByName(for_customers(R.CREATE_PAYMENT, charged))
                .unionByName(for_customers(R.CREATE_RECURRENCE, planned))
                .unionByName(known_targets(R.PATCH_CUSTOMER, customers))
                .unionByName(valid_status)
                .unionByName(known_targets(R.TOGGLE_RECURRENCE, plans))
                .unionByName(known_targets(R.DELETE_RECURRENCE, plans))
                .unionByName(known_targets(R.DELETE_PAYMENT, payments))
                .unionByName(known_targets(R.DELETE_CUSTOMER, customers))
                .groupBy("route").agg(F.count(F.lit(1)).alias("accepted")))
    return (totals.join(accepted, "route", "left")
            .select("route", "requests", F.coalesce("accepted", F.lit(0)).alias("accepted"),
                    (F.col("requests") - F.coalesce("accepted", F.lit(0))).alias("rejected")))


def request_log_replay_job(spark: SparkSession, path: str) -> DataFrame:
    """Per route: requests, accepted and rejected, plus the new table sizes."""
    result = replay_log(load_ledger(spark, path), read_table(spark, path, "api_requests"))
    out = result.outcomes
    for t in ("customers", "payments", "recurrences", "pix_links", "message_logs"):
        out = out.unionByName(
            getattr(result.ledger, t).agg(F.count(F.lit(1)).alias("requests"))
            .select(F.lit(f"table {t}").alias("route"), "requests",
                    F.col("requests").alias("accepted"),
                    F.lit(0).cast("bigint").alias("rejected")))
    return out
