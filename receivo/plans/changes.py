"""Change jobs: intake, status changes, toggles, patches, deletes, billing and
settlement.  Each returns the rows the change produces; the ``apply_*``
functions return whole new tables to write as a snapshot."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo import schemas
from receivo.operators import intake, links, maintenance
from receivo.operators.ids import assign_ids, high_water
from receivo.plans import defaults as D
from receivo.sources import customer_csv
from receivo.sources import requests as R
from receivo.session import stored
from receivo.sources.ledger import Ledger, load_ledger, read_table


def _requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "api_requests")


def mark_overdue_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Payments with every pending charge past due flagged overdue."""
    return maintenance.mark_overdue(read_table(spark, path, "payments"), as_of)


def settle_gateway_events_job(spark: SparkSession, path: str) -> DataFrame:
    """Payments after settling the received-payment webhook events."""
    return maintenance.settle_payments(read_table(spark, path, "payments"),
                                       read_table(spark, path, "gateway_events"))


def gateway_settlement_reconciliation_job(spark: SparkSession, path: str) -> DataFrame:
    """Per charge named by events: counts, span, status and issue."""
    return maintenance.settlement_reconciliation(read_table(spark, path, "payments"),
                                                 read_table(spark, path, "gateway_events"))


def valid_status_changes(api_requests: DataFrame, payments: DataFrame) -> DataFrame:
    changes = maintenance.status_change_requests(api_requests)
    return (changes.where(F.col("valid"))
            .join(payments.select("id"), "id", "left_semi"))


def payment_status_changes_job(spark: SparkSession, path: str) -> DataFrame:
    """Payments after the manual status changes of the request log."""
    payments = read_table(spark, path, "payments")
    return maintenance.apply_status_changes(
        payments, valid_status_changes(_requests(spark, path), payments))


def recurrence_toggles_job(spark: SparkSession, path: str) -> DataFrame:
    """Plans after the pause/resume toggles of the request log."""
    toggles = (R.route_requests(_requests(spark, path), R.TOGGLE_RECURRENCE)
               .where(F.col("target_id").isNotNull()).select(F.col("target_id").alias("id")))
    return maintenance.toggle_recurrences(read_table(spark, path, "recurrences"), toggles)


def recurrence_deletion_job(spark: SparkSession, path: str) -> DataFrame:
    """Plans left after the plan deletes of the request log."""
    ids = R.target_ids(_requests(spark, path), R.DELETE_RECURRENCE)
    return maintenance.delete_recurrences(read_table(spark, path, "recurrences"), ids)


def customer_deletion_cascade_job(spark: SparkSession, path: str) -> DataFrame:
    """Rows removed by the customer deletes, per table."""
    ids = R.target_ids(_requests(spark, path), R.DELETE_CUSTOMER)
    return maintenance.delete_customers(load_ledger(spark, path), ids).removed


def payment_deletion_job(spark: SparkSession, path: str) -> DataFrame:
    """Rows removed by the charge deletes, per table."""
    ids = R.target_ids(_requests(spark, path), R.DELETE_PAYMENT)
    return maintenance.delete_payments(load_ledger(spark, path), ids).removed


def customer_patching_job(spark: SparkSession, path: str) -> DataFrame:
    """Customers after the patch requests of the log."""
    patches = maintenance.customer_patch_requests(_requests(spark, path))
    return maintenance.patch_customers(read_table(spark, path, "customers"), patches)


def daily_recurring_billing_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                                now: dt.datetime = D.BILLING_TIME) -> DataFrame:
    """New charges of the daily plan billing run."""
    return maintenance.recurring_charges(read_table(spark, path, "recurrences"),
                                         read_table(spark, path, "payments"), as_of, now)


def recurring_billing_backfill_job(spark: SparkSession, path: str,
                                   start: dt.date = dt.date(2025, 6, 1),
                                   end: dt.date = dt.date(2025, 7, 15)) -> DataFrame:
    """New charges of the daily billing replayed over a range of days."""
    return maintenance.recurring_backfill(read_table(spark, path, "recurrences"),
                                          read_table(spark, path, "payments"), start, end)


def assign_ids_job(spark: SparkSession, path: str) -> DataFrame:
    """New customer ids for the customer create requests of the log."""
    new = (_requests(spark, path).where(F.col("route") == R.CREATE_CUSTOMER)
           .select("seq").distinct())
    high = high_water(read_table(spark, path, "customers"))
    return assign_ids(new, ["seq"], high).select("seq", "id")


@dataclass(frozen=True)
class IntakeResult:
    """New tables after an intake batch, the accepted rows and the rejects."""

    ledger: Ledger
    accepted: DataFrame
    rejected: DataFrame


def _new_links(ledger: Ledger, charges: DataFrame, base_url: str,
               secret: str | None) -> DataFrame:
    """Three-day links for new charges (payment_id, issued_at)."""
    issued = links.issue_links(ledger.pix_links, charges, None, base_url, secret)
    return links.upsert_links(ledger.pix_links, issued)


def apply_customer_onboarding(ledger: Ledger, api_requests: DataFrame,
                              base_url: str = D.BASE_URL,
                              secret: str | None = None) -> IntakeResult:
    """Valid customer requests become customers, with a first pending charge
    and link when amount and due date are both given."""
    reqs = R.route_requests(api_requests, R.CREATE_CUSTOMER)
    accepted = intake.onboard_customers(reqs, high_water(ledger.customers),
                                        high_water(ledger.payments))
    customers = ledger.customers.unionByName(accepted.select(
        F.col("customer_id").alias("id"), "name", "phone", "email", "document", "notes",
        F.col("received_at").alias("created_at")))
    charges = accepted.where(F.col("payment_id").isNotNull())
    payments = ledger.payments.unionByName(charges.select(
        F.col("payment_id").alias("id"), "customer_id", "amount", "due_date",
        F.lit("pending").alias("status"), "description",
        F.lit(None).cast("timestamp_ntz").alias("paid_at"),
        F.lit(None).cast("bigint").alias("recurrence_id"),
        F.col("received_at").alias("created_at")))
    new_links = _new_links(ledger, charges.select("payment_id",
                                                  F.col("received_at").alias("issued_at")),
                           base_url, secret)
    rejected = (intake.validate_customer_requests(reqs).where(F.col("error").isNotNull())
                .select("seq", "error"))
    return IntakeResult(ledger.with_tables(customers=customers, payments=payments,
                                           pix_links=new_links),
                        accepted.drop("received_at"), rejected)


def apply_daily_billing(ledger: Ledger, as_of: dt.date, now: dt.datetime,
                        base_url: str = D.BASE_URL, secret: str | None = None) -> Ledger:
    """The ledger after the daily plan billing, with a three-day link for each new charge.

    Running it again on the result adds nothing.
    """
    new = stored(maintenance.recurring_charges(ledger.recurrences, ledger.payments, as_of, now),
                 "billed")
    issued = _new_links(ledger, new.select("payment_id", F.col("created_at").alias("issued_at")),
                        base_url, secret)
    payments = ledger.payments.unionByName(maintenance.as_payment_rows(new))
    return ledger.with_tables(payments=payments, pix_links=issued)


def apply_status_requests(ledger: Ledger, api_requests: DataFrame) -> IntakeResult:
    """Payments after the manual status changes; rejects are (seq, id, error)."""
    changes = maintenance.status_change_requests(api_requests)
    known = ledger.payments.select("id", F.lit(True).alias("_known"))
    checked = changes.join(known, "id", "left").withColumn(
        "error", F.when(~F.col("valid"), "invalid status")
        .when(F.col("_known").isNull(), "unknown charge"))
    accepted = checked.where(F.col("error").isNull()).select("seq", "id", "new_status", "received_at")
    payments = maintenance.apply_status_changes(ledger.payments, accepted)
    return IntakeResult(ledger.with_tables(payments=payments), accepted,
                        checked.where(F.col("error").isNotNull()).select("seq", "id", "error"))


def apply_recurrence_deletion(ledger: Ledger, api_requests: DataFrame) -> maintenance.Deletion:
    """The ledger without the deleted plans, the removed ids and the unknown ones."""
    return maintenance.remove_recurrences(
        ledger, R.target_ids(api_requests, R.DELETE_RECURRENCE))


def customer_onboarding_job(spark: SparkSession, path: str) -> DataFrame:
    """Accepted customer create requests with their new ids and first charge."""
    return apply_customer_onboarding(load_ledger(spark, path), _requests(spark, path)).accepted


def apply_payment_intake(ledger: Ledger, api_requests: DataFrame,
                         base_url: str = D.BASE_URL, secret: str | None = None) -> IntakeResult:
    reqs = R.route_requests(api_requests, R.CREATE_PAYMENT)
    accepted, rejected = intake.append_payment_requests(reqs, ledger.customers,
                                                        high_water(ledger.payments))
    payments = ledger.payments.unionByName(accepted.select(
        F.col("payment_id").alias("id"), "customer_id", "amount", "due_date", "status",
        "description", F.lit(None).cast("timestamp_ntz").alias("paid_at"),
        F.lit(None).cast("bigint").alias("recurrence_id"), "created_at"))
    new_links = _new_links(ledger, accepted.select("payment_id",
                                                   F.col("created_at").alias("issued_at")),
                           base_url, secret)
    return IntakeResult(ledger.with_tables(payments=payments, pix_links=new_links),
                        accepted, rejected)


def payment_intake_job(spark: SparkSession, path: str) -> DataFrame:
    """Accepted charge create requests with their new ids."""
    return apply_payment_intake(load_ledger(spark, path), _requests(spark, path)).accepted


def apply_recurrence_intake(ledger: Ledger, api_requests: DataFrame,
                            base_url: str = D.BASE_URL,
                            secret: str | None = None) -> IntakeResult:
    reqs = R.route_requests(api_requests, R.CREATE_RECURRENCE)
    accepted, rejected = intake.add_recurrence_requests(
        reqs, ledger.customers, high_water(ledger.recurrences), high_water(ledger.payments))
    recurrences = ledger.recurrences.unionByName(accepted.select(
        F.col("recurrence_id").alias("id"), "customer_id", "amount", "description",
        "day_of_month", F.lit(True).alias("active"), F.col("received_at").alias("created_at")))
    payments = ledger.payments.unionByName(accepted.select(
        F.col("payment_id").alias("id"), "customer_id", "amount",
        F.col("first_due_date").alias("due_date"), F.lit("pending").alias("status"),
        F.col("charge_description").alias("description"),
        F.lit(None).cast("timestamp_ntz").alias("paid_at"),
        F.col("recurrence_id").cast("bigint"), F.col("received_at").alias("created_at")))
    new_links = _new_links(ledger, accepted.select("payment_id",
                                                   F.col("received_at").alias("issued_at")),
                           base_url, secret)
    return IntakeResult(ledger.with_tables(recurrences=recurrences, payments=payments,
                                           pix_links=new_links),
                        accepted.drop("charge_description", "received_at"), rejected)


def recurrence_intake_job(spark: SparkSession, path: str) -> DataFrame:
    """Accepted plan create requests with their first charge."""
    return apply_recurrence_intake(load_ledger(spark, path), _requests(spark, path)).accepted


def apply_import_requests(ledger: Ledger, api_requests: DataFrame) -> IntakeResult:
    reqs = R.route_requests(api_requests, R.IMPORT_CUSTOMERS)
    accepted, errors = intake.import_rows(reqs, high_water(ledger.customers))
    customers = ledger.customers.unionByName(accepted.select(*schemas.CUSTOMER_COLUMNS))
    return IntakeResult(ledger.with_tables(customers=customers), accepted, errors)


def import_request_rows_job(spark: SparkSession, path: str) -> DataFrame:
    """Accepted rows of the bulk import requests with their new ids."""
    return apply_import_requests(load_ledger(spark, path), _requests(spark, path)).accepted


def import_reports(result: IntakeResult) -> DataFrame:
    """Per import request: created count and numbered errors."""
    created = result.accepted.groupBy("seq").agg(F.count(F.lit(1)).alias("created"))
    errors = result.rejected.groupBy("seq").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "error"))).alias("_e"))
    return (created.join(errors, "seq", "full")
            .select("seq", F.coalesce("created", F.lit(0)).alias("created"),
                    F.coalesce(F.transform("_e", lambda e: e["error"]),
                               F.array().cast("array<string>")).alias("errors")))


def apply_customer_files(ledger: Ledger, files: DataFrame,
                         now: dt.datetime = D.SNAPSHOT_TIME) -> IntakeResult:
    accepted, rejected = customer_csv.import_customer_files(
        files, high_water(ledger.customers), now)
    customers = ledger.customers.unionByName(
        accepted.select(*[c for c in schemas.CUSTOMER_COLUMNS if c != "notes"],
                        F.lit(None).cast("string").alias("notes"))
        .select(*schemas.CUSTOMER_COLUMNS))
    return IntakeResult(ledger.with_tables(customers=customers), accepted, rejected)


def customer_csv_import_job(spark: SparkSession, path: str,
                            now: dt.datetime = D.SNAPSHOT_TIME) -> DataFrame:
    """Accepted customers of the uploaded spreadsheets with their new ids."""
    return apply_customer_files(load_ledger(spark, path),
                                read_table(spark, path, "customer_files"), now).accepted
