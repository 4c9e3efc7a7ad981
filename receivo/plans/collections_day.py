"""A whole collections day: one run from yesterday's ledger snapshot to today's.

The steps depend on each other, so each one starts from the tables that the one before has written.
All of them go into one new snapshot, which counts only once it is committed.  The snapshot records
its run; a run for a moment that is recorded already does nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo import schemas
from receivo.functions import predicates as P
from receivo.operators import dunning, maintenance
from receivo.operators.ids import high_water
from receivo.plans import defaults as D
from receivo.plans.collections import dunning_cycle
from receivo.session import new_scratch_dir, stored
from receivo.sources import gateway
from receivo.sources.ledger import Ledger, load_ledger, read_table
from receivo.sources.writers import SnapshotWriter, is_committed, read_snapshot

ACTIONS = "action string, table_name string, id long, customer_id long, amount decimal(18,2), due_date date"
RUNS = "ran_at timestamp_ntz, settled long, billed long, flagged long, reminders long"


@dataclass(frozen=True)
class DayRun:
    """The snapshot that a run left, and what it did: one row per action and charge."""

    folder: str
    actions: DataFrame


def past_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The runs that led to a snapshot; none for a ledger that no run has written."""
    if not is_committed(spark, folder):
        return spark.createDataFrame([], RUNS)
    return spark.read.schema(RUNS).parquet(f"{folder}/runs.parquet")


def _settlements(payments: DataFrame, events: DataFrame, now: dt.datetime) -> DataFrame:
    """Charges not yet paid that the gateway received money for by ``now``, with the latest receipt."""
    received = gateway.received_payments(events.where(F.col("received_at") <= P.moment(now)))
    unpaid = payments.where("status != 'paid'").select(F.col("id").alias("payment_id"))
    return (received.groupBy("payment_id").agg(F.max("received_at").alias("_settled_at"))
            .join(unpaid, "payment_id", "left_semi"))


def _new_deliveries(ledger: Ledger, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """Log rows for reminders delivered up to the end of ``as_of`` that are not in the log yet."""
    delivered = dunning.log_deliveries(
        ledger.message_logs, receipts.where(F.to_date("sent_at") <= F.lit(as_of)), ledger.payments,
        ledger.customers, ledger.pix_links)

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_mail", F.coalesce(F.startswith("message_body", F.lit("[EMAIL] ")), F.lit(False)))

    keys = ["payment_id", "type", "status", "sent_at", "_mail"]
    return keyed(delivered).join(keyed(ledger.message_logs).select(*keys), keys, "left_anti").select(*schemas.LOG_COLUMNS)


def run_day(spark: SparkSession, ledger: Ledger, runs: DataFrame, events: DataFrame, receipts: DataFrame,
            now: dt.datetime, out_dir: str, base_url: str = D.BASE_URL, company: str = D.COMPANY_NAME,
            secret: str | None = None) -> DayRun:
    """Settle, bill, flag, log deliveries, refresh links and pick reminders; write it all to ``out_dir``.

    The snapshot holds the five ledger tables, ``actions``, the ``outbox`` and ``runs``.  The actions
    are ``settled``, ``billed``, ``flagged`` and the types of reminders.  A charge billed in this run
    is named by its plan (table_name ``recurrences``), any other by its own id.
    """
    as_of = now.date()
    writer = SnapshotWriter(spark, out_dir)
    before = ledger.payments
    settlements = stored(_settlements(before, events, now), "settlements")
    billed = stored(maintenance.recurring_charges(ledger.recurrences, before, as_of, now, high_water(before)), "billed")
    payments = maintenance.mark_overdue(maintenance.apply_settlements(before, settlements), as_of)
    payments = writer.add("payments", payments.unionByName(maintenance.as_payment_rows(billed)))

    ledger = ledger.with_tables(payments=payments)
    logs = writer.add("message_logs", ledger.message_logs.unionByName(_new_deliveries(ledger, receipts, as_of)))
    cycle = dunning_cycle(ledger.with_tables(message_logs=logs), now, base_url=base_url, company=company, secret=secret)
    # New charges have no link yet, so they get theirs with the missing and expired ones.
    writer.add("pix_links", cycle.links)
    writer.add("outbox", cycle.outbox, ["day"])
    for name in ("customers", "recurrences"):
        writer.add(name, getattr(ledger, name))

    columns = ["id", "customer_id", "amount", "due_date"]
    named = settlements.withColumnRenamed("payment_id", "id")
    plans = billed.select("payment_id", F.col("recurrence_id").alias("plan_id"))
    reminders = cycle.reminders.join(plans, "payment_id", "left")
    is_new = F.col("plan_id").isNotNull()

    def did(action: str, table: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(action).alias("action"), F.lit(table).alias("table_name"), *columns)

    actions = writer.add("actions", did("settled", "payments", before.join(named, "id", "left_semi")).unionByName(
        did("billed", "recurrences", billed.withColumnRenamed("recurrence_id", "id"))).unionByName(
        did("flagged", "payments", before.where(P.lapsed(as_of)).join(named, "id", "left_anti"))).unionByName(
        reminders.select(F.col("type").alias("action"), F.when(is_new, "recurrences").otherwise("payments").alias("table_name"),
                         F.coalesce("plan_id", "payment_id").alias("id"), *columns[1:])))
    counts = actions.agg(*[F.count_if(F.col("action") == name).alias(name) for name in ("settled", "billed", "flagged")],
                         F.count_if(~F.col("action").isin("settled", "billed", "flagged")).alias("reminders"))
    writer.add("runs", runs.unionByName(counts.withColumn("ran_at", P.moment(now))))
    return DayRun(writer.commit(), actions)


def next_day(spark: SparkSession, folder: str, events: DataFrame, receipts: DataFrame, now: dt.datetime,
             out_dir: str, **settings: str) -> DayRun:
    """Run the day on the snapshot in ``folder``, unless it has already been run for ``now``."""
    runs = past_runs(spark, folder)
    if not runs.where(F.col("ran_at") == P.moment(now)).isEmpty():
        return DayRun(folder, spark.createDataFrame([], ACTIONS))
    ledger = read_snapshot(spark, folder)
    return run_day(spark, ledger, runs, events, receipts, now, out_dir, **settings)


def collections_day_job(spark: SparkSession, path: str, now: dt.datetime = D.DAY_END,
                        out_dir: str | None = None) -> DataFrame:
    """What a whole collections day does: one row per action and charge."""
    out_dir = out_dir or new_scratch_dir(spark, "collections-day")
    return run_day(spark, load_ledger(spark, path), past_runs(spark, path), read_table(spark, path, "gateway_events"),
                   read_table(spark, path, "delivery_receipts"), now, out_dir).actions
