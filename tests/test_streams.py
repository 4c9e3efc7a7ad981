"""Streaming jobs on hand-built micro-batches."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from receivo.operators.reports import portfolio_summary
from receivo.streaming import portfolio, settlement, versions
from receivo.streaming.reminders import STATE_PARTITIONS, start_reminder_dedup_stream
from tests.helpers import frame, small_ledger

TS = dt.datetime


def _batch(spark, base, folder, index, rows):
    staging = os.path.join(base, f"staging{index}")
    frame(spark, "message_logs", rows).coalesce(1).write.parquet(staging)
    # The file source takes files in modification-time order.
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"{index:03d}.parquet")
            os.rename(os.path.join(staging, name), target)
            os.utime(target, (1e9 + index, 1e9 + index))


def test_one_reminder_per_charge_type_and_day(spark):
    base = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(base, "source")
    os.makedirs(source)
    _batch(spark, base, source, 1, [
        (1, 1, "overdue", "sent", None, TS(2024, 3, 10, 10)),
        (2, 2, "overdue", "sent", None, TS(2024, 3, 10, 23)),
        (3, 2, "overdue", "sent", None, TS(2024, 3, 10, 23, 30))])
    _batch(spark, base, source, 2, [
        (4, 3, "overdue", "sent", None, TS(2024, 3, 8, 9)),     # two days behind
        (5, 2, "overdue", "sent", None, TS(2024, 3, 11, 0))])   # the next day
    _batch(spark, base, source, 3, [
        (6, 5, "overdue", "sent", None, TS(2024, 3, 9, 9)),     # two days behind
        (7, 4, "overdue", "sent", None, TS(2024, 3, 5, 9)),     # six days behind: stale
        (8, 2, "overdue", "sent", None, TS(2024, 3, 11, 8))])   # repeat of a key
    query = start_reminder_dedup_stream(spark, source, os.path.join(base, "out"),
                                        os.path.join(base, "checkpoint"), available_now=True,
                                        files_per_trigger=1)
    query.awaitTermination()
    got = sorted((r.payment_id, r.type, r.day)
                 for r in spark.read.parquet(os.path.join(base, "out")).collect())
    assert got == [(1, "overdue", dt.date(2024, 3, 10)), (2, "overdue", dt.date(2024, 3, 10)),
                   (2, "overdue", dt.date(2024, 3, 11)), (3, "overdue", dt.date(2024, 3, 8)),
                   (5, "overdue", dt.date(2024, 3, 9))]


def test_dedup_state_does_not_grow_with_shuffle_partitions(spark, tmp_path):
    source, before = str(tmp_path / "source"), spark.conf.get("spark.sql.shuffle.partitions")
    frame(spark, "message_logs", [(1, 1, "overdue", "sent", None, TS(2024, 3, 10, 10))]).write.parquet(source)
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = start_reminder_dedup_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"),
                                            available_now=True)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {op["numShufflePartitions"] for p in query.recentProgress for op in p["stateOperators"]} == {STATE_PARTITIONS}
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def _settle(spark, table, batch_id, *receipts):
    updated = spark.createDataFrame(receipts, "payment_id long, _settled_at timestamp_ntz")
    settlement.settle_batch(table, updated, batch_id)


def test_a_batch_rewrites_only_the_months_it_settles(spark, tmp_path):
    payments = small_ledger(spark).payments
    table = settlement.payments_by_month(spark, str(tmp_path))
    version = versions.Version(spark, str(tmp_path), versions.START)
    version.write(table, payments)
    assert table.folders() == {}                 # not committed yet
    version.commit()
    start = table.folders()
    assert set(start) == {"2024-01", "2024-02", "2024-03", "2024-04"}
    paid_at = TS(2024, 3, 20)
    for batch in (0, 0, 1):                      # the first is repeated, the last names no charge
        _settle(spark, table, batch, (7 if batch == 0 else 99, paid_at))
    after = table.folders()
    assert {month for month in start if start[month] != after[month]} == {"2024-04"}
    rows = {r.id: r for r in table.read().collect()}
    assert len(rows) == 7 and (rows[7].status, rows[7].paid_at) == ("paid", paid_at) and rows[2].status == "pending"


def test_totals_by_differences_equal_a_full_scan(spark, tmp_path):
    payments, as_of, root = small_ledger(spark).payments, TS(2024, 3, 15).date(), str(tmp_path / "out")
    changes = [(1, "overdue"), (2, "paid"), (2, "cancelled"), (5, "paid"), (99, "paid"), (2, "pending"), (5, "paid")]
    # Made-up change requests, two to a file.
    for at in range(0, len(changes), 2):
        rows = [(at + i, "PATCH /payments/:id/status", id_, f'{{"status": "{status}"}}', TS(2024, 3, 15))
                for i, (id_, status) in enumerate(changes[at:at + 2])]
        frame(spark, "api_requests", rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        query = portfolio.start_live_summary_stream(spark, f"{tmp_path}/in", payments, root, f"{tmp_path}/checkpoint",
                                                    as_of, available_now=True, ids_per_part=2)
        query.awaitTermination()
        last = dict(changes[:at + 2])
        status = F.coalesce(*[F.when(F.col("id") == i, F.lit(s)) for i, s in last.items()], "status")
        expected = portfolio_summary(payments.withColumn("status", status), as_of)
        assert portfolio.current_summary(spark, root).collect() == expected.collect()
    charges = portfolio.charges_by_id(spark, root, 2)
    assert {part for part, folder in charges.folders().items() if part in ("0", "1", "2")} == {"0", "1", "2"}
    # A batch that is repeated after it was committed finds no difference.
    repeated = spark.createDataFrame([(5, "paid")], "id long, new_status string")
    portfolio.summary_batch(charges, repeated, 3, as_of)
    assert portfolio.current_summary(spark, root).collect() == expected.collect()


def test_status_changes_leave_the_stored_charges_alone_and_older_ones_do_not_count(spark, tmp_path):
    payments, as_of, root = small_ledger(spark).payments, TS(2024, 3, 15).date(), str(tmp_path / "out")
    folders = []
    # Made-up change requests; the second one arrives late.
    for seq, status in ((5, "paid"), (4, "cancelled"), (6, "overdue")):
        frame(spark, "api_requests", [(seq, "PATCH /payments/:id/status", 2, f'{{"status": "{status}"}}', TS(2024, 3, 15))]) \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        portfolio.start_live_summary_stream(spark, f"{tmp_path}/in", payments, root, f"{tmp_path}/checkpoint", as_of,
                                            available_now=True, ids_per_part=2).awaitTermination()
        folders.append(portfolio.charges_by_id(spark, root, 2).folders())
        last = "paid" if seq < 6 else status
        expected = portfolio_summary(payments.withColumn("status", F.when(F.col("id") == 2, last).otherwise(F.col("status"))), as_of)
        assert portfolio.current_summary(spark, root).collect() == expected.collect()
    assert folders[0] == folders[1] == folders[2]
