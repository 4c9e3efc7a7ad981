"""A whole collections day: its actions, its snapshot, and what further runs do."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from receivo.plans import collections_day
from receivo.plans.collections_sql import COLLECTIONS_DAY
from receivo.sources.ledger import read_table
from receivo.sources.writers import read_snapshot
from tests.helpers import TS, D, frame, payment, small_ledger
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_actions_match_sql_and_do_not_repeat(spark, data_dir, folder, tmp_path):
    path, out, now = os.path.join(data_dir, folder), f"{tmp_path}/first", dt.datetime(2025, 7, 1, 23)
    assert assert_same(collections_day.collections_day_job(spark, path, now, out), duck(path), COLLECTIONS_DAY) > 100

    events, receipts = read_table(spark, path, "gateway_events"), read_table(spark, path, "delivery_receipts")
    again = collections_day.next_day(spark, out, events, receipts, now, f"{tmp_path}/again")
    assert again.folder == out and again.actions.isEmpty()
    # Half an hour later the same events and receipts bring nothing new; unsent reminders are still due.
    later = collections_day.next_day(spark, out, events, receipts, now + dt.timedelta(minutes=30), f"{tmp_path}/later")
    assert later.actions.where(F.col("action").isin("billed", "flagged")).isEmpty()
    counts = [read_snapshot(spark, folder).message_logs.count() for folder in (out, later.folder)]
    assert counts[0] == counts[1] and collections_day.past_runs(spark, later.folder).count() == 2


def test_steps_build_on_each_other(spark, tmp_path):
    now = TS(2024, 3, 15, 20)
    ledger = small_ledger(spark)
    ledger = ledger.with_tables(recurrences=frame(spark, "recurrences", [
        (1, 1, payment(1, 1, "80.00", now, "")[2], None, 17, True, None),
        (2, 2, payment(1, 1, "5.00", now, "")[2], None, 20, False, None)]))
    # Made-up webhook calls: charge 5 was late and is now paid; charge 6's payment arrives after the run.
    body = '{{"event": "PAYMENT_RECEIVED", "payment": {{"externalReference": "{}", "value": 1}}}}'
    events = frame(spark, "gateway_events", [(TS(2024, 3, 15, 9), body.format(5)), (TS(2024, 3, 15, 21), body.format(6)),
                                             (TS(2024, 3, 15, 9), body.format(1))])
    receipts = frame(spark, "delivery_receipts", [(4, "due_today", now.date(), "email", "mock", now)] * 2)
    out = f"{tmp_path}/day"
    run = collections_day.run_day(spark, ledger, collections_day.past_runs(spark, out), events, receipts, now, out)
    assert {(r.action, r.table_name, r.id) for r in run.actions.collect()} == {
        ("settled", "payments", 5), ("billed", "recurrences", 1), ("reminder_before", "recurrences", 1),
        ("reminder_before", "payments", 2)}
    after = read_snapshot(spark, out)
    new = after.payments.where("recurrence_id = 1").first()
    assert (new.status, new.due_date) == ("pending", D(2024, 3, 17))
    link = after.pix_links.where(F.col("payment_id") == new.id).collect()
    assert [r.expires_at for r in link] == [now + dt.timedelta(days=3)]
    assert after.pix_links.select("payment_id").distinct().count() == 5
    assert after.message_logs.count() == 1
    outbox = spark.read.parquet(f"{out}/outbox.parquet")
    assert outbox.groupBy("payment_id", "channel").count().where("count > 1").isEmpty() and outbox.count() == 4
    assert tuple(collections_day.past_runs(spark, out).first()) == (now, 1, 1, 0, 2)
