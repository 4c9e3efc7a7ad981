"""Laws of the change jobs: cascades leave no new orphans, every request is
accepted or rejected, re-runs change nothing, and writers keep their format."""

import os
import tempfile

from pyspark.sql import functions as F

from receivo.operators import audit, links, maintenance
from receivo.operators.listings import export_payments_lines
from receivo.plans import changes
from receivo.sources import requests as R
from receivo.sources.ledger import load_ledger, read_table
from receivo.sources.legacy import conform_schema
from receivo.sources.writers import is_committed, write_lines, write_snapshot
from tests.helpers import D, TS, frame, payment

AS_OF = D(2025, 6, 30)
NOW = TS(2025, 6, 30, 12)


def _sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _problems(ledger):
    return {tuple(r) for r in audit.integrity_audit(ledger)
            .where(F.col("problem").isin("orphan_customer", "orphan_payment")).collect()}


def test_cascades_leave_no_new_orphans(spark, data_dir):
    led = load_ledger(spark, _sf(data_dir))
    reqs = read_table(spark, _sf(data_dir), "api_requests")
    before = _problems(led)
    after_customers = maintenance.delete_customers(led, R.target_ids(reqs, R.DELETE_CUSTOMER))
    after_payments = maintenance.delete_payments(led, R.target_ids(reqs, R.DELETE_PAYMENT))
    assert _problems(after_customers.ledger) <= before
    assert _problems(after_payments.ledger) <= before
    removed = after_customers.removed.groupBy("table_name").count().collect()
    sizes = {r.table_name: r["count"] for r in removed}
    assert led.customers.count() - after_customers.ledger.customers.count() == sizes["customers"]


def test_every_create_request_is_accepted_or_rejected(spark, data_dir):
    led = load_ledger(spark, _sf(data_dir))
    reqs = read_table(spark, _sf(data_dir), "api_requests")
    for route, apply in ((R.CREATE_PAYMENT, changes.apply_payment_intake),
                         (R.CREATE_RECURRENCE, changes.apply_recurrence_intake),
                         (R.CREATE_CUSTOMER, changes.apply_customer_onboarding)):
        result = apply(led, reqs)
        total = reqs.where(F.col("route") == route).select("seq").distinct().count()
        accepted = result.accepted.select("seq").distinct().count()
        rejected = result.rejected.select("seq").distinct().count()
        assert accepted + rejected == total, route
        assert result.accepted.select("seq").intersect(result.rejected.select("seq")).count() == 0


def test_new_charges_get_fresh_ids_and_links(spark, data_dir):
    led = load_ledger(spark, _sf(data_dir))
    result = changes.apply_payment_intake(led, read_table(spark, _sf(data_dir), "api_requests"))
    high = led.payments.agg(F.max("id")).first()[0]
    ids = [r.payment_id for r in result.accepted.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > high
    new_links = result.ledger.pix_links.join(result.accepted.select(
        F.col("payment_id")), "payment_id", "left_semi")
    assert new_links.count() == len(ids)
    assert new_links.where(F.col("url").endswith(F.col("token"))).count() == len(ids)


def test_flagging_and_link_refresh_are_idempotent(spark, data_dir):
    led = load_ledger(spark, _sf(data_dir))
    once = maintenance.mark_overdue(led.payments, AS_OF)
    assert once.exceptAll(maintenance.mark_overdue(once, AS_OF)).count() == 0
    issued = links.refresh_links(led.payments, led.pix_links, led.message_logs, NOW,
                                 "https://b", "s")
    assert issued.count() > 0
    refreshed = links.upsert_links(led.pix_links, issued)
    assert refreshed.count() == led.pix_links.count() + issued.where(
        ~F.col("link_id").isin([r.id for r in led.pix_links.select("id").collect()])).count()
    again = links.refresh_links(led.payments, refreshed, led.message_logs, NOW, "https://b", "s")
    assert again.count() == 0


def test_export_is_written_with_crlf_and_bom(spark):
    customers = frame(spark, "customers", [(1, "Ana", "1", None, None, None, None)])
    payments = frame(spark, "payments", [
        payment(i, 1, i, D(2024, 1, i), "paid", description="linha\nquebrada" if i == 2 else None)
        for i in range(1, 6)])
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    write_lines(export_payments_lines(payments, customers), out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    data = b"".join(open(os.path.join(out, f), "rb").read() for f in parts)
    text = data.decode("utf-8")
    assert text.startswith("\ufeffCliente;")
    assert text.count("\r\n") == 6 and text.endswith("\r\n")
    assert '"linha\nquebrada"' in text
    dates = [line.split(";")[4] for line in text.split("\r\n")[1:-1]]
    assert dates == ['"05/01/2024"', '"04/01/2024"', '"03/01/2024"', '"02/01/2024"',
                     '"01/01/2024"']


def test_snapshot_is_committed_last(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "snap")
    write_snapshot(spark, {"customers": frame(spark, "customers", [])}, out)
    assert is_committed(spark, out)
    assert not is_committed(spark, os.path.join(out, "missing"))


def test_dunning_run_is_written_together(spark, data_dir):
    from receivo.plans.collections import dunning_cycle, write_cycle
    result = dunning_cycle(load_ledger(spark, _sf(data_dir)), NOW)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "cycle")
    write_cycle(spark, result, out)
    assert is_committed(spark, out)
    outbox = spark.read.parquet(os.path.join(out, "outbox.parquet"))
    assert outbox.count() == result.outbox.count()
    keys = outbox.groupBy("payment_id", "type", "day", "channel").count()
    assert keys.where(F.col("count") > 1).count() == 0
    flagged = spark.read.parquet(os.path.join(out, "payments.parquet"))
    assert flagged.where((F.col("status") == "pending") & (F.col("due_date") < AS_OF)).count() == 0
    counts = spark.read.parquet(os.path.join(out, "counts.parquet")).first()
    assert counts.pending_reminders + counts.overdue_reminders == \
        outbox.select("payment_id", "type").distinct().count()


def test_legacy_extract_is_conformed(spark):
    # A made-up extract in the old text-dated schema.
    old = spark.createDataFrame([
        (1, 1, "10.00", "2024-01-05", None, "x", "2024-01-05 10:30:00", "2024-01-01T08:00:00Z"),
        (2, 1, "5.50", "2024-02-31", "paid", None, "not a time", None)],
        "id bigint, customer_id bigint, amount string, due_date string, status string, "
        "description string, paid_at string, created_at string")
    rows = {r.id: r for r in conform_schema(old, "payments").collect()}
    assert rows[1].status == "pending" and rows[1].due_date == D(2024, 1, 5)
    assert rows[1].paid_at == TS(2024, 1, 5, 10, 30) and rows[1].created_at == TS(2024, 1, 1, 8)
    assert rows[1].recurrence_id is None and str(rows[1].amount) == "10.00"
    assert rows[2].due_date is None and rows[2].paid_at is None


def test_portfolio_totals_add_up(spark, data_dir):
    from receivo.operators import reports
    for folder in ("sf0.01", "odd"):
        payments = read_table(spark, os.path.join(data_dir, folder), "payments")
        totals = reports.portfolio_summary(payments, AS_OF).first()
        flagged = payments.where(F.col("status") == "overdue").agg(F.sum("amount")).first()[0]
        assert totals.total_to_receive == (totals.total_received + totals.total_overdue
                                           + totals.total_pending + (flagged or 0))


def test_run_reports(spark, data_dir):
    import json as _json

    from receivo.functions.formatting import message_type_label
    from receivo.operators.links import gateway_request_bodies
    from receivo.plans import changes as jobs
    from receivo.plans.collections import gateway_charge_requests_job
    from receivo.sources.customer_csv import created_per_file
    path = _sf(data_dir)
    payments = read_table(spark, path, "payments")
    flagged = maintenance.count_lapsed(payments, AS_OF).first().flagged
    assert flagged == payments.where((F.col("status") == "pending")
                                     & (F.col("due_date") < AS_OF)).count()
    led = load_ledger(spark, path)
    files = jobs.apply_customer_files(
        led, read_table(spark, path, "customer_files"))
    per_file = created_per_file(files.accepted).agg(F.sum("created")).first()[0]
    assert per_file == files.accepted.count()
    imports = jobs.apply_import_requests(led, read_table(spark, path, "api_requests"))
    report = jobs.import_reports(imports).collect()
    assert sum(r.created for r in report) == imports.accepted.count()
    assert all(e.startswith("Linha ") or e.startswith("rows") for r in report for e in r.errors)
    bodies = gateway_request_bodies(gateway_charge_requests_job(spark, path)).limit(20).collect()
    assert all(_json.loads(b.body)["billingType"] == "PIX" for b in bodies)
    labels = spark.createDataFrame([("reminder_before",), ("due_today",), ("overdue",), ("x",)],
                                   "t string").select(message_type_label(F.col("t"))).collect()
    assert [r[0] for r in labels] == ["Lembrete", "Vence hoje", "Em atraso", "x"]
