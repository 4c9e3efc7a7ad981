"""Rule tests on small ledgers built here (expected values from the rules)."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from receivo.functions import jsonfields as J
from receivo.functions.text import contains_term
from receivo.operators import dunning, history, intake, links, listings, maintenance, reports, risk
from receivo.operators.maintenance import billing_due_date
from receivo.plans import changes, collections
from receivo.plans.collections import dunning_cycle
from receivo.sources import customer_csv, gateway, writers
from tests.helpers import TS, D, frame, payment, small_ledger

AS_OF = D(2024, 3, 15)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_portfolio_summary_before_and_after_flagging(spark):
    led = small_ledger(spark)
    before = one(reports.portfolio_summary(led.payments, AS_OF))
    assert (before["total_to_receive"], before["total_received"], before["total_overdue"],
            before["total_pending"]) == (2983, Decimal("1520.40"), Decimal("77.60"), 1385)
    assert (before["total_payments"], before["count_paid"], before["count_overdue"],
            before["count_pending"]) == (7, 2, 1, 4)
    after = one(reports.portfolio_summary(maintenance.mark_overdue(led.payments, AS_OF), AS_OF))
    assert after["total_overdue"] == 0 and after["count_overdue"] == 0


def test_period_figures_and_top_debtors(spark):
    led = small_ledger(spark)
    summary = one(reports.period_summary(led.payments))
    assert (summary["total_received"], summary["total_pending"], summary["total_overdue"]) == \
        (Decimal("1520.40"), Decimal("1462.60"), 0)
    monthly = [tuple(r) for r in reports.period_monthly(led.payments).collect()]
    assert monthly == [("2024-01", Decimal("310.40"), 0, 1), ("2024-02", 1210, 0, 1),
                       ("2024-03", 0, Decimal("1212.60"), 4), ("2024-04", 0, 250, 1)]
    flagged = maintenance.mark_overdue(led.payments, AS_OF)
    assert one(reports.period_summary(flagged))["total_overdue"] == Decimal("77.60")
    ids = [r.id for r in reports.top_debtors(led.customers, led.payments).collect()]
    assert ids == [1, 2, 3]
    ids = [r.id for r in reports.top_debtors(led.customers, flagged).collect()]
    assert ids == [2, 1, 3]


def test_period_needs_both_bounds(spark):
    led = small_ledger(spark)
    assert one(reports.period_summary(led.payments, D(2024, 3, 1), None))["total_payments"] == 7
    assert reports.filter_payments(led.payments, start=D(2024, 3, 1)).count() == 5


def test_top_debtors_ties_and_customers_without_charges(spark):
    customers = frame(spark, "customers", [(i, f"c{i}", "1", None, None, None, None)
                                           for i in range(1, 13)])
    payments = frame(spark, "payments", [payment(i, i, 100, D(2024, 1, 1), "overdue")
                                         for i in range(1, 12)])
    ids = [r.id for r in reports.top_debtors(customers, payments).collect()]
    assert ids == list(range(1, 11))
    empty = reports.top_debtors(customers, payments, D(2030, 1, 1), D(2030, 2, 1)).collect()
    assert len(empty) == 10 and all(r.overdue == 0 and r.total_payments == 0 for r in empty)


def test_empty_ledger_gives_zero_rows(spark):
    payments = frame(spark, "payments", [])
    assert one(reports.portfolio_summary(payments, AS_OF))["total_payments"] == 0
    assert one(reports.period_summary(payments))["total_received"] == 0
    customers = frame(spark, "customers", [(1, "a", "1", None, None, None, None)])
    statement = listings.customer_statement(customers, payments, frame(spark, "pix_links", []))
    assert one(statement)["payments"] == []


def test_cancelled_charge_counts(spark):
    customers = frame(spark, "customers", [(1, "a", "1", None, None, None, None)])
    payments = frame(spark, "payments", [payment(1, 1, 100, D(2024, 1, 1), "cancelled")])
    assert one(reports.customer_balances(customers, payments))["total_amount"] == 100
    assert one(reports.customer_statement_totals(customers, payments))["total"] == 0
    assert one(listings.statement_totals(payments, customers))["outstanding"] == 100


def test_search_folds_ascii_only(spark):
    df = spark.createDataFrame([("JOÃO",)], "name string")
    got = df.select(contains_term(F.col("name"), "jo").alias("a"),
                    contains_term(F.col("name"), "joão").alias("b"),
                    contains_term(F.col("name"), "j_Ão").alias("c"),
                    contains_term(F.lit(None).cast("string"), "a").alias("d"),
                    contains_term(F.col("name"), "a\\b").alias("e")).first()
    assert (got.a, got.b, got.c, got.d, got.e) == (True, False, True, False, False)


def test_upcoming_payments_window(spark):
    led = small_ledger(spark)
    ids = [r.id for r in listings.upcoming_payments(led.payments, led.customers, led.pix_links,
                                                    AS_OF).collect()]
    assert ids == [4, 2, 6]


def test_billing_due_dates(spark):
    df = spark.createDataFrame([(D(2024, 3, 15), 15), (D(2024, 3, 15), 14), (D(2024, 12, 29), 28)],
                               "d date, dom int")
    got = [r[0] for r in df.select(billing_due_date(F.col("d"), F.col("dom"))).collect()]
    assert got == [D(2024, 3, 15), D(2024, 4, 14), D(2025, 1, 28)]


def test_recurring_billing_is_blocked_by_any_charge_and_idempotent(spark):
    plans = frame(spark, "recurrences", [(1, 1, Decimal("50"), None, 20, True, None),
                                         (2, 1, Decimal("60"), "Plano", 20, True, None),
                                         (3, 1, Decimal("70"), None, 20, False, None)])
    payments = frame(spark, "payments", [payment(9, 1, 60, D(2024, 3, 5), "cancelled",
                                                 recurrence_id=2)])
    new = maintenance.recurring_charges(plans, payments, AS_OF, TS(2024, 3, 15, 6))
    rows = new.collect()
    assert [(r.recurrence_id, r.due_date, r.description) for r in rows] == \
        [(1, D(2024, 3, 20), "Cobrança recorrente")]
    assert rows[0].payment_id > 9
    again = maintenance.recurring_charges(
        plans, payments.unionByName(maintenance.as_payment_rows(new)), AS_OF, TS(2024, 3, 15, 6))
    assert again.count() == 0


def test_recurring_backfill_equals_day_by_day(spark):
    plans = frame(spark, "recurrences", [(1, 1, Decimal("50"), None, 5, True, None),
                                         (2, 2, Decimal("60"), None, 28, True, None),
                                         (3, 3, Decimal("70"), None, 1, True, None)])
    payments = frame(spark, "payments", [payment(1, 1, 50, D(2024, 3, 5), "paid",
                                                 recurrence_id=1)])
    start, end = D(2024, 2, 27), D(2024, 4, 10)
    got = {(r.recurrence_id, r.due_date, r.created_on)
           for r in maintenance.recurring_backfill(plans, payments, start, end).collect()}
    added, expected = [], set()
    day = start
    while day <= end:
        state = payments.unionByName(frame(spark, "payments", added))
        new = maintenance.recurring_charges(plans, state, day, TS(day.year, day.month, day.day))
        for r in maintenance.as_payment_rows(new).collect():
            added.append(tuple(r))
            expected.add((r.recurrence_id, r.due_date, day))
        day += dt.timedelta(days=1)
    assert got == expected


def test_gateway_references(spark):
    # Made-up webhook bodies for the test.
    bodies = ['{"event":"PAYMENT_RECEIVED","payment":{"externalReference":"12"}}',
              '{"event":"PAYMENT_RECEIVED","payment":{"externalReference":12}}',
              '{"event":"PAYMENT_RECEIVED","payment":{"externalReference":" 12abc"}}',
              '{"event":"PAYMENT_RECEIVED","payment":{"externalReference":"abc"}}',
              '{"event":"payment_received","payment":{"externalReference":"12"}}',
              '{"event":"PAYMENT_RECEIVED","payment":{"externalReference":0}}',
              '{"event":"PAYMENT_RECEIVED","payment":{"externalReference":null}}',
              '{"event":"PAYMENT_RECEIVED","payment":{"externalRef']
    events = spark.createDataFrame([(TS(2024, 1, 1, 0, i), b) for i, b in enumerate(bodies)],
                                   "received_at timestamp_ntz, body string")
    ids = [r.payment_id for r in gateway.parse_events(events).collect()]
    assert ids == [12, 12, 12, None, None, None, None, None]
    assert gateway.malformed_count(events).first()[0] == 1


def test_settlement_is_unconditional_and_replayable(spark):
    payments = frame(spark, "payments", [payment(12, 1, 10, D(2024, 1, 1), "cancelled"),
                                         payment(13, 1, 10, D(2024, 1, 1), "pending")])
    body = '{"event":"PAYMENT_RECEIVED","payment":{"externalReference":"12"}}'
    events = spark.createDataFrame([(TS(2024, 1, 2), body), (TS(2024, 1, 3), body),
                                    (TS(2024, 1, 3), body)], "received_at timestamp_ntz, body string")
    once = maintenance.settle_payments(payments, events)
    twice = maintenance.settle_payments(once, events)
    for table in (once, twice):
        rows = {r.id: (r.status, r.paid_at) for r in table.collect()}
        assert rows == {12: ("paid", TS(2024, 1, 3)), 13: ("pending", None)}


def test_link_liveness(spark):
    now = TS(2024, 3, 15, 12)
    links_df = frame(spark, "pix_links", [
        (1, 1, "a", "u", None, None, None, None), (2, 2, "b", "u", now, None, None, None),
        (3, 3, "c", "u", now - dt.timedelta(seconds=1), None, None, None)])
    assert sorted(r.id for r in listings.live_links(links_df, now).collect()) == [1, 2]


def test_phone_forms(spark):
    customers = frame(spark, "customers", [
        (1, "a", "(11) 99999-8888", None, None, None, None),
        (2, "b", "+55 11 99999-8888", None, None, None, None),
        (3, "c", "(55) 99999-8888", None, None, None, None),
        (4, "d", "ligar à noite", None, None, None, None)])
    rows = {r.id: r for r in listings.normalize_contacts(customers).collect()}
    assert rows[1].whatsapp == "5511999998888" and rows[1].display == "(11) 99999-8888"
    assert rows[2].whatsapp == "5511999998888"
    assert rows[3].whatsapp == "55999998888" and rows[3].ambiguous
    assert rows[4].display == "ligar à noite" and rows[4].digits == ""


def test_customer_csv_rules(spark):
    # Made-up upload files for the test.
    files = spark.createDataFrame([
        (1, "a.csv", "\ufeffnome;telefone\r\n\"Silva, Ana\";119\r\n\r\n;11\r\n"),
        (2, "b.csv", "\"NAME\",Phone,\"WHATSAPP\",name\nx,,5511,Bia\n"),
        (3, "c.csv", "nome;telefone\n")], "file_id bigint, file_name string, body string")
    accepted, rejects = customer_csv.import_customer_files(files, 100, TS(2024, 1, 1))
    got = sorted((r.file_id, r.line_no, r.name, r.phone) for r in accepted.collect())
    assert got == [(1, 2, "Silva", "Ana"), (2, 2, "Bia", "5511")]
    assert sorted((r.file_id, r.line_no) for r in rejects.collect()) == [(1, 3)]
    ids = [r.id for r in accepted.collect()]
    assert len(set(ids)) == 2 and min(ids) > 100


def test_lines_of_one_large_file_are_parsed_by_many_tasks(spark):
    body = "nome;telefone\n" + "\n".join(f"c{i};11{i:09}" for i in range(5_000))
    parsed = customer_csv.parse_lines(spark.createDataFrame([(1, "a.csv", body)], "file_id long, file_name string, body string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 5_000 and len(sizes) == 8 and max(sizes) < 1_000


def test_a_line_leaves_its_file_behind(spark):
    files = spark.createDataFrame([(1, "a.csv", "nome;telefone\nx;1\ny;2")], "file_id long, file_name string, body string")
    plan = customer_csv.parse_lines(files)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Generate posexplode\(.*\), \[file_id#\d+L\], ", plan), plan


def test_latest_rows_are_found_behind_many_orphans(spark):
    ledger = small_ledger(spark)
    orphans = [payment(100 + i, 99, "1.00", D(2030, 1, 1), "pending") for i in range(90)]
    payments = ledger.payments.union(frame(spark, "payments", orphans))
    for k in (1, 5, 20):
        got = [(r["rank"], r.id) for r in listings.latest_payments(payments, ledger.customers, k).collect()]
        assert got == list(enumerate([7, 6, 2, 4, 5, 3, 1], 1))[:k]
    logs = frame(spark, "message_logs", [(i, 1000 if i > 3 else i, "overdue", "sent", None, TS(2024, 3, 1) + dt.timedelta(i))
                                         for i in range(1, 80)])
    found = listings.recent_messages(logs, payments, ledger.customers, 2).collect()
    assert [(r["rank"], r.id, r.customer_name) for r in found] == [(1, 3, "Oficina Trevo"), (2, 2, "Padaria Aurora")]
    assert listings.latest_payments(payments.limit(0), ledger.customers).count() == 0


def test_export_quoting(spark):
    customers = frame(spark, "customers", [(1, "Ana", "1", None, None, None, None)])
    payments = frame(spark, "payments", [payment(1, 1, "1234.5", D(2024, 1, 1), "paid",
                                                 description='a"b;c')])
    lines = [r.line for r in listings.export_payments_lines(payments, customers)
             .orderBy("line_no").collect()]
    assert lines[0].startswith("\ufeffCliente;Telefone")
    assert lines[1] == '"Ana";"1";"";"1234,50";"01/01/2024";"Pago";"";"a""b;c";""'


def test_money_and_date_validation(spark):
    requests = spark.createDataFrame([
        (1, '{"customer_id": 1, "amount": 0.125, "due_date": "2024-02-29"}'),
        (2, '{"customer_id": 1, "amount": 0.001, "due_date": "2024-02-29"}'),
        (3, '{"customer_id": 1, "amount": -1, "due_date": "2024-02-29"}'),
        (4, '{"customer_id": "1.0", "amount": "10", "due_date": "2024-02-31"}'),
        (5, '{"customer_id": 1, "amount": "10", "due_date": "2024-2-3"}'),
        (6, '{"customer_id": 1, "amount": "12,5", "due_date": "2024-02-29"}'),
        (7, '{"customer_id": 1, "amount": 10, "due_date": "2024-02-29\\n"}')],
        "seq bigint, body string").withColumn("received_at", F.lit(TS(2024, 1, 1))) \
        .withColumn("doc", F.try_parse_json("body"))
    rows = {r.seq: r for r in intake.validate_payment_requests(requests).collect()}
    assert rows[1].error is None and rows[1].amount == Decimal("0.13")
    assert [rows[i].error for i in range(2, 8)] == [
        "invalid_amount", "invalid_amount", "invalid_due_date", "invalid_due_date",
        "invalid_amount", "invalid_due_date"]


def test_patch_cannot_clear_a_field(spark):
    customers = frame(spark, "customers", [(1, "Ana", "1", "a@x.com", None, None, None)])
    patches = spark.createDataFrame([(5, 1, None, None, None, None, None),
                                     (3, 1, "Bia", None, None, None, None),
                                     (4, 1, "Carla", "2", None, None, None)],
                                    "seq bigint, id bigint, name string, phone string, "
                                    "email string, document string, notes string")
    row = one(maintenance.patch_customers(customers, patches))
    assert (row["name"], row["phone"], row["email"]) == ("Carla", "2", "a@x.com")


def test_dunning_cycle_golden_run(spark):
    led = small_ledger(spark)
    now = TS(2024, 3, 15, 12)
    result = dunning_cycle(led, now, base_url="https://x.example")
    picked = sorted((r.payment_id, r.type) for r in result.outbox
                    .select("payment_id", "type").distinct().collect())
    assert picked == [(2, "reminder_before"), (4, "due_today"), (5, "overdue")]
    assert result.outbox.count() == 6
    assert one(result.counts) == {"flagged": 1, "pending_reminders": 2, "overdue_reminders": 1}
    live = {r.payment_id: r.url for r in result.links.collect()}
    assert all(r.message and live[r.payment_id] in r.message
               and live[r.payment_id].startswith("https://x.example/pix/")
               for r in result.outbox.collect())
    # Materialize the run's tables as plain rows, as a written snapshot would be.
    payments = frame(spark, "payments", [tuple(r) for r in result.payments.collect()])
    new_links = frame(spark, "pix_links", [tuple(r) for r in result.links.collect()])
    logged = frame(spark, "message_logs", [
        (i, r.payment_id, r.type, "sent", "x", now)
        for i, r in enumerate(result.outbox.collect(), start=1)])
    again = dunning_cycle(led.with_tables(payments=payments, pix_links=new_links,
                                          message_logs=logged), now)
    assert again.outbox.count() == 0
    next_day = dunning_cycle(led.with_tables(payments=payments, message_logs=logged),
                             TS(2024, 3, 16, 12))
    assert sorted((r.payment_id, r.type) for r in next_day.outbox
                  .select("payment_id", "type").distinct().collect()) == \
        [(4, "overdue"), (5, "overdue")]


def test_reminder_days_are_exact(spark):
    customers = frame(spark, "customers", [(1, "a", "1", None, None, None, None)])
    payments = frame(spark, "payments", [payment(i, 1, 1, AS_OF + dt.timedelta(days=d), "pending")
                                         for i, d in ((1, 3), (2, 2), (3, 1), (4, 0))])
    got = sorted((r.payment_id, r.type) for r in
                 dunning.dunning_candidates(payments, customers, AS_OF).collect())
    assert got == [(2, "reminder_before"), (4, "due_today")]


def test_dunning_backfill_equals_day_by_day(spark):
    led = small_ledger(spark)
    logs = frame(spark, "message_logs", [(1, 5, "overdue", "sent", None, TS(2024, 3, 12, 9))])
    start, end = D(2024, 3, 8), D(2024, 3, 18)
    got = {(r.day, r.payment_id, r.type) for r in
           dunning.dunning_backfill(led.payments, led.customers, logs, start, end).collect()}
    expected, state, day = set(), led.payments, start
    while day <= end:
        state = maintenance.mark_overdue(state, day)
        cands = dunning.suppress_already_sent(
            dunning.dunning_candidates(state, led.customers, day, flagged=True), logs, day)
        expected |= {(day, r.payment_id, r.type) for r in cands.collect()}
        day += dt.timedelta(days=1)
    assert got == expected


def test_outbox_escapes_html(spark):
    # A made-up customer name holding markup.
    messages = spark.createDataFrame(
        [(1, "overdue", 1, "<b>Ana</b>", "11999998888", "a@x.com", Decimal("10"), AS_OF,
          "https://x/pix/1", "Olá <b>Ana</b>")],
        "payment_id bigint, type string, customer_id bigint, name string, phone string, "
        "email string, amount decimal(18,2), due_date date, pix_url string, message string")
    rows = {r.channel: r for r in dunning.build_outbox(messages, "Empresa", AS_OF).collect()}
    assert "&lt;b&gt;Ana&lt;/b&gt;" in rows["email"].body and "<b>Ana" not in rows["email"].body
    assert rows["whatsapp"].recipient == "5511999998888"


def test_risk_reply_parsing(spark):
    # Made-up model replies for the test.
    replies = spark.createDataFrame([
        (1, '{"score": 72.5, "headline": "h", "insights": ["i"], "recommendation": "r"}'),
        (2, 'Segue:\n```json\n{"score": "41"}\n```'),
        (3, "sem dados"),
        (4, "{bad}"),
        (5, '{"Score": 80}'),
        (6, '{"score": "80d"}'),
        (7, '{"score": "NaN"}')], "reply_id bigint, text string") \
        .withColumn("kind", F.lit("risk"))
    rows = {r.reply_id: r for r in risk.parse_risk_reports(replies).collect()}
    assert (rows[1].score, rows[1].band, rows[1].insights, rows[1].high_risk_customers) == \
        (72.5, "green", ["i"], [])
    assert (rows[2].score, rows[2].band, rows[2].parse_error) == (41.0, "amber", False)
    assert (rows[3].score, rows[3].headline, rows[3].recommendation) == \
        (50.0, "Análise indisponível", "")
    assert rows[4].parse_error and rows[4].score is None
    assert all(rows[n].score is None and rows[n].band is None for n in (5, 6, 7))


def test_issue_links_keeps_id_and_created_at(spark):
    now = TS(2024, 3, 15, 12)
    existing = frame(spark, "pix_links", [(7, 1, "t", "u", now - dt.timedelta(days=5), None, None,
                                           TS(2024, 1, 1)),
                                          (9, 1, "t2", "u", None, None, None, TS(2024, 1, 2))])
    targets = spark.createDataFrame([(1,), (2,)], "payment_id bigint")
    rows = {r.payment_id: r for r in links.issue_links(existing, targets, now, "https://b", "s")
            .collect()}
    assert (rows[1].link_id, rows[1].created_at) == (9, TS(2024, 1, 2))
    assert rows[2].link_id > 9 and rows[2].created_at == now
    assert rows[2].url == "https://b/pix/" + rows[2].token
    assert rows[1].expires_at == now + dt.timedelta(days=3)


def test_only_a_whole_text_is_json(spark):
    # Bodies made up for the test: valid, followed by other text, cut short, empty or missing.
    bodies = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} lixo', '{"a": 1}}', '{"a": 1}, {"a": 2}', '72 {"a": 1}',
              '{"a": 1},"x":1', '{"a": 1},"x":{"a": 1}', '{"a": 1},{"c":2', '{"a": 1}},{"c":{"a": 1}',
              '{"a": 1}}] [{"x":2', '{"a": 1}] [{"a": 1}', '{"a"', "", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    found = df.select("n", F.variant_get(J.parse(F.col("body")), "$.a", "string").alias("a")).collect()
    assert {r.n for r in found if r.a == "1"} == {0, 1}


def test_status_history_joins_equal_stretches(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    payments = frame(spark, "payments", [payment(1, 1, 10, D(2024, 3, 5), "pending"),
                                         payment(2, 1, 10, D(2024, 3, 5), "paid")])
    # Made-up gateway events: one before the snapshot, one repeated, one for an unknown charge.
    event = '{{"event": "PAYMENT_RECEIVED", "payment": {{"externalReference": "{}"}}}}'.format
    at = [noon + dt.timedelta(hours=h) for h in range(5)]
    events = frame(spark, "gateway_events", [(noon - dt.timedelta(hours=1), event(1)), (at[1], event(1)),
                                             (at[2], event("1x")), (at[2], event(9)), (at[3], event(2))])
    changes = spark.createDataFrame([(7, 1, "overdue", at[3]), (8, 1, "cancelled", at[3]), (9, 2, "paid", at[4])],
                                    "seq long, id long, new_status string, received_at timestamp_ntz")
    rows = history.status_history(payments, events, changes, noon).orderBy("payment_id", "valid_from").collect()
    assert [tuple(r) for r in rows] == [
        (1, "pending", noon, at[1]), (1, "paid", at[1], at[3]), (1, "cancelled", at[3], None), (2, "paid", noon, None)]


def test_applied_steps_take_effect_once(spark, tmp_path):
    ledger = small_ledger(spark)
    day, now = D(2024, 3, 15), dt.datetime(2024, 3, 15, 6)
    ledger = ledger.with_tables(recurrences=frame(spark, "recurrences", [
        (1, 1, payment(1, 1, "80.00", day, "")[2], None, 20, True, None)]))
    billed = changes.apply_daily_billing(ledger, day, now)
    new = billed.payments.where("recurrence_id = 1").collect()
    assert len(new) == 1 and billed.pix_links.where(F.col("payment_id") == new[0].id).count() == 1
    assert changes.apply_daily_billing(billed, day, now).payments.count() == billed.payments.count()

    receipts = frame(spark, "delivery_receipts", [(4, "due_today", day, "whatsapp", "sent", now)])
    logged = collections.apply_deliveries(ledger, receipts)
    before = collections.dunning_cycle(ledger, now).outbox.where("payment_id = 4").count()
    after = collections.dunning_cycle(logged, now).outbox.where("payment_id = 4").count()
    assert (before, after) == (2, 0)

    # Made-up requests: an unknown status, an unknown charge, a valid change and two plan deletes.
    requests = frame(spark, "api_requests", [
        (1, "PATCH /payments/:id/status", 4, '{"status": "PAID"}', now),
        (2, "PATCH /payments/:id/status", 99, '{"status": "paid"}', now),
        (3, "PATCH /payments/:id/status", 4, '{"status": "paid"}', now),
        (4, "DELETE /recurrences/:id", 1, None, now), (5, "DELETE /recurrences/:id", 50, None, now)])
    result = changes.apply_status_requests(ledger, requests)
    assert {r.seq for r in result.rejected.collect()} == {1, 2}
    assert result.ledger.payments.where("id = 4").first().status == "paid"
    deletion = changes.apply_recurrence_deletion(ledger, requests)
    assert [r.id for r in deletion.unknown.collect()] == [50] and deletion.ledger.recurrences.isEmpty()

    folder = str(tmp_path / "snapshot")
    ledger.customers.write.parquet(f"{folder}/customers.parquet")
    with pytest.raises(FileNotFoundError):
        writers.read_snapshot(spark, folder)
    whole = writers.write_ledger(spark, ledger, str(tmp_path / "whole"))
    assert writers.read_snapshot(spark, whole).payments.count() == ledger.payments.count()


def test_links_use_the_secret_given_or_a_new_one(spark):
    ledger = small_ledger(spark)
    target = ledger.payments.where("id = 4").select(F.col("id").alias("payment_id"))

    def token(secret=None):
        return links.issue_links(ledger.pix_links, target, dt.datetime(2024, 3, 15), "", secret).first().token

    assert token("made-up") == token("made-up")
    assert token() != token()
