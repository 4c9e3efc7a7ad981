"""Jobs without an SQL statement of their whole result, checked against brute-force
versions: DuckDB for their fixed columns, plain Python for parsing rules."""

import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from receivo.plans import changes, collections, collections_sql, insight
from receivo.sources.customer_csv import import_customer_files
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def sf(data_dir):
    path = os.path.join(data_dir, "sf0.01")
    return path, duck(path)


def brl(amount: Decimal) -> str:
    text = f"{abs(amount):,.2f}".translate(str.maketrans(",.", ".,"))
    return ("-" if amount < 0 else "") + "R$ " + text


def test_render_reminders(spark, sf):
    path, con = sf
    rendered = collections.render_reminders_job(spark, path)
    assert_same(rendered.select("payment_id", "type", "source"), con,
                collections_sql.RENDER_REMINDER_SOURCES)
    facts = {r[0]: r[1:] for r in con.execute("""
        SELECT p.id, c.name, p.amount, p.due_date,
               (SELECT arg_max(url, id) FROM pix_links l WHERE l.payment_id = p.id)
        FROM payments p JOIN customers c ON c.id = p.customer_id""").fetchall()}
    for row in rendered.where(F.col("source") == "template").collect():
        name, amount, due, url = facts[row.payment_id]
        assert name in row.message and brl(amount) in row.message
        assert (url is None) or url in row.message
        if row.type != "due_today":
            assert due.strftime("%d/%m/%Y") in row.message


def test_build_outbox_channels(spark, sf):
    path, con = sf
    outbox = collections.build_outbox_job(spark, path)
    sql = f"""
    WITH s AS ({collections_sql.SUPPRESS_ALREADY_SENT}),
    c AS (SELECT s.payment_id, s.type, c.phone, c.email FROM s
          JOIN payments p ON p.id = s.payment_id JOIN customers c ON c.id = p.customer_id),
    d AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM c)
    SELECT payment_id, type, 'whatsapp' AS channel,
      CASE WHEN starts_with(digits, '55') THEN digits ELSE '55' || digits END AS recipient FROM d
    UNION ALL
    SELECT payment_id, type, 'email', email FROM d WHERE email IS NOT NULL AND email <> ''
    """
    assert_same(outbox.select("payment_id", "type", "channel", "recipient"), con, sql)
    emails = outbox.where(F.col("channel") == "email").collect()
    assert all("Empresa Exemplo" in r.subject and r.body.startswith("<!DOCTYPE html>")
               for r in emails)


def test_collection_prompts(spark, sf):
    path, con = sf
    prompts = insight.collection_prompts_job(spark, path)
    sql = """
    SELECT p.id AS payment_id, c.name AS customer_name, p.amount, p.due_date,
      CAST(greatest(DATE '2025-06-30' - p.due_date, 0) AS INTEGER) AS days_overdue,
      CASE WHEN p.description IS NULL OR p.description = '' THEN 'cobrança geral'
           ELSE p.description END AS description,
      coalesce((SELECT arg_max(url, id) FROM pix_links l WHERE l.payment_id = p.id),
               'https://cobranca.example.com/pix/demo') AS link
    FROM payments p JOIN customers c ON c.id = p.customer_id
    WHERE p.status IN ('pending', 'overdue')
    """
    assert_same(prompts.drop("prompt"), con, sql)
    for r in prompts.limit(200).collect():
        assert r.customer_name in r.prompt and r.link in r.prompt
        assert str(r.amount) in r.prompt and r.due_date.isoformat() in r.prompt


def test_daily_recurring_billing(spark, sf):
    path, con = sf
    new = changes.daily_recurring_billing_job(spark, path)
    sql = """
    WITH t AS (
      SELECT r.*, CAST(date_trunc('month', DATE '2025-06-30')
          + INTERVAL (CASE WHEN 30 > r.day_of_month THEN 1 ELSE 0 END) MONTH
          + INTERVAL (r.day_of_month - 1) DAY AS DATE) AS due_date
      FROM recurrences r WHERE r.active)
    SELECT t.id AS recurrence_id, t.customer_id, t.amount, t.due_date,
      CASE WHEN t.description IS NULL OR t.description = '' THEN 'Cobrança recorrente'
           ELSE t.description END AS description,
      'pending' AS status, TIMESTAMP '2025-06-30 06:00:00' AS created_at
    FROM t WHERE NOT EXISTS (
      SELECT 1 FROM payments p WHERE p.recurrence_id = t.id
        AND date_trunc('month', p.due_date) = date_trunc('month', t.due_date))
    """
    assert_same(new.drop("payment_id"), con, sql)
    high = con.execute("SELECT max(id) FROM payments").fetchone()[0]
    ids = [r.payment_id for r in new.collect()]
    assert len(ids) == len(set(ids)) and all(i > high for i in ids)


def test_customer_file_lines(spark):
    # Made-up uploads: each body is followed by the customers it should give.
    uploads = {
        1: ("Nome;Telefone;E-mail;CPF\r\nLia Prado;(11) 5550-0101;;111\r\n;(11) 5550-0102;;\r\n",
            [(2, "Lia Prado", "(11) 5550-0101", None, "111")]),
        2: ("\ufeff\"WHATSAPP\", name ,email\n5550-0103, Rui Sá ,rui@example.com\n\n5550-0104,Eva,",
            [(2, "Rui Sá", "5550-0103", "rui@example.com", None), (3, "Eva", "5550-0104", None, None)]),
        3: ("nome;telefone", []),
    }
    files = spark.createDataFrame([(i, "upload.csv", body) for i, (body, _) in uploads.items()],
                                  "file_id long, file_name string, body string")
    accepted, _ = import_customer_files(files, 0, dt.datetime(2025, 7, 1))
    got = {(r.file_id, r.line_no, r.name, r.phone, r.email, r.document) for r in accepted.collect()}
    assert got == {(i, *row) for i, (_, rows) in uploads.items() for row in rows}


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
        return Decimal(v.strip())
    return None


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def test_payment_intake(spark, sf):
    path, con = sf
    customers = {r[0] for r in con.execute("SELECT id FROM customers").fetchall()}
    expected = {}
    for seq, body in con.execute("""SELECT DISTINCT seq, body FROM api_requests
                                    WHERE route = 'POST /payments'""").fetchall():
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        cid, amount = _number(doc.get("customer_id")), _number(doc.get("amount"))
        cents = amount.quantize(Decimal("0.01"), ROUND_HALF_UP) if amount is not None else None
        due = _date(doc.get("due_date"))
        desc = doc.get("description", "")
        if (cid is None or cid != cid.to_integral_value() or cid <= 0 or cents is None
                or cents <= 0 or due is None or not isinstance(desc, str) or len(desc) > 500
                or int(cid) not in customers):
            continue
        text = desc.strip() if "description" in doc else ""
        expected[seq] = (int(cid), cents, due, text or None)
    got = {r.seq: (r.customer_id, r.amount, r.due_date, r.description)
           for r in changes.payment_intake_job(spark, path).collect()}
    assert got == expected


def _risk(text):
    """The reply rules, written out in plain Python."""
    text = (text or "").strip()
    try:
        doc = json.loads(text)
    except ValueError:
        start, end = text.find("{"), text.rfind("}")
        if start < 0 or end <= start:
            return (False, 50.0, "Análise indisponível", [], [], "")
        try:
            doc = json.loads(text[start:end + 1])
        except ValueError:
            return (True, None, None, None, None, None)
    doc = doc if isinstance(doc, dict) else {}
    score = doc.get("score")
    if isinstance(score, bool) or not isinstance(score, (int, float, str)):
        score = None
    else:
        try:
            score = float(score)
            score = None if math.isnan(score) else score
        except ValueError:
            score = None
    return (False, score, doc.get("headline"), doc.get("insights", []),
            doc.get("high_risk_customers", []), doc.get("recommendation"))


def test_parse_risk_reports(spark, sf):
    path, con = sf
    got = {r.reply_id: (r.parse_error, r.score, r.headline, r.insights, r.high_risk_customers,
                        r.recommendation)
           for r in insight.parse_risk_reports_job(spark, path).collect()}
    replies = con.execute("SELECT reply_id, text FROM model_replies WHERE kind = 'risk'").fetchall()
    assert set(got) == {r[0] for r in replies}
    for reply_id, text in replies:
        assert got[reply_id] == _risk(text), (reply_id, text)


def test_delivery_receipt_logging(spark, sf):
    path, con = sf
    logged = collections.delivery_receipt_logging_job(spark, path).collect()
    expected = con.execute("""
        SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_receipts
        WHERE status IN ('sent', 'mock') AND payment_id IN (SELECT id FROM payments))""").fetchone()[0]
    high = con.execute("SELECT max(id) FROM message_logs").fetchone()[0]
    assert len(logged) == expected
    assert len({r.id for r in logged}) == expected and min(r.id for r in logged) > high
    assert all(r.message_body.startswith("[EMAIL] ") == (r.channel == "email") for r in logged)


def test_issue_links_from_gateway_answers(spark, sf):
    path, con = sf
    issued = collections.issue_links_job(spark, path)
    sql = """
    WITH a AS (SELECT * FROM gateway_results WHERE charge_id IS NOT NULL
               AND payment_id IN (SELECT id FROM payments)),
    one AS (SELECT payment_id, arg_min(charge_id, charge_id) AS charge_id FROM a GROUP BY 1)
    SELECT one.payment_id, (SELECT max(id) FROM pix_links l WHERE l.payment_id = one.payment_id) AS old_id,
      TIMESTAMP '2025-07-04 00:00:00' AS expires_at, one.charge_id AS gateway_charge_id
    FROM one
    """
    rows = issued.select("payment_id", "link_id", "expires_at", "gateway_charge_id").collect()
    expected = {r[0]: r[1:] for r in con.execute(sql).fetchall()}
    assert {r.payment_id for r in rows} == set(expected)
    high = con.execute("SELECT max(id) FROM pix_links").fetchone()[0]
    new_ids = [r.link_id for r in rows if expected[r.payment_id][0] is None]
    assert len(set(new_ids)) == len(new_ids) and all(i > high for i in new_ids)
    for r in rows:
        old_id, expires, charge = expected[r.payment_id]
        assert r.link_id == (old_id if old_id is not None else r.link_id)
        assert r.expires_at == expires and r.gateway_charge_id == charge


EMAIL = re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+")


def _optional_text(doc, key, limit):
    return key not in doc or (isinstance(doc[key], str) and len(doc[key]) <= limit)


def _cents(v):
    n = _number(v)
    return None if n is None else n.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _customer_request(doc):
    """Customer create rules in plain Python: the accepted fields, or None."""
    if not isinstance(doc, dict):
        return None
    name, phone, email = doc.get("name"), doc.get("phone"), doc.get("email")
    amount = _cents(doc.get("amount")) if "amount" in doc else None
    due = doc.get("due_date")
    ok = (isinstance(name, str) and 1 <= len(name) <= 200
          and isinstance(phone, str) and 1 <= len(phone) <= 50
          and ("email" not in doc or (isinstance(email, str) and (
              email == "" or (EMAIL.fullmatch(email) and len(email) <= 200))))
          and _optional_text(doc, "document", 20) and _optional_text(doc, "notes", 1000)
          and _optional_text(doc, "description", 500)
          and ("amount" not in doc or (amount is not None and amount > 0))
          and ("due_date" not in doc or (isinstance(due, str) and (due == "" or _date(due)))))
    if not ok:
        return None

    def clean(key):
        v = doc.get(key)
        return (v.strip() or None) if isinstance(v, str) else None

    charge = amount is not None and bool(due)
    return (name.strip(), phone.strip(), clean("email"), clean("document"), clean("notes"),
            amount if charge else None, _date(due) if charge else None,
            clean("description") if charge else None)


def test_customer_onboarding(spark, sf):
    path, con = sf
    expected = {}
    for seq, body in con.execute("""SELECT DISTINCT seq, body FROM api_requests
                                    WHERE route = 'POST /customers'""").fetchall():
        try:
            parsed = _customer_request(json.loads(body))
        except (TypeError, ValueError):
            parsed = None
        if parsed is not None:
            expected[seq] = parsed
    rows = changes.customer_onboarding_job(spark, path).collect()
    got = {r.seq: (r.name, r.phone, r.email, r.document, r.notes, r.amount, r.due_date,
                   r.description) for r in rows}
    assert got == expected
    assert all((r.payment_id is None) == (r.amount is None) for r in rows)


def test_recurrence_intake(spark, sf):
    path, con = sf
    customers = {r[0] for r in con.execute("SELECT id FROM customers").fetchall()}
    expected = {}
    for seq, body, at in con.execute("""SELECT DISTINCT seq, body, received_at FROM api_requests
                                        WHERE route = 'POST /recurrences'""").fetchall():
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        cid, amount = _number(doc.get("customer_id")), _cents(doc.get("amount"))
        dom = _number(doc.get("day_of_month")) if "day_of_month" in doc else Decimal(1)
        if (cid is None or cid != cid.to_integral_value() or int(cid) not in customers
                or cid <= 0 or amount is None or amount <= 0
                or not _optional_text(doc, "description", 500)
                or dom is None or dom != dom.to_integral_value() or not 1 <= dom <= 28):
            continue
        day = at.date()
        month = dt.date(day.year, day.month, 1)
        if day.day > int(dom):
            month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
        expected[seq] = (int(cid), amount, doc.get("description"), int(dom),
                         month.replace(day=int(dom)))
    got = {r.seq: (r.customer_id, r.amount, r.description, r.day_of_month, r.first_due_date)
           for r in changes.recurrence_intake_job(spark, path).collect()}
    assert got == expected


def test_import_request_rows(spark, sf):
    path, con = sf
    expected = set()
    for seq, body in con.execute("""SELECT DISTINCT seq, body FROM api_requests
                                    WHERE route = 'POST /customers/import'""").fetchall():
        try:
            rows = json.loads(body).get("rows")
        except (TypeError, ValueError, AttributeError):
            continue
        if not isinstance(rows, list):
            continue
        for i, row in enumerate(rows):
            if not isinstance(row, dict):
                continue
            name, phone = row.get("name"), row.get("phone")
            if isinstance(name, str) and name and isinstance(phone, str) and phone:
                sent = [row.get(k) if row.get(k) not in ("", None) else None
                        for k in ("email", "document", "notes")]
                expected.add((seq, i + 2, name.strip(), phone.strip(),
                              *[None if v is None else str(v) for v in sent]))
    got = {(r.seq, r.line_no, r.name, r.phone, r.email, r.document, r.notes)
           for r in changes.import_request_rows_job(spark, path).collect()}
    assert got == expected


def test_portfolio_risk_score(spark, sf):
    path, con = sf
    report = insight.customer_risk_score_job(spark, path).first()
    names = [r[0] for r in con.execute("""
        SELECT c.name FROM customers c JOIN payments p ON p.customer_id = c.id
        GROUP BY c.id, c.name
        HAVING count(*) FILTER (WHERE p.status = 'overdue'
                                OR (p.status = 'pending' AND p.due_date < DATE '2025-06-30')) > 0
        ORDER BY coalesce(sum(p.amount) FILTER (WHERE p.status NOT IN ('paid', 'cancelled')), 0)
                 DESC, c.id
        LIMIT 5""").fetchall()]
    assert report.high_risk_customers == names
    billed, late = con.execute("""
        SELECT sum(amount) FILTER (WHERE status <> 'cancelled'),
               sum(amount) FILTER (WHERE status = 'overdue'
                                   OR (status = 'pending' AND due_date < DATE '2025-06-30'))
        FROM payments""").fetchone()
    assert report.score == round(float((1 - late / billed) * 100), 1)
    assert report.band == ("green" if report.score >= 70 else
                           "amber" if report.score >= 40 else "red")


def test_payment_link_refresh(spark, sf):
    path, con = sf
    rows = collections.payment_link_refresh_job(spark, path).collect()
    expected = {r[0]: r[1:] for r in con.execute("""
        WITH t AS (
          SELECT id FROM payments p WHERE (status = 'pending' OR (status = 'overdue' AND NOT EXISTS (
              SELECT 1 FROM message_logs m WHERE m.payment_id = p.id
                AND CAST(m.sent_at AS DATE) = DATE '2025-06-30')))
            AND NOT EXISTS (SELECT 1 FROM pix_links l WHERE l.payment_id = p.id AND
                (l.expires_at IS NULL OR l.expires_at >= TIMESTAMP '2025-06-30 12:00:00')))
        SELECT t.id, (SELECT max(id) FROM pix_links l WHERE l.payment_id = t.id),
          (SELECT arg_max(created_at, id) FROM pix_links l WHERE l.payment_id = t.id)
        FROM t""").fetchall()}
    assert {r.payment_id for r in rows} == set(expected)
    high = con.execute("SELECT max(id) FROM pix_links").fetchone()[0]
    tokens = con.execute("SELECT list(token) FROM pix_links").fetchone()[0]
    assert len({r.token for r in rows}) == len(rows) and not ({r.token for r in rows} & set(tokens))
    new_ids = [r.link_id for r in rows if expected[r.payment_id][0] is None]
    assert len(set(new_ids)) == len(new_ids) and all(i > high for i in new_ids)
    for r in rows:
        old_id, old_created = expected[r.payment_id]
        if old_id is not None:
            assert (r.link_id, r.created_at) == (old_id, old_created)
        else:
            assert r.created_at == dt.datetime(2025, 6, 30, 12)
        assert r.url == "https://cobranca.example.com/pix/" + r.token
        assert r.expires_at == dt.datetime(2025, 7, 3, 12)
        assert r.gateway_charge_id is None and r.pix_copy_paste is None


def test_hourly_dunning_cycle(spark, sf):
    path, con = sf
    outbox = collections.hourly_dunning_cycle_job(spark, path)
    sql = f"""
    WITH s AS ({collections_sql.SUPPRESS_ALREADY_SENT}),
    d AS (SELECT s.payment_id, s.type, c.id AS customer_id, c.phone, c.email,
            regexp_replace(c.phone, '[^0-9]', '', 'g') AS digits
          FROM s JOIN payments p ON p.id = s.payment_id JOIN customers c ON c.id = p.customer_id)
    SELECT payment_id, type, 'whatsapp' AS channel, DATE '2025-06-30' AS day, customer_id,
      CASE WHEN starts_with(digits, '55') THEN digits ELSE '55' || digits END AS recipient FROM d
    UNION ALL
    SELECT payment_id, type, 'email', DATE '2025-06-30', customer_id, email FROM d
    WHERE email IS NOT NULL AND email <> ''
    """
    assert_same(outbox.drop("message"), con, sql)
    live = {}
    for pid, url in con.execute("""
            SELECT payment_id, arg_max(url, id) FROM pix_links
            WHERE expires_at IS NULL OR expires_at >= TIMESTAMP '2025-06-30 12:00:00'
            GROUP BY payment_id""").fetchall():
        live[pid] = url
    names = dict(con.execute("SELECT p.id, c.name FROM payments p JOIN customers c "
                             "ON c.id = p.customer_id").fetchall())
    for r in outbox.collect():
        assert names[r.payment_id] in r.message
        url = live.get(r.payment_id)
        assert (url in r.message) if url else "https://cobranca.example.com/pix/" in r.message
