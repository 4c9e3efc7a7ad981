"""Expected results as SQL (DuckDB dialect) for the deterministic collections jobs."""

from receivo.plans.changes_sql import RECEIVED_PAYMENTS

_FLAGGED = """
SELECT * REPLACE (CASE WHEN status = 'pending' AND due_date < DATE '2025-06-30'
                       THEN 'overdue' ELSE status END AS status)
FROM payments
"""

DUNNING_CANDIDATES = f"""
WITH p AS ({_FLAGGED}),
t AS (
  SELECT p.*, CASE WHEN status = 'pending' AND due_date = DATE '2025-07-02' THEN 'reminder_before'
                   WHEN status = 'pending' AND due_date = DATE '2025-06-30' THEN 'due_today'
                   WHEN status = 'overdue' THEN 'overdue' END AS type
  FROM p)
SELECT t.id AS payment_id, t.type, t.customer_id, c.name, c.phone, c.email, t.amount, t.due_date
FROM t JOIN customers c ON c.id = t.customer_id WHERE t.type IS NOT NULL
"""

SUPPRESS_ALREADY_SENT = f"""
SELECT d.payment_id, d.type FROM ({DUNNING_CANDIDATES}) d
WHERE NOT EXISTS (SELECT 1 FROM message_logs m WHERE m.payment_id = d.payment_id
                  AND m.type = d.type AND CAST(m.sent_at AS DATE) = DATE '2025-06-30')
"""

DUNNING_BACKFILL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2025-06-15', DATE '2025-07-05', INTERVAL 1 DAY) g(d)),
state AS (
  SELECT days.day, p.id, p.due_date,
    CASE WHEN p.status = 'pending' AND p.due_date < days.day THEN 'overdue' ELSE p.status END AS st
  FROM days, payments p WHERE p.customer_id IN (SELECT id FROM customers)),
cand AS (
  SELECT day, id AS payment_id,
    CASE WHEN st = 'pending' AND due_date = day + 2 THEN 'reminder_before'
         WHEN st = 'pending' AND due_date = day THEN 'due_today'
         WHEN st = 'overdue' THEN 'overdue' END AS type
  FROM state)
SELECT day, payment_id, type FROM cand c
WHERE type IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM message_logs m WHERE m.payment_id = c.payment_id AND m.type = c.type
    AND CAST(m.sent_at AS DATE) = c.day)
"""

GATEWAY_CUSTOMER_MATCHING = """
SELECT c.id AS customer_id, CASE WHEN g.gid IS NULL THEN 'create' ELSE 'match' END AS action,
  g.gid AS gateway_customer_id, regexp_replace(c.phone, '[^0-9]', '', 'g') AS mobile_phone
FROM customers c LEFT JOIN (SELECT name, min(id) AS gid FROM gateway_customers GROUP BY name) g
  ON g.name = c.name
"""

GATEWAY_CHARGE_REQUESTS = f"""
SELECT p.id AS payment_id, m.gateway_customer_id, 'PIX' AS billing_type, p.amount AS value,
  p.due_date, CASE WHEN p.description IS NULL OR p.description = '' THEN 'Cobrança'
                   ELSE p.description END AS description,
  CAST(p.id AS VARCHAR) AS external_reference
FROM payments p JOIN ({GATEWAY_CUSTOMER_MATCHING}) m ON m.customer_id = p.customer_id
WHERE p.status IN ('pending', 'overdue') AND NOT EXISTS (
  SELECT 1 FROM pix_links l WHERE l.payment_id = p.id
    AND (l.expires_at IS NULL OR l.expires_at >= TIMESTAMP '2025-06-30 12:00:00'))
"""

RENDER_REMINDER_SOURCES = f"""
WITH r AS (
  SELECT payment_id, arg_max(text, (created_at, reply_id)) AS text FROM model_replies
  WHERE kind = 'message' AND payment_id IS NOT NULL AND trim(text, ' \t\n\r') <> ''
  GROUP BY payment_id)
SELECT s.payment_id, s.type, CASE WHEN r.text IS NULL THEN 'template' ELSE 'model' END AS source
FROM ({SUPPRESS_ALREADY_SENT}) s LEFT JOIN r ON r.payment_id = s.payment_id
"""

DELIVERY_ROUNDTRIP = f"""
WITH due AS (
  SELECT s.payment_id, s.type, c.email FROM ({SUPPRESS_ALREADY_SENT}) s
  JOIN payments p ON p.id = s.payment_id JOIN customers c ON c.id = p.customer_id),
m AS (SELECT payment_id, type, 'whatsapp' AS channel FROM due
      UNION ALL SELECT payment_id, type, 'email' FROM due WHERE email <> ''),
s AS (
  SELECT m.*, (SELECT max(CASE WHEN r.status IN ('sent', 'mock') THEN 2 WHEN r.status = 'failed' THEN 1 END)
               FROM delivery_receipts r WHERE r.payment_id = m.payment_id AND r.type = m.type
                 AND r.channel = m.channel AND r.day = DATE '2025-06-30') AS best FROM m)
SELECT k.channel, count(s.payment_id) AS messages, count(*) FILTER (best = 2) AS sent,
  count(*) FILTER (best = 1) AS failed, count(s.payment_id) FILTER (best IS NULL) AS missing
FROM (VALUES ('whatsapp'), ('email')) k(channel) LEFT JOIN s ON s.channel = k.channel GROUP BY 1
"""

COLLECTIONS_DAY = f"""
WITH e AS (SELECT DISTINCT payment_id FROM ({RECEIVED_PAYMENTS}) WHERE received_at <= TIMESTAMP '2025-07-01 23:00:00'),
plans AS (SELECT *, make_date(2025, 7, day_of_month) AS due FROM recurrences r WHERE active AND NOT EXISTS (
  SELECT 1 FROM payments p WHERE p.recurrence_id = r.id AND date_trunc('month', p.due_date) = DATE '2025-07-01')),
after AS (
  SELECT 'payments' AS table_name, id, customer_id, amount, due_date, status AS old_status,
    CASE WHEN status <> 'paid' AND id IN (SELECT payment_id FROM e WHERE payment_id IS NOT NULL) THEN 'paid'
         WHEN status = 'pending' AND due_date < DATE '2025-07-01' THEN 'overdue' ELSE status END AS status, id AS charge
  FROM payments
  UNION ALL SELECT 'recurrences', id, customer_id, amount, due, NULL, 'pending', NULL FROM plans),
sent AS (SELECT payment_id, type FROM message_logs WHERE CAST(sent_at AS DATE) = DATE '2025-07-01'
  UNION ALL SELECT payment_id, type FROM delivery_receipts
  WHERE status IN ('sent', 'mock') AND CAST(sent_at AS DATE) = DATE '2025-07-01'),
due AS (SELECT *, CASE WHEN status = 'pending' AND due_date = DATE '2025-07-03' THEN 'reminder_before'
    WHEN status = 'pending' AND due_date = DATE '2025-07-01' THEN 'due_today'
    WHEN status = 'overdue' THEN 'overdue' END AS type FROM after
  WHERE customer_id IN (SELECT id FROM customers))
SELECT 'settled' AS action, table_name, id, customer_id, amount, due_date FROM after
WHERE old_status <> 'paid' AND status = 'paid'
UNION ALL SELECT 'billed', table_name, id, customer_id, amount, due_date FROM after WHERE old_status IS NULL
UNION ALL SELECT 'flagged', table_name, id, customer_id, amount, due_date FROM after
WHERE old_status = 'pending' AND status = 'overdue'
UNION ALL SELECT type, table_name, id, customer_id, amount, due_date FROM due WHERE type IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sent WHERE sent.payment_id = due.charge AND sent.type = due.type)
"""

ORACLES = {
    "dunning_outbox_receipts_roundtrip": DELIVERY_ROUNDTRIP,
    "dunning_candidates": DUNNING_CANDIDATES,
    "suppress_already_sent": SUPPRESS_ALREADY_SENT,
    "dunning_backfill": DUNNING_BACKFILL,
    "gateway_customer_matching": GATEWAY_CUSTOMER_MATCHING,
    "gateway_charge_requests": GATEWAY_CHARGE_REQUESTS,
}
