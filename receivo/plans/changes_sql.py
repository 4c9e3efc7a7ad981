"""Expected results as SQL (DuckDB dialect) for the deterministic change jobs."""

MARK_OVERDUE = """
SELECT * REPLACE (CASE WHEN status = 'pending' AND due_date < DATE '2025-06-30'
                       THEN 'overdue' ELSE status END AS status)
FROM payments
"""

RECEIVED_PAYMENTS = """
SELECT received_at, TRY_CAST(NULLIF(regexp_extract(ref, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS payment_id,
  TRY_CAST(json_extract_string(body, '$.payment.value') AS DECIMAL(38,2)) AS value
FROM (
  SELECT received_at, body, json_extract_string(body, '$.payment.externalReference') AS ref,
    json_type(body, '$.payment.externalReference') AS t
  FROM gateway_events WHERE json_valid(body))
WHERE json_extract_string(body, '$.event') = 'PAYMENT_RECEIVED'
  AND ((t = 'VARCHAR' AND ref <> '') OR (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(ref AS DOUBLE) <> 0))
"""

SETTLE_GATEWAY_EVENTS = f"""
WITH e AS (SELECT payment_id, max(received_at) AS at FROM ({RECEIVED_PAYMENTS}) WHERE payment_id IS NOT NULL
           GROUP BY payment_id)
SELECT p.* REPLACE (CASE WHEN e.at IS NULL THEN p.status ELSE 'paid' END AS status,
                    CASE WHEN e.at IS NULL THEN p.paid_at ELSE e.at END AS paid_at)
FROM payments p LEFT JOIN e ON e.payment_id = p.id
"""

GATEWAY_SETTLEMENT_RECONCILIATION = f"""
WITH e AS (SELECT * FROM ({RECEIVED_PAYMENTS}) WHERE payment_id IS NOT NULL),
g AS (SELECT payment_id, count(*) AS events, min(received_at) AS first_received_at,
        max(received_at) AS last_received_at FROM e GROUP BY payment_id)
SELECT g.payment_id, g.events, g.first_received_at, g.last_received_at,
  p.status AS status_before, p.amount,
  CASE WHEN p.id IS NULL THEN 'unknown_charge'
       WHEN p.status = 'cancelled' THEN 'cancelled_paid'
       WHEN p.status = 'paid' THEN 'already_paid'
       WHEN EXISTS (SELECT 1 FROM e WHERE e.payment_id = g.payment_id AND e.value <> p.amount)
         THEN 'amount_mismatch'
       WHEN g.events > 1 THEN 'repeated' ELSE 'ok' END AS issue
FROM g LEFT JOIN payments p ON p.id = g.payment_id
"""

_ONCE = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _n FROM api_requests
               WHERE route = '{route}') WHERE _n = 1
"""

PAYMENT_STATUS_CHANGES = f"""
WITH c AS (
  SELECT target_id AS id, seq, received_at,
    CASE WHEN json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status') END AS st
  FROM ({_ONCE.format(route='PATCH /payments/:id/status')})
  WHERE json_valid(body)),
v AS (SELECT id, arg_max(st, seq) AS st, arg_max(received_at, seq) AS at FROM c
      WHERE st IN ('pending', 'paid', 'overdue', 'cancelled') GROUP BY id)
SELECT p.* REPLACE (coalesce(v.st, p.status) AS status,
  CASE WHEN v.id IS NULL THEN p.paid_at WHEN v.st = 'paid' THEN v.at ELSE NULL END AS paid_at)
FROM payments p LEFT JOIN v ON v.id = p.id
"""

RECURRENCE_TOGGLES = f"""
WITH t AS (SELECT target_id AS id, count(*) AS n
           FROM ({_ONCE.format(route='PATCH /recurrences/:id/toggle')}) GROUP BY target_id)
SELECT r.* REPLACE (CASE WHEN coalesce(t.n, 0) % 2 = 1 THEN NOT r.active ELSE r.active END AS active)
FROM recurrences r LEFT JOIN t ON t.id = r.id
"""

RECURRENCE_DELETION = """
SELECT * FROM recurrences WHERE id NOT IN (
  SELECT target_id FROM api_requests WHERE route = 'DELETE /recurrences/:id' AND target_id IS NOT NULL)
"""

CUSTOMER_DELETION_CASCADE = """
WITH c AS (SELECT id FROM customers WHERE id IN (
             SELECT target_id FROM api_requests WHERE route = 'DELETE /customers/:id')),
p AS (SELECT id FROM payments WHERE customer_id IN (SELECT id FROM c))
SELECT 'customers' AS table_name, id FROM c
UNION ALL SELECT 'recurrences', id FROM recurrences WHERE customer_id IN (SELECT id FROM c)
UNION ALL SELECT 'payments', id FROM p
UNION ALL SELECT 'message_logs', id FROM message_logs WHERE payment_id IN (SELECT id FROM p)
UNION ALL SELECT 'pix_links', id FROM pix_links WHERE payment_id IN (SELECT id FROM p)
"""

PAYMENT_DELETION = """
WITH p AS (SELECT id FROM payments WHERE id IN (
             SELECT target_id FROM api_requests WHERE route = 'DELETE /payments/:id'))
SELECT 'payments' AS table_name, id FROM p
UNION ALL SELECT 'message_logs', id FROM message_logs WHERE payment_id IN (SELECT id FROM p)
UNION ALL SELECT 'pix_links', id FROM pix_links WHERE payment_id IN (SELECT id FROM p)
"""

_FIELD = ("CASE WHEN json_type(body, '$.{f}') = 'VARCHAR' AND json_extract_string(body, '$.{f}') <> '' "
          "THEN json_extract_string(body, '$.{f}') END AS {f}")

CUSTOMER_PATCHING = f"""
WITH c AS (
  SELECT target_id AS id, seq, {', '.join(_FIELD.format(f=f) for f in ('name', 'phone', 'email', 'document', 'notes'))}
  FROM ({_ONCE.format(route='PATCH /customers/:id')}) WHERE json_valid(body)),
v AS (SELECT id, {', '.join(f'arg_max({f}, seq) FILTER (WHERE {f} IS NOT NULL) AS {f}' for f in ('name', 'phone', 'email', 'document', 'notes'))}
      FROM c GROUP BY id)
SELECT x.id, {', '.join(f'coalesce(v.{f}, x.{f}) AS {f}' for f in ('name', 'phone', 'email', 'document', 'notes'))}, x.created_at
FROM customers x LEFT JOIN v ON v.id = x.id
"""

RECURRING_BILLING_BACKFILL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2025-06-01', DATE '2025-07-15', INTERVAL 1 DAY) g(d)),
t AS (
  SELECT r.id AS recurrence_id, r.customer_id, r.amount, days.day,
    CAST(date_trunc('month', days.day) + INTERVAL (CASE WHEN day(days.day) > r.day_of_month THEN 1 ELSE 0 END) MONTH
         + INTERVAL (r.day_of_month - 1) DAY AS DATE) AS due_date
  FROM recurrences r, days WHERE r.active),
f AS (SELECT recurrence_id, customer_id, amount, due_date, min(day) AS created_on FROM t GROUP BY ALL)
SELECT recurrence_id, due_date, created_on, customer_id, amount FROM f
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.recurrence_id = f.recurrence_id
                  AND date_trunc('month', p.due_date) = date_trunc('month', f.due_date))
"""

ORACLES = {
    "mark_overdue": MARK_OVERDUE,
    "settle_gateway_events": SETTLE_GATEWAY_EVENTS,
    "gateway_settlement_reconciliation": GATEWAY_SETTLEMENT_RECONCILIATION,
    "payment_status_changes": PAYMENT_STATUS_CHANGES,
    "recurrence_toggles": RECURRENCE_TOGGLES,
    "recurrence_deletion": RECURRENCE_DELETION,
    "customer_deletion_cascade": CUSTOMER_DELETION_CASCADE,
    "payment_deletion": PAYMENT_DELETION,
    "customer_patching": CUSTOMER_PATCHING,
    "recurring_billing_backfill": RECURRING_BILLING_BACKFILL,
}
