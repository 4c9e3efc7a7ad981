"""Expected results as SQL (DuckDB dialect) for the deterministic analytics jobs."""

LEDGER_INTEGRITY_AUDIT = """
SELECT 'payments' AS table_name, id, 'orphan_customer' AS problem FROM payments
  WHERE customer_id NOT IN (SELECT id FROM customers)
UNION ALL SELECT 'recurrences', id, 'orphan_customer' FROM recurrences
  WHERE customer_id NOT IN (SELECT id FROM customers)
UNION ALL SELECT 'payments', id, 'dangling_recurrence' FROM payments
  WHERE recurrence_id IS NOT NULL AND recurrence_id NOT IN (SELECT id FROM recurrences)
UNION ALL SELECT 'pix_links', id, 'orphan_payment' FROM pix_links
  WHERE payment_id NOT IN (SELECT id FROM payments)
UNION ALL SELECT 'message_logs', id, 'orphan_payment' FROM message_logs
  WHERE payment_id NOT IN (SELECT id FROM payments)
UNION ALL SELECT 'pix_links', id, 'duplicate_link' FROM pix_links
  WHERE payment_id IN (SELECT payment_id FROM pix_links GROUP BY payment_id HAVING count(*) > 1)
UNION ALL SELECT 'payments', id, 'paid_without_paid_at' FROM payments
  WHERE status = 'paid' AND paid_at IS NULL
UNION ALL SELECT 'payments', id, 'paid_at_not_paid' FROM payments
  WHERE paid_at IS NOT NULL AND status <> 'paid'
"""

COLLECTIONS_WORKLIST = """
WITH late AS (
  SELECT p.*, EXISTS (SELECT 1 FROM pix_links l WHERE l.payment_id = p.id AND
                      (l.expires_at IS NULL OR l.expires_at >= TIMESTAMP '2025-06-30 12:00:00')) AS live
  FROM payments p
  WHERE p.status = 'overdue' OR (p.status = 'pending' AND p.due_date < DATE '2025-06-30')),
g AS (SELECT customer_id, count(*) AS late_count, sum(amount) AS late_amount,
        min(due_date) AS oldest_due_date, count(*) FILTER (WHERE live) AS live_links
      FROM late GROUP BY customer_id)
SELECT g.customer_id, c.name, g.late_count, g.late_amount, g.oldest_due_date,
  CAST(DATE '2025-06-30' - g.oldest_due_date AS INTEGER) AS max_days_overdue,
  CASE WHEN DATE '2025-06-30' - g.oldest_due_date <= 0 THEN 'not_due'
       WHEN DATE '2025-06-30' - g.oldest_due_date <= 3 THEN '1-3'
       WHEN DATE '2025-06-30' - g.oldest_due_date <= 14 THEN '4-14' ELSE '15+' END AS tier,
  CASE WHEN starts_with(regexp_replace(c.phone, '[^0-9]', '', 'g'), '55')
       THEN regexp_replace(c.phone, '[^0-9]', '', 'g')
       ELSE '55' || regexp_replace(c.phone, '[^0-9]', '', 'g') END AS whatsapp,
  g.live_links
FROM g JOIN customers c ON c.id = g.customer_id
"""

RECEIVABLES_AGING = """
WITH o AS (SELECT *, greatest(DATE '2025-06-30' - due_date, 0) AS d FROM payments
           WHERE status IN ('pending', 'overdue'))
SELECT CASE WHEN d <= 0 THEN 'not_due' WHEN d <= 3 THEN '1-3' WHEN d <= 14 THEN '4-14'
            ELSE '15+' END AS tier,
  count(*) AS charges, sum(amount) AS amount, count(DISTINCT customer_id) AS customers
FROM o GROUP BY 1
"""

COLLECTION_RATE_MONTHLY = """
WITH m AS (
  SELECT strftime(due_date, '%Y-%m') AS month,
    coalesce(sum(amount) FILTER (WHERE status <> 'cancelled'), 0) AS billed,
    coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS paid,
    coalesce(sum(amount) FILTER (WHERE status = 'paid' AND CAST(paid_at AS DATE) <= due_date), 0)
      AS paid_on_time
  FROM payments WHERE due_date < DATE '2025-06-30' GROUP BY 1)
SELECT *, CASE WHEN billed > 0 THEN round(CAST(paid_on_time AS DOUBLE) / CAST(billed AS DOUBLE), 4)
               END AS on_time_rate
FROM m
"""

RECURRING_REVENUE_FORECAST = """
WITH p AS (
  SELECT id, amount, date_trunc('month', DATE '2025-06-30')
      + INTERVAL (CASE WHEN 30 > day_of_month THEN 1 ELSE 0 END) MONTH AS first
  FROM recurrences WHERE active)
SELECT strftime(first + INTERVAL (k) MONTH, '%Y-%m') AS month, count(*) AS plans,
  sum(amount) AS amount
FROM p, range(6) r(k) GROUP BY 1
"""

CUSTOMER_MONTHLY_STATEMENT = """
WITH sums AS (
  SELECT customer_id, strftime(due_date, '%Y-%m') AS month,
    coalesce(sum(amount) FILTER (status <> 'cancelled'), 0) AS billed,
    coalesce(sum(amount) FILTER (status = 'paid'), 0) AS received,
    coalesce(sum(amount) FILTER (status IN ('pending', 'overdue')), 0) AS open
  FROM payments GROUP BY ALL),
lists AS (
  SELECT customer_id, strftime(due_date, '%Y-%m') AS month,
    list({'id': p.id, 'amount': amount, 'due_date': due_date, 'status': status,
          'description': description, 'paid_at': paid_at, 'pix_url': url}
         ORDER BY due_date, p.id, url) AS charges
  FROM payments p LEFT JOIN pix_links l ON l.payment_id = p.id GROUP BY ALL)
SELECT s.customer_id, s.month, c.name, l.charges, billed, received, open,
  sum(open) OVER (PARTITION BY s.customer_id ORDER BY s.month) AS balance
FROM sums s JOIN lists l ON l.customer_id = s.customer_id AND l.month = s.month
JOIN customers c ON c.id = s.customer_id
"""

REMINDER_RESPONSE = """
WITH r AS (
  SELECT payment_id, type, CAST(sent_at AS DATE) AS day, min(sent_at) AS at FROM message_logs
  WHERE sent_at IS NOT NULL AND payment_id IN (SELECT id FROM payments) GROUP BY ALL),
credit AS (
  SELECT DISTINCT ON (p.id) r.*, p.amount, CAST(p.paid_at AS DATE) - r.day AS days
  FROM r JOIN payments p ON p.id = r.payment_id AND p.status = 'paid' AND r.at <= p.paid_at
  ORDER BY p.id, r.at DESC, r.type)
SELECT strftime(r.day, '%Y-%m') AS month, r.type, count(*) AS reminders,
  count(DISTINCT r.payment_id) AS charges, count(c.payment_id) AS paid,
  coalesce(sum(c.amount), 0) AS paid_amount, avg(c.days) AS avg_days
FROM r LEFT JOIN credit c ON c.payment_id = r.payment_id AND c.type = r.type AND c.day = r.day
GROUP BY 1, 2
"""

ORACLES = {
    "customer_monthly_statement": CUSTOMER_MONTHLY_STATEMENT,
    "reminder_response": REMINDER_RESPONSE,
    "collection_rate_monthly": COLLECTION_RATE_MONTHLY,
    "recurring_revenue_forecast": RECURRING_REVENUE_FORECAST,
    "receivables_aging": RECEIVABLES_AGING,
    "ledger_integrity_audit": LEDGER_INTEGRITY_AUDIT,
    "collections_worklist": COLLECTIONS_WORKLIST,
}
