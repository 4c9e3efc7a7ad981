"""Expected results as SQL (DuckDB dialect): what the report jobs return.

Each constant is a plain SQL restatement of one job with its default
parameters, over views named after the snapshot tables.  The tests run both
and compare the rows.
"""

PORTFOLIO_SUMMARY = """
SELECT count(*) AS total_payments,
  coalesce(sum(amount) FILTER (WHERE status <> 'cancelled'), 0) AS total_to_receive,
  coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS total_received,
  coalesce(sum(amount) FILTER (WHERE status = 'pending' AND due_date < DATE '2025-06-30'), 0) AS total_overdue,
  coalesce(sum(amount) FILTER (WHERE status = 'pending' AND due_date >= DATE '2025-06-30'), 0) AS total_pending,
  count(*) FILTER (WHERE status = 'paid') AS count_paid,
  count(*) FILTER (WHERE status = 'pending' AND due_date < DATE '2025-06-30') AS count_overdue,
  count(*) FILTER (WHERE status = 'pending' AND due_date >= DATE '2025-06-30') AS count_pending
FROM payments
"""

TRAILING_MONTHLY = """
SELECT strftime(due_date, '%Y-%m') AS month,
  coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS received,
  coalesce(sum(amount) FILTER (WHERE status IN ('pending', 'overdue')), 0) AS pending
FROM payments WHERE due_date >= DATE '2024-12-01' + INTERVAL 29 DAY
GROUP BY 1
"""

PERIOD_SUMMARY = """
SELECT count(*) AS total_payments,
  coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS total_received,
  coalesce(sum(amount) FILTER (WHERE status IN ('pending', 'overdue')), 0) AS total_pending,
  coalesce(sum(amount) FILTER (WHERE status = 'overdue'), 0) AS total_overdue,
  count(*) FILTER (WHERE status = 'paid') AS count_paid,
  count(*) FILTER (WHERE status = 'overdue') AS count_overdue
FROM payments WHERE due_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""

PERIOD_MONTHLY = """
SELECT strftime(due_date, '%Y-%m') AS month,
  coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS received,
  coalesce(sum(amount) FILTER (WHERE status IN ('pending', 'overdue')), 0) AS pending,
  count(*) AS total
FROM payments WHERE due_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY 1
"""

MONTHLY_SHARE_OF_PEAK = """
WITH m AS (
  SELECT strftime(due_date, '%Y-%m') AS month, month(min(due_date)) AS mon,
    coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS received
  FROM payments WHERE due_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY 1)
SELECT month, received,
  CAST(round(received * 100 / greatest(max(received) OVER (), 1)) AS INTEGER) AS share,
  ['jan.', 'fev.', 'mar.', 'abr.', 'mai.', 'jun.', 'jul.', 'ago.', 'set.', 'out.', 'nov.', 'dez.'][mon] AS label
FROM m
"""

TOP_DEBTORS = """
WITH per AS (
  SELECT customer_id,
    coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS paid,
    coalesce(sum(amount) FILTER (WHERE status = 'overdue'), 0) AS overdue,
    count(*) AS total_payments
  FROM payments WHERE due_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(per.overdue, 0) DESC, c.id) AS INTEGER) AS rank,
  c.id, c.name, c.phone, coalesce(per.paid, 0) AS paid, coalesce(per.overdue, 0) AS overdue,
  coalesce(per.total_payments, 0) AS total_payments
FROM customers c LEFT JOIN per ON per.customer_id = c.id
ORDER BY overdue DESC, c.id LIMIT 10
"""

_BALANCES = """
SELECT c.*, count(p.id) AS total_payments, coalesce(sum(p.amount), 0) AS total_amount,
  coalesce(sum(p.amount) FILTER (WHERE p.status = 'paid'), 0) AS paid_amount,
  coalesce(sum(p.amount) FILTER (WHERE p.status = 'overdue'), 0) AS overdue_amount
FROM customers c LEFT JOIN payments p ON p.customer_id = c.id
{where}
GROUP BY ALL
"""

CUSTOMER_BALANCES = _BALANCES.format(where="")

_ASCII_FOLD = "translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

QUICK_SEARCH = """
WITH b AS ({balances})
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
  id, name, phone, total_payments, total_amount, paid_amount, overdue_amount
FROM b ORDER BY created_at DESC NULLS LAST, id LIMIT 6
""".format(balances=_BALANCES.format(where="WHERE " + " OR ".join(
    _ASCII_FOLD.format(f"c.{col}") + " LIKE '%an%'" for col in ("name", "phone", "email"))))

SEARCH_CUSTOMERS = "SELECT * FROM customers WHERE " + " OR ".join(
    _ASCII_FOLD.format(col) + " LIKE '%jo%o%'" for col in ("name", "phone", "email"))

CUSTOMER_STATEMENT_TOTALS = """
SELECT c.id,
  coalesce(sum(p.amount) FILTER (WHERE p.status <> 'cancelled'), 0) AS total,
  coalesce(sum(p.amount) FILTER (WHERE p.status = 'paid'), 0) AS received,
  coalesce(sum(p.amount) FILTER (WHERE p.status IN ('pending', 'overdue')), 0) AS pending
FROM customers c LEFT JOIN payments p ON p.customer_id = c.id GROUP BY c.id
"""

CUSTOMER_PAID_TOTALS = """
SELECT c.id, c.name, count(p.id) AS total_payments,
  coalesce(sum(p.amount) FILTER (WHERE p.status = 'paid'), 0) AS paid_amount
FROM customers c LEFT JOIN payments p ON p.customer_id = c.id GROUP BY c.id, c.name
"""

CUSTOMER_RISK_FEATURES = """
SELECT c.id, c.name,
  count(p.id) FILTER (WHERE p.status = 'paid') AS paid,
  count(p.id) FILTER (WHERE p.status = 'overdue' OR (p.status = 'pending' AND p.due_date < DATE '2025-06-30')) AS overdue,
  count(p.id) FILTER (WHERE p.status = 'pending' AND p.due_date >= DATE '2025-06-30') AS pending,
  coalesce(sum(p.amount) FILTER (WHERE p.status NOT IN ('paid', 'cancelled')), 0) AS total_owed
FROM customers c LEFT JOIN payments p ON p.customer_id = c.id GROUP BY c.id, c.name
"""

PORTFOLIO_RISK_TOTALS = """
SELECT coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS total_received,
  coalesce(sum(amount) FILTER (WHERE status = 'overdue' OR (status = 'pending' AND due_date < DATE '2025-06-30')), 0) AS total_overdue
FROM payments
"""

FILTER_PAYMENTS = """
SELECT * FROM payments WHERE status = 'overdue' AND customer_id = 1
  AND due_date >= DATE '2025-01-01' AND due_date <= DATE '2025-06-30'
"""

FLAG_LATE_PAYMENTS = """
SELECT id, status, due_date,
  coalesce(status = 'pending' AND due_date < DATE '2025-06-30', false) AS is_lapsed,
  coalesce(status = 'pending' AND due_date < DATE '2025-06-30', false) OR coalesce(status = 'overdue', false) AS is_late
FROM payments
"""

PAYMENT_LEDGER = """
SELECT p.*, c.name AS customer_name, c.phone AS customer_phone, l.url AS pix_url
FROM payments p JOIN customers c ON c.id = p.customer_id
LEFT JOIN pix_links l ON l.payment_id = p.id
"""

RECURRENCE_LIST = """
SELECT r.*, c.name AS customer_name, c.phone AS customer_phone
FROM recurrences r JOIN customers c ON c.id = r.customer_id
"""

MESSAGE_HISTORY = """
SELECT m.id, m.payment_id, m.type, m.status, m.message_body, m.sent_at,
  c.name AS customer_name, c.phone AS customer_phone, p.amount, p.due_date
FROM message_logs m JOIN payments p ON p.id = m.payment_id JOIN customers c ON c.id = p.customer_id
"""

RECENT_MESSAGES = """
SELECT CAST(row_number() OVER (ORDER BY m.sent_at DESC NULLS LAST, m.id) AS INTEGER) AS rank,
  m.id, m.payment_id, m.type, m.status, m.sent_at,
  c.name AS customer_name, c.phone AS customer_phone, p.amount
FROM message_logs m JOIN payments p ON p.id = m.payment_id JOIN customers c ON c.id = p.customer_id
ORDER BY m.sent_at DESC NULLS LAST, m.id LIMIT 10
"""

LATEST_PAYMENTS = """
SELECT CAST(row_number() OVER (ORDER BY p.due_date DESC, p.id) AS INTEGER) AS rank,
  p.id, c.name AS customer_name, p.amount, p.due_date, p.status, p.description
FROM payments p JOIN customers c ON c.id = p.customer_id
ORDER BY p.due_date DESC, p.id LIMIT 20
"""

UPCOMING_PAYMENTS = """
SELECT p.id, p.customer_id, p.amount, p.due_date, p.description,
  c.name AS customer_name, c.phone AS customer_phone, l.url AS pix_url
FROM payments p JOIN customers c ON c.id = p.customer_id
LEFT JOIN pix_links l ON l.payment_id = p.id
WHERE p.status = 'pending' AND p.due_date BETWEEN DATE '2025-06-30' AND DATE '2025-07-07'
"""

LIVE_LINKS = """
SELECT * FROM pix_links WHERE expires_at IS NULL OR expires_at >= TIMESTAMP '2025-06-30 12:00:00'
"""

PAYMENT_AGING = """
SELECT id, CAST(due_date - DATE '2025-06-30' AS INTEGER) AS days_until_due,
  due_date - DATE '2025-06-30' <= 1 AS urgent,
  CAST(greatest(DATE '2025-06-30' - due_date, 0) AS INTEGER) AS days_overdue,
  CASE WHEN DATE '2025-06-30' - due_date <= 0 THEN 'not_due'
       WHEN DATE '2025-06-30' - due_date <= 3 THEN '1-3'
       WHEN DATE '2025-06-30' - due_date <= 14 THEN '4-14' ELSE '15+' END AS tier
FROM payments
"""

_BRL = ("CASE WHEN {x} < 0 THEN '-' ELSE '' END || 'R$' || chr(160) || "
        "translate(format('{{:,.2f}}', abs(coalesce({x}, 0))), ',.', '.,')")

_STATUS_LABEL = ("CASE {s} WHEN 'pending' THEN 'Pendente' WHEN 'paid' THEN 'Pago' "
                 "WHEN 'overdue' THEN 'Vencido' WHEN 'cancelled' THEN 'Cancelado' ELSE {s} END")

LOCALIZE_LEDGER = f"""
SELECT id, {_BRL.format(x='amount')} AS amount_text,
  strftime(due_date, '%d/%m/%Y') AS due_text,
  coalesce(strftime(paid_at, '%d/%m/%Y, %H:%M'), '—') AS paid_text,
  {_STATUS_LABEL.format(s='status')} AS status_text
FROM payments
"""

NORMALIZE_CONTACTS = """
WITH d AS (SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers)
SELECT id, digits,
  CASE WHEN starts_with(digits, '55') THEN digits ELSE '55' || digits END AS whatsapp,
  '+' || CASE WHEN starts_with(digits, '55') THEN digits ELSE '55' || digits END AS plus,
  CASE WHEN length(digits) = 11 THEN '(' || digits[1:2] || ') ' || digits[3:7] || '-' || digits[8:11]
       WHEN length(digits) = 10 THEN '(' || digits[1:2] || ') ' || digits[3:6] || '-' || digits[7:10]
       ELSE phone END AS display,
  starts_with(digits, '55') AND length(digits) IN (10, 11) AS ambiguous
FROM d
"""

_STATEMENT_CHARGES = """
SELECT p.*, c.name AS customer_name, c.phone AS customer_phone, c.email AS customer_email
FROM payments p JOIN customers c ON c.id = p.customer_id
WHERE p.due_date >= DATE '2025-01-01' AND p.due_date <= DATE '2025-06-30'
"""

STATEMENT_ROWS = f"""
SELECT row_number() OVER (ORDER BY due_date DESC, id) AS position, id AS payment_id,
  customer_name, customer_phone, {_BRL.format(x='amount')} AS amount_text,
  strftime(due_date, '%d/%m/%Y') AS due_text, {_STATUS_LABEL.format(s='status')} AS status_text,
  CASE WHEN description IS NULL OR description = '' THEN '—' ELSE description END AS description_text
FROM ({_STATEMENT_CHARGES})
"""

STATEMENT_TOTALS = f"""
SELECT count(*) AS count, coalesce(sum(amount), 0) AS total,
  coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS paid,
  coalesce(sum(amount), 0) - coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS outstanding
FROM ({_STATEMENT_CHARGES})
"""

_Q = "'\"' || replace(coalesce({0}, ''), '\"', '\"\"') || '\"'"

PAYMENTS_CSV_EXPORT = f"""
SELECT 1 AS line_no,
  chr(65279) || 'Cliente;Telefone;Email;Valor (R$);Vencimento;Status;Pago em;Descrição;Criado em' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY due_date DESC, id),
  concat_ws(';', {_Q.format('customer_name')}, {_Q.format('customer_phone')},
    {_Q.format('customer_email')}, {_Q.format("replace(CAST(amount AS VARCHAR), '.', ',')")},
    {_Q.format("strftime(due_date, '%d/%m/%Y')")}, {_Q.format(_STATUS_LABEL.format(s='status'))},
    {_Q.format("strftime(paid_at, '%d/%m/%Y')")}, {_Q.format('description')},
    {_Q.format("strftime(created_at, '%d/%m/%Y')")})
FROM ({_STATEMENT_CHARGES})
"""

CUSTOMER_STATEMENT = """
WITH items AS (
  SELECT p.customer_id, p.id, p.amount, p.due_date, p.status, p.description, p.paid_at,
    l.url AS pix_url
  FROM payments p LEFT JOIN pix_links l ON l.payment_id = p.id),
g AS (
  SELECT customer_id,
    list({'id': id, 'amount': amount, 'due_date': due_date, 'status': status,
          'description': description, 'paid_at': paid_at, 'pix_url': pix_url}
         ORDER BY due_date, id, pix_url NULLS FIRST) AS payments
  FROM items GROUP BY customer_id)
SELECT c.id, c.name, c.phone, c.email, coalesce(g.payments, []) AS payments
FROM customers c LEFT JOIN g ON g.customer_id = c.id
"""

ORACLES = {
    "customer_statement": CUSTOMER_STATEMENT,
    "portfolio_summary": PORTFOLIO_SUMMARY,
    "trailing_monthly": TRAILING_MONTHLY,
    "period_summary": PERIOD_SUMMARY,
    "period_monthly": PERIOD_MONTHLY,
    "monthly_share_of_peak": MONTHLY_SHARE_OF_PEAK,
    "top_debtors": TOP_DEBTORS,
    "customer_balances": CUSTOMER_BALANCES,
    "quick_search": QUICK_SEARCH,
    "search_customers": SEARCH_CUSTOMERS,
    "customer_statement_totals": CUSTOMER_STATEMENT_TOTALS,
    "customer_paid_totals": CUSTOMER_PAID_TOTALS,
    "customer_risk_features": CUSTOMER_RISK_FEATURES,
    "portfolio_risk_totals": PORTFOLIO_RISK_TOTALS,
    "filter_payments": FILTER_PAYMENTS,
    "flag_late_payments": FLAG_LATE_PAYMENTS,
    "payment_ledger": PAYMENT_LEDGER,
    "recurrence_list": RECURRENCE_LIST,
    "message_history": MESSAGE_HISTORY,
    "recent_messages": RECENT_MESSAGES,
    "latest_payments": LATEST_PAYMENTS,
    "upcoming_payments": UPCOMING_PAYMENTS,
    "live_links": LIVE_LINKS,
    "payment_aging": PAYMENT_AGING,
    "localize_ledger": LOCALIZE_LEDGER,
    "normalize_contacts": NORMALIZE_CONTACTS,
    "statement_rows": STATEMENT_ROWS,
    "statement_totals": STATEMENT_TOTALS,
    "payments_csv_export": PAYMENTS_CSV_EXPORT,
}
