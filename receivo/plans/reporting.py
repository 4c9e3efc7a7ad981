"""Report jobs over a ledger snapshot folder.

Each job takes the session and the snapshot folder (holding
``customers.parquet``, ``payments.parquet`` and so on) plus keyword parameters,
and returns a lazy DataFrame; the caller decides where to write it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from receivo.operators import listings, reports
from receivo.plans import defaults as D
from receivo.sources.ledger import load_ledger, read_table


def _both(start, end):
    """Month bounds for scans of a period that applies only with both bounds."""
    return (start, end) if start is not None and end is not None else None


def _months_back(as_of: dt.date, months: int) -> dt.date:
    index = as_of.year * 12 + as_of.month - 1 - months
    return dt.date(index // 12, index % 12 + 1, 1)


def portfolio_summary_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Dashboard totals as of a day (overdue = still pending past due)."""
    return reports.portfolio_summary(read_table(spark, path, "payments"), as_of)


def trailing_monthly_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Received and open sums per due month from six months back."""
    payments = read_table(spark, path, "payments", months=(_months_back(as_of, 6), None))
    return reports.trailing_monthly(payments, as_of)


def period_summary_job(spark: SparkSession, path: str, start: dt.date | None = D.PERIOD_START,
                       end: dt.date | None = D.PERIOD_END) -> DataFrame:
    """Totals of a due-date period (overdue = flagged)."""
    payments = read_table(spark, path, "payments", months=_both(start, end))
    return reports.period_summary(payments, start, end)


def period_monthly_job(spark: SparkSession, path: str, start: dt.date | None = D.PERIOD_START,
                       end: dt.date | None = D.PERIOD_END) -> DataFrame:
    """Received, open and charge count per due month of a period."""
    payments = read_table(spark, path, "payments", months=_both(start, end))
    return reports.period_monthly(payments, start, end)


def monthly_share_of_peak_job(spark: SparkSession, path: str,
                              start: dt.date | None = D.PERIOD_START,
                              end: dt.date | None = D.PERIOD_END) -> DataFrame:
    """Each month's received amount as a share of the best month."""
    payments = read_table(spark, path, "payments", months=_both(start, end))
    monthly = reports.period_monthly(payments, start, end)
    return reports.monthly_share_of_peak(monthly)


def top_debtors_job(spark: SparkSession, path: str, start: dt.date | None = D.PERIOD_START,
                    end: dt.date | None = D.PERIOD_END, k: int = 10) -> DataFrame:
    """The k customers with the largest flagged-overdue sums in a period."""
    led = load_ledger(spark, path, months=_both(start, end))
    return reports.top_debtors(led.customers, led.payments, start, end, k)


def customer_balances_job(spark: SparkSession, path: str, search: str | None = None) -> DataFrame:
    """Every customer (or those matching a search) with charge totals."""
    led = load_ledger(spark, path)
    return reports.customer_balances(led.customers, led.payments, search)


def customer_statement_totals_job(spark: SparkSession, path: str) -> DataFrame:
    """Per customer: billed without cancelled, received and open."""
    led = load_ledger(spark, path)
    return reports.customer_statement_totals(led.customers, led.payments)


def customer_paid_totals_job(spark: SparkSession, path: str) -> DataFrame:
    """Per customer: number of charges and amount paid."""
    led = load_ledger(spark, path)
    return reports.customer_paid_totals(led.customers, led.payments)


def customer_risk_features_job(spark: SparkSession, path: str,
                               as_of: dt.date = D.AS_OF) -> DataFrame:
    """Per customer: paid, late and current counts and amount owed."""
    led = load_ledger(spark, path)
    return reports.customer_risk_features(led.customers, led.payments, as_of)


def portfolio_risk_totals_job(spark: SparkSession, path: str,
                              as_of: dt.date = D.AS_OF) -> DataFrame:
    """Received amount and late amount (flagged or lapsed)."""
    return reports.portfolio_risk_totals(read_table(spark, path, "payments"), as_of)


def quick_search_job(spark: SparkSession, path: str, term: str = "an", k: int = 6) -> DataFrame:
    """The first k customer balances matching the header search."""
    led = load_ledger(spark, path)
    return reports.quick_search(led.customers, led.payments, term, k)


def search_customers_job(spark: SparkSession, path: str, term: str = "Jo%o") -> DataFrame:
    """Customers whose name, phone or e-mail contains a term."""
    return reports.search_customers(read_table(spark, path, "customers"), term)


def filter_payments_job(spark: SparkSession, path: str, status: str | None = "overdue",
                        customer_id: int | None = 1, start: dt.date | None = D.PERIOD_START,
                        end: dt.date | None = D.PERIOD_END) -> DataFrame:
    """Charges filtered by status, customer and due-date bounds."""
    payments = read_table(spark, path, "payments", months=(start, end))
    return reports.filter_payments(payments, status, customer_id, start, end)


def flag_late_payments_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Each charge with its lapsed and late flags."""
    return reports.flag_late_payments(read_table(spark, path, "payments"), as_of)


def payment_ledger_job(spark: SparkSession, path: str, status: str | None = None,
                       customer_id: int | None = None, start: dt.date | None = None,
                       end: dt.date | None = None, search: str | None = None) -> DataFrame:
    """The charge list with customer contact and link URL."""
    led = load_ledger(spark, path, months=(start, end))
    return listings.payment_ledger(led.payments, led.customers, led.pix_links, status,
                                   customer_id, start, end, search)


def customer_statement_job(spark: SparkSession, path: str) -> DataFrame:
    """Each customer with the sorted array of its charges and links."""
    led = load_ledger(spark, path)
    return listings.customer_statement(led.customers, led.payments, led.pix_links)


def recurrence_list_job(spark: SparkSession, path: str) -> DataFrame:
    """Monthly plans with customer name and phone, newest first."""
    led = load_ledger(spark, path)
    return listings.recurrence_list(led.recurrences, led.customers)


def message_history_job(spark: SparkSession, path: str) -> DataFrame:
    """Logged reminders with customer and charge details."""
    led = load_ledger(spark, path)
    return listings.message_history(led.message_logs, led.payments, led.customers)


def recent_messages_job(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The k latest logged reminders."""
    led = load_ledger(spark, path)
    return listings.recent_messages(led.message_logs, led.payments, led.customers, k)


def latest_payments_job(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """The k charges with the latest due dates."""
    led = load_ledger(spark, path)
    return listings.latest_payments(led.payments, led.customers, k)


def upcoming_payments_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Pending charges due within the next seven days."""
    led = load_ledger(spark, path, months=(as_of, as_of + dt.timedelta(days=7)))
    return listings.upcoming_payments(led.payments, led.customers, led.pix_links, as_of)


def live_links_job(spark: SparkSession, path: str, now: dt.datetime = D.SNAPSHOT_TIME) -> DataFrame:
    """Payment links still valid at a moment."""
    return listings.live_links(read_table(spark, path, "pix_links"), now)


def localize_ledger_job(spark: SparkSession, path: str) -> DataFrame:
    """pt-BR display columns for every charge."""
    return listings.localize_ledger(read_table(spark, path, "payments"))


def normalize_contacts_job(spark: SparkSession, path: str) -> DataFrame:
    """Messaging forms of every customer's phone."""
    return listings.normalize_contacts(read_table(spark, path, "customers"))


def payment_aging_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Days to due, urgency, days overdue and tone tier per charge."""
    return listings.payment_aging(read_table(spark, path, "payments"), as_of)


def statement_rows_job(spark: SparkSession, path: str, start: dt.date | None = D.PERIOD_START,
                       end: dt.date | None = D.PERIOD_END, status: str | None = "all") -> DataFrame:
    """Rows of the printable statement, latest due first."""
    led = load_ledger(spark, path, months=(start, end))
    return listings.statement_rows(led.payments, led.customers, start, end, status)


def statement_totals_job(spark: SparkSession, path: str, start: dt.date | None = D.PERIOD_START,
                         end: dt.date | None = D.PERIOD_END,
                         status: str | None = "all") -> DataFrame:
    """Footer totals of the printable statement."""
    led = load_ledger(spark, path, months=(start, end))
    return listings.statement_totals(led.payments, led.customers, start, end, status)


def payments_csv_export_job(spark: SparkSession, path: str,
                            start: dt.date | None = D.PERIOD_START,
                            end: dt.date | None = D.PERIOD_END,
                            status: str | None = "all") -> DataFrame:
    """Lines of the semicolon CSV export, numbered in order."""
    led = load_ledger(spark, path, months=(start, end))
    return listings.export_payments_lines(led.payments, led.customers, start, end, status)
