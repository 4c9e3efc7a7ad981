"""Row-level listings: charges, statements, plans, logs and display columns.

Listings join the charge fact table to customers and links.  Customers and
links are joined on their keys; Spark broadcasts a side only when its measured
size is below the broadcast threshold, and adaptive execution splits the
partitions of a very large customer (skew join).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivo import schemas
from receivo.functions import formatting as fmt
from receivo.functions import predicates as P
from receivo.functions.text import contains_term, phone_digits, phone_display, whatsapp_number
from receivo.operators.ranking import with_position


LEADING = 4              # rows looked at for each row wanted, at first
WIDENING = 16


def _customer_contact(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"),
                            F.col("name").alias("customer_name"),
                            F.col("phone").alias("customer_phone"))


def _link_urls(links: DataFrame) -> DataFrame:
    return links.select("payment_id", F.col("url").alias("pix_url"))


def payment_ledger(payments: DataFrame, customers: DataFrame, links: DataFrame,
                   status: str | None = None, customer_id: int | None = None,
                   start: dt.date | None = None, end: dt.date | None = None,
                   search: str | None = None) -> DataFrame:
    """Charges of existing customers with name, phone and link URL.

    One row per charge and each of its links.  Filters are applied to the
    charges before the joins so they reach the Parquet scan.
    """
    if status is not None and status not in P.STATUSES:
        raise ValueError(f"invalid status: {status!r}")
    p = payments
    if status is not None:
        p = p.where(F.col("status") == status)
    if customer_id is not None:
        p = p.where(F.col("customer_id") == F.lit(customer_id).cast("bigint"))
    if start is not None:
        p = p.where(F.col("due_date") >= F.lit(start))
    if end is not None:
        p = p.where(F.col("due_date") <= F.lit(end))
    out = p.join(_customer_contact(customers), "customer_id")
    if search:
        out = out.where(contains_term(F.col("customer_name"), search)
                        | contains_term(F.col("description"), search))
    out = out.join(_link_urls(links), F.col("id") == F.col("payment_id"), "left")
    return out.select(*schemas.PAYMENT_COLUMNS, "customer_name", "customer_phone", "pix_url")


def customer_statement(customers: DataFrame, payments: DataFrame,
                       links: DataFrame) -> DataFrame:
    """Each customer with the sorted array of its charges and link URLs.

    A customer's whole array is one row; where customers may own very many
    charges, ``history.monthly_statement`` splits them by due month.
    """
    items = (payments.join(_link_urls(links), F.col("id") == F.col("payment_id"), "left")
             .select("customer_id",
                     F.struct("due_date", "id", "pix_url", "amount", "status",
                              "description", "paid_at").alias("item")))
    grouped = items.groupBy("customer_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    element = F.transform(F.col("items"), lambda x: F.struct(
        x["id"].alias("id"), x["amount"].alias("amount"), x["due_date"].alias("due_date"),
        x["status"].alias("status"), x["description"].alias("description"),
        x["paid_at"].alias("paid_at"), x["pix_url"].alias("pix_url")))
    empty = F.array().cast(
        "array<struct<id:bigint,amount:decimal(18,2),due_date:date,status:string,"
        "description:string,paid_at:timestamp_ntz,pix_url:string>>")
    return (customers.select("id", "name", "phone", "email")
            .join(grouped.select(F.col("customer_id").alias("id"), element.alias("payments")),
                  "id", "left")
            .select("id", "name", "phone", "email",
                    F.coalesce(F.col("payments"), empty).alias("payments")))


def recurrence_list(recurrences: DataFrame, customers: DataFrame) -> DataFrame:
    """Plans of existing customers with name and phone, newest first."""
    return (recurrences.join(_customer_contact(customers), "customer_id")
            .select(*schemas.RECURRENCE_COLUMNS, "customer_name", "customer_phone")
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc()))


def message_history(logs: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Logged reminders whose charge and customer exist, with their details."""
    charges = payments.select(F.col("id").alias("payment_id"), "customer_id", "amount", "due_date")
    return (logs.join(charges, "payment_id")
            .join(_customer_contact(customers), "customer_id")
            .select("id", "payment_id", "type", "status", "message_body", "sent_at",
                    "customer_name", "customer_phone", "amount", "due_date"))


def first_complete(rows: DataFrame, complete: Callable[[DataFrame], DataFrame], order: list[Column],
                   k: int) -> DataFrame:
    """The first k rows, in ``order``, that ``complete`` keeps when it joins what they refer to.

    Only a few leading rows are joined at first.  Where too many of them refer to deleted rows,
    ever more are taken.  The large tables are scanned for them, but never joined as a whole.
    ``order`` leaves no ties, and k is a number of rows that fits a screen.
    """
    leading = LEADING * k
    while True:
        found = complete(rows.orderBy(*order).limit(leading)).orderBy(*order).limit(k)
        top = found.collect()
        if len(top) == k or rows.limit(leading + 1).count() <= leading:
            return rows.sparkSession.createDataFrame(top, found.schema)
        leading *= WIDENING


def recent_messages(logs: DataFrame, payments: DataFrame, customers: DataFrame,
                    k: int = 10) -> DataFrame:
    """The k latest log rows by sent_at (ties to the lower id), ranked."""
    order = [F.col("sent_at").desc_nulls_last(), F.col("id").asc()]
    top = first_complete(logs, lambda rows: message_history(rows, payments, customers), order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "payment_id", "type", "status", "sent_at", "customer_name",
                      "customer_phone", "amount")


def latest_payments(payments: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The k charges with the latest due dates (ties to the lower id)."""
    order = [F.col("due_date").desc(), F.col("id").asc()]
    top = first_complete(payments, lambda rows: rows.join(_customer_contact(customers), "customer_id"), order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "customer_name", "amount", "due_date", "status", "description")


def upcoming_payments(payments: DataFrame, customers: DataFrame, links: DataFrame,
                      as_of: dt.date, days: int = 7) -> DataFrame:
    """Pending charges due in [as_of, as_of + days] with contact and link."""
    due = (payments.where((F.col("status") == "pending")
                          & F.col("due_date").between(F.lit(as_of),
                                                      F.date_add(F.lit(as_of), days))))
    return (due.join(_customer_contact(customers), "customer_id")
            .join(_link_urls(links), F.col("id") == F.col("payment_id"), "left")
            .select("id", "customer_id", "amount", "due_date", "description",
                    "customer_name", "customer_phone", "pix_url")
            .orderBy("due_date", "id"))


def live_links(links: DataFrame, now: dt.datetime) -> DataFrame:
    """Links with no expiry or expiring at or after ``now``."""
    return links.where(F.col("expires_at").isNull() | (F.col("expires_at") >= P.moment(now)))


def localize_ledger(payments: DataFrame) -> DataFrame:
    """pt-BR display columns for every charge."""
    return payments.select(
        "id",
        fmt.brl(F.col("amount")).alias("amount_text"),
        fmt.br_date(F.col("due_date")).alias("due_text"),
        F.coalesce(fmt.br_datetime(F.col("paid_at")), F.lit("—")).alias("paid_text"),
        fmt.status_label(F.col("status")).alias("status_text"))


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Messaging forms of each customer's phone."""
    digits = phone_digits(F.col("phone"))
    wa = whatsapp_number(F.col("phone"))
    return customers.select(
        "id",
        digits.alias("digits"),
        wa.alias("whatsapp"),
        F.concat(F.lit("+"), wa).alias("plus"),
        phone_display(F.col("phone")).alias("display"),
        (digits.startswith("55") & F.length(digits).isin(10, 11)).alias("ambiguous"))


def aging_tier(days_overdue) -> F.Column:
    return (F.when(days_overdue <= 0, "not_due").when(days_overdue <= 3, "1-3")
            .when(days_overdue <= 14, "4-14").otherwise("15+"))


def payment_aging(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Signed days to due, urgency, days overdue and tone tier per charge."""
    until = F.datediff(F.col("due_date"), F.lit(as_of))
    overdue = F.greatest(F.datediff(F.lit(as_of), F.col("due_date")), F.lit(0))
    return payments.select("id", until.alias("days_until_due"),
                           (until <= 1).alias("urgent"),
                           overdue.alias("days_overdue"),
                           aging_tier(overdue).alias("tier"))


def _statement_charges(payments: DataFrame, customers: DataFrame, start, end,
                       status) -> DataFrame:
    p = payments
    if status is not None and status != "all":
        p = p.where(F.col("status") == status)
    if start is not None:
        p = p.where(F.col("due_date") >= F.lit(start))
    if end is not None:
        p = p.where(F.col("due_date") <= F.lit(end))
    contact = customers.select(F.col("id").alias("customer_id"),
                               F.col("name").alias("customer_name"),
                               F.col("phone").alias("customer_phone"),
                               F.col("email").alias("customer_email"))
    return p.join(contact, "customer_id")


def statement_rows(payments: DataFrame, customers: DataFrame, start: dt.date | None = None,
                   end: dt.date | None = None, status: str | None = None) -> DataFrame:
    """Printable statement rows, latest due first, numbered from 1."""
    rows = _statement_charges(payments, customers, start, end, status).select(
        F.col("id").alias("payment_id"), "due_date", "customer_name", "customer_phone",
        fmt.brl(F.col("amount")).alias("amount_text"),
        fmt.br_date(F.col("due_date")).alias("due_text"),
        fmt.status_label(F.col("status")).alias("status_text"),
        F.coalesce(F.when(F.col("description") != "", F.col("description")),
                   F.lit("—")).alias("description_text"))
    positioned = with_position(rows, "payment_id", "due_date")
    return positioned.select("position", "payment_id", "customer_name", "customer_phone",
                             "amount_text", "due_text", "status_text", "description_text")


def statement_totals(payments: DataFrame, customers: DataFrame, start: dt.date | None = None,
                     end: dt.date | None = None, status: str | None = None) -> DataFrame:
    """Statement footer: count, total (cancelled included), paid, outstanding."""
    rows = _statement_charges(payments, customers, start, end, status)
    totals = rows.agg(F.count(F.lit(1)).alias("count"),
                      F.coalesce(F.sum("amount"), P.zero_money()).alias("total"),
                      P.sum_if(P.paid()).alias("paid"))
    return totals.select("count", "total", "paid",
                         (F.col("total") - F.col("paid")).cast("decimal(28,2)").alias("outstanding"))


BOM = "\ufeff"

# Header of the payments export, in column order.
EXPORT_HEADER = ["Cliente", "Telefone", "Email", "Valor (R$)", "Vencimento", "Status",
                 "Pago em", "Descrição", "Criado em"]


def export_payments_lines(payments: DataFrame, customers: DataFrame,
                          start: dt.date | None = None, end: dt.date | None = None,
                          status: str | None = None) -> DataFrame:
    """The semicolon CSV export as (line_no, line) rows.

    Line 1 is a BOM plus the unquoted header; then one fully quoted line per
    charge, latest due date first.  Text is kept byte for byte, so a field may
    hold a newline; :func:`receivo.sources.writers.write_lines` joins the
    lines with CRLF.
    """
    q = fmt.csv_quote
    rows = _statement_charges(payments, customers, start, end, status)
    line = F.concat_ws(";",
                       q(F.col("customer_name")), q(F.col("customer_phone")),
                       q(F.col("customer_email")), q(fmt.decimal_comma(F.col("amount"))),
                       q(fmt.br_date(F.col("due_date"))), q(fmt.status_label(F.col("status"))),
                       q(fmt.br_date(F.col("paid_at"))), q(F.col("description")),
                       q(fmt.br_date(F.col("created_at"))))
    body = with_position(rows.select("id", "due_date", line.alias("line")), "id", "due_date",
                         name="n")
    header = payments.sparkSession.createDataFrame(
        [(1, BOM + ";".join(EXPORT_HEADER))], "line_no bigint, line string")
    return header.unionByName(body.select((F.col("n") + 1).alias("line_no"), "line"))
