"""Portfolio, period and per-customer aggregates.

Every aggregate here is one pass of conditional sums (Spark plans a partial
aggregate on each task and a final one after the shuffle), so a customer that
owns a large share of all charges is combined map-side before anything moves.
Per-customer figures are aggregated before they are joined to customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivo.functions import formatting as fmt
from receivo.functions import predicates as P
from receivo.functions.text import contains_term


def portfolio_summary(payments: DataFrame, as_of: dt.date,
                      overdue: str = "lapsed", weight: str | None = None) -> DataFrame:
    """Dashboard totals as of a day: one row, zeros on an empty ledger.

    ``total_overdue``/``count_overdue`` cover LAPSED charges (still pending,
    due before ``as_of``) by default; ``overdue='late'`` counts flagged ones
    too.  ``weight`` names the column that says how many charges a row
    stands for, when rows are totals.
    """
    late = P.lapsed(as_of) if overdue == "lapsed" else P.late(as_of)
    return payments.agg(
        P.count_if(F.lit(True), weight).alias("total_payments"),
        P.sum_if(P.billed()).alias("total_to_receive"),
        P.sum_if(P.paid()).alias("total_received"),
        P.sum_if(late).alias("total_overdue"),
        P.sum_if(P.current(as_of)).alias("total_pending"),
        P.count_if(P.paid(), weight).alias("count_paid"),
        P.count_if(late, weight).alias("count_overdue"),
        P.count_if(P.current(as_of), weight).alias("count_pending"),
    )


def trailing_cutoff(as_of: dt.date | Column, months: int = 6) -> Column:
    """First day of the month ``months`` before, plus day(as_of) - 1 days.

    Short months roll forward: 2024-08-31 gives 2024-03-02.
    """
    d = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.date_add(F.add_months(F.trunc(d, "MM"), -months), F.dayofmonth(d) - 1)


def trailing_monthly(payments: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Received and open sums per due month from the trailing cutoff onward."""
    return (payments
            .where(F.col("due_date") >= trailing_cutoff(as_of, months))
            .groupBy(fmt.month_key(F.col("due_date")).alias("month"))
            .agg(P.sum_if(P.paid()).alias("received"),
                 P.sum_if(P.open_()).alias("pending"))
            .orderBy("month"))


def in_period(payments: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Restrict to start <= due_date <= end only when both bounds are given."""
    if start is None or end is None:
        return payments
    return payments.where(F.col("due_date").between(F.lit(start), F.lit(end)))


def period_summary(payments: DataFrame, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """Totals of a due-date period; overdue means FLAGGED here."""
    return in_period(payments, start, end).agg(
        F.count(F.lit(1)).alias("total_payments"),
        P.sum_if(P.paid()).alias("total_received"),
        P.sum_if(P.open_()).alias("total_pending"),
        P.sum_if(P.flagged()).alias("total_overdue"),
        P.count_if(P.paid()).alias("count_paid"),
        P.count_if(P.flagged()).alias("count_overdue"),
    )


def period_monthly(payments: DataFrame, start: dt.date | None = None,
                   end: dt.date | None = None, weight: str | None = None) -> DataFrame:
    """Per due month: received, open and the number of charges (``weight``: see above)."""
    return (in_period(payments, start, end)
            .groupBy(fmt.month_key(F.col("due_date")).alias("month"))
            .agg(P.sum_if(P.paid()).alias("received"),
                 P.sum_if(P.open_()).alias("pending"),
                 P.count_if(F.lit(True), weight).alias("total"))
            .orderBy("month"))


def monthly_share_of_peak(monthly: DataFrame) -> DataFrame:
    """Each month's received amount as a whole percentage of the best month.

    ``monthly`` has one row per month, so the peak is a global max over a
    handful of rows.
    """
    peak = F.greatest(F.max("received").over(Window.partitionBy()), F.lit(1))
    share = F.round(F.col("received") * 100 / peak, 0).cast("int")
    label = fmt.short_month_label(F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    return (monthly.select("month", "received")
            .withColumn("share", share)
            .withColumn("label", label)
            .orderBy("month"))


def _per_customer(payments: DataFrame, *aggs: Column) -> DataFrame:
    return payments.groupBy(F.col("customer_id").alias("id")).agg(*aggs)


def _attach(customers: DataFrame, per_customer: DataFrame, columns: list[str],
            money: list[str], counts: list[str]) -> DataFrame:
    """Left-join per-customer figures onto customers, zeros where missing."""
    joined = customers.join(per_customer, "id", "left")
    fills = [F.coalesce(F.col(c), P.zero_money()).alias(c) for c in money]
    fills += [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts]
    return joined.select(*columns, *fills)


def customer_balances(customers: DataFrame, payments: DataFrame,
                      search: str | None = None) -> DataFrame:
    """Every customer (or those matching ``search``) with charge count, total
    billed including cancelled, paid and flagged-overdue sums."""
    if search:
        customers = customers.where(
            contains_term(F.col("name"), search) | contains_term(F.col("phone"), search)
            | contains_term(F.col("email"), search))
    per = _per_customer(
        payments,
        F.count(F.lit(1)).alias("total_payments"),
        F.sum("amount").alias("total_amount"),
        P.sum_if(P.paid()).alias("paid_amount"),
        P.sum_if(P.flagged()).alias("overdue_amount"))
    return _attach(customers, per, customers.columns,
                   ["total_amount", "paid_amount", "overdue_amount"], ["total_payments"]
                   ).select(*customers.columns, "total_payments", "total_amount",
                            "paid_amount", "overdue_amount")


def customer_statement_totals(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: billed without cancelled, received and still open."""
    per = _per_customer(payments,
                        P.sum_if(P.billed()).alias("total"),
                        P.sum_if(P.paid()).alias("received"),
                        P.sum_if(P.open_()).alias("pending"))
    return _attach(customers.select("id"), per, ["id"], ["total", "received", "pending"], [])


def customer_paid_totals(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer with its number of charges and amount paid."""
    per = _per_customer(payments, F.count(F.lit(1)).alias("total_payments"),
                        P.sum_if(P.paid()).alias("paid_amount"))
    return _attach(customers.select("id", "name"), per, ["id", "name"],
                   ["paid_amount"], ["total_payments"]
                   ).select("id", "name", "total_payments", "paid_amount")


def customer_risk_features(customers: DataFrame, payments: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Per customer: paid, late and current counts and the amount still owed."""
    owed = ~F.col("status").isin("paid", "cancelled")
    per = _per_customer(payments,
                        P.count_if(P.paid()).alias("paid"),
                        P.count_if(P.late(as_of)).alias("overdue"),
                        P.count_if(P.current(as_of)).alias("pending"),
                        P.sum_if(owed).alias("total_owed"))
    return _attach(customers.select("id", "name"), per, ["id", "name"],
                   ["total_owed"], ["paid", "overdue", "pending"]
                   ).select("id", "name", "paid", "overdue", "pending", "total_owed")


def portfolio_risk_totals(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Received, and late counting both flagged and lapsed charges."""
    return payments.agg(P.sum_if(P.paid()).alias("total_received"),
                        P.sum_if(P.late(as_of)).alias("total_overdue"))


def top_debtors(customers: DataFrame, payments: DataFrame, start: dt.date | None = None,
                end: dt.date | None = None, k: int = 10) -> DataFrame:
    """The k customers with the largest flagged-overdue sums in a period.

    Customers without charges take part with zeros.  Ties go to the lower id.
    The period filter is applied before aggregating, and the limit stays in
    the plan (each task keeps its own top k before the merge).
    """
    per = _per_customer(in_period(payments, start, end),
                        P.sum_if(P.paid()).alias("paid"),
                        P.sum_if(P.flagged()).alias("overdue"),
                        F.count(F.lit(1)).alias("total_payments"))
    ranked = (_attach(customers.select("id", "name", "phone"), per, ["id", "name", "phone"],
                      ["paid", "overdue"], ["total_payments"])
              .orderBy(F.col("overdue").desc(), F.col("id").asc())
              .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("overdue").desc(), F.col("id").asc()))
    return ranked.select(rank.cast("int").alias("rank"), "id", "name", "phone", "paid",
                         "overdue", "total_payments")


def search_customers(customers: DataFrame, term: str) -> DataFrame:
    """Customers whose name, phone (as stored) or e-mail contains ``term``."""
    return customers.where(contains_term(F.col("name"), term)
                           | contains_term(F.col("phone"), term)
                           | contains_term(F.col("email"), term))


def quick_search(customers: DataFrame, payments: DataFrame, term: str | None,
                 k: int = 6) -> DataFrame:
    """First k matching customer balances, newest first; none for a blank or
    one-character term."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    shown = search_customers(customers, term or "").orderBy(*order).limit(k)
    if term is None or not term.strip() or len(term) < 2:
        shown = shown.where(F.lit(False))
    # The order rests on customers alone, so only the charges of those shown are added up.
    own = payments.join(F.broadcast(shown.select(F.col("id").alias("customer_id"))), "customer_id", "left_semi")
    top = customer_balances(shown, own)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "name", "phone", "total_payments", "total_amount",
                      "paid_amount", "overdue_amount")


def filter_payments(payments: DataFrame, status: str | None = None,
                    customer_id: int | None = None, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """AND of the given filters; each date bound applies on its own."""
    out = payments
    if status is not None:
        out = out.where(F.col("status") == status)
    if customer_id is not None:
        out = out.where(F.col("customer_id") == F.lit(customer_id).cast("bigint"))
    if start is not None:
        out = out.where(F.col("due_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("due_date") <= F.lit(end))
    return out


def flag_late_payments(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds is_lapsed and is_late without touching status."""
    lapsed = F.coalesce(P.lapsed(as_of), F.lit(False))
    return payments.select("id", "status", "due_date",
                           lapsed.alias("is_lapsed"),
                           (lapsed | F.coalesce(P.flagged(), F.lit(False))).alias("is_late"))
