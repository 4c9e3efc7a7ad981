"""Report documents: the dashboard and the period report as one JSON row each.

Every part is a bounded aggregate (one summary row, one row per month, a
top-k list), so the document never gathers an unbounded table into one row.
Upcoming charges are unbounded, so the dashboard document counts and sums them
per due day, and each charge is a JSON row of its own beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo.operators import listings, reports
from receivo.plans import defaults as D
from receivo.sources.ledger import load_ledger

def _as_array(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """A small frame as one row holding its rows as a sorted array of structs."""
    return df.agg(F.array_sort(F.collect_list(F.struct(*order, *[
        c for c in df.columns if c not in order]))).alias(name))


def _one_row(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    names = [c for p in parts for c in p.columns]
    return out.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def dashboard_document(ledger, as_of: dt.date, messages: int = 10) -> DataFrame:
    """One ``dashboard`` row and an ``upcoming_charge`` row for each charge due soon."""
    summary = reports.portfolio_summary(ledger.payments, as_of)
    monthly = _as_array(reports.trailing_monthly(ledger.payments, as_of), "monthly", ["month"])
    upcoming = listings.upcoming_payments(ledger.payments, ledger.customers, ledger.pix_links,
                                          as_of)
    per_day = _as_array(upcoming.groupBy("due_date").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("amount")), "upcoming", ["due_date"])
    recent = _as_array(listings.recent_messages(ledger.message_logs, ledger.payments,
                                                ledger.customers, messages)
                       .drop("amount"), "messages", ["rank"])
    doc = _one_row(summary.select(F.struct(*summary.columns).alias("summary")), monthly,
                   per_day, recent)
    charges = upcoming.select(F.lit(as_of).alias("as_of"), F.lit("upcoming_charge").alias("part"),
                              F.to_json(F.struct(*upcoming.columns), {"ignoreNullFields": "false"})
                              .alias("document"))
    return doc.select(F.lit(as_of).alias("as_of"), F.lit("dashboard").alias("part"),
                      F.to_json(F.struct(
                          "summary",
                          F.coalesce("monthly", F.array()).alias("monthly"),
                          F.coalesce("upcoming", F.array()).alias("upcoming"),
                          F.coalesce("messages", F.array()).alias("messages")),
                          {"ignoreNullFields": "false"}).alias("document")).unionByName(charges)


def period_document(ledger, start: dt.date | None, end: dt.date | None,
                    k: int = 10) -> DataFrame:
    summary = reports.period_summary(ledger.payments, start, end)
    monthly_rows = reports.period_monthly(ledger.payments, start, end)
    monthly = _as_array(monthly_rows, "monthly", ["month"])
    share = _as_array(reports.monthly_share_of_peak(monthly_rows), "share_of_peak", ["month"])
    top = _as_array(reports.top_debtors(ledger.customers, ledger.payments, start, end, k),
                    "top_debtors", ["rank"])
    doc = _one_row(summary.select(F.struct(*summary.columns).alias("summary")), monthly, share,
                   top)
    return doc.select(F.lit(start).alias("start"), F.lit(end).alias("end"),
                      F.to_json(F.struct(
                          "summary",
                          F.coalesce("monthly", F.array()).alias("monthly"),
                          F.coalesce("share_of_peak", F.array()).alias("share_of_peak"),
                          F.coalesce("top_debtors", F.array()).alias("top_debtors")),
                          {"ignoreNullFields": "false"}).alias("document"))


def dashboard_report_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    return dashboard_document(load_ledger(spark, path), as_of)


def period_report_job(spark: SparkSession, path: str, start: dt.date | None = D.PERIOD_START,
                      end: dt.date | None = D.PERIOD_END) -> DataFrame:
    return period_document(load_ledger(spark, path), start, end)
