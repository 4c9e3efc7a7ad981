"""Analytics and risk jobs over a ledger snapshot folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo.operators import audit, cash_forecast, history, late_model, reports, risk
from receivo.plans import defaults as D
from receivo.plans.changes import valid_status_changes
from receivo.sources.ledger import load_ledger, read_table


def ledger_integrity_audit_job(spark: SparkSession, path: str) -> DataFrame:
    """Every broken reference and inconsistency of the snapshot."""
    return audit.integrity_audit(load_ledger(spark, path))


def customer_monthly_statement_job(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's account by due month, with the balance carried forward."""
    led = load_ledger(spark, path)
    return history.monthly_statement(led.customers, led.payments, led.pix_links)


def charge_status_history_job(spark: SparkSession, path: str,
                              since: dt.datetime = D.SNAPSHOT_TIME) -> DataFrame:
    """Each charge's status over time since the snapshot was taken."""
    payments = read_table(spark, path, "payments")
    changes = valid_status_changes(read_table(spark, path, "api_requests"), payments)
    return history.status_history(payments, read_table(spark, path, "gateway_events"), changes, since)


def reminder_response_job(spark: SparkSession, path: str) -> DataFrame:
    """Which reminders were followed by payment, per month and type."""
    return history.reminder_response(read_table(spark, path, "message_logs"),
                                     read_table(spark, path, "payments"))


def collections_worklist_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                             now: dt.datetime = D.SNAPSHOT_TIME) -> DataFrame:
    """Collector work list: late debt, age, tier and contact per customer."""
    led = load_ledger(spark, path)
    return audit.collections_worklist(led.customers, led.payments, led.pix_links, as_of, now)


def days_to_pay_quantiles_job(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile of days to pay per month."""
    return audit.days_to_pay_quantiles(read_table(spark, path, "payments"))


def distinct_reminded_customers_daily_job(spark: SparkSession, path: str) -> DataFrame:
    """Messages and approximate distinct customers reminded per day."""
    return audit.distinct_reminded_customers_daily(read_table(spark, path, "message_logs"),
                                                   read_table(spark, path, "payments"))


def parse_risk_reports_job(spark: SparkSession, path: str) -> DataFrame:
    """Model risk replies parsed into score, band and text fields."""
    return risk.parse_risk_reports(read_table(spark, path, "model_replies"))


def collection_prompts_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                           base_url: str = D.BASE_URL) -> DataFrame:
    """One text-generation prompt per open charge."""
    led = load_ledger(spark, path)
    return risk.collection_prompts(led.payments, led.customers, led.pix_links, as_of, base_url)


def portfolio_context_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                          k: int = 20) -> DataFrame:
    """The assistant's portfolio digest as (section, position, line) rows."""
    led = load_ledger(spark, path)
    return risk.portfolio_context(led.customers, led.payments, as_of, k)


def customer_risk_score_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                            top: int = 5) -> DataFrame:
    """A rule-based portfolio risk report in the model's report shape, naming the
    ``top`` customers with the largest late debt."""
    led = load_ledger(spark, path)
    return risk.portfolio_risk_score(led.customers, led.payments, as_of, top)


def risk_analysis_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                      top: int = 5) -> DataFrame:
    """The risk screen: portfolio totals and at-risk count sent to the model,
    with the latest parsed model report (or the rule-based score without one)."""
    led = load_ledger(spark, path)
    totals = reports.portfolio_risk_totals(led.payments, as_of)
    at_risk = (reports.customer_risk_features(led.customers, led.payments, as_of)
               .agg(F.count_if(F.col("overdue") > 0).alias("customers_at_risk")))
    replies = read_table(spark, path, "model_replies")
    parsed = (risk.parse_risk_reports(replies)
              .join(replies.select("reply_id", "created_at"), "reply_id")
              .where(~F.col("parse_error"))
              .agg(F.max_by(F.struct("reply_id", "score", "band", "headline", "insights",
                                     "high_risk_customers", "recommendation"),
                            F.struct("created_at", "reply_id")).alias("r"))
              .select(F.lit("model").alias("source"), "r.*"))
    fallback = risk.portfolio_risk_score(led.customers, led.payments, as_of, top) \
        .select(F.lit("rules").alias("source"), F.lit(None).cast("bigint").alias("reply_id"), "*")
    report = (parsed.where(F.col("reply_id").isNotNull()).unionByName(fallback)
              .orderBy(F.col("source")).limit(1))
    return (totals.unionByName(at_risk, allowMissingColumns=True)
            .unionByName(report, allowMissingColumns=True)
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in
                   ("total_received", "total_overdue", "customers_at_risk", "source", "reply_id",
                    "score", "band", "headline", "insights", "high_risk_customers",
                    "recommendation")]))


def late_payment_model_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Probability of late payment for every charge not yet due."""
    return late_model.late_payment_scores(read_table(spark, path, "payments"), as_of)


def receivables_aging_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Open charges by days-overdue tier."""
    return audit.receivables_aging(read_table(spark, path, "payments"), as_of)


def collection_rate_monthly_job(spark: SparkSession, path: str,
                                as_of: dt.date = D.AS_OF) -> DataFrame:
    """Billed, paid and paid-on-time amounts per due month."""
    return audit.collection_rate_monthly(read_table(spark, path, "payments"), as_of)


def recurring_revenue_forecast_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF,
                                   months: int = 6) -> DataFrame:
    """What active plans will bill in each coming month."""
    return audit.recurring_revenue_forecast(read_table(spark, path, "recurrences"), as_of,
                                            months)


def cash_forecast_job(spark: SparkSession, path: str, as_of: dt.date = D.FORECAST_DAY) -> DataFrame:
    """For every charge open on a past day, the chance of payment within 30, 60 and 90 days."""
    return cash_forecast.payment_chances(read_table(spark, path, "payments"), as_of)


def expected_cash_job(spark: SparkSession, path: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Money to expect from open charges in the next 30, 60 and 90 days."""
    return cash_forecast.expected_cash(cash_forecast_job(spark, path, as_of))
