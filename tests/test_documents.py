"""Report documents agree with the jobs they bundle."""

import json
import os

from receivo.plans import documents, reporting


def _rows(df):
    return [json.loads(r) for r in df.toJSON().collect()]


def test_dashboard_document(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    rows = documents.dashboard_report_job(spark, path).collect()
    [doc] = [json.loads(r.document) for r in rows if r.part == "dashboard"]
    summary = _rows(reporting.portfolio_summary_job(spark, path))[0]
    assert {k: float(v) for k, v in doc["summary"].items()} == \
        {k: float(v) for k, v in summary.items()}
    monthly = _rows(reporting.trailing_monthly_job(spark, path))
    assert [m["month"] for m in doc["monthly"]] == [m["month"] for m in monthly]
    upcoming = _rows(reporting.upcoming_payments_job(spark, path))
    charges = [json.loads(r.document) for r in rows if r.part == "upcoming_charge"]
    assert len(charges) > 50 and {c["id"] for c in charges} == {u["id"] for u in upcoming}
    assert sum(day["charges"] for day in doc["upcoming"]) == len(upcoming)
    recent = _rows(reporting.recent_messages_job(spark, path))
    assert [m["id"] for m in doc["messages"]] == [m["id"] for m in recent]


def test_period_document(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    doc = json.loads(documents.period_report_job(spark, path).first().document)
    top = _rows(reporting.top_debtors_job(spark, path))
    assert [d["id"] for d in doc["top_debtors"]] == [d["id"] for d in top]
    share = _rows(reporting.monthly_share_of_peak_job(spark, path))
    assert [(s["month"], s["share"]) for s in doc["share_of_peak"]] == \
        [(s["month"], s["share"]) for s in share]
    summary = _rows(reporting.period_summary_job(spark, path))[0]
    assert doc["summary"]["total_payments"] == summary["total_payments"]
