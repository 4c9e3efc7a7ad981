"""Which open charges are likely to be paid late: a logistic regression
trained with Spark ML on settled history.

Labels: paid charges are late when paid after the due date; charges still
open after their due date are late.  Features use only what is known before
``as_of``: the amount, the due date's day of month and weekday, whether a
plan billed it, the lead time between creation and due date, and the
customer's history (smoothed late rate and size).  For training rows the
customer's late rate leaves the row's own label out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_amount", "due_day", "due_weekday", "recurring", "log_lead_days",
            "customer_late_rate", "log_customer_history"]
PRIOR_WEIGHT = 5.0


def labeled_charges(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Charges with a known outcome before ``as_of`` and their ``late`` label."""
    paid = (F.col("status") == "paid") & F.col("paid_at").isNotNull()
    open_late = F.col("status").isin("overdue", "pending") & (F.col("due_date") < F.lit(as_of))
    return (payments.where(paid | open_late)
            .withColumn("late", F.when(paid, F.to_date("paid_at") > F.col("due_date"))
                        .otherwise(F.lit(True)).cast("double")))


def to_score(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Charges not yet due: pending with due_date >= as_of."""
    return payments.where((F.col("status") == "pending") & (F.col("due_date") >= F.lit(as_of)))


def _history(labeled: DataFrame) -> tuple[DataFrame, float]:
    per = labeled.groupBy("customer_id").agg(F.sum("late").alias("_late_sum"),
                                             F.count(F.lit(1)).alias("_n"))
    base = labeled.agg(F.avg("late")).first()[0]
    return per, float(base if base is not None else 0.5)


def _features(rows: DataFrame, history: DataFrame, base_rate: float,
              leave_one_out: bool) -> DataFrame:
    joined = rows.join(history, "customer_id", "left")
    late_sum = F.coalesce(F.col("_late_sum"), F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    if leave_one_out:
        late_sum, n = late_sum - F.col("late"), n - 1
    rate = (late_sum + F.lit(PRIOR_WEIGHT * base_rate)) / (n + F.lit(PRIOR_WEIGHT))
    lead = F.coalesce(F.datediff(F.col("due_date"), F.to_date("created_at")), F.lit(0))
    return joined.select(
        "*",
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.dayofmonth("due_date").cast("double").alias("due_day"),
        F.dayofweek("due_date").cast("double").alias("due_weekday"),
        F.col("recurrence_id").isNotNull().cast("double").alias("recurring"),
        (F.signum(lead) * F.log1p(F.abs(lead))).alias("log_lead_days"),
        rate.alias("customer_late_rate"),
        F.log1p(n).alias("log_customer_history"))


def train(labeled: DataFrame, seed: int = 7) -> tuple[LogisticRegressionModel, DataFrame, float]:
    """Fit on labeled charges; returns the model, customer history and base rate."""
    history, base = _history(labeled)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        _features(labeled, history, base, leave_one_out=True))
    model = LogisticRegression(labelCol="late", featuresCol="features", maxIter=50,
                               regParam=0.01, standardization=True).fit(data)
    return model, history, base


def score(model: LogisticRegressionModel, history: DataFrame, base_rate: float,
          charges: DataFrame) -> DataFrame:
    """(payment_id, p_late) for any charges."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        _features(charges, history, base_rate, leave_one_out=False))
    return model.transform(data).select(
        F.col("id").alias("payment_id"),
        vector_to_array(F.col("probability"))[1].alias("p_late"))


def known_before(as_of: dt.date):
    """Outcomes known before ``as_of``: payments settled before that day, or
    charges left open past their due date."""
    return F.col("paid_at").isNull() | (F.to_date("paid_at") < F.lit(as_of))


def late_payment_scores(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Train on the labeled history known before ``as_of`` and score every
    charge not yet due."""
    model, history, base = train(labeled_charges(payments, as_of).where(known_before(as_of)))
    return score(model, history, base, to_score(payments, as_of))
