"""When open charges will be paid: a survival model over the days around the due date.

Each charge is followed from the day it was created until it was paid or, still unpaid, until today.
The share of the charges open on a day that were paid on that day is the day's payment rate.  The
rates of a span of days give the chance that a charge open now is paid by its end.

A customer's own history scales the rates: payments made so far against those that the rates alone
would expect, drawn towards 1 for customers with a short history.

Only what was known on the day is used: charges created and payments made by then.  A status may
have changed since, so none is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZONS = (30, 60, 90)
FIRST_DAY, LAST_DAY = -120, 730        # days from the due date that have a rate of their own
PRIOR_PAYMENTS = 8.0                   # weight of the common rates against a customer's history


def _day(column: Column) -> Column:
    """A number of days from the due date, kept within the table of rates."""
    return F.least(F.greatest(column, F.lit(FIRST_DAY)), F.lit(LAST_DAY)).cast("int")


def known_charges(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Charges created by ``as_of``, as they were known then, with the days they were open.

    ``since`` and ``until`` count from the due date; ``was_paid`` tells what happened on the last day.
    """
    today = F.lit(as_of)
    was_paid = F.coalesce(F.to_date("paid_at") <= today, F.lit(False))
    until = _day(F.datediff(F.when(was_paid, F.to_date("paid_at")).otherwise(today), "due_date"))
    since = _day(F.coalesce(F.datediff(F.to_date("created_at"), "due_date"), F.lit(FIRST_DAY)))
    return (payments.where(F.col("created_at").isNull() | (F.to_date("created_at") <= today))
            .select("id", "customer_id", was_paid.alias("was_paid"), until.alias("until"),
                    F.least(since, until).alias("since")))


def payment_rates(known: DataFrame) -> DataFrame:
    """The common payment rates, added up: for each day, the sum of all rates up to it (day, total).

    One row per day of the fixed range, whatever the number of charges.
    """
    starts = known.groupBy(F.col("since").alias("day")).agg(F.count(F.lit(1)).alias("starts"))
    ends = known.groupBy(F.col("until").alias("day")).agg(
        F.count(F.lit(1)).alias("ends"), F.count_if("was_paid").alias("paid"))
    days = known.sparkSession.range(FIRST_DAY, LAST_DAY + 1).select(F.col("id").cast("int").alias("day"))
    counts = days.join(starts, "day", "left").join(ends, "day", "left").na.fill(0)
    so_far = Window.orderBy("day")
    open_then = F.sum("starts").over(so_far) - F.sum("ends").over(so_far) + F.col("ends")
    # A day on which all open charges were paid still leaves a small chance for later.
    rate = -F.log1p(-F.least(F.col("paid") / F.greatest(open_then, F.lit(1)), F.lit(0.95)))
    return counts.select("day", rate.alias("rate")).select("day", F.sum("rate").over(so_far).alias("total"))


def _with_total(rows: DataFrame, rates: DataFrame, day: Column, name: str) -> DataFrame:
    """``rows`` with the sum of rates up to ``day``; the rates are a small table of fixed size."""
    named = F.broadcast(rates.select(F.col("day").alias("_day"), F.col("total").alias(name)))
    return rows.withColumn("_day", day).join(named, "_day").drop("_day")


def customer_pace(known: DataFrame, rates: DataFrame) -> DataFrame:
    """How much faster than others each customer pays (customer_id, pace), 1 without a history."""
    followed = _with_total(_with_total(known, rates, F.col("until"), "_end"), rates, F.col("since"), "_start")
    return followed.groupBy("customer_id").agg(
        ((F.count_if("was_paid") + F.lit(PRIOR_PAYMENTS)) / (F.sum(F.col("_end") - F.col("_start")) + F.lit(PRIOR_PAYMENTS)))
        .alias("pace"))


def open_charges(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Charges to expect money from: created by ``as_of``, not cancelled and not paid by then."""
    today = F.lit(as_of)
    settled = (F.col("status") == "paid") & (F.col("paid_at").isNull() | (F.to_date("paid_at") <= today))
    created = F.col("created_at").isNull() | (F.to_date("created_at") <= today)
    return payments.where(created & (F.col("status") != "cancelled") & ~settled)


def payment_chances(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """For each open charge, the chance that it is paid within each of HORIZONS days.

    Returns payment_id, customer_id, amount, p30, p60 and p90.  The chance never falls with a
    longer horizon.  Without any history it is 0.
    """
    known = known_charges(payments, as_of)
    rates = payment_rates(known)
    age = F.datediff(F.lit(as_of), "due_date")
    rows = _with_total(open_charges(payments, as_of), rates, _day(age), "_now")
    for days in HORIZONS:
        rows = _with_total(rows, rates, _day(age + days), f"_in_{days}")
    rows = rows.join(customer_pace(known, rates), "customer_id", "left")
    pace = F.coalesce("pace", F.lit(1.0))
    chances = [(1 - F.exp((F.col("_now") - F.col(f"_in_{days}")) * pace)).alias(f"p{days}") for days in HORIZONS]
    return rows.select(F.col("id").alias("payment_id"), "customer_id", "amount", *chances)


def expected_cash(chances: DataFrame) -> DataFrame:
    """Money to expect per horizon: days, expected, charges (their number) and open_amount."""
    sums = [F.struct(F.lit(days).alias("days"), F.sum(F.col("amount") * F.col(f"p{days}")).alias("expected"))
            for days in HORIZONS]
    return chances.agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("open_amount"),
                       F.array(*sums).alias("_sums")).select(F.inline("_sums"), "charges", "open_amount")
