"""Totals per due day and status, from which the dashboard's and the period reports' figures add up.

They are a tiny fraction of the ledger and kept by due month.  When charges are added, changed or
deleted, only the months that they are or were due in are counted again.  The reports then read the
totals instead of all charges, for any day and any period.
"""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivo.operators import reports
from receivo.streaming.versions import PartedTable, Version, next_number

TOTALS = T.StructType([T.StructField("due_date", T.DateType()), T.StructField("status", T.StringType()),
                       T.StructField("amount", T.DecimalType(28, 2)), T.StructField("charges", T.LongType())])
WEIGHT = "charges"


def day_totals(payments: DataFrame) -> DataFrame:
    """Number and sum of the charges of each due day and status."""
    return payments.groupBy("due_date", "status").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count(F.lit(1)).alias(WEIGHT))


def totals_table(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, "day_totals", TOTALS, "date_format(due_date, 'yyyy-MM')")


def refresh(table: PartedTable, payments: DataFrame, months: set[str] | None = None) -> None:
    """Count some due months (yyyy-MM) of ``payments`` again, or all of them.

    The months become bounds on the due date, which reach the scan: files of other months aren't read.
    """
    if months is not None and not months:
        return
    chosen = payments
    if months is not None:
        firsts = [dt.date.fromisoformat(f"{month}-01") for month in sorted(months)]
        lasts = [day.replace(day=calendar.monthrange(day.year, day.month)[1]) for day in firsts]
        chosen = payments.where(reduce(or_, [F.col("due_date").between(*bounds) for bounds in zip(firsts, lasts)]))
    version = Version(table.spark, table.root, next_number(table.spark, table.root))
    version.write(table, day_totals(chosen))
    counted = {part for _, part, _ in version.lines}
    version.clear(table, (set(table.folders()) if months is None else months) - counted)
    version.commit()


def portfolio_summary(table: PartedTable, as_of: dt.date) -> DataFrame:
    return reports.portfolio_summary(table.read(), as_of, weight=WEIGHT)


def trailing_monthly(table: PartedTable, as_of: dt.date) -> DataFrame:
    return reports.trailing_monthly(table.read(), as_of)


def period_monthly(table: PartedTable, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return reports.period_monthly(table.read(), start, end, weight=WEIGHT)
