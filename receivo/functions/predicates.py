"""Named predicates over charges.

The word "overdue" has three meanings in the ledger, so each is named:

* FLAGGED: status ``overdue`` (set by the overdue-flagging job);
* LAPSED: still ``pending`` but due before the day in question;
* LATE: FLAGGED or LAPSED.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUSES = ("pending", "paid", "overdue", "cancelled")


def _day(as_of: dt.date | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def paid() -> Column:
    return F.col("status") == "paid"


def billed() -> Column:
    return F.col("status") != "cancelled"


def open_() -> Column:
    return F.col("status").isin("pending", "overdue")


def flagged() -> Column:
    return F.col("status") == "overdue"


def current(as_of) -> Column:
    return (F.col("status") == "pending") & (F.col("due_date") >= _day(as_of))


def lapsed(as_of) -> Column:
    return (F.col("status") == "pending") & (F.col("due_date") < _day(as_of))


def late(as_of) -> Column:
    return flagged() | lapsed(as_of)


def sum_if(cond: Column, value: str = "amount") -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none do."""
    return F.coalesce(F.sum(F.when(cond, F.col(value))),
                      F.lit(0).cast("decimal(28,2)"))


def count_if(cond: Column, weight: str | None = None) -> Column:
    """Number of rows where ``cond`` holds, or of the charges they stand for (column ``weight``)."""
    if weight is None:
        return F.count_if(F.coalesce(cond, F.lit(False)))
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def moment(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, whatever the session or
    Python time zone (ledger timestamps are UTC wall-clock values)."""
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
