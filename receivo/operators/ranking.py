"""Global row positions without a single-partition window.

A window with no PARTITION BY moves every row into one task.  Instead rows are grouped by values
they carry: the day, and a fixed range of ids within it.  Only the counts of the groups are added
up in order; each row then adds its number inside its group.  Positions follow from the values
alone, never from how Spark happens to partition the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDS_PER_GROUP = 100_000


def with_position(df: DataFrame, id_column: str, day_column: str | None = None,
                  name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position, latest day first, then by ascending id.

    Without ``day_column`` the order is by id alone.  Ids must be unique; a
    missing day comes last.
    """
    keys, grouped = ["_range"], df.withColumn("_range", F.floor(F.col(id_column) / IDS_PER_GROUP))
    if day_column:
        keys = ["_day", "_range"]
        grouped = grouped.withColumn("_day", F.coalesce(F.unix_date(F.col(day_column)), F.lit(-2**31)))
    sizes = grouped.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if day_column:
        in_day = Window.partitionBy("_day").orderBy("_range")
        # One row per day.
        days = sizes.groupBy("_day").agg(F.sum("_n").alias("_day_n"))
        later = F.sum("_day_n").over(Window.orderBy(F.desc("_day"))) - F.col("_day_n")
        sizes = sizes.join(days.select("_day", later.alias("_later")), "_day")
        before = F.col("_later") + F.sum("_n").over(in_day) - F.col("_n")
    else:
        before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(id_column))
    return (grouped.withColumn("_inside", inside).join(sizes.select(*keys, before.alias("_before")), keys)
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop(*keys, "_inside", "_before"))
