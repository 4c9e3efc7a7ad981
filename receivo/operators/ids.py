"""Stable new ids for appended rows (the snapshot's auto-increment).

Rows are spread over hash buckets of their key and numbered in key order
within their bucket; row ``n`` of bucket ``b`` gets ``high + (n - 1) * B + b + 1``
for ``B`` buckets.  The ids are unique, above every earlier id and the same on
every re-run over the same input.  It takes one pass (one shuffle by bucket,
no global window and no count of the input), at the price of small gaps:
the largest new id is about ``high + rows + B``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BUCKETS = 1 << 16     # the most tasks that can number rows at once


def high_water(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column`` (0 for an empty table): one scalar."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def assign_ids(rows: DataFrame, keys: list[str], high: int, name: str = "id",
               buckets: int = BUCKETS) -> DataFrame:
    """Add ``name`` = a new id above ``high`` to each row.

    ``keys`` must identify a row uniquely; the id depends only on the keys,
    so a re-run gives every row the same id.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    new_id = F.lit(high) + (within - 1) * buckets + F.col("_bucket") + 1
    return (rows.withColumn("_bucket", bucket)
            .withColumn(name, new_id.cast("bigint"))
            .drop("_bucket"))
