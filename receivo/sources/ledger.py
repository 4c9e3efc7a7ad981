"""Typed scans of the ledger snapshot and its feeds.

A snapshot may be written with payments partitioned by due month
(``due_month=yyyy-MM``) and message logs by day (``sent_day=yyyy-MM-dd``).
Scans then take optional month or day bounds, which become partition filters
(whole folders are skipped), and always return the declared columns, so
jobs see the same schema whatever the layout.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivo import schemas

# Partition column of each partitioned table, and the column it is derived from.
PARTITIONS = {
    "payments": ("due_month", "due_date", "yyyy-MM"),
    "message_logs": ("sent_day", "sent_at", "yyyy-MM-dd"),
}


def _is_partitioned(spark: SparkSession, location: str, column: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(conf)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        return False
    return any(status.getPath().getName().startswith(f"{column}=")
               for status in fs.listStatus(path))


def read_table(spark: SparkSession, path: str, name: str,
               months: tuple[dt.date | None, dt.date | None] | None = None,
               days: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    """Scan ``{path}/{name}.parquet`` with its declared schema.

    ``months`` (due-date bounds, for payments) and ``days`` (sent-day bounds,
    for message logs) prune partitions when the table is partitioned; rows
    are not filtered by them otherwise, so callers still filter on the
    underlying column.  The scan is lazy: Catalyst prunes columns and pushes
    filters into the Parquet reader.
    """
    # Clients may repeat a key in a JSON body, which is legal: the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    location = f"{path}/{name}.parquet"
    schema = schemas.TABLES[name]
    part = PARTITIONS.get(name)
    if part is None or not _is_partitioned(spark, location, part[0]):
        return spark.read.schema(schema).parquet(location)
    column, _, pattern = part
    df = spark.read.schema(T.StructType(schema.fields + [
        T.StructField(column, T.StringType(), True)])).parquet(location)
    bounds = months if column == "due_month" else days
    if bounds is not None:
        low, high = bounds
        if low is not None:
            df = df.where(F.col(column) >= F.lit(low.strftime("%Y-%m" if column == "due_month"
                                                               else "%Y-%m-%d")))
        if high is not None:
            df = df.where(F.col(column) <= F.lit(high.strftime("%Y-%m" if column == "due_month"
                                                                else "%Y-%m-%d")))
    return df.select(*schema.fieldNames())


def partition_value(name: str):
    """The partition column expression for writing ``name`` partitioned."""
    column, source, pattern = PARTITIONS[name]
    return F.date_format(F.col(source), pattern).alias(column)


@dataclass(frozen=True)
class Ledger:
    """The five ledger tables of one snapshot."""

    customers: DataFrame
    payments: DataFrame
    recurrences: DataFrame
    pix_links: DataFrame
    message_logs: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)


def load_ledger(spark: SparkSession, path: str,
                months: tuple[dt.date | None, dt.date | None] | None = None) -> Ledger:
    """Lazy typed scans of the five ledger tables below ``path``; ``months``
    prunes the payments partitions when the snapshot is partitioned."""
    return Ledger(
        customers=read_table(spark, path, "customers"),
        payments=read_table(spark, path, "payments", months=months),
        recurrences=read_table(spark, path, "recurrences"),
        pix_links=read_table(spark, path, "pix_links"),
        message_logs=read_table(spark, path, "message_logs"),
    )
