"""Writing snapshots and text exports.

A snapshot is a folder of Parquet tables plus a ``_COMMITTED`` marker written
last.  ``read_snapshot`` refuses a folder without it, so readers see several tables
change together or not at all; an input snapshot is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo.session import stored
from receivo.sources.ledger import PARTITIONS, Ledger, load_ledger, partition_value

MARKER = "_COMMITTED"


class SnapshotWriter:
    """The tables of one snapshot, written one after the other into a new folder.

    Later tables can build on earlier ones, which are read back from their files.  Until
    :meth:`commit`, readers take the folder for incomplete; a run that breaks off leaves it so, and
    the next one takes another folder.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir, self.names = spark, out_dir, []

    def add(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.out_dir}/{name}.parquet"
        writer.parquet(path)
        self.names.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> str:
        self.spark.createDataFrame([(",".join(sorted(self.names)),)], "tables string") \
            .coalesce(1).write.mode("errorifexists").text(f"{self.out_dir}/{MARKER}")
        return self.out_dir


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                   partition_by: dict[str, list[str]] | None = None) -> str:
    """Write every table below ``out_dir`` and then the commit marker."""
    writer = SnapshotWriter(spark, out_dir)
    for name, df in tables.items():
        writer.add(name, df, (partition_by or {}).get(name))
    return writer.commit()


def write_ledger(spark: SparkSession, ledger: Ledger, out_dir: str) -> str:
    """Write a ledger snapshot with payments partitioned by due month and
    message logs by day, so period reports and daily reminder checks read
    only the folders they need."""
    tables = {}
    for name in ("customers", "payments", "recurrences", "pix_links", "message_logs"):
        df = getattr(ledger, name)
        if name in PARTITIONS:
            df = df.select("*", partition_value(name))
        tables[name] = df
    return write_snapshot(spark, tables, out_dir,
                          partition_by={n: [c[0]] for n, c in PARTITIONS.items()})


def is_committed(spark: SparkSession, out_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{MARKER}")
    return bool(path.getFileSystem(conf).exists(path))


def read_snapshot(spark: SparkSession, out_dir: str) -> Ledger:
    """The ledger written to ``out_dir``; refuses a folder without its commit marker."""
    if not is_committed(spark, out_dir):
        raise FileNotFoundError(f"{out_dir} has no {MARKER} marker: its snapshot is incomplete")
    return load_ledger(spark, out_dir)


def write_lines(lines: DataFrame, out_dir: str, order: str = "line_no",
                line_sep: str = "\r\n") -> None:
    """Write (order, line) rows as UTF-8 text part files, in order, each line
    ending in ``line_sep``.  Range partitioning keeps part files in order
    without funnelling the export through one task."""
    (lines.repartitionByRange(F.col(order)).sortWithinPartitions(order)
     .select("line").write.mode("errorifexists").option("lineSep", line_sep).text(out_dir))


def materialize(tables: dict[str, DataFrame], purpose: str) -> dict[str, DataFrame]:
    """Write several tables below the checkpoint folder and read them back, so
    later stages start from files that survive executor loss."""
    return {name: stored(df, f"{purpose}-{name}") for name, df in tables.items()}
