"""Tables that streaming jobs keep as parts, of which each micro-batch replaces only those it touches.

A part is all rows with one value of a column, such as a due month.  Its rows lie in a folder of
their own, and the small log ``{root}/_versions`` says which folder is the part's latest.  A
micro-batch writes new folders and then adds one file to the log, so readers see all its changes,
in every table, or none.  Folders are never overwritten: a batch that is repeated after a crash
writes new ones, and the log's later lines count.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

LOG = "batch_id long, written_at timestamp, table_name string, part string, folder string"
START = -1


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG).parquet(f"{root}/_versions")
    except AnalysisException:
        return None


@dataclass(frozen=True)
class PartedTable:
    """One such table below ``root``, cut by the values of the column expression ``part``."""

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    part: str

    def folders(self) -> dict[str, str]:
        """The latest folder of every part; one entry per part, empty before the first version."""
        log = _log(self.spark, self.root)
        if log is None:
            return {}
        latest = (log.where(F.col("table_name") == self.name).groupBy("part")
                  .agg(F.max_by("folder", F.struct("batch_id", "written_at")).alias("folder")))
        return {r.part: r.folder for r in latest.collect() if r.folder}

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The latest rows, of some parts only if ``parts`` is given; other folders aren't opened."""
        chosen = [folder for part, folder in self.folders().items() if parts is None or part in parts]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(chosen))


@dataclass
class Version:
    """What one micro-batch writes; nothing of it counts before :meth:`commit`."""

    spark: SparkSession
    root: str
    batch_id: int
    lines: list[tuple[str, str, str]] = field(default_factory=list)

    def write(self, table: PartedTable, rows: DataFrame) -> None:
        """Replace the parts that ``rows`` belong to; they must hold all rows of each."""
        folder = f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        rows.select(*table.schema.fieldNames(), F.expr(table.part).cast("string").alias("_part")) \
            .hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(folder)
        written = self.spark.read.schema("_part string").option("basePath", folder).parquet(folder)
        self.lines += [(table.name, r[0], f"{folder}/_part={r[0]}") for r in written.distinct().collect()]

    def clear(self, table: PartedTable, parts: set[str]) -> None:
        """Leave no rows in some parts."""
        self.lines += [(table.name, part, "") for part in sorted(parts)]

    def commit(self) -> None:
        lines = self.spark.createDataFrame(self.lines, "table_name string, part string, folder string")
        lines.select(F.lit(self.batch_id).cast("long").alias("batch_id"), F.current_timestamp().alias("written_at"), "*") \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")


def next_number(spark: SparkSession, root: str) -> int:
    """A number above those of all versions so far."""
    log = _log(spark, root)
    last = None if log is None else log.agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


def is_started(spark: SparkSession, root: str) -> bool:
    return _log(spark, root) is not None
