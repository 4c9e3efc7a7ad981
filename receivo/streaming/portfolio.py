"""Keep the dashboard totals current as status changes stream in.

A plain streaming sum would count a charge twice once its status changes.
Instead the totals are kept by differences: a micro-batch takes out what its
charges added before and adds what they add now.  Charges are kept by ranges
of ids, and beside them the last change of each charge that had one.  A batch
reads only the ranges its charges are in and writes only changes, never the
charges themselves.  Totals and changes are committed together, so a batch
that is repeated after a restart finds no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from receivo import schemas
from receivo.functions import jsonfields as J
from receivo.functions import predicates as P
from receivo.operators.reports import portfolio_summary
from receivo.sources import requests as R
from receivo.streaming.versions import START, PartedTable, Version, is_started

REFRESH = "60 seconds"
IDS_PER_PART = 1_000_000
CHARGES = StructType([schemas.PAYMENTS[name] for name in ("id", "amount", "due_date", "status")])
CHANGES = StructType().add("id", "long").add("seq", "long").add("status", "string")
SUMMARY = ("total_payments long, total_to_receive decimal(28,2), total_received decimal(28,2), "
           "total_overdue decimal(28,2), total_pending decimal(28,2), count_paid long, count_overdue long, "
           "count_pending long")


def last_valid_changes(api_requests: DataFrame) -> DataFrame:
    """Per charge, the valid status change with the highest seq."""
    doc = J.parse(F.col("body"))
    status = J.string_value(doc, "status")
    valid = (api_requests.where((F.col("route") == R.CHANGE_STATUS)
                                & F.col("target_id").isNotNull())
             .select("seq", F.col("target_id").alias("id"), "received_at",
                     status.alias("new_status"))
             .where(F.col("new_status").isin(*P.STATUSES)))
    return (valid.groupBy("id")
            .agg(F.max_by(F.struct("seq", "new_status", "received_at"), F.col("seq"))
                 .alias("_c"))
            .select("id", "_c.seq", "_c.new_status", "_c.received_at"))


def charges_by_id(spark: SparkSession, out_root: str, ids_per_part: int = IDS_PER_PART) -> PartedTable:
    return PartedTable(spark, out_root, "charges", CHARGES, f"id div {ids_per_part}")


def changes_by_id(charges: PartedTable) -> PartedTable:
    """The last change of every charge that had one, in the same ranges as the charges."""
    return PartedTable(charges.spark, charges.root, "changes", CHANGES, charges.part)


def totals(spark: SparkSession, out_root: str) -> PartedTable:
    return PartedTable(spark, out_root, "summary", StructType.fromDDL(SUMMARY), "'all'")


def _added(summaries: DataFrame) -> DataFrame:
    """One row with the sums of every total, in the schema of the totals."""
    fields = StructType.fromDDL(SUMMARY).fields
    return summaries.agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in fields])


def summary_batch(charges: PartedTable, updated: DataFrame, batch_id: int, as_of: dt.date) -> None:
    """Apply one status change for each updated charge (id, new_status) to the totals.

    With a column seq, changes that are older than the last one of their charge don't count.
    """
    spark, root, changes = charges.spark, charges.root, changes_by_id(charges)
    seq = F.col("seq") if "seq" in updated.columns else F.lit(None).cast("long")
    updated = updated.select("id", "new_status", seq.alias("new_seq")).persist()
    parts = {r[0] for r in updated.select(F.expr(charges.part).cast("string")).distinct().collect()}
    known = changes.read(parts)
    # The stored updates come first: Spark knows their size, so it need not shuffle the charges to them.
    changed = (charges.read(parts).join(updated, "id")
               .join(known.withColumnRenamed("status", "last_status"), "id", "left")
               .where("new_seq is null or seq is null or new_seq > seq")
               .withColumn("status", F.coalesce("last_status", "status")).persist())
    if not changed.isEmpty():
        before = portfolio_summary(changed, as_of)
        after = portfolio_summary(changed.withColumn("status", F.col("new_status")), as_of)
        taken_out = before.select(*[(-F.col(name)).alias(name) for name in before.columns])
        kept = totals(spark, root)
        version = Version(spark, root, batch_id)
        version.write(kept, _added(kept.read().unionByName(taken_out).unionByName(after)))
        new = changed.select("id", F.coalesce("new_seq", "seq").alias("seq"), F.col("new_status").alias("status")).distinct()
        version.write(changes, known.join(new, "id", "left_anti").unionByName(new))
        version.commit()
    changed.unpersist()
    updated.unpersist()


def start_live_summary_stream(spark: SparkSession, requests_dir: str, payments: DataFrame,
                              out_root: str, checkpoint: str, as_of: dt.date,
                              available_now: bool = False, files_per_trigger: int | None = None,
                              ids_per_part: int = IDS_PER_PART) -> StreamingQuery:
    """Start keeping the totals over Parquet files of change requests in ``requests_dir``.

    The first start reads all ``payments`` once; later ones go on from ``out_root``.
    """
    charges = charges_by_id(spark, out_root, ids_per_part)
    if not is_started(spark, out_root):
        version = Version(spark, out_root, START)
        version.write(charges, payments)
        version.write(totals(spark, out_root), _added(portfolio_summary(payments, as_of)))
        version.commit()
    reader = spark.readStream.schema(schemas.API_REQUESTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The last change of each charge is kept with the totals, so the stream needs no state of its own.
    writer = (reader.parquet(requests_dir).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda requests, batch_id: summary_batch(
                  charges, last_valid_changes(requests), batch_id, as_of)))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=REFRESH))
    return writer.start()


def current_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """The totals after the latest version: one row."""
    return totals(spark, out_root).read()
