"""Settle charges from the gateway's event stream as events arrive.

Events are reduced by Spark's checkpointed streaming aggregation to the
latest receipt per charge (no watermark: a late payment must never be
dropped, so the state holds one row per settled charge).  The payments table
is kept by due month; each micro-batch rewrites only the months of the charges
it settles.  Replaying the same events gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from receivo import schemas
from receivo.operators.maintenance import apply_settlements
from receivo.sources import gateway
from receivo.streaming.versions import START, PartedTable, Version, is_started

DUE_MONTH = "date_format(due_date, 'yyyy-MM')"


def payments_by_month(spark: SparkSession, out_root: str) -> PartedTable:
    return PartedTable(spark, out_root, "payments", schemas.PAYMENTS, DUE_MONTH)


def latest_receipts(events: DataFrame) -> DataFrame:
    """Streaming (or batch) latest receipt per named charge."""
    return (gateway.received_payments(events)
            .groupBy("payment_id").agg(F.max("received_at").alias("_settled_at")))


def settle_batch(table: PartedTable, updated: DataFrame, batch_id: int) -> None:
    """Apply updated receipts to the months of their charges and write those as a new version.

    The months are looked up by a scan of ids and due dates alone.
    """
    updated = updated.persist()
    due = table.read().select("id", "due_date").join(updated.withColumnRenamed("payment_id", "id"), "id", "left_semi")
    months = {r[0] for r in due.select(F.expr(table.part)).distinct().collect()}
    if months:
        version = Version(table.spark, table.root, batch_id)
        version.write(table, apply_settlements(table.read(months), updated))
        version.commit()
    updated.unpersist()


def start_settlement_stream(spark: SparkSession, events_dir: str, payments: DataFrame,
                            out_root: str, checkpoint: str, available_now: bool = False,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the settlement stream over Parquet event files in ``events_dir``.

    The first start writes ``payments`` by due month to ``out_root``; later ones go on from there.
    """
    table = payments_by_month(spark, out_root)
    if not is_started(spark, out_root):
        version = Version(spark, out_root, START)
        version.write(table, payments)
        version.commit()
    reader = spark.readStream.schema(schemas.GATEWAY_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    events = reader.parquet(events_dir)
    writer = (latest_receipts(events).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda updated, batch_id: settle_batch(table, updated, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def settled_payments(spark: SparkSession, out_root: str) -> DataFrame:
    """All payments after the latest version."""
    return payments_by_month(spark, out_root).read()
