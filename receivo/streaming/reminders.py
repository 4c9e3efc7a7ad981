"""At most one reminder per charge, type and UTC day, as a stream.

The day is the event-time column: it is truncated first and then cast to a
timestamp, because watermarks need one.  Candidates whose day is more than
two days behind the latest day seen are stale and dropped; the dedup state
for older days is then released, so the state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from receivo import schemas

# Candidates more than two days behind the latest day are stale.  Spark counts
# an event at exactly the watermark as late, and day timestamps are whole
# days, so a delay just under three days drops only those candidates and
# keeps the ones two days behind.  (Spark filters late rows with the
# watermark of the previous batch, so a stale row may still pass once; the
# dedup state keeps it from ever appearing twice.)
WATERMARK = "2 days 23 hours"

# Every micro-batch opens and commits each partition of the state, however few
# candidates it gets, which costs more than the dedup itself.  The state holds
# three days of keys, so it needs far fewer partitions than a batch job's shuffles.
STATE_PARTITIONS = 24


def reminder_dedup(candidates: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """(payment_id, type, sent_at) events to one row per (payment_id, type, day)."""
    day = F.to_timestamp(F.to_date("sent_at"))
    return (candidates.select("payment_id", "type", day.alias("_day_ts"))
            .withWatermark("_day_ts", delay)
            .dropDuplicates(["payment_id", "type", "_day_ts"])
            .select("payment_id", "type", F.to_date("_day_ts").alias("day")))


def start_reminder_dedup_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                checkpoint: str, available_now: bool = False,
                                files_per_trigger: int | None = None,
                                state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Dedup message-log shaped Parquet files arriving in ``source_dir`` into
    Parquet files in ``out_dir`` (exactly once through the file sink's log).

    ``state_partitions`` is fixed by a stream's first start; later ones keep
    the number in its checkpoint."""
    reader = spark.readStream.schema(schemas.MESSAGE_LOGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (reminder_dedup(reader.parquet(source_dir)).writeStream
              .outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # The stream copies the session's settings when it starts.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
