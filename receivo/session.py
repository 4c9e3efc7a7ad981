"""Session settings and scratch space for receivo jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run
# time (broadcasting a side only once its measured size is below the threshold)
# and splits skewed shuffle partitions, which matters because one customer may
# own a large share of all charges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


DEFAULT_CHECKPOINTS = "/tmp/receivo-checkpoints"


def build_session(master: str | None = None, app_name: str = "receivo",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage tables.

    It is the one the cluster names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Where neither is set, a folder on
    Hadoop's default file system serves, which all executors share.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir() or DEFAULT_CHECKPOINTS)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/receivo-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back.

    Later steps then start from files that outlive a lost executor, and
    nothing before them is computed twice.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
