"""Incremental load of logged search responses into a hits table partitioned by event day.

Each micro-batch of newly arrived log files is parsed into hits and written
under ``event_date=D/batch=B`` with dynamic partition overwrite, so a replayed
batch rewrites exactly its own folders.  The table is merge-on-read: per
(log_id, pos) the row of the latest batch wins, so a log that arrives again
replaces its earlier rows instead of duplicating them, and late rows land in
the partition of their event day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.impressions import parse_hits

LOG_SCHEMA = ("log_id bigint, event_ts timestamp, received_at timestamp, user_id bigint, srcsearchkey string, "
              "clicked_objid bigint, response string")


def utc_date(ts) -> "F.Column":
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def run_incremental_load(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int = 1) -> None:
    """Stream log files from ``source`` (oldest first) into ``out``/hits and ``out``/rejects."""
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        hits, rejects = parse_hits(batch, keep=["event_ts"])
        hits = hits.withColumn("event_date", utc_date(F.col("event_ts"))).withColumn("batch", F.lit(batch_id))
        (hits.drop("event_ts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch").parquet(f"{out}/hits"))
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_hits_table(spark: SparkSession, out: str) -> DataFrame:
    """The merged hits table: per (log_id, pos) the row of the latest batch."""
    hits = spark.read.parquet(f"{out}/hits")
    w = Window.partitionBy("log_id", "pos").orderBy(F.col("batch").desc())
    return hits.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
