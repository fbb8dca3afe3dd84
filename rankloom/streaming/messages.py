"""Site-visit message streams: decode, de-duplicate, window counts and running per-key state.

Messages arrive as (topic, kpartition, koffset, msg_key, value, arrival_ts) with
value 'epoch_ms,seq,site,ip'.  Every job is a Structured Streaming query with a
checkpoint, so a restart resumes from the last committed batch.  Every query
writes each micro-batch into its own folder, overwritten if the batch is
replayed.  Running counts are read back by taking, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Value of epoch_ms or seq when the field is not an integer.
BAD_NUMBER = -1000
# Lateness allowance of the event-time windows.
LATENESS = "3 hours"

MESSAGE_SCHEMA = "topic string, kpartition int, koffset bigint, msg_key string, value string, arrival_ts timestamp"


def message_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet message files (a folder or a glob).

    A batch takes all files that have arrived, or ``max_files`` of them.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


def decode_messages(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split 'epoch_ms,seq,site,ip' into typed columns; returns (decoded, rejects).

    A null value or a field count other than four is a reject.  A non-integer
    epoch_ms or seq becomes -1000 and leaves event_ts null; sites are trimmed and
    lower-cased.  Works on batch and streaming frames alike.
    """
    parts = F.split(F.col("value"), ",")
    ok = F.col("value").isNotNull() & (F.size(parts) == 4)

    def field(i):
        return F.trim(F.get(parts, i))

    ms = F.coalesce(field(0).try_cast("bigint"), F.lit(BAD_NUMBER).cast("bigint"))
    seq = F.coalesce(field(1).try_cast("bigint"), F.lit(BAD_NUMBER).cast("bigint"))
    valid_ms = field(0).try_cast("bigint").isNotNull()
    decoded = df.where(ok).select(
        "kpartition", "koffset", "msg_key", ms.alias("event_ms"), seq.alias("seq"),
        F.lower(field(2)).alias("site"), field(3).alias("ip"),
        F.when(valid_ms, F.timestamp_millis(field(0).try_cast("bigint"))).alias("event_ts"), "arrival_ts")
    rejects = df.where(~F.coalesce(ok, F.lit(False)))
    return decoded, rejects


def unseen(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """One copy of each message of a batch that no earlier batch has written to ``out``.

    A message is known by kpartition and koffset.  Earlier ones are looked up in the written
    tables, within the batch's range of offsets, so a copy may come at any time and no message is too late.
    """
    first = batch.dropDuplicates(["kpartition", "koffset"])
    if batch_id == 0:
        return first
    low, high = batch.agg(F.min("koffset"), F.max("koffset")).first()
    for name in ("decoded", "rejects"):
        written = batch.sparkSession.read.schema("kpartition int, koffset bigint, batch bigint").parquet(f"{out}/{name}")
        earlier = written.where((F.col("batch") < batch_id) & F.col("koffset").between(low, high))
        first = first.join(earlier, ["kpartition", "koffset"], "left_anti")
    return first


DECODED_SCHEMA = ("kpartition int, koffset bigint, msg_key string, event_ms bigint, seq bigint, site string, "
                  "ip string, event_ts timestamp, arrival_ts timestamp")


def _batch_writer(out: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
    return write


def run_decode(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Stream messages from ``source`` into decoded and rejects tables under ``out``.

    Both tables are written from the same batch.  Files may arrive in any order of time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        decoded, rejects = decode_messages(unseen(batch, out, batch_id))
        _batch_writer(out, "decoded")(decoded, batch_id)
        _batch_writer(out, "rejects")(rejects.select(*batch.columns), batch_id)
        batch.unpersist()

    q = (message_stream(spark, source, max_files).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{checkpoint}/decode").trigger(availableNow=True).start())
    q.awaitTermination()


def decoded_table(spark: SparkSession, out: str) -> DataFrame:
    """All decoded messages under ``out``."""
    return spark.read.schema(DECODED_SCHEMA).parquet(f"{out}/decoded").drop("batch")


def decoded_stream(spark: SparkSession, path: str) -> DataFrame:
    """The decoded tables at ``path``, a folder or a glob, as a stream."""
    return spark.readStream.schema(DECODED_SCHEMA).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch per key (the merge-on-read view of an update-mode sink)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def _counted(visits: DataFrame, size: str, slide: str | None) -> DataFrame:
    window = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
    return visits.groupBy(window.alias("w"), "site").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "site", "n")


def run_window_counts(spark: SparkSession, source: str, out: str, checkpoint: str, size: str, slide: str | None = None) -> None:
    """Event-time window counts per site over the decoded stream at ``source``.

    A window is written once, when the stream's event time has passed its end by the
    lateness allowance; then its state is dropped.  Windows that later messages can still reach stay in the checkpoint.
    """
    timed = decoded_stream(spark, source).where(F.col("event_ts").isNotNull()).withWatermark("event_ts", LATENESS)
    q = (_counted(timed, size, slide).writeStream.outputMode("append").foreachBatch(_batch_writer(out, "counts"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def window_counts(spark: SparkSession, out: str, size: str, slide: str | None = None) -> DataFrame:
    """Counts of all windows so far: the written ones, and the open ones counted from the decoded messages.

    Windows are written in order of time, so the open ones are those after the last that was written.
    """
    written = spark.read.parquet(f"{out}/counts").drop("batch")
    last = written.agg(F.max(F.unix_micros("window_start"))).first()[0]
    visits = decoded_table(spark, out).where(F.col("event_ts").isNotNull())
    if last is None:
        return _counted(visits, size, slide)
    after = F.timestamp_micros(F.lit(last))
    return written.unionByName(_counted(visits.where(F.col("event_ts") > after), size, slide).where(F.col("window_start") > after))


def _grouped_visits(visits: DataFrame, pause: str) -> DataFrame:
    """Visits by client, cut where a pause lies between two; a visit after exactly that pause begins a new session."""
    return visits.groupBy(F.session_window("event_ts", f"{pause} -1 microseconds").alias("w"), "ip").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("last_visit"), F.count(F.lit(1)).alias("visits"),
        F.size(F.collect_set("site")).cast("long").alias("sites")).drop("w")


def run_sessions(spark: SparkSession, source: str, out: str, checkpoint: str, pause: str = "30 minutes") -> None:
    """Sessions of each client over the decoded stream at ``source``.

    A session is written once, when no visit within the lateness allowance can still reach it.
    """
    timed = decoded_stream(spark, source).where(F.col("event_ts").isNotNull()).withWatermark("event_ts", LATENESS)
    q = (_grouped_visits(timed, pause).writeStream.outputMode("append").foreachBatch(_batch_writer(out, "sessions"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def sessions(spark: SparkSession, out: str, pause: str = "30 minutes") -> DataFrame:
    """All sessions so far: the written ones, and each client's visits after them."""
    written = spark.read.parquet(f"{out}/sessions").drop("batch")
    ended = written.groupBy(F.col("ip").alias("client")).agg(F.max("last_visit").alias("ended"))
    visits = decoded_table(spark, out).where(F.col("event_ts").isNotNull())
    later = visits.join(ended, F.col("ip").eqNullSafe(F.col("client")), "left").where(F.col("ended").isNull() | (F.col("event_ts") > F.col("ended")))
    return written.unionByName(_grouped_visits(later.select("ip", "site", "event_ts"), pause).select(written.columns))


def run_running_counts(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Running visit count and first/last arrival per decoded client IP (update mode)."""
    decoded = decoded_stream(spark, source)
    state = decoded.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first_arrival_ts"),
                                      F.max("arrival_ts").alias("last_arrival_ts"))
    q = (state.writeStream.outputMode("update").foreachBatch(_batch_writer(out, "state"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def encode_messages(decoded: DataFrame) -> DataFrame:
    """Keyed messages 'epoch_ms,seq,site,ip' (key = ip) from decoded rows with a valid time."""
    ok = decoded.where(F.col("event_ms") != BAD_NUMBER)
    value = F.concat_ws(",", F.col("event_ms").cast("string"), F.col("seq").cast("string"), "site", "ip")
    return ok.select("kpartition", "koffset", F.col("ip").alias("key"), value.alias("value"))


def publish(messages: DataFrame, topic: str, out: str | None = None, servers: str | None = None) -> None:
    """Publish (key, value) messages to a topic: Kafka when ``servers`` is given, else a topic folder."""
    if servers:
        (messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("overwrite").parquet(f"{out}/{topic}")
