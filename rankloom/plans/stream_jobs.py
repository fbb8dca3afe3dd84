"""Streaming jobs over the site-visit message table, run as bounded replays (availableNow).

Each job streams the table's files with a checkpoint under the shared folder,
then returns the final state of its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..streaming import messages as M


def _table(data_dir: str, name: str) -> str:
    """A glob matching exactly the table's Parquet file or folder.

    The streaming file source rejects a plain file path, but accepts a glob.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def decoded_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Run the decode stream and return the folder holding the decoded and rejects tables."""
    out = out or run_dir(spark, "message_decode")
    M.run_decode(spark, _table(data_dir, "site_messages"), out, f"{out}/_checkpoints")
    return out


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded site-visit messages, each (kpartition, koffset) once; malformed ones quarantined."""
    out = decoded_messages(spark, data_dir)
    return M.decoded_table(spark, out)


def _windows(spark, data_dir, name, size, slide=None):
    out = decoded_messages(spark, data_dir)
    M.run_window_counts(spark, f"{out}/decoded", out, f"{out}/_checkpoints/{name}", size, slide)
    return M.window_counts(spark, out, size, slide)


def site_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per site in one-minute tumbling event-time windows (3-hour lateness allowance)."""
    return _windows(spark, data_dir, "tumbling", "1 minute")


def site_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per site over 30-second event-time windows sliding every 10 seconds."""
    return _windows(spark, data_dir, "sliding", "30 seconds", "10 seconds")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's visits grouped into sessions that end after half an hour without a visit."""
    out = decoded_messages(spark, data_dir)
    M.run_sessions(spark, f"{out}/decoded", out, f"{out}/_checkpoints/sessions")
    return M.sessions(spark, out)


def ip_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running visit count per client IP; the final state is the total with first and last arrival."""
    out = decoded_messages(spark, data_dir)
    M.run_running_counts(spark, f"{out}/decoded", out, f"{out}/_checkpoints/running")
    return M.latest_per_key(spark.read.parquet(f"{out}/state"), ["ip"])


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded visits encoded back into keyed 'epoch_ms,seq,site,ip' messages and published."""
    out = decoded_messages(spark, data_dir)
    msgs = M.encode_messages(M.decoded_table(spark, out))
    M.publish(msgs, "site-visits-encoded", out=f"{out}/topics")
    return spark.read.parquet(f"{out}/topics/site-visits-encoded")


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

MESSAGE_DECODE_SQL = """
WITH d AS (SELECT DISTINCT * FROM site_messages),
p AS (SELECT *, string_split(value, ',') AS f FROM d WHERE value IS NOT NULL AND len(string_split(value, ',')) = 4)
SELECT kpartition, koffset, msg_key,
       coalesce(TRY_CAST(trim(f[1]) AS BIGINT), -1000) AS event_ms, coalesce(TRY_CAST(trim(f[2]) AS BIGINT), -1000) AS seq,
       lower(trim(f[3])) AS site, trim(f[4]) AS ip,
       make_timestamp(TRY_CAST(trim(f[1]) AS BIGINT) * 1000) AS event_ts, arrival_ts
FROM p
"""

SITE_WINDOW_COUNTS_SQL = "WITH m AS (" + MESSAGE_DECODE_SQL + """)
SELECT time_bucket(INTERVAL 1 minute, event_ts) AS window_start, site, count(*) AS n
FROM m WHERE event_ts IS NOT NULL GROUP BY ALL
"""

SITE_SLIDING_COUNTS_SQL = "WITH m AS (" + MESSAGE_DECODE_SQL + """),
w AS (SELECT site, to_timestamp(floor(epoch_ms(event_ts) / 10000) * 10 - 10 * k) AS window_start
      FROM m, (SELECT unnest([0, 1, 2]) AS k) WHERE event_ts IS NOT NULL)
SELECT window_start, site, count(*) AS n FROM w GROUP BY ALL
"""

VISITOR_SESSIONS_SQL = "WITH m AS (" + MESSAGE_DECODE_SQL + """),
b AS (SELECT *, event_ts - lag(event_ts) OVER w < INTERVAL 30 minute AS same FROM m WHERE event_ts IS NOT NULL
      WINDOW w AS (PARTITION BY ip ORDER BY event_ts)),
s AS (SELECT *, count(*) FILTER (WHERE same IS NOT true) OVER (PARTITION BY ip ORDER BY event_ts, kpartition, koffset
                                                            ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT ip, min(event_ts) AS session_start, max(event_ts) AS last_visit, count(*) AS visits, count(DISTINCT site) AS sites
FROM s GROUP BY ip, session
"""

IP_RUNNING_COUNTS_SQL = "WITH m AS (" + MESSAGE_DECODE_SQL + """)
SELECT ip, count(*) AS n, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts FROM m GROUP BY ip
"""

MESSAGE_ENCODE_SQL = "WITH m AS (" + MESSAGE_DECODE_SQL + """)
SELECT kpartition, koffset, ip AS key, concat_ws(',', event_ms, seq, site, ip) AS value FROM m WHERE event_ms <> -1000
"""
