"""Search-history jobs: a date-partitioned table of packed (objid, a, b) tuples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, run_dir

HISTORY_SCHEMA = "srcsearchkey string, agg string, score double, partitiondate string"
# One packed tuple '(objid,a,b)'; tuples are joined by '),(' or '), ('.
TUPLE_PATTERN = r"\(([^()]*)\)"


def packed_tuples(agg) -> "F.Column":
    """The '(objid,a,b)' tuples of a packed history string as structs; null gives none."""
    inner = F.regexp_extract_all(F.coalesce(agg, F.lit("")), F.lit(TUPLE_PATTERN), 1)
    return F.transform(inner, lambda t: F.struct(
        F.trim(F.get(F.split(t, ","), 0)).try_cast("bigint").alias("objid"),
        F.trim(F.get(F.split(t, ","), 1)).try_cast("double").alias("a"),
        F.trim(F.get(F.split(t, ","), 2)).try_cast("double").alias("b")))


def packed_length(agg) -> "F.Column":
    """Number of tuples in a packed history string (0 for null)."""
    return F.size(F.regexp_extract_all(F.coalesce(agg, F.lit("")), F.lit(TUPLE_PATTERN), 1)).cast("int")


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpacked history merged per (search key, title): largest first value, summed second value."""
    h = read_table(spark, data_dir, "search_history")
    t = h.select("srcsearchkey", F.explode(packed_tuples(F.col("agg"))).alias("t"))
    return t.groupBy("srcsearchkey", F.col("t.objid").alias("objid")).agg(
        F.max("t.a").alias("max_a"), F.sum("t.b").alias("sum_b"), F.count(F.lit(1)).alias("n_tuples"))


def load_partitions(df: DataFrame, table_path: str) -> None:
    """Write rows into a table partitioned by partitiondate, replacing exactly the partitions present."""
    (df.select("srcsearchkey", "agg", "score", "partitiondate").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("partitiondate").parquet(table_path))


def scan_partition(spark: SparkSession, table_path: str, date: str) -> DataFrame:
    """Read one partition; the predicate on the partition column prunes every other folder."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path).where(F.col("partitiondate") == date)


def history_partition_load(spark: SparkSession, data_dir: str, date: str = "20260315",
                           out_dir: str | None = None) -> DataFrame:
    """Load history into a date-partitioned table (idempotent per partition) and read one day back."""
    path = f"{out_dir or run_dir(spark, 'history_partition_load')}/search_history"
    h = read_table(spark, data_dir, "search_history")
    load_partitions(h, path)
    day = scan_partition(spark, path, date)
    return day.select("srcsearchkey", "agg", "score", packed_length(F.col("agg")).alias("n_tuples"))


# ------------------------------------------------------------------ result SQL (DuckDB), compared with the jobs by the tests

HISTORY_MERGE_SQL = """
WITH t AS (SELECT srcsearchkey, unnest(regexp_extract_all(coalesce(agg, ''), '\\(([^()]*)\\)', 1)) AS tup FROM search_history),
p AS (SELECT srcsearchkey, TRY_CAST(trim(split_part(tup, ',', 1)) AS BIGINT) AS objid,
             TRY_CAST(trim(split_part(tup, ',', 2)) AS DOUBLE) AS a, TRY_CAST(trim(split_part(tup, ',', 3)) AS DOUBLE) AS b FROM t)
SELECT srcsearchkey, objid, max(a) AS max_a, sum(b) AS sum_b, count(*) AS n_tuples FROM p GROUP BY ALL
"""

HISTORY_PARTITION_LOAD_SQL = """
SELECT srcsearchkey, agg, score, CAST(len(regexp_extract_all(coalesce(agg, ''), '\\(([^()]*)\\)', 1)) AS INT) AS n_tuples
FROM search_history WHERE partitiondate = '20260315'
"""
