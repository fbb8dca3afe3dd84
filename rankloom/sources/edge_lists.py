"""Graphs as text: one link per line, two names separated by white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_edges(links: DataFrame, path: str) -> None:
    """Write the two string columns of ``links``; names are percent-encoded, so they may hold any character."""
    a, b = (F.url_encode(F.col(name)) for name in links.columns)
    links.select(F.concat_ws("\t", a, b)).write.mode("overwrite").text(path)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Links (a, b) of edge-list text, names decoded.  Blank lines and comments (``#``) are skipped."""
    ends = F.split(F.trim("value"), r"\s+")
    return (spark.read.text(path).where(~F.col("value").rlike(r"^\s*(#|$)"))
            .select(F.url_decode(F.get(ends, F.lit(0))).alias("a"), F.url_decode(F.get(ends, F.lit(1))).alias("b")))
