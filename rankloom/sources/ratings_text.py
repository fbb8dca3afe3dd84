"""Ratings as text: user, item, rating and, in the ``::`` form, the time of the rating."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Number of fields of a line, by what separates them.
FIELDS = {"::": 4, ",": 3, " ": 3}


def read_ratings(spark: SparkSession, path: str, separator: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, rejects) of the text files at ``path``.

    A line with another number of fields, or with a field that isn't a number of its kind, goes to the
    rejects as it stands.  Forms without a time leave rated_at null.
    """
    parts = F.split("value", re.escape(separator))

    def number(i: int, kind: str):
        return F.trim(F.get(parts, F.lit(i))).try_cast(kind)

    timed = FIELDS[separator] == 4
    row = F.struct(number(0, "bigint").alias("user_id"), number(1, "bigint").alias("item_id"), number(2, "float").alias("rating"),
                   (number(3, "bigint") if timed else F.lit(None).cast("bigint")).alias("rated_at"))
    read = spark.read.text(path).select("value", F.size(parts).alias("fields"), row.alias("row"))
    good = F.col("fields") == FIELDS[separator]
    for name in ("user_id", "item_id", "rating", *(["rated_at"] if timed else [])):
        good &= F.col(f"row.{name}").isNotNull()
    return read.where(good).select("row.*"), read.where(~good).select(F.col("value").alias("line"))
