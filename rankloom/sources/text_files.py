"""Plain text files written and read back in a known line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import file_block, file_order_index

# Lines per written file; keeps each file far below one input split so a file is never cut.
MAX_LINES_PER_FILE = 100_000


def write_ordered_text(df: DataFrame, order: str, value: str, path: str) -> None:
    """Write ``value`` as text lines in ``order``: contiguous ranges per file, sorted inside each."""
    (df.select(order, value).repartitionByRange(order).sortWithinPartitions(order).select(value)
     .write.mode("overwrite").option("maxRecordsPerFile", MAX_LINES_PER_FILE).text(path))


def read_numbered_text(spark: SparkSession, path: str, name: str = "j") -> DataFrame:
    """Read text files with a 0-based line number over files in name order."""
    raw = spark.read.text(path).select("value", file_block().alias("_at")).withColumn("_row", F.monotonically_increasing_id())
    return file_order_index(raw, "_at", "_row", name).select(name, "value")
