"""Relational building blocks: row numbering, dense ids, top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _with_offsets(df: DataFrame, name: str) -> DataFrame:
    """Number rows 0..n-1 in partition order, then row order within each partition.

    Only one count per partition reaches the driver; the offsets go back as a table of as many rows.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    offsets, total = [], 0
    for part, count in sorted(tuple(row) for row in tagged.groupBy("_part").count().collect()):
        offsets.append((part, total))
        total += count
    before = F.broadcast(df.sparkSession.createDataFrame(offsets, "_part long, _before long"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return tagged.join(before, "_part").withColumn(name, F.col("_before") + local).drop("_mid", "_part", "_before")


def file_order_index(df: DataFrame, block: str, row: str, name: str = "j") -> DataFrame:
    """Row numbers 0..n-1 in file order: by file name, then by place in the file.

    ``block`` holds the path and start of the file part that a row was read from (see ``file_block``) and ``row`` its
    ``monotonically_increasing_id`` when only the rows to number were left.  The running sum is over file
    parts, not rows.  Both columns are dropped.
    """
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = (df.groupBy(F.col(block).alias("_block")).agg(F.count(F.lit(1)).alias("_n"), F.min(row).alias("_first"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return (df.join(parts, F.col(block) == F.col("_block"))
            .withColumn(name, F.col("_before") + F.col(row) - F.col("_first"))
            .drop(block, row, "_block", "_n", "_first", "_before"))


def file_block() -> Column:
    """Path and start of the file part that a row of a ``spark.read`` result comes from."""
    return F.struct("_metadata.file_path", "_metadata.file_block_start")


def dense_index(df: DataFrame, order: list[str], name: str = "id") -> DataFrame:
    """Dense 0-based ids in ``order`` (ascending), computed without a single-partition window.

    Rows are range-partitioned and sorted, checkpointed so the numbering pass sees
    exactly the rows that were counted, then numbered by per-partition offsets.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return _with_offsets(checkpoint(sorted_df), name)


def top_k(df: DataFrame, group: list[str] | str, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered 1..k.

    ``row_number`` with a ``<= k`` filter lets Spark apply a group limit before
    the shuffle, so a hot group sends at most k rows per map task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int")))
