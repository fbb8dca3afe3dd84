"""Candidate-set row dumps: ``[KEY,WrappedArray(id, id, ...),LABEL]`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_LINE = "[srcsearchkey,mediaArray,searchlabel]"
# Exactly three fields: a key without comma or bracket, one or more integer ids, a label without ']' or ','.
ROW_PATTERN = r"^\[([^,\[\]]*),WrappedArray\((-?[0-9]+(?:, *-?[0-9]+)*)\),([^\],]*)\]$"


def read_row_dump(lines: DataFrame, line_col: str = "line", id_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Typed candidate rows and rejected lines (wrong field count, non-integer ids)."""
    t = F.trim(F.col(line_col))
    usable = lines.where((t != "") & (t != HEADER_LINE)).select(id_col, t.alias("_l"), F.col(line_col).alias("_raw"))
    ids = F.transform(F.split(F.regexp_extract("_l", ROW_PATTERN, 2), ", *"), lambda x: x.try_cast("bigint"))
    parsed = usable.select(
        id_col, "_raw", F.col("_l").rlike(ROW_PATTERN).alias("_ok"),
        F.regexp_extract("_l", ROW_PATTERN, 1).alias("srcsearchkey"),
        ids.alias("media_ids"), F.regexp_extract("_l", ROW_PATTERN, 3).alias("searchlabel"),
    )
    ok = F.col("_ok") & ~F.exists("media_ids", lambda x: x.isNull())
    good = parsed.where(ok).select(id_col, "srcsearchkey", "media_ids", "searchlabel")
    bad = parsed.where(~ok).select(id_col, F.col("_raw").alias("line"))
    return good, bad


def format_candidates(key, ids) -> "F.Column":
    """One export line per key: ``KEY<TAB>id,id,...``."""
    return F.concat_ws("\t", key, F.array_join(F.transform(ids, lambda x: x.cast("string")), ","))
