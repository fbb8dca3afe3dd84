"""Training-file formats: sample-major binned rows and IDX image/label files."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_files import read_numbered_text

# IDX magic numbers: unsigned-byte images (3 dimensions) and labels (1 dimension).
IDX_IMAGES_MAGIC = 2051
IDX_LABELS_MAGIC = 2049


def read_sample_major(spark: SparkSession, rows_path: str, names_path: str, thresholds_path: str
                      ) -> tuple[DataFrame, DataFrame]:
    """Read 'id#b1,b2,...' rows with a feature-name table ('index,name') and a threshold table
    ('feature#t1,t2,...'); returns (rows with bins and threshold values, rejects).

    The name and threshold tables are model-sized (features x bins) and are
    inlined into the expressions; a row whose width differs from the name table
    or whose bin has no threshold is rejected.
    """
    names = sorted((int(r["value"].split(",", 1)[0]), r["value"].split(",", 1)[1])
                   for r in spark.read.text(names_path).collect())
    thr_rows = spark.read.text(thresholds_path).collect()
    thresholds = {int(v.split("#", 1)[0]): [float(x) for x in v.split("#", 1)[1].split(",") if x != ""]
                  for v in (r["value"] for r in thr_rows)}
    width = len(names)
    if sorted(thresholds) != [i for i, _ in names]:
        raise ValueError("threshold table and feature names disagree")
    table = F.array(*[F.array(*[F.lit(t) for t in thresholds[i]]).cast("array<double>") for i, _ in names])
    lines = read_numbered_text(spark, rows_path, "line_no")
    parts = F.split(F.col("value"), "#", 2)
    bins = F.transform(F.split(F.get(parts, 1), ","), lambda b: b.try_cast("int"))
    parsed = lines.select("line_no", "value", F.get(parts, 0).try_cast("bigint").alias("id"), bins.alias("bins"))
    valid = F.col("id").isNotNull() & (F.size("bins") == width)
    ok = parsed.where(valid)
    in_range = F.forall(F.sequence(F.lit(0), F.lit(width - 1)),
                        lambda i: F.get("bins", i).isNotNull() & (F.get("bins", i) >= 0)
                        & (F.get("bins", i) < F.size(F.get(table, i))))
    good = ok.where(in_range)
    rejects = parsed.where(~valid | ~F.coalesce(in_range, F.lit(False))).select("line_no", F.col("value").alias("line"))
    out = good.select("id", F.transform("bins", lambda b: b.cast("smallint")).alias("bins"),
                      F.transform("bins", lambda b, i: F.get(F.get(table, i), b)).alias("values"))
    return out, rejects


def _read_header(path: str, size: int) -> tuple:
    with open(path.replace("file:", ""), "rb") as fh:
        head = fh.read(size)
    return struct.unpack(">" + "I" * (size // 4), head)


def read_idx(spark: SparkSession, images_path: str, labels_path: str, partitions: int | None = None) -> DataFrame:
    """IDX image and label files as (idx, label, pixels) rows, checking magic numbers and counts.

    Only the 16- and 8-byte headers are read on the driver.  Records are
    fixed-size, so each Spark partition reads one contiguous byte range of both
    files (paths must be on a file system every executor can open).
    """
    magic, n, rows, cols = _read_header(images_path, 16)
    lmagic, ln = _read_header(labels_path, 8)
    if magic != IDX_IMAGES_MAGIC or lmagic != IDX_LABELS_MAGIC:
        raise ValueError(f"bad IDX magic numbers {magic}, {lmagic}")
    if n != ln:
        raise ValueError(f"{n} images but {ln} labels")
    rec = rows * cols
    img, lab = images_path.replace("file:", ""), labels_path.replace("file:", "")
    parts = partitions or max(1, min(spark.sparkContext.defaultParallelism, n // 10_000 + 1))

    def read(batches):
        for pdf in batches:
            ids = pdf["id"].to_numpy()
            if len(ids) == 0:
                continue
            lo, hi = int(ids.min()), int(ids.max()) + 1
            with open(img, "rb") as fh:
                fh.seek(16 + lo * rec)
                pix = np.frombuffer(fh.read((hi - lo) * rec), dtype=np.uint8).reshape(hi - lo, rec)
            with open(lab, "rb") as fh:
                fh.seek(8 + lo)
                labels = np.frombuffer(fh.read(hi - lo), dtype=np.uint8)
            sel = ids - lo
            yield pd.DataFrame({"idx": ids, "label": labels[sel].astype(np.int32),
                                "pixels": list(pix[sel].astype(np.float32))})

    return spark.range(0, n, 1, parts).mapInPandas(read, "idx long, label int, pixels array<float>")
