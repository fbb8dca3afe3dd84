"""Turn a table of crawled documents into a training mix.

Each stage takes the documents that the one before it kept, as files, and returns
those that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.common import stored, word_count
from rankloom.llm.decontamination import contamination
from rankloom.llm.mixing import mix_sources
from rankloom.llm.quality import fit_quality, quality_score
from rankloom.llm.secrets import mask_secrets
from rankloom.llm.simhash import near_duplicates
from rankloom.session import checkpoint, read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped``; null ids are never dropped."""
    return docs.join(checkpoint(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    return docs.where(quality_score(F.col("text"), fit_quality(docs, trusted)) >= 0.3)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    return _without(docs, near_duplicates(docs, shingle_words=3, radius=3).where("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten words from a benchmark item."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys and passwords; every document stays."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 1, 2, 3 in turn; ``copy`` numbers repeats from 1."""
    sized = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = mix_sources(sized).where("copies > 0").select(F.col("doc_id").alias("id"), "copies")
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("id")))
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
