"""Turns a raw text corpus into a training mix, stage by stage.

Each stage takes the session, the documents that the stage before it left and
the folder of corpus tables, and returns a DataFrame.  All but the last return
the columns of ``documents``; the last returns packed blocks of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.benchmark_leaks import benchmark_hits
from carelake.llm.near_duplicates import without_near_duplicates
from carelake.llm.quality_classifier import without_low_quality
from carelake.llm.repeated_passages import without_repeats
from carelake.llm.source_mixing import mix_sources
from carelake.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return without_low_quality(docs, labels)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, similarity=0.8)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the 100-byte passages that begin earlier too."""
    return without_repeats(docs, length=100)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", F.col("text").alias("question"))
    return docs.filter(F.size(benchmark_hits(items)) == 0)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed blocks of all sources, at their target shares."""
    return mix_sources(docs).blocks


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, root)
