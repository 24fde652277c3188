"""Runnable jobs over a folder of corpus tables.

Each takes a session and ``root``, the folder holding ``documents``, ``labels``,
``pages``, ``benchmark``, ``embeddings`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.benchmark_leaks import benchmark_hits
from carelake.llm.chat_repair import repair_chats
from carelake.llm.context_trees import score_texts
from carelake.llm.embedding_duplicates import near_duplicate_vectors
from carelake.llm.folds import checksum_is
from carelake.llm.importance_resampling import resample
from carelake.llm.near_duplicates import near_duplicate_groups
from carelake.llm.page_text import extract_text
from carelake.llm.quality_classifier import score_quality
from carelake.llm.quality_rules import judge_quality
from carelake.llm.repeated_passages import cut_repeats
from carelake.llm.source_mixing import mix_sources
from carelake.llm.storage import stored
from carelake.llm.toxicity import score_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _labels(spark: SparkSession, root: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Labels of the rows outside the held-out fold."""
    labels = _table(spark, root, "labels").filter(~checksum_is("doc_id", folds, held_out))
    return labels.select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned on three of four folds."""
    scored = score_toxicity(_table(spark, root, "documents"), _labels(spark, root, "toxic", 4, 2))
    return scored.select("doc_id", checksum_is("doc_id", 4, 2).alias("held_out"), "score", "predicted", "passages")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned on four of five folds."""
    scored = score_quality(_table(spark, root, "documents"), _labels(spark, root, "quality", 5, 0))
    return scored.select("doc_id", checksum_is("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85% alike."""
    return near_duplicate_groups(_table(spark, root, "documents"), similarity=0.85).drop("mark")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once 100-byte repeats are cut, as a digest."""
    cut = cut_repeats(_table(spark, root, "documents").select("doc_id", "text"), length=100)
    return cut.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair."""
    items = _table(spark, root, "benchmark").select("item_id", F.col("text").alias("question"))
    found = _table(spark, root, "documents").select("doc_id", F.explode(benchmark_hits(items)).alias("hit"))
    return found.select("doc_id", "hit.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Pack and store the mix of all sources; how many words of each document it takes."""
    mix = mix_sources(_table(spark, root, "documents"), weights=(3.0, 1.0, 2.0), total=1.5, most=2.0)
    blocks = stored(mix.blocks, "source-mix", compression="zstd")
    taken = blocks.select(F.explode("parts").alias("part")).groupBy("part.row").agg(F.sum("part.words").alias("taken"))
    return mix.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the rules keep it."""
    return judge_quality(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to a model of six of seven folds."""
    docs, held_out = _table(spark, root, "documents"), checksum_is("doc_id", 7, 2)
    scored = score_texts(docs, learn=~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every chat turn with its repaired role, rendered for training."""
    return repair_chats(_table(spark, root, "conversations"))


def benchmark_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the benchmark's."""
    drawn = resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10, min_words=20, longest=1, seed="2024")
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"), similarity=0.9)
