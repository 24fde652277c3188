"""Toxic passages by maximum-scoring segments over word log-odds.

Every word gets the log-odds of appearing in toxic rather than other texts,
under a Dirichlet prior that follows the word's overall frequency, less a
standard error and a least effect.  Words without such evidence cost a little, so the score drifts
down in plain text.  One linear scan finds every maximal segment; by
extreme-value statistics a segment counts only if plain text of that length
would rarely reach its score, and the segments' scores add up to the text's.

Word counts are kept in a hashed table of fixed size, so the model that each
task receives has a bound (16 MB) whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.llm.tokens import shingles_of, text_slices, words_of
from carelake.session import workspace

BUCKETS = 1 << 22
MAX_LABELLED = 50_000
PRIOR_WORDS = 10_000.0
DRIFT = 0.02
LEAST_ODDS = 1.0


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(42)).astype(np.int64)


@dataclass
class WordScores:
    """Score of each word bucket, and the decay of chance scores in plain text."""

    scores: np.ndarray
    decay: float


def _count_words(labelled: DataFrame) -> DataFrame:
    """(bucket, toxic, other): word counts by label, added up per task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            parts = []
            for start, end, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets)
                parts.append(_bucket(words.hashes()) * 2 + np.repeat(label[start:end], np.diff(words.first)))
            cells, counts = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, int), np.zeros(0, int))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells // 2), pa.array(np.where(cells % 2 == 1, counts, 0)), pa.array(np.where(cells % 2 == 0, counts, 0))],
                names=["bucket", "toxic", "other"],
            )

    counted = labelled.select("text", "label").mapInArrow(run, "bucket long, toxic long, other long")
    return counted.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _one_of_each(labelled: DataFrame) -> DataFrame:
    """(text, label) with copies thinned out: of the texts with one label that
    share their smallest five-word shingle, the one with the smallest id stays.
    Otherwise the rare words of a much copied text would look like evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets)
                shingles, begins = shingles_of(words.hashes(), words.first, 5)
                least = np.zeros(end - start, dtype=np.uint64)
                some = np.diff(begins) > 0
                if some.any():
                    least[some] = np.minimum.reduceat(shingles, begins[:-1][some])
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(least.view(np.int64))], names=["doc_id", "text", "label", "least"])

    keyed = labelled.select("doc_id", "text", "label").mapInArrow(run, "doc_id long, text string, label int, least long")
    return keyed.groupBy("least", "label").agg(F.min_by("text", "doc_id").alias("text"))


def fit_word_scores(labelled: DataFrame, thin_copies: bool = True) -> WordScores:
    """Word scores from (doc_id, text, label); without toxic or other words every text is plain.

    Scores are worked out on the executors; only buckets with evidence come to the driver.
    """
    counts = stored(_count_words(_one_of_each(labelled) if thin_copies else labelled), "toxicity")
    n, toxic, other = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0))).first()
    scores = np.full(BUCKETS, -DRIFT, dtype=np.float32)
    if not toxic or not other:
        return WordScores(scores, 1.0)
    prior = PRIOR_WORDS * (F.col("toxic") + F.col("other")) / (toxic + other) + 0.01
    all_priors = PRIOR_WORDS + 0.01 * n
    priced = counts.select("bucket", "other", (F.col("toxic") + prior).alias("a"), (F.col("other") + prior).alias("b"))
    odds = F.ln(F.col("a") / (toxic + all_priors - F.col("a"))) - F.ln(F.col("b") / (other + all_priors - F.col("b")))
    sure = odds - F.sqrt(1 / F.col("a") + 1 / F.col("b")) - LEAST_ODDS
    evidence = priced.select("bucket", "other", sure.alias("value")).filter("value > 0").toArrow()
    value = evidence.column("value").to_numpy()
    scores[evidence.column("bucket").to_numpy()] = value
    # The decay solves E[exp(decay * score)] = 1 over the words of plain text.
    share = evidence.column("other").to_numpy() / other
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        expected = (share * np.exp(middle * value)).sum() + (1 - share.sum()) * np.exp(-middle * DRIFT)
        low, high = (middle, high) if expected < 1 else (low, middle)
    return WordScores(scores, low)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), left to right.

    Only positive words can begin or end one, so the scan steps from one
    positive word to the next, with the cost of the words between them.  Every
    segment keeps the place of the nearest earlier one that begins lower, so the
    time grows in proportion to the words.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    stack: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, left, right = at, float(sums[at]), float(sums[at + 1])
        lower = len(stack) - 1
        while lower >= 0 and stack[lower][2] >= left:
            lower = stack[lower][4]
        # The nearest earlier segment that begins lower is joined if it also ends lower.
        while lower >= 0 and stack[lower][3] < right:
            joined = lower
            start, _, left, _, lower = stack[joined]
            del stack[joined:]
        stack.append((start, at + 1, left, right, lower))
    return [(start, end, right - left) for start, end, left, right, _ in stack]


def toxic_passages(docs: DataFrame, model: WordScores, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and ``passages``: the significant
    segments as word positions (start, end) with their scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, decay = shared.value.scores, shared.value.decay
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets)
                values = table[_bucket(words.hashes())]
                score, passages = np.zeros(end - start), [[] for _ in range(end - start)]
                first = words.first.tolist()
                has_any = np.add.reduceat(np.append(values > 0, False), words.first[:-1]) * (np.diff(words.first) > 0) > 0
                for i in range(end - start):
                    chance = np.log(first[i + 1] - first[i] + 20.0)
                    total = 0.0
                    if has_any[i]:
                        for a, b, s in segments(values[first[i] : first[i + 1]]):
                            if decay * s > chance:
                                total += decay * s
                                passages[i].append({"start": a, "end": b, "score": s})
                            else:
                                total = max(total, decay * s)
                    score[i] = np.exp(-np.exp(min(chance - total, 50.0)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        pa.array(score),
                        pa.array((score >= threshold).astype(np.int32)),
                        pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
                    ],
                    names=["doc_id", "score", "predicted", "passages"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int, passages array<struct<start:int,end:int,score:double>>")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_labelled: int = MAX_LABELLED, thin_copies: bool = True
) -> DataFrame:
    """Score every text of ``docs`` and list its toxic passages.

    ``labels`` holds ``doc_id`` and ``label`` (1 toxic, 0 not) of the rows to
    learn from; others and null ones are ignored.  The model is fitted on at
    most ``max_labelled`` of them, drawn by a hash of the id.  With
    ``thin_copies``, texts of one label that share their smallest five-word
    shingle teach the model once; every text is scored all the same.  Null and
    empty texts score near 0, and very long ones take time in proportion.  Other columns of ``docs`` are neither used nor returned.
    """
    workspace(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
    known = known.filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return toxic_passages(docs, fit_word_scores(texts.join(F.broadcast(drawn), "doc_id"), thin_copies), threshold)
