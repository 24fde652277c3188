"""Draws the documents of a corpus that look most like a target corpus.

Both corpora are reduced to counts of hashed word runs.  A bucket's gain is the
log of how much likelier the target is to use it; a document's weight is the mean
gain of its features.  Adding Gumbel noise to the weights and keeping the greatest
sums draws documents without replacement, each in proportion to exp(weight).

Texts are read many at a time: the texts of a slice are joined with a separator
between them, one pass of a regular expression finds all words, and the places
where documents begin tell which runs would cross from one document into the
next; those are masked before the buckets are counted.  A corpus becomes one row
of counts for each task, so nothing but ``buckets`` numbers is ever gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tokens import text_slices
from carelake.operators.ordering import number_rows
from carelake.session import workspace

BUCKETS = 10_000
SCALE = 1000  # gains and noise are whole thousandths
PIECE_BYTES = 1 << 22

# A separator, or a run of ASCII digits, lower-case letters and all characters beyond ASCII.
_SEPARATOR = b"\0"
_FOUND = re.compile(rb"\x00|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[0] = 32  # a text's own zero bytes separate words, not documents


def features_of(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document, bucket) of every feature of the texts between neighbouring
    ``offsets``, and the number of words of each text.

    Features are the runs of 1 to ``longest`` neighbouring words of one text,
    joined by a space; a run's bucket is the remainder of its checksum.  They come
    in pieces of about ``PIECE_BYTES``, so memory stays bounded in a long text.
    """
    joined = np.insert(_LOWER[data], offsets[1:], 0).tobytes()
    texts, done, at, before = len(offsets) - 1, 0, 0, []
    while at < len(joined):
        gap = _GAP.search(joined, at + PIECE_BYTES)
        end = gap.start() if gap else len(joined)
        found = before + _FOUND.findall(joined, at, end)
        sums = np.fromiter(map(crc32, found), np.int64, len(found))
        breaks = np.array([i for i in np.flatnonzero(sums == crc32(_SEPARATOR)).tolist() if found[i] == _SEPARATOR], dtype=np.int64)
        document = done + np.searchsorted(breaks, np.arange(len(found)))
        word = np.ones(len(found), dtype=bool)
        word[breaks] = False
        new = np.arange(len(found)) >= len(before)  # the others were counted with the piece before
        owners, hashes, running = [document[word & new]], [sums[word & new]], sums
        for length in range(2, longest + 1):
            later = found[length - 1 :]
            running = np.fromiter(map(crc32, later, map(crc32, repeat(b" "), running.tolist())), np.int64, len(later))
            inside = (document[: len(later)] == document[length - 1 :]) & word[length - 1 :] & new[length - 1 :]
            owners.append(document[: len(later)][inside])
            hashes.append(running[inside])
        yield np.concatenate(owners), np.concatenate(hashes) % buckets, np.bincount(owners[0], minlength=texts)
        before = found[max(len(found) - longest + 1, 0) :] if longest > 1 else []
        done += len(breaks) - before.count(_SEPARATOR)
        at = end


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text`` of all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                for _, bucket, _ in features_of(data, offsets, longest, buckets):
                    counts += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    summed = np.zeros(buckets, dtype=np.int64)
    per_task = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        summed[bucket] = n
    return summed


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier the target is to use each bucket,
    one being added to every count."""
    raw, target = raw.astype(float), target.astype(float)
    n = len(raw)
    return np.floor(SCALE * np.log((target + 1) * (raw.sum() + n) / ((raw + 1) * (target.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the floored mean gain; 0 without features)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                words, n, total = np.zeros((3, end - start), dtype=np.int64)
                for owner, bucket, found in features_of(data, offsets, longest, len(gains)):
                    words += found
                    n += np.bincount(owner, minlength=end - start)
                    total += np.bincount(owner, weights=gains[bucket], minlength=end - start).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    names=["doc_id", "n_words", "n_features", "weight"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 2,
    buckets: int = BUCKETS,
    seed: str = "0",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, towards ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns
    are ignored.  Returns for every row of ``docs`` its ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score`` (weight plus noise) and ``rank``: 1 for the
    first document drawn, null for those not drawn.

    The noise depends on ``seed`` and the id alone, so a rerun draws the same
    documents.  Null and empty texts have no features, weigh 0 and are drawn only
    if ``min_words`` is 0.  Equal scores are taken by the smaller id, null last;
    rows that share an id are documents of their own.  An empty target, or an
    empty corpus, makes no difference between documents beyond their counts.
    """
    workspace(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-float(SCALE)) * F.log(-F.log(uniform)))
    weighed = weigh(docs, gains, longest).withColumn("score", (F.col("weight") + noise).cast("long")).checkpoint(eager=True)

    enough = F.col("n_words") >= min_words
    last = weighed.filter(enough).count() * percent // 100
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), "weight", "n_features", "n_words"]
    ranked = number_rows(weighed, order, "rank")
    return ranked.withColumn("rank", F.when(enough & (F.col("rank") <= last), F.col("rank")))
