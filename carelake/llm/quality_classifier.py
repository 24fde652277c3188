"""Quality scores from a regularised quadratic discriminant.

Each text is reduced to a dozen statistics (length, repetition, symbols,
capitals), transformed so that they are roughly normal.  The two classes get a
mean and a covariance each, shrunk towards the pooled variances; a text's score
is the posterior probability of the good class under the two normal densities.
The densities use Cholesky factors computed once.  Fitting needs only sums of
products, which Spark adds up over every labelled row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.tokens import text_slices, words_of
from carelake.session import workspace

SHRINKAGE = 0.1
N_STATISTICS = 12


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOLS = _flags("#*$%&|<>{}[]\\/~^_=+@")
_CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _flags("0123456789")
_SENTENCE = _flags(".!?")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, statistics) matrix; a text without words has its own fixed point."""
    words = words_of(data, offsets, lower=False)
    count = np.diff(words.first)
    n = np.maximum(count, 1)
    owner = words.text_of_word()
    texts = len(count)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def of_words(flags: np.ndarray, which: np.ndarray = owner) -> np.ndarray:
        return np.bincount(which, weights=flags, minlength=texts)

    letters = np.maximum(of_words(words.ends - words.starts), 1)
    hashes = words.hashes()
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    ends = words.data[words.ends - 1]

    def repeated(values: np.ndarray, which: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, which))
        v, w = values[order], which[order]
        old = np.zeros(len(v), dtype=bool)
        old[1:] = (v[1:] == v[:-1]) & (w[1:] == w[:-1])
        return of_words(old, w)

    triples = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7) if len(hashes) > 2 else hashes[:0]
    within = owner[:-2] == owner[2:] if len(hashes) > 2 else np.zeros(0, bool)
    lengths = (words.ends - words.starts).astype(float)
    mean_length = of_words(lengths) / n
    spread = np.sqrt(np.maximum(of_words(lengths**2) / n - mean_length**2, 0))

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log(part / whole + 0.003)

    return np.column_stack(
        [
            np.log1p(count),
            np.log1p(mean_length),
            np.log1p(spread),
            share(per_text(_SYMBOLS[data]), letters),
            share(per_text(_CAPITALS[data]), letters),
            share(per_text(_DIGITS[data]), letters),
            share(of_words(_SENTENCE[ends]), n),
            share(of_words(_SYMBOLS[ends]), n),
            share(of_words(ends == ord("!")), n),
            share(of_words(again), n),
            repeated(hashes, owner) / n,
            share(repeated(triples[within], owner[:-2][within]) if len(triples) else np.zeros(texts), n),
        ]
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                values = statistics(data, offsets)
                ends = np.arange(0, values.size + 1, N_STATISTICS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.ListArray.from_arrays(ends, values.ravel())],
                    names=["doc_id", "statistics"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, statistics array<double>")


@dataclass
class Discriminant:
    """Two normal densities; ``score`` is the posterior of the second class."""

    prior: float
    means: np.ndarray | None = None
    whiteners: np.ndarray | None = None
    log_scales: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), np.log(self.prior / (1 - self.prior)))
        if self.means is not None:
            for sign, mean, whitener, log_scale in zip((-1, 1), self.means, self.whiteners, self.log_scales):
                odds += sign * (log_scale - 0.5 * (((x - mean) @ whitener.T) ** 2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit from (statistics, label 0 or 1), using sums over all rows.

    Where a class has fewer rows than statistics, the share of good rows alone
    is the score (0.5 without any labelled row).
    """
    size = N_STATISTICS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            x = np.column_stack([np.ones(len(x)), x])
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "value"])

    cells = labelled.select("statistics", "label").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    products = np.zeros(2 * size * size)
    for cell, value in cells.collect():
        products[cell] = value
    products = products.reshape(2, size, size)
    counts = products[:, 0, 0]
    prior = float((counts[1] + 1) / (counts.sum() + 2))
    if counts.min() <= N_STATISTICS:
        return Discriminant(prior)
    means = products[:, 0, 1:] / counts[:, None]
    covariances = products[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.diag((covariances * counts[:, None, None]).sum(axis=0) / counts.sum())) + 1e-6 * np.eye(N_STATISTICS)
    factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * pooled)
    return Discriminant(prior, means, np.linalg.inv(factors), -np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))


def fit_quality(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """The discriminant of the rows of ``measured`` that ``labels`` (``doc_id``,
    ``label``) marks 0 or 1; other and null labels are ignored, and a repeated
    label row counts again."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
    return fit_discriminant(measured.join(known.filter("label IN (0, 1)"), "doc_id"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored like any other.  Columns of ``docs`` other
    than ``doc_id`` and ``text`` are neither used nor returned.
    """
    workspace(docs.sparkSession)
    measured = text_statistics(docs).checkpoint(eager=True)
    model = fit_quality(measured, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            score = model.score(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return measured.mapInArrow(run, "doc_id long, score double, predicted int")


def without_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose quality score reaches ``threshold``, all columns kept."""
    workspace(docs.sparkSession)
    model = fit_quality(text_statistics(docs), labels)

    @F.arrow_udf(T.BooleanType())
    def good(texts: pa.Array) -> pa.Array:
        found = [model.score(statistics(data, offsets)) >= threshold for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    return docs.filter(good(F.col("text").cast("string")))
