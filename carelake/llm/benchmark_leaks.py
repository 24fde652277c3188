"""Finds benchmark items inside training texts.

The items form a small BM25 index, and every passage of every text is a query
against it.  An item's term weights are divided by its own full score, so one
threshold means the same share of any item.  The postings are kept in blocks of
items with the largest weight of each term in each block: a passage is first
scored against those maxima, and only blocks that could reach the threshold are
scored item by item.  All items above the threshold are retrieved, and each hit
is confirmed on the five-word shingles of its question and of its answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.tokens import shingles_of, text_slices, words_of

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE = 5
BLOCK_ITEMS = 64
INDEX_ITEMS = 20_000

_HITS = T.ArrayType(T.StructType().add("item_id", T.LongType()).add("score", T.DoubleType()).add("overlap", T.DoubleType()))


@dataclass
class Index:
    """Postings by term: ``items`` and ``weights`` lie between neighbouring
    ``first``; ``blocks`` and ``maxima`` between neighbouring ``first_block``."""

    ids: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    bound: np.ndarray
    shingles: list[list[np.ndarray]]
    widths: list[list[int]]
    reach: int


def build_index(ids: list[int], questions: list[str], answers: list[str | None]) -> Index | None:
    """BM25 index of the items that have words; None without any."""
    parts = []
    for column in (questions, answers):
        words, first = [], [0]
        for _, _, data, offsets in text_slices(pa.array(column, pa.string())):
            found = words_of(data, offsets)
            hashes = found.hashes()
            words += [hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        parts.append(words)
    both = [np.concatenate(pair) for pair in zip(*parts)]
    some = [i for i, words in enumerate(both) if len(words)]
    if not some:
        return None
    lengths = np.array([len(both[i]) for i in some], dtype=float)
    words = np.concatenate([both[i] for i in some])
    owner = np.repeat(np.arange(len(some)), lengths.astype(int))
    terms, term = np.unique(words, return_inverse=True)
    pairs, tf = np.unique(term * len(some) + owner, return_counts=True)
    term, item = np.divmod(pairs, len(some))
    df = np.bincount(term, minlength=len(terms))
    idf = np.log1p((len(some) - df + 0.5) / (df + 0.5))
    weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    weight /= np.bincount(item, weights=weight, minlength=len(some))[item]
    cell, at = np.unique(term * (len(some) // BLOCK_ITEMS + 1) + item // BLOCK_ITEMS, return_index=True)
    block_term, block = np.divmod(cell, len(some) // BLOCK_ITEMS + 1)
    shingles, widths = [], []
    for i in some:
        own = [column[i] for column in parts]
        widths.append([min(SHINGLE, len(w)) for w in own])
        shingles.append([np.unique(shingles_of(w, np.array([0, len(w)]), n)[0]) if n else w for w, n in zip(own, widths[-1])])
    return Index(
        np.array(ids)[some],
        terms,
        np.searchsorted(term, np.arange(len(terms) + 1)),
        item,
        weight,
        np.searchsorted(block_term, np.arange(len(terms) + 1)),
        block,
        np.maximum.reduceat(weight, at),
        np.maximum.reduceat(weight, np.searchsorted(term, np.arange(len(terms)))),
        shingles,
        widths,
        int(lengths.max()),
    )


def _gather(first: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Places of all postings of ``terms``."""
    counts = first[terms + 1] - first[terms]
    return np.repeat(first[terms] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def retrieve(index: Index, terms: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Items whose score for the distinct ``terms`` reaches ``threshold``."""
    at = _gather(index.first_block, terms)
    could = np.bincount(index.blocks[at], weights=index.maxima[at]) >= threshold
    if not could.any():
        return np.zeros(0, dtype=int), np.zeros(0)
    at = _gather(index.first, terms)
    at = at[could[index.items[at] // BLOCK_ITEMS]]
    scores = np.bincount(index.items[at], weights=index.weights[at])
    found = np.flatnonzero(scores >= threshold)
    return found, scores[found]


def _overlap(index: Index, item: int, words: np.ndarray) -> float:
    """Smaller share of the item's question and answer shingles found in ``words``."""
    shares = []
    for own, width in zip(index.shingles[item], index.widths[item]):
        if len(own):
            there = shingles_of(words, np.array([0, len(words)]), width)[0] if len(words) >= width else words[:0]
            shares.append(np.isin(own, there).mean())
    return float(min(shares))


def _search(index: Index, threshold: float, overlap: float):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())]))
    step = index.reach

    def passages(hashes: np.ndarray) -> dict[int, tuple[float, float]]:
        place = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
        known = index.terms[place] == hashes
        # Each term counts once for a passage: where its last use lies before the passage.
        at = np.flatnonzero(known)
        term = place[at]
        order = np.argsort(term, kind="stable")
        last = np.full(len(at), -1)
        same = term[order][1:] == term[order][:-1]
        last[order[1:][same]] = at[order[:-1][same]]
        hits: dict[int, tuple[float, float]] = {}
        starts = np.arange(0, max(len(hashes) - step, 1), step)
        low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + 2 * step)
        for start, a, b in zip(starts.tolist(), low.tolist(), high.tolist()):
            new = term[a:b][last[a:b] < start]
            if index.bound[new].sum() < threshold:
                continue
            for item, score in zip(*retrieve(index, new, threshold)):
                share = _overlap(index, item, hashes[start : start + 2 * step])
                if share >= overlap:
                    hits[item] = max(hits.get(item, (0.0, 0.0)), (float(score), share))
        return hits

    @F.arrow_udf(_HITS)
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in text_slices(texts):
            words = words_of(data, offsets)
            hashes = words.hashes()
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                hits = passages(hashes[a:b]) if b > a else {}
                out.append([{"item_id": int(index.ids[i]), "score": s, "overlap": o} for i, (s, o) in sorted(hits.items())])
        return pa.array(out, kind)

    return search


def benchmark_hits(items: DataFrame, text: str = "text", threshold: float = THRESHOLD, overlap: float = OVERLAP) -> Column:
    """A column for a table of documents: the benchmark items found in ``text``.

    ``items`` has ``item_id`` and ``question``, and ``answer`` where the benchmark
    states one.  A passage is twice as long as the longest item and the next one
    begins half-way, so every item lies whole in some passage.  An item is a hit
    if it reaches ``threshold`` of its own BM25 score and both its question and
    its answer have at least ``overlap`` of their shingles in the passage.  Items
    without an id or words find nothing; null and empty texts have no hits.

    The index goes to every task in parts of about ``INDEX_ITEMS`` items, each
    searched in turn, so its size has a bound for any benchmark.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    items = items.select(F.col("item_id").cast("long"), F.col("question").cast("string"), answer.cast("string").alias("answer"))
    items = items.filter("item_id IS NOT NULL").distinct()
    parts = items.count() // INDEX_ITEMS + 1
    found = []
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).orderBy("item_id", "question", "answer").collect()
        index = build_index([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows])
        if index is not None:
            found.append(_search(index, threshold, overlap)(F.col(text).cast("string")))
    return F.concat(*found) if found else F.array().cast(_HITS)
