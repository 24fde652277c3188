"""Code lengths from context-tree weighting over bytes, next to a word baseline.

Texts are read as lower-case words with one separator after each and an end mark.
A byte is coded bit by bit.  Each bit has a Krichevsky-Trofimov estimate in every
context of zero to five preceding bytes, and context-tree weighting mixes the
estimates of all depths by how well each explains the texts learned from.

A gram is a byte with the context before it, the nearest byte in front, so that
sorted grams hold every subtree of the context tree in one piece.  Grams are
counted in a Spark table that grows with the corpus; no count is left out.  Tasks
weigh the subtrees of three or more bytes, their sums join in the few contexts of
two bytes or less, and the chance of each gram follows from there back down.  The
most frequent grams go to every task that scores texts, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.groups import map_groups
from carelake.llm.storage import stored
from carelake.llm.tokens import text_slices, words_of

DEPTH = 5
TOP = 2  # contexts of so many bytes are few enough for one machine
END = 255  # no byte of UTF-8
FREQUENT_WORDS = 1 << 16
FREQUENT_GRAMS = 1 << 20
COUNTED_AT_ONCE = 1 << 21


def grams_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts, and where each text's grams begin and end."""
    data = np.append(np.insert(data, offsets[1:-1], 32), 32).astype(np.uint8)
    inside = np.append(np.insert(inside, offsets[1:-1], False), False)
    ends = offsets[1:] + np.arange(1, len(offsets)) - 1
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    # The last separator of a text is its end; a text without words is only an end.
    borders = np.concatenate([[0], np.cumsum(kept)[ends]])
    kept[ends[np.diff(borders) == 0]] = True
    borders = np.concatenate([[0], np.cumsum(kept)[ends]])
    codes = np.where(inside, data, 32)[kept].astype(np.int64)
    codes[borders[1:] - 1] = END
    place = np.arange(len(codes)) - np.repeat(borders[:-1], np.diff(borders))
    grams = codes.copy()
    for back in range(1, DEPTH + 1):
        earlier = np.full(len(codes), END)
        earlier[back:] = codes[:-back]
        earlier[place < back] = END
        grams |= earlier << 8 * (DEPTH - back + 1)
    return grams, borders


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.918938533204673 + 1 / (12 * z) - 1 / (360 * z**3) - shift


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to such bits in sequence."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class Nodes:
    """The nodes of one depth: ``at`` leads from rows to nodes."""

    names: np.ndarray
    at: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weight: np.ndarray
    best: np.ndarray


def weigh(names: list[np.ndarray], zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> list[Nodes]:
    """Weigh the nodes that rows with such bits pass through, the shortest context first.

    ``names[d]`` holds each row's node at depth ``d``.  ``below`` is what longer
    contexts make of each row's bits; without it the last depth has none.
    """
    depths: list[Nodes] = []
    for name in reversed(names):
        found, first, at = np.unique(name, return_index=True, return_inverse=True)
        z, o = np.bincount(at, zeros), np.bincount(at, ones)
        best, weight = _evidence(z, o), np.ones(len(found))
        if below is not None:
            own = best - np.log(2)
            best = np.logaddexp(own, np.bincount(at, below) - np.log(2))
            weight = np.exp(own - best)
        depths.append(Nodes(found, at, z, o, weight, best))
        below = np.zeros(len(name))
        below[first] = best
    return depths[::-1]


def follow(depths: list[Nodes], mixed: np.ndarray, share: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Carry each row's chance of a one down the tree: what is mixed so far, the weight
    that is left, and the estimate of the longest context seen, which gets the rest."""
    for nodes in depths:
        total = (nodes.zeros + nodes.ones)[nodes.at]
        estimate = ((nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1))[nodes.at]
        weight = np.where(total > 0, nodes.weight[nodes.at], 0.0)
        mixed, share = mixed + share * weight * estimate, share * (1 - weight)
        last = np.where(total > 0, estimate, last)
    return mixed, share, last


def _node(grams: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node of a context of ``depth`` bytes that codes this bit of the next byte:
    the context, then a one and the bits before."""
    return grams >> 8 * (DEPTH - depth + 1) << 8 | 1 << bit | (grams & 255) >> 8 - bit


def _subtrees(grams: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[Nodes]]]:
    """For each bit: its value in every gram, the node above, and the weighed subtrees."""
    for bit in range(8):
        one = grams >> 7 - bit & 1
        yield one, _node(grams, TOP, bit), weigh([_node(grams, d, bit) for d in range(TOP + 1, DEPTH + 1)], n * (1 - one), n * one)


def _summed(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Bits seen in each node of ``TOP`` bytes, and what its longer contexts make of them."""
    grams, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
    for _, above, depths in _subtrees(grams, n):
        short = depths[0]
        parents, at = np.unique((short.names >> 16 << 8) | (short.names & 255), return_inverse=True)
        sums = [np.bincount(at, values) for values in (short.zeros, short.ones, short.best)]
        yield pa.RecordBatch.from_arrays([pa.array(parents), *map(pa.array, sums)], names=["node", "zeros", "ones", "below"])


def _arrays(df: DataFrame) -> list[np.ndarray]:
    """The columns of a table of bounded size, sorted by the first; no row becomes a Python object."""
    table = df.toArrow()
    return [column.to_numpy() for column in table.sort_by(table.column_names[0]).columns]


def gram_chances(grams: DataFrame) -> DataFrame:
    """(``gram``, ``log10``): the chance of each gram's last byte after its context.

    ``grams`` has each ``gram`` once with its count ``n``, which is 0 for one that is
    only asked for.  A context never seen leaves its weight to the longest one seen.
    """
    keyed = grams.select(F.shiftright("gram", 8 * (DEPTH - TOP)).alias("subtree"), "gram", "n")
    sums = map_groups(keyed, "subtree", _summed, "node long, zeros double, ones double, below double")
    node, *bits = _arrays(sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))))
    names = [node >> 8 * (TOP - d + 1) << 8 | node & 255 for d in range(TOP + 1)]
    depths = weigh(names, *bits)
    start = np.zeros(len(node)), np.ones(len(node)), np.full(len(node), 0.5)
    model = grams.sparkSession.sparkContext.broadcast((node, *follow(depths, *start)))

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known, *carried = model.value
        grams, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
        total = np.zeros(len(grams))
        for one, above, depths in _subtrees(grams, n):
            at = np.searchsorted(known, above)
            mixed, share, last = follow(depths, *(values[at] for values in carried))
            chance = mixed + share * last
            total += np.log10(np.where(one == 1, chance, 1 - chance))
        yield pa.RecordBatch.from_arrays([table.column("gram").combine_chunks(), pa.array(total)], names=["gram", "log10"])

    return map_groups(keyed, "subtree", run, "gram long, log10 double")


def _counted(texts: DataFrame, keys_of, name: str) -> DataFrame:
    """How often each key occurs (``seen``), and how often in texts to ``learn`` from (``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {True: [], False: []}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            for learn, parts in held.items():
                if parts:
                    keys, seen = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen * learn), pa.array(seen)], names=[name, "n", "seen"])
                    parts.clear()

        for batch in batches:
            learns = batch.column("learn").to_numpy(zero_copy_only=False)
            for start, end, data, offsets in text_slices(batch.column("text")):
                keys, borders = keys_of(data, offsets)
                learn = np.repeat(learns[start:end], np.diff(borders))
                held[True].append(keys[learn])
                held[False].append(keys[~learn])
                size += len(keys)
                if size >= COUNTED_AT_ONCE:
                    yield from counted()
                    size = 0
        yield from counted()

    counts = texts.select("text", "learn").mapInArrow(run, f"{name} long, n long, seen long")
    return stored(counts.groupBy(name).agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "context-trees")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(data, offsets)
    return words.hashes().view(np.int64), words.first


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(data, offsets)
    return grams_of(words.data, offsets, words.inside())


def most_frequent(counts: DataFrame, room: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``seen``, at most ``room`` of them: all
    rows above a limit that a short histogram gives, so nothing is sorted."""
    step = F.floor(F.log2("seen") * 8)
    left, least = room, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    return counts.filter(F.lit(False) if least is None else step >= least)


def _look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in the sorted array ``known``, and which of them are there."""
    at = np.searchsorted(known, keys)
    at[at == len(known)] = 0
    return at, known[at] == keys if len(known) else np.zeros(len(keys), dtype=bool)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every text of ``docs``, learned from the rows where ``learn`` is true.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in texts learned from), ``train_tokens``, ``base_score`` (add-one word model),
    ``score`` (context trees) and ``bits_per_byte``.  Null and empty texts are an end
    alone; a long text is scored whole, in the memory of one task.  With nothing to
    learn from, every bit has a chance of one half.  Words are told apart by 64-bit
    hashes.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    words, grams = _counted(texts, _words, "word"), _counted(texts, _grams, "gram")
    distinct, tokens = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = texts.filter("learn").count()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    unit = float(np.log10(tokens + distinct + 1))
    chances = stored(gram_chances(grams), "context-trees")

    often = _arrays(most_frequent(words, FREQUENT_WORDS).select("word", "n"))
    usual = _arrays(most_frequent(grams, FREQUENT_GRAMS).select("gram").join(chances, "gram"))
    model = docs.sparkSession.sparkContext.broadcast((*often, *usual))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, known_grams, logs = model.value
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                keys, first = _words(data, offsets)
                at, here = _look_up(keys, known)
                owner, n = np.repeat(np.arange(end - start), np.diff(first)), np.diff(first)
                found = counts[at[here]]
                sure = np.bincount(owner[here], found > 0, end - start) + (ends > 0)
                base = np.bincount(owner[here], np.log10(found + 1.0), end - start) + np.log10(ends + 1.0) - (n + 1) * unit
                grams, borders = _grams(data, offsets)
                place, there = _look_up(grams, known_grams)
                writer = np.repeat(np.arange(end - start), np.diff(borders))[there]
                rare = [
                    pa.ListArray.from_arrays(np.searchsorted(np.flatnonzero(~hit), edges).astype(np.int32), values[~hit])
                    for hit, edges, values in ((here, first, keys), (there, borders, grams))
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(start, end - start) for name in ("doc_id", "learn")),
                        pa.array(n + 1),
                        pa.array(sure.astype(np.int64)),
                        pa.array(base),
                        pa.array(np.bincount(writer, logs[place[there]], end - start).astype(float)),
                        pa.array(np.diff(offsets)),
                        *rare,
                    ],
                    names=["doc_id", "learn", "n_tokens", "sure", "base", "score", "n_bytes", "words", "grams"],
                )

    scored = texts.mapInArrow(
        run, "doc_id long, learn boolean, n_tokens long, sure long, base double, score double, n_bytes long, words array<long>, grams array<long>"
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "context-trees")
    rare_words = scored.select("row", F.explode("words").alias("word")).join(words, "word").groupBy("row")
    rare_words = rare_words.agg(F.count_if(F.col("n") > 0).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    rare_grams = scored.select("row", F.explode("grams").alias("gram")).join(chances, "gram").groupBy("row").agg(F.sum("log10").alias("_score"))
    score = F.col("score") + F.coalesce("_score", F.lit(0.0))
    return scored.join(rare_words, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id",
        F.col("learn").alias("learned"),
        "n_tokens",
        (F.col("sure") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_logs", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
