"""Mixes text sources to target shares, as packed blocks of fixed length.

Each source is one long stream of words in document order, cut into blocks.  The
mix is a list of slots dealt out over shards.  How many slots of a shard go to
each source is a multinomial draw, conditioned on the slots that each source has
left, so the mix ends exactly at the targets.  A source's slots run through its
blocks in a pseudorandom order that is computed from the slot number, another
one for each pass, and blocks join their slots by index.  No source is ever
sorted or gathered as a whole, and the same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.storage import compressed, decompressed, stored
from carelake.llm.tokens import mixed

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_BLOCKS = 1 << 16


@dataclass
class Mix:
    """``blocks``: the mix, one row per slot (``shard``, ``position``, ``source``,
    ``n_words``, ``parts`` and, where asked for, ``text``).  ``documents``: every
    input row (``row``, ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``); the ``parts`` of a block name their document by ``row``."""

    blocks: DataFrame
    documents: DataFrame


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Targets that add up to ``total`` by weight, none above ``most`` times its size."""
    targets, limit = np.zeros(len(sizes)), most * sizes
    open_ = sizes > 0
    while open_.any():
        left = total - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > limit)
        if not over.any():
            break
        targets[over] = limit[over]
        open_ &= ~over
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of ``index`` in a pseudorandom order of ``range(size)`` chosen by ``key``.

    A four-round Feistel network permutes the next even power of two; results
    outside the range go through it again until they fall inside.
    """
    half = (np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, size, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right + mixed(key[todo] + np.uint64(turn))) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of a partition and the words of each source within it."""
    part, seen, row = TaskContext.get().partitionId(), {}, 0
    for batch in batches:
        sources, sizes = batch.column("source").to_pylist(), batch.column("size").to_pylist()
        starts = []
        for source, size in zip(sources, sizes):
            starts.append(seen.get(source, 0))
            seen[source] = starts[-1] + size
        rows = part * (1 << 33) + np.arange(row, row + len(sizes))
        row += len(sizes)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sizes), part)), pa.array(rows), pa.array(starts, pa.int64())],
            names=[*batch.schema.names, "part", "row", "start"],
        )


def _pieces(block_words: int):
    kind = pa.list_(pa.struct([("block", pa.int64()), ("at", pa.int32()), ("words", pa.int32()), ("text", pa.string())]))
    fields = T.StructType().add("block", T.LongType()).add("at", T.IntegerType()).add("words", T.IntegerType()).add("text", T.StringType())

    @F.arrow_udf(T.ArrayType(fields))
    def pieces(start: pa.Array, size: pa.Array, text: pa.Array) -> pa.Array:
        out = []
        for a, n, whole in zip(start.to_pylist(), size.to_pylist(), decompressed(text)):
            words = whole.split()
            cuts = [a, *range((a // block_words + 1) * block_words, a + n, block_words), a + n] if n else []
            out.append(
                [
                    {
                        "block": x // block_words,
                        "at": x % block_words,
                        "words": y - x,
                        "text": b" ".join(words[x - a : y - a]).decode(),
                    }
                    for x, y in zip(cuts[:-1], cuts[1:])
                ]
            )
        return pa.array(out, kind)

    return pieces


def _slot_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The block of every slot, and its place in the shard."""
    for batch in batches:
        c = {name: batch.column(name).to_numpy() for name in batch.schema.names}
        index = c["slot"] % c["blocks"]
        full = c["blocks"] - 1  # the last, shorter block closes every pass
        key = c["source_no"] * 1_000_003 + c["slot"] // c["blocks"]
        block = np.where(index < full, permuted(np.minimum(index, np.maximum(full - 1, 0)), np.maximum(full, 1), key), full)
        position = permuted(c["position"], c["shard_slots"], c["shard"] + 77)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (c["source_no"], c["shard"], position, block, c["limit"])], names=["source_no", "shard", "position", "block", "limit"]
        )


def _deal(slots: np.ndarray, shard_slots: int, seed: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(source, shard, slots of the shard, place, first slot, count) for each
    source and shard: draws without replacement from the slots left."""
    draw, left, shard = np.random.default_rng(seed), slots.astype(np.int64), 0
    while (total := int(left.sum())) > 0:
        size = min(shard_slots, total)
        counts = draw.multivariate_hypergeometric(left, size, method="marginals")
        place = np.cumsum(counts) - counts
        for s in np.flatnonzero(counts).tolist():
            yield s, shard, size, int(place[s]), int(slots[s] - left[s]), int(counts[s])
        left = left - counts
        shard += 1


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    total: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 1,
) -> Mix:
    """Mix the sources of ``docs`` (``doc_id``, ``source``, ``text``).

    Sources in code point order, the null source last, take ``weights`` in turn
    and share ``total`` times all words; no source is taken more than ``most``
    times, and what it leaves goes to the others by weight.  ``total`` may not
    exceed ``most``.  Null and empty texts have no words and appear in no block.
    Rows that share an id are separate documents.  Other columns are ignored.
    The source totals and the counts of each shard are worked out on the driver:
    one row per source, and one per source and shard of ``shard_blocks`` blocks.
    """
    if total > most:
        raise ValueError("total may not exceed most")
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
        F.xxhash64(text).alias("mark"),
        compressed(text).alias("text"),
    )
    order = [F.col("source").asc_nulls_last(), F.col("doc_id").asc_nulls_last(), "mark"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(
        placed.mapInArrow(_in_order, "doc_id long, source string, size long, mark long, text binary, part long, row long, start long"), "source-mixing"
    )

    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"), "words").checkpoint(eager=True)
    sources = sorted(parts.groupBy("source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = np.array([r[1] for r in sources], dtype=np.int64)
    targets = share_out(sizes.astype(float), np.resize(np.array(weights, dtype=float), len(sizes)), total * float(sizes.sum()), most)

    blocks = -(-sizes // block_words)
    wanted = np.rint(targets).astype(np.int64)
    passes, rest = np.divmod(wanted, np.maximum(sizes, 1))
    slots = passes * blocks + -(-rest // block_words)
    shares = spark.createDataFrame(
        [(r[0], i, int(sizes[i]), float(targets[i])) for i, r in enumerate(sources)], "source string, source_no long, source_size long, target double"
    )
    dealt = [
        (s, shard, n, place, first, count, int(blocks[s]), int(slots[s] - 1), int(rest[s] % block_words or block_words) if rest[s] else block_words)
        for s, shard, n, place, first, count in _deal(slots, shard_blocks, seed)
    ]
    runs = spark.createDataFrame(
        dealt, "source_no long, shard long, shard_slots long, place long, first long, count long, blocks long, last long, last_words long"
    )
    step = F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    slot = runs.repartition("source_no", "shard").select("*", step.alias("_i")).select(
        "source_no", "shard", "shard_slots", "blocks", (F.col("place") + F.col("_i")).alias("position"), (F.col("first") + F.col("_i")).alias("slot"),
        F.when(F.col("first") + F.col("_i") == F.col("last"), F.col("last_words")).otherwise(block_words).alias("limit"),
    )
    slot = slot.mapInArrow(_slot_blocks, "source_no long, shard long, position long, block long, limit long")

    # Partitions hold ranges of sources, so there are at most as many rows here as partitions and sources.
    offsets = F.broadcast(parts.withColumnRenamed("source", "_s").withColumnRenamed("part", "_p"))
    known = placed.join(offsets, (F.col("part") == F.col("_p")) & F.col("source").eqNullSafe(F.col("_s")))
    known = known.join(F.broadcast(shares.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
    pieces = known.select("source_no", "row", "doc_id", F.explode(_pieces(block_words)(F.col("before") + F.col("start"), "size", "text")).alias("_piece"))
    packed = pieces.groupBy("source_no", F.col("_piece.block").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("_piece.at", "row", "doc_id", "_piece.words", "_piece.text"))).alias("parts")
    )
    # Slots grow with the corpus, which the planner cannot see from the short table they come from.
    packed = packed.join(slot.hint("merge"), ["source_no", "block"])

    def within(part):
        words = F.greatest(F.lit(0), F.least(part["words"], F.col("limit") - part["at"])).cast("int")
        cut = F.when(words == part["words"], part["text"]).otherwise(F.call_function("substring_index", part["text"], F.lit(" "), words))
        return F.struct(part["row"].alias("row"), part["doc_id"].alias("doc_id"), words.alias("words"), cut.alias("text"))

    taken = F.filter(F.transform("parts", within), lambda part: part["words"] > 0)
    mix = packed.select("source_no", "shard", "position", taken.alias("_taken")).join(F.broadcast(shares.select("source_no", "source")), "source_no")
    columns = [
        F.aggregate("_taken", F.lit(0), lambda total, part: total + part["words"]).alias("n_words"),
        F.transform("_taken", lambda part: part.dropFields("text")).alias("parts"),
        F.concat_ws(" ", F.transform("_taken", lambda part: part["text"])).alias("text"),
    ]
    documents = placed.join(F.broadcast(shares.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
    return Mix(mix.select("shard", "position", "source", *columns), documents.select("row", "doc_id", "source", "size", "source_size", "target"))
