"""Near-duplicate documents: MinHash bands, odd sketches, then full shingle sets.

1. A pass over the texts makes each document's MinHash samples, folds them into
   an odd sketch (a bitmap in which every sample flips one bit) and hashes its
   shingle set.  Documents with equal sets become one class, which is all that
   later steps see, so thousands of copies cost one row.
2. Classes that agree on every sample of some band meet in a bucket.  Within a
   bucket the population count of two sketches' XOR estimates their similarity;
   classes without a plausible partner leave.
3. Each remaining set of plausible neighbours is compared exactly on the full
   shingle sets, and only the memberships of the connected parts are returned,
   never the pairs.
4. Components over those memberships give each document its group.

With 24 bands of 4 samples a pair at the default similarity misses every band
with a probability of about 5e-9.  The sketch test keeps pairs whose estimate
lies five standard deviations below the wanted similarity, so it costs no links.
Large buckets are split into blocks and every two blocks are compared in a task
of their own, so a task holds at most two blocks whatever a bucket's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.groups import bounds, map_groups
from carelake.llm.tokens import mixed, shingles_of, text_slices, words_of
from carelake.operators.components import connected_labels
from carelake.session import workspace

BANDS, BAND_ROWS = 24, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 256
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 500_000

_SIGNATURE = "doc_id long, mark long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def _multipliers() -> np.ndarray:
    return mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def _distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, end to end, and where each begins."""
    words = words_of(data, offsets)
    shingles, begins = shingles_of(words.hashes(), words.first, width)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[begins[:-1][np.diff(begins) > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[begins]


def _signatures(width: int):
    multipliers = _multipliers()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                shingles, begins = _distinct_shingles(data, offsets, width)
                sizes = np.diff(begins)
                some = np.flatnonzero(sizes)
                at = begins[:-1][some]
                samples = np.empty((len(some), SAMPLES), dtype=np.uint64)
                sets = np.empty((2, len(some)), dtype=np.uint64)
                if len(some):
                    scratch = np.empty_like(shingles)
                    for k, factor in enumerate(multipliers):
                        np.multiply(shingles, factor, out=scratch)
                        samples[:, k] = np.minimum.reduceat(scratch, at)
                    sets[0] = np.add.reduceat(mixed(shingles + np.uint64(1)), at)
                    sets[1] = np.add.reduceat(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)), at)
                bands = samples.reshape(-1, BANDS, BAND_ROWS)
                hashed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
                for row in range(BAND_ROWS):
                    hashed = mixed(hashed * np.uint64(31) + bands[:, :, row])
                flips = (mixed(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
                counts = np.zeros((len(some), SKETCH_BITS), dtype=np.uint8)
                np.add.at(counts, (np.arange(len(some))[:, None], flips), 1)
                sketches = np.packbits(counts & 1, axis=1)
                lists = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                whole = np.zeros((2, len(sizes)), dtype=np.uint64)
                whole[:, some] = sets
                drawn = np.full(len(sizes), b"", dtype=object)
                drawn[some] = [row.tobytes() for row in sketches]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        batch.column("mark").slice(start, end - start),
                        pa.array(sizes),
                        pa.array(whole[0].view(np.int64)),
                        pa.array(whole[1].view(np.int64)),
                        pa.ListArray.from_arrays(lists, hashed.ravel().view(np.int64)),
                        pa.array(drawn, pa.binary()),
                    ],
                    names=["doc_id", "mark", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return run


def _most_differing_bits(similarity: float) -> float:
    """Differing sketch bits that a pair at ``similarity`` stays below, by five
    standard deviations of its number of differing samples."""
    differing = SAMPLES * (1 - similarity) + 5 * np.sqrt(SAMPLES * similarity * (1 - similarity))
    expected = SKETCH_BITS / 2 * (1 - np.exp(-4 * min(differing, SAMPLES) / SKETCH_BITS))
    return expected + 10


def _joined(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a symmetric boolean matrix."""
    label = np.arange(len(linked))
    left = np.ones(len(linked), dtype=bool)
    for i in range(len(linked)):
        if not left[i]:
            continue
        front = np.array([i])
        left[i] = False
        while len(front):
            label[front] = i
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
    return label


def _plausible(similarity: float):
    """Sets of bucket members that may be alike, judged by size and sketch."""
    most = _most_differing_bits(similarity)

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table.column("bucket").to_numpy()
        ids = table.column("rep").to_numpy()
        sizes = table.column("n_shingles").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_BITS // 64)
        clusters, members = [], []
        edges = bounds(keys)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a < 2:
                continue
            own, n = sketches[a:b], sizes[a:b]
            apart = np.zeros((b - a, b - a), dtype=np.int16)
            for word in range(own.shape[1]):
                apart += np.bitwise_count(own[:, word, None] ^ own[None, :, word])
            near = (apart <= most) & (np.minimum.outer(n, n) >= (similarity - 1e-9) * np.maximum.outer(n, n))
            label = _joined(near)
            for first in np.unique(label):
                part = np.unique(ids[a:b][label == first])
                if len(part) > 1:
                    name = mixed(part.astype(np.uint64) + mixed(np.arange(len(part), dtype=np.uint64))).sum(dtype=np.uint64)
                    clusters.append(np.full(len(part), name, dtype=np.uint64).view(np.int64))
                    members.append(part)
        if members:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(clusters)), pa.array(np.concatenate(members))], names=["cluster", "rep"])

    return run


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections of sorted sets."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    edges = bounds(values)
    spread = np.diff(edges)
    column = np.repeat(np.cumsum(spread > 1) - 1, spread)
    kept = np.repeat(spread > 1, spread)
    column, owner = column[kept], owner[kept]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), width), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        counts += block @ block.T
    return counts


def _confirmed(similarity: float, width: int):
    """Connected parts of each cluster, on the full shingle sets."""
    percent = round(similarity * 100)

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, ids = table.column("cluster").to_numpy(), table.column("rep").to_numpy()
        sets: list[np.ndarray] = []
        for _, _, data, offsets in text_slices(table.column("text")):
            shingles, begins = _distinct_shingles(data, offsets, width)
            sets += np.split(shingles, begins[1:-1])
        groups, members = [], []
        edges = bounds(keys)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            shared = np.rint(_shared_counts(sets[a:b]))
            n = np.array([len(s) for s in sets[a:b]])
            label = _joined(100 * shared >= percent * (np.add.outer(n, n) - shared))
            for first, size in zip(*np.unique(label, return_counts=True)):
                if size > 1:
                    part = ids[a:b][label == first]
                    groups.append(np.full(size, part.min()))
                    members.append(part)
        if members:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(groups)), pa.array(np.concatenate(members))], names=["group", "rep"])

    return run


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """One row per document: its shingle count and its group of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``mark`` (a hash of the text, telling rows apart that share an
    id), ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (the document is that one).  Two
    documents are linked when their sets of ``width``-word shingles, after
    lowering A-Z, have a Jaccard similarity of at least ``similarity`` (read in
    whole percent).  A text with fewer words is one shingle; null and empty
    texts have none and link with nothing.  Rows that share an id are separate
    texts of one node.  A row without an id links with nothing: its
    ``component_id`` is null and it is kept.
    """
    workspace(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.withColumn("mark", F.xxhash64("text")).mapInArrow(_signatures(width), _SIGNATURE).checkpoint(eager=True)
    same_set = ["n_shingles", "set_a", "set_b"]
    linkable = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = linkable.groupBy(*same_set).agg(F.min("doc_id").alias("rep"))
    classes = classes.checkpoint(eager=True)

    # One row for each class: the signature of its first document.
    first = linkable.join(classes.withColumnRenamed("rep", "doc_id"), [*same_set, "doc_id"], "left_semi")
    first = first.dropDuplicates([*same_set, "doc_id"]).select(F.col("doc_id").alias("rep"), "n_shingles", "bands", "sketch")
    banded = first.select("rep", "n_shingles", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("_members"), F.sum("n_shingles").alias("_shingles"))
    sizes = sizes.filter("_members > 1").select(
        "band",
        F.greatest(F.ceil(F.col("_members") / BLOCK_MEMBERS), F.ceil(F.col("_shingles") / BLOCK_SHINGLES)).cast("int").alias("_blocks"),
    )
    # Every two blocks of a bucket meet in one task; a bucket of one block meets itself.
    own = F.pmod(F.xxhash64("rep"), F.col("_blocks")).cast("int")
    met = banded.join(sizes, "band").select("rep", "band", "_blocks", own.alias("_own"))
    met = met.select("rep", "band", "_own", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    met = met.select("rep", F.xxhash64("band", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("bucket"))
    bucketed = met.join(first.select("rep", "n_shingles", "sketch"), "rep")
    clusters = map_groups(bucketed, "bucket", _plausible(similarity), "cluster long, rep long").distinct().checkpoint(eager=True)

    wanted = clusters.select("rep").distinct()
    representatives = texts.join(wanted.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi")
    compared = clusters.join(representatives.withColumnRenamed("doc_id", "rep"), "rep").select("cluster", "rep", "text")
    links = map_groups(compared, "cluster", _confirmed(similarity, width), "group long, rep long")
    labels = connected_labels(links, "rep")

    # Only classes that are linked, or hold several documents, differ from their own id.
    named = classes.join(labels, "rep", "left").select(*same_set, F.coalesce("label", "rep").alias("component_id"))
    alone = signed.filter("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "mark", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = linkable.join(named, same_set).select("doc_id", "mark", "n_shingles", "component_id")
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    Documents are told apart by a hash of id and text, so unrelated texts that
    share an id are separate documents, and the smallest hash of a group stays.
    Of rows that repeat both id and text one stays.  Rows without an id all stay.
    """
    text = F.col("row.text").cast("string")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    known = rows.filter("row.doc_id IS NOT NULL").withColumn("node", F.xxhash64(F.col("row.doc_id").cast("long"), text))
    groups = near_duplicate_groups(known.select(F.col("node").alias("doc_id"), text.alias("text")), similarity, width)
    kept = groups.filter("kept").groupBy(F.col("doc_id").alias("node")).count().checkpoint(eager=True)
    left = known.join(kept.select("node"), "node", "left_semi")
    if kept.filter("count > 1").limit(1).count():
        left = left.groupBy("node").agg(F.first("row").alias("row"))
    return left.select("row.*").unionByName(docs.filter(F.col("doc_id").isNull()))
