"""Near-duplicate embeddings: rotated binary codes find pairs, exact cosines decide.

1. Every usable vector gets a binary code: the signs of its coordinates after a
   random rotation, with the inner product of vector and code as its correction
   factor.  Copies so close to another vector that they share its code are set
   aside under it, so a group of millions of them costs a few rows from here on.
2. Signs under further rotations deal the others into buckets, in which two
   alike vectors meet with a chance of at least ``1 - MISS``.  There, one vector's
   code and the other's coordinates in four bits give an unbiased estimate of
   their cosine.  A pair is let go if even the upper confidence bound lies below
   the wanted similarity.
3. The pairs left, chained into candidate groups, are recomputed in double
   precision from the full vectors.  Vectors within half the wanted angle of a
   group's first one are all alike, by the triangle inequality, and are counted
   without being compared; only the others meet the whole group, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.groups import bounds, map_groups
from carelake.llm.tokens import mixed
from carelake.operators.components import connected_labels
from carelake.session import workspace

LEAST_BITS = 64
BUCKET_VECTORS = 1024  # what a bucket of unrelated vectors holds on average
BLOCK_VECTORS = 2048
MISS = 0.005
DEVIATIONS = 4.0
COPY_ANGLE = math.radians(2.0)
SLICE_VECTORS = 4096


@lru_cache(maxsize=64)
def rotation(bits: int, number: int) -> np.ndarray:
    """The random rotation ``number`` of ``bits`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([bits, number]).standard_normal((bits, bits)))
    return q * np.sign(np.diag(r))


def _units(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, unit vectors) of the usable rows, those of one length together."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
    lengths = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        for part in np.array_split(places, -(-len(places) // SLICE_VECTORS)):
            x = flat[begins[part][:, None] + np.arange(length)]
            largest = np.abs(x).max(axis=1)
            good = np.isfinite(largest) & (largest > 0)
            x = x[good] / largest[good][:, None]
            yield part[good], x / np.linalg.norm(x, axis=1)[:, None]


def _rotated(units: np.ndarray, number: int) -> np.ndarray:
    return units @ rotation(max(units.shape[1], LEAST_BITS), number)[: units.shape[1]]


def _hashed(signs: np.ndarray, salt: int) -> np.ndarray:
    """One 64-bit number for each row of signs."""
    packed = np.packbits(signs, axis=1)
    out = np.full(len(packed), salt, dtype=np.uint64)
    for column in packed.T:
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out.view(np.int64)


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, and a hash of their first signs; null for unusable ones."""
    for batch in batches:
        units, keys = np.full(batch.num_rows, None, dtype=object), np.zeros(batch.num_rows, dtype=np.int64)
        for places, x in _units(batch.column("embedding")):
            keys[places] = _hashed(_rotated(x, 0)[:, :LEAST_BITS] > 0, x.shape[1])
            for place, row in zip(places.tolist(), x):
                units[place] = row.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("vec_id"), pa.array(keys), pa.array(units, pa.binary())], names=["row", "vec_id", "key", "unit"]
        )


def _matrix(units: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), dtype=np.float64).reshape(len(units), -1) if len(units) else np.zeros((0, 1))


def _by_length(units: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = pa.compute.binary_length(units).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for part in np.array_split(places, -(-len(places) // SLICE_VECTORS)):
            yield part, _matrix(units.take(pa.array(part)))


def band_plan(vectors: int, similarity: float) -> tuple[int, int]:
    """(signs in a band, bands) for so many vectors: buckets of unrelated vectors keep
    their size as the table grows, and the number of bands keeps pairs from being missed."""
    signs = max(2, round(math.log2(max(vectors, 1) / BUCKET_VECTORS)))
    agree = (1 - (math.acos(similarity) + 2 * COPY_ANGLE) / math.pi) ** signs
    return signs, math.ceil(math.log(MISS) / math.log(1 - agree))


def _coded(signs: int, bands: int):
    """Codes and bands of each vector, or the vector that it is a copy of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _by_length(batch.column("unit")):
                first = _matrix(batch.column("first_unit").take(pa.array(places)))
                rows = batch.column("row").to_numpy()[places]
                firsts = batch.column("first").to_numpy()[places]
                copy = (rows != firsts) & ((x * first).sum(axis=1) >= math.cos(COPY_ANGLE))
                yield _code_batch(rows, np.where(copy, firsts, rows), x, signs, bands, ~copy)

    return run


_CODE = "row long, first long, width int, code binary, factor float, steps binary, step float, bands array<long>"


def _code_batch(rows: np.ndarray, firsts: np.ndarray, x: np.ndarray, signs: int, bands: int, own: np.ndarray) -> pa.RecordBatch:
    y = _rotated(x, 0)
    width = y.shape[1]
    factor = np.abs(y).sum(axis=1) / math.sqrt(width)
    step = np.abs(y).max(axis=1) / 7.5
    steps = np.clip(np.rint(y / step[:, None] + 7.5), 0, 15).astype(np.uint8)
    steps = np.pad(steps, ((0, 0), (0, width % 2)))
    further = np.concatenate([_rotated(x, 1 + k) > 0 for k in range(-(-signs * bands // width))], axis=1)
    hashed = np.column_stack([_hashed(further[:, b * signs : (b + 1) * signs], x.shape[1] * 100_003 + b) for b in range(bands)])
    ends = np.concatenate([[0], np.cumsum(own * bands)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(rows),
            pa.array(firsts),
            pa.array(np.full(len(x), width, dtype=np.int32)),
            pa.array([row.tobytes() for row in np.packbits(y > 0, axis=1)], pa.binary()),
            pa.array(factor.astype(np.float32)),
            pa.array([row.tobytes() for row in steps[:, ::2] << 4 | steps[:, 1::2]], pa.binary()),
            pa.array(step.astype(np.float32)),
            pa.ListArray.from_arrays(ends, hashed[own].ravel()),
        ],
        names=["row", "first", "width", "code", "factor", "steps", "step", "bands"],
    )


def _parts(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a symmetric boolean matrix."""
    label = np.arange(len(linked))
    for i in np.flatnonzero(linked.sum(axis=1) > linked.diagonal()).tolist():
        if label[i] != i:
            continue
        front, found = np.array([i]), np.zeros(len(linked), dtype=bool)
        while len(front):
            found[front] = True
            front = np.flatnonzero(linked[front].any(axis=0) & ~found)
        label[found] = i
    return label


def _plausible(similarity: float):
    """Connected parts of each bucket's pairs that may be alike, judged by their codes."""
    spread = DEVIATIONS * math.sqrt(1 - similarity**2)

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        edges = bounds(table.column("bucket").to_numpy())
        rows, factors, step = (table.column(name).to_numpy() for name in ("row", "factor", "step"))
        codes, steps = table.column("code").combine_chunks(), table.column("steps").combine_chunks()
        clusters, members = [], []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a < 2:
                continue
            width = table.column("width")[a].as_py()
            code = np.frombuffer(b"".join(codes[a:b].to_pylist()), dtype=np.uint8).reshape(b - a, -1)
            code = np.unpackbits(code, axis=1)[:, :width].astype(np.float32) * 2 - 1
            four = np.frombuffer(b"".join(steps[a:b].to_pylist()), dtype=np.uint8).reshape(b - a, -1)
            near = np.stack([four >> 4, four & 15], axis=2).reshape(b - a, -1)[:, :width].astype(np.float32) - 7.5
            factor = factors[a:b]
            estimate = (code / (math.sqrt(width) * factor[:, None])) @ (near * step[a:b, None]).T
            error = spread * np.sqrt((1 - np.minimum(factor, 1) ** 2) / factor**2 / (width - 1)) + step[a:b] / 2
            label = _parts((estimate + estimate.T) / 2 + (error[:, None] + error[None, :]) / 2 >= similarity)
            for first, size in zip(*np.unique(label, return_counts=True)):
                part = np.unique(rows[a:b][label == first]) if size > 1 else ()
                if len(part) > 1:
                    clusters.append(np.full(len(part), part[0]))
                    members.append(part)
        if members:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(clusters)), pa.array(np.concatenate(members))], names=["cluster", "row"])

    return run


def _blocks(members: Column) -> Column:
    return F.ceil(members / BLOCK_VECTORS).cast("int")


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("row"), blocks).cast("int")


def _candidates(coded: DataFrame, similarity: float) -> DataFrame:
    """(cluster, row): groups that hold every pair which may be alike."""
    banded = coded.select("row", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band", _blocks(F.col("n")).alias("blocks"))
    # Every two blocks of a bucket meet in one task; a bucket of one block meets itself.
    met = banded.join(sizes, "band").withColumn("own", _block_of(F.col("blocks")))
    met = met.select("row", "band", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("row", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    bucketed = met.join(coded.drop("bands", "first"), "row")
    found = map_groups(bucketed, "bucket", _plausible(similarity), "cluster long, row long")
    copies = coded.filter("row != first").select(F.explode(F.array("row", "first")).alias("row"), F.col("first").alias("cluster"))
    return found.unionByName(copies)


def _with_core(similarity: float):
    """Marks the vectors within half the wanted angle of their group's first one."""
    half = math.cos(math.acos(similarity) / 2) + 1e-12

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            core = np.zeros(batch.num_rows, dtype=bool)
            for places, x in _by_length(batch.column("unit")):
                core[places] = (x * _matrix(batch.column("centre").take(pa.array(places)))).sum(axis=1) >= half
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("label", "row", "unit")), pa.array(core)], names=["label", "row", "unit", "core"]
            )

    return run


def _linked(similarity: float):
    """Exact links between the askers and the members of each block: how many each
    vector has, and the part that they connect it to."""

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        edges = bounds(table.column("bucket").to_numpy())
        rows, asks, core = (table.column(name).to_numpy() for name in ("row", "asks", "core"))
        units = table.column("unit").combine_chunks()
        found = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            x, ask = _matrix(units[a:b]), asks[a:b]
            alike = (x[ask] @ x[~ask].T >= similarity) & (rows[a:b][ask][:, None] != rows[a:b][~ask][None, :])
            n = np.zeros(b - a, dtype=np.int64)
            n[ask] = alike.sum(axis=1)
            n[~ask] = alike.sum(axis=0)
            both = np.zeros((b - a, b - a), dtype=bool)
            both[np.ix_(ask, ~ask)] = alike
            part = rows[a:b][_parts(both | both.T)]
            some = n > 0
            # A member that asks elsewhere counts its links there.
            found.append((rows[a:b][some], np.where(ask | core[a:b], n, 0)[some], part[some]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["row", "links", "part"])

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """One row for each vector: its number of near duplicates and its group of them.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored.  Returns ``vec_id``, ``n_links`` (other vectors whose cosine
    is at least ``similarity``, which lies between 0 and 1), ``component_id`` (the
    smallest ``vec_id`` reachable over links, itself included) and ``kept`` (the
    vector is that one).  Links are exact; a pair is missed with a chance of at most
    about ``MISS``, and only if no other pair leads to it.

    Vectors that are null, empty or zero, or hold null or non-finite components, link
    with nothing; neither do vectors of different lengths with each other.  Rows that
    share an id are vectors of their own.  A null id takes part in links but names no
    group; alone, its ``component_id`` is null and it is kept.
    """
    workspace(vectors.sparkSession)
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    prepared = rows.mapInArrow(_prepared, "row long, vec_id long, key long, unit binary").checkpoint(eager=True)
    usable = prepared.filter("unit IS NOT NULL").select("row", "key", "unit")
    signs, bands = band_plan(usable.count(), similarity)

    # The vectors of one key are nearly always copies; each is measured against the first.
    first = usable.groupBy("key", F.length("unit").alias("size")).agg(F.min(F.struct("row", "unit")).alias("first"))
    first = first.select("key", "size", F.col("first.row").alias("first"), F.col("first.unit").alias("first_unit"))
    coded = usable.withColumn("size", F.length("unit")).join(first, ["key", "size"]).mapInArrow(_coded(signs, bands), _CODE).checkpoint(eager=True)
    angle = math.acos(similarity) + 2 * COPY_ANGLE  # between the first vectors of two alike ones
    labels = connected_labels(_candidates(coded, math.cos(angle)), "row", "cluster")

    grouped = labels.join(usable.select("row", "unit"), "row")
    centres = grouped.filter("row = label").select("label", F.col("unit").alias("centre"))
    grouped = grouped.join(centres, "label").mapInArrow(_with_core(similarity), "label long, row long, unit binary, core boolean").checkpoint(eager=True)
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if("core").alias("n_core"))
    known = grouped.join(sizes, "label").withColumns({"blocks": _blocks(F.col("n")), "asking": _blocks(F.col("n") - F.col("n_core"))})
    within = known.filter("core").select("row", (F.col("n_core") - 1).alias("links"), F.col("label").alias("part"))

    # Vectors outside the core ask every block of their group; no other pairs are compared.
    known = known.filter("asking > 0")
    cells = ["label", "row", "unit", "core"]
    asks = known.filter("NOT core").select(*cells, F.lit(True).alias("asks"), _block_of(F.col("asking")).alias("asker"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    told = known.select(*cells, F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("asker"), _block_of(F.col("blocks")).alias("block"))
    met = asks.unionByName(told).select("row", "unit", "core", "asks", F.xxhash64("label", "asker", "block").alias("bucket"))
    links = within.unionByName(map_groups(met, "bucket", _linked(similarity), "row long, links long, part long")).checkpoint(eager=True)

    joined = connected_labels(links.select("row", "part"), "row", "part")
    joined = joined.join(links.groupBy("row").agg(F.sum("links").alias("links")), "row")
    joined = joined.join(prepared.select("row", "vec_id"), "row")
    least = joined.groupBy("label").agg(F.min("vec_id").alias("least"))
    found = joined.join(least, "label").select("row", "links", "least")
    named = prepared.select("row", "vec_id").join(found, "row", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least", "vec_id").alias("component_id")
    )
    return named.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))
