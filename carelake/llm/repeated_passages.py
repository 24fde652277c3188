"""Removes passages that also begin earlier in the corpus, to the byte.

The job names strings of growing length and lets a position drop out as soon as
its string is unique, as prefix doubling does over a suffix array.  Ranks are
hashes taken from prefix sums over a text, so a round needs no exchange of
neighbours' ranks, only one sort by name and position:

1. Every window of ``length`` bytes is represented by the 24-byte string in it
   with the smallest hash, so equal windows are represented alike, and
   neighbouring windows share a representative (about one row for 40 bytes).
   Windows whose representative is unique drop out.
2. Of the windows that share a representative, whole stretches that are equal
   to an earlier one are removed at once.  What is left lies at the edges of
   repeats; those windows are compared at full length, the earliest staying.

A representative with very many different surroundings is not gathered: its
windows are sorted by their own names, and the sorted stream is read with a
state of one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.groups import bounds, map_groups
from carelake.llm.storage import compressed, decompressed, stored
from carelake.llm.tokens import mixed, prefix_hashes, text_slices

GRAM = 24
CROWD = 4096
CHUNK = 1 << 22
_LOW = np.uint64((1 << 24) - 1)

REMOVED, EDGE, CROWDED = 0, 1, 2


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one representative: its name, the run's name, the
    text, the first window and the number of windows."""
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty
    named = prefix_hashes(data)
    grams = named(np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
    span = length - GRAM + 1
    # Smallest hash in each window, the leftmost of equals, by doubling the reach.
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    windows, reach = len(grams) - span + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:windows], least[span - reach : span - reach + windows])
    at = (least & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.arange(windows) + length <= offsets[text + 1]
    begins = inside.copy()
    begins[1:] &= (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(begins)
    stop = np.append(np.flatnonzero(begins | ~inside), windows)
    stop = stop[np.searchsorted(stop, start, side="right")]
    return grams[at[start]], named(start, stop - 1 + length), text[start], start, stop - start


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(text from, text to, byte from, byte to): very long texts in overlapping pieces."""
    if len(offsets) > 2 or offsets[-1] <= CHUNK:
        yield 0, len(offsets) - 1, 0, int(offsets[-1])
        return
    for start in range(0, max(int(offsets[-1]) - length + 1, 1), CHUNK):
        yield 0, 1, start, min(start + CHUNK + length - 1, int(offsets[-1]))


def _later(name: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Marks the rows that come after another one with their name and content."""
    order = np.lexsort((place, doc, content, name))
    n, c, d, p = name[order], content[order], doc[order], place[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (n[1:] != n[:-1]) | (c[1:] != c[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    later = np.zeros(len(order), dtype=bool)
    later[order] = (d != d[first]) | (p != p[first])
    return later


def _name_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch.column(c).to_numpy() for c in ("doc", "version"))
            for row, _, data, offsets in text_slices(batch.column("text")):
                for _, _, low, high in _pieces(offsets, length):
                    name, content, text, start, count = _stretches(data[low:high], np.clip(offsets, low, high) - low, length)
                    place = (start + low - offsets[text]) << 7 | (count - 1)
                    # Copies within the slice are settled here and spread at random.
                    copies = _later(name, content, doc[row + text], place)
                    name[copies] = mixed(np.flatnonzero(copies).astype(np.uint64) + content[copies] + doc[row + text[copies]].view(np.uint64))
                    place[copies] = ~place[copies]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (name.view(np.int64), content.view(np.int64), doc[row + text], version[row + text], place)],
                        names=["name", "content", "doc", "version", "place"],
                    )

    return run


_FOUND = "kind int, name long, doc long, version long, place long"


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by name, content, doc and place (inverted where a row is
    known to be removed, which passes it through).  Rows after the first
    with their content are removed; first rows whose name has several contents
    are edges.  Holds at most ``CROWD`` rows of the open name."""
    columns = ("name", "content", "doc", "version", "place")
    last = None  # first row of the content that is still open
    held = np.zeros((4, 0), dtype=np.int64)
    crowded = None

    def out(kind: int, rows: np.ndarray) -> pa.RecordBatch:
        kinds = pa.array(np.full(rows.shape[1], kind, dtype=np.int32))
        return pa.RecordBatch.from_arrays([kinds, *(pa.array(r) for r in rows)], names=["kind", "name", "doc", "version", "place"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy() for c in columns])
        settled = rows[4] < 0
        if settled.any():
            gone = rows[np.ix_([0, 2, 3, 4], np.flatnonzero(settled))]
            gone[3] = ~gone[3]
            yield out(REMOVED, gone)
            rows = rows[:, ~settled]
            if not rows.shape[1]:
                continue
        if last is not None:
            rows = np.column_stack([last, rows])
        new = np.ones(rows.shape[1], dtype=bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (rows[2] != rows[2, first]) | (rows[4] != rows[4, first])
        yield out(REMOVED, rows[np.ix_([0, 2, 3, 4], np.flatnonzero(later))])
        if last is not None:
            new[0] = False  # already among the held rows
        last = rows[:, first[-1:]]
        fresh = rows[np.ix_([0, 2, 3, 4], np.flatnonzero(new))]
        if crowded is not None:
            same = fresh[0] == crowded
            yield out(CROWDED, fresh[:, same])
            fresh = fresh[:, ~same]
            if not fresh.shape[1]:
                continue
            crowded = None
        held = np.column_stack([held, fresh])
        edges = bounds(held[0])
        sizes = np.repeat(np.diff(edges), np.diff(edges))
        done = np.arange(held.shape[1]) < edges[-2] if len(edges) > 1 else np.zeros(0, bool)
        yield out(EDGE, held[:, done & (sizes > 1) & (sizes <= CROWD)])
        yield out(CROWDED, held[:, sizes > CROWD])
        if held.shape[1] and sizes[-1] > CROWD:
            crowded = held[0, -1]
            held = held[:, :0]
        else:
            held = held[:, ~done]
    if held.shape[1] > 1:
        yield out(EDGE, held)


def _windows(data: np.ndarray, start: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of ``count`` windows from each ``start``, and where they begin."""
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    return prefix_hashes(data)(at, at + length), at


def _edge_bytes(length: int):
    """The bytes around each edge; for crowded names one row for each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            flat, ends = found.flatten(), found.offsets.to_numpy() - found.offsets[0].as_py()
            kind, name, place = (flat.field(c).to_numpy() for c in ("kind", "name", "place"))
            doc, version = (np.repeat(batch.column(c).to_numpy(), np.diff(ends)) for c in ("doc", "version"))
            start, count = place >> 7, (place & 127) + 1
            pieces = [
                text[a : a + n - 1 + length]
                for i, text in enumerate(decompressed(batch.column("packed")))
                for a, n in zip(start[ends[i] : ends[i + 1]].tolist(), count[ends[i] : ends[i + 1]].tolist())
            ]
            plain = kind == EDGE
            columns = [name, doc, version, start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(plain.sum(), EDGE, np.int32)), *(pa.array(c[plain]) for c in columns), pa.array([p for p, k in zip(pieces, plain) if k], pa.binary())],
                names=["kind", "name", "doc", "version", "start", "bytes"],
            )
            if plain.all():
                continue
            sizes = np.array([len(p) for p, k in zip(pieces, plain) if not k])
            begin = np.cumsum(sizes) - sizes
            data = np.frombuffer(b"".join(p for p, k in zip(pieces, plain) if not k), np.uint8)
            names, at = _windows(data, begin, count[~plain], length)
            which = np.repeat(np.arange(len(sizes)), count[~plain])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(at), CROWDED, np.int32)),
                    pa.array(names.view(np.int64)),
                    pa.array(doc[~plain][which]),
                    pa.array(version[~plain][which]),
                    pa.array(start[~plain][which] + at - begin[which]),
                    pa.nulls(len(at), pa.binary()),
                ],
                names=["kind", "name", "doc", "version", "start", "bytes"],
            )

    return run


def _compare_edges(length: int):
    """Windows around one representative that also begin earlier."""

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        pieces = table.column("bytes").to_pylist()
        doc, version, start = (table.column(c).to_numpy() for c in ("doc", "version", "start"))
        sizes = np.array([len(p) for p in pieces])
        begin = np.cumsum(sizes) - sizes
        names, at = _windows(np.frombuffer(b"".join(pieces), np.uint8), begin, sizes - length + 1, length)
        which = np.repeat(np.arange(len(pieces)), sizes - length + 1)
        place = start[which] + at - begin[which]
        order = np.lexsort((place, doc[which], names))
        names, which, place = names[order], which[order], place[order]
        new = np.ones(len(names), dtype=bool)
        new[1:] = names[1:] != names[:-1]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (place != place[first]) | (doc[which] != doc[which[first]])
        which, place = which[later], place[later]
        # Neighbouring windows of one piece become one stretch.
        order = np.lexsort((place, which))
        which, place = which[order], place[order]
        breaks = np.ones(len(which), dtype=bool)
        breaks[1:] = (which[1:] != which[:-1]) | (place[1:] != place[:-1] + 1)
        edges = np.append(np.flatnonzero(breaks), len(which))
        a = edges[:-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[which[a]]), pa.array(version[which[a]]), pa.array(place[a] << 7 | (np.diff(edges) - 1))], names=["doc", "version", "place"]
        )

    return run


_SPANS = T.ArrayType(T.StructType().add("start", T.LongType()).add("end", T.LongType()))
_CUT = T.StructType().add("kept", T.BinaryType()).add("n_bytes", T.LongType()).add("spans", _SPANS)


def _cut(length: int, characters: bool):
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf(_CUT)
    def cut(packed: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(decompressed(packed), places):
            place = np.sort(np.array(found.as_py() or [], dtype=np.int64))
            start, end = place >> 7, (place >> 7) + (place & 127) + length
            end = np.maximum.accumulate(end) if len(end) else end
            apart = np.ones(len(start), dtype=bool)
            apart[1:] = start[1:] > end[:-1]
            a = start[apart]
            b = end[np.append(np.flatnonzero(apart)[1:] - 1, len(end) - 1)] if len(end) else end
            kept = b"".join(text[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(text)]))
            if characters and len(a):
                kept = kept.decode("utf-8", "ignore").encode()
            out.append({"kept": kept, "n_bytes": len(text), "spans": [{"start": x, "end": y} for x, y in zip(a.tolist(), b.tolist())]})
        return pa.array(out, kind)

    return cut


def _keys(docs: DataFrame) -> tuple[Column, Column]:
    """Order of documents (one without an id comes last) and a mark of the text,
    which tells rows apart that share an id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(text).alias("version")


def cut_repeats(docs: DataFrame, length: int = 100, characters: bool = False) -> DataFrame:
    """Every row of ``docs`` with the repeated bytes of its ``text`` found and cut.

    A byte is removed if it lies in a string of ``length`` bytes that also begins
    earlier: in a document with a smaller ``doc_id``, or further left in the same
    one.  Strings are judged on the texts as given and never cross documents.
    Returns ``row`` (the other columns, as a struct), ``kept`` (remaining bytes),
    ``n_bytes`` and ``spans`` (removed runs as byte offsets).  A null text is an
    empty one; documents without an id come last; rows that repeat an id do not
    precede each other, so an exact copy under the same id keeps its text.
    With ``characters``, one that loses some of its bytes goes as a whole.
    ``length`` lies between 48 and 151.
    """
    if not 2 * GRAM <= length <= 127 + GRAM:
        raise ValueError("length must lie between 48 and 151")
    keys = _keys(docs)
    texts = docs.select(*keys, F.col("text").cast("string").alias("text"))
    named = texts.mapInArrow(_name_stretches(length), "name long, content long, doc long, version long, place long")
    ordered = named.repartition("name").sortWithinPartitions("name", "content", "doc", "place")
    found = stored(ordered.mapInArrow(_first_of_each, _FOUND), "repeated-passages")

    edges = found.filter(F.col("kind") != REMOVED).groupBy("doc", "version").agg(F.collect_list(F.struct("kind", "name", "place")).alias("found"))
    packed = docs.select(*keys, compressed(F.col("text").cast("string")).alias("packed"))
    around = packed.dropDuplicates(["doc", "version"]).join(edges, ["doc", "version"])
    around = stored(
        around.mapInArrow(_edge_bytes(length), "kind int, name long, doc long, version long, start long, bytes binary"), "repeated-passages"
    )
    plain = map_groups(around.filter(F.col("kind") == EDGE), "name", _compare_edges(length), "doc long, version long, place long")
    crowd = around.filter(F.col("kind") == CROWDED).select(
        "name", F.lit(0).cast("long").alias("content"), "doc", "version", F.shiftleft("start", 7).alias("place")
    )
    crowd = crowd.repartition("name").sortWithinPartitions("name", "content", "doc", "place").mapInArrow(_first_of_each, _FOUND)
    removed = found.filter(F.col("kind") == REMOVED).select("doc", "version", "place")
    removed = removed.unionByName(plain).unionByName(crowd.filter(F.col("kind") == REMOVED).select("doc", "version", "place"))
    places = removed.groupBy("doc", "version").agg(F.collect_list("place").alias("places"))

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(*keys, F.struct(*others).alias("row"), compressed(F.col("text").cast("string")).alias("packed"))
    cut = rows.join(places, ["doc", "version"], "left").select("row", _cut(length, characters)("packed", "places").alias("_cut"))
    return cut.select("row", "_cut.*")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row stays.

    A character that loses some of its bytes goes as a whole.  ``n_chars``, where
    there is such a column, follows the new text.
    """
    cut = cut_repeats(docs, length, characters=True).select("row", F.col("kept").cast("string").alias("text"))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return cut.select(*[(own[c] if c in own else F.col("row").getField(c)).alias(c) for c in docs.columns])
