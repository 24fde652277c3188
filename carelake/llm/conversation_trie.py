"""A prefix tree of conversations: which openings they share, and what sharing saves.

Each turn gets a short id, so a conversation becomes a path of ids.  Conversations
with equal paths are settled first and count as one from then on, however many
there are.  The tree is then built as a burst trie:

1. All paths start in one container below the root.  A container with too many
   paths bursts: its head moves down to the last turn that all of them share, and
   the paths are dealt out by their next turn into new containers.  This repeats
   until every container is small.
2. Containers are spread over the tasks.  Within each, the paths are sorted and
   swept once from left to right; a node is complete when the sweep leaves it.
3. The nodes above the containers take their totals from the containers' tops and
   from the heads below them, added up by Spark in one aggregate.

No task holds more than one container, or one conversation's turn ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.storage import stored
from carelake.session import workspace

CONTAINER_PATHS = 16_384
CONTAINER_BYTES = 1 << 25
ID_BYTES = 16  # 12 of a digest of role and text, 4 of the text's length
NOBODY = hashlib.sha256().hexdigest()

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _turn_id() -> Column:
    """Hex digits that tell turns apart by role and text and end with the text's UTF-8 length."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` (the ids of its turns, end to end) of every conversation."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first())
    placed = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    placed = placed.select("conv_id", F.struct(F.row_number().over(order).alias("place"), _turn_id().alias("id")).alias("turn"))
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["id"])
    paths = placed.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("path"))
    if conversations is None:
        return paths
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().unionByName(paths.select("conv_id")).distinct()
    return every.join(paths, "conv_id", "left").withColumn("path", F.coalesce("path", F.lit(b"")))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal paths of a batch, with its ids as text."""
    for batch in batches:
        pairs = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
        runs = [(path, [conv for _, conv in run]) for path, run in groupby(pairs, key=lambda pair: pair[0])]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([path for path, _ in runs], pa.binary()),
                pa.array([ids[0] for _, ids in runs], pa.int64()),
                pa.array([len(ids) for _, ids in runs], pa.int64()),
                pa.array([",".join(map(str, ids)) for _, ids in runs], pa.string()),
            ],
            names=["path", "conv_id", "n", "ids"],
        )


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, with the digest of all its ids in order."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("path", "conv_id", "n", "ids")))

    def paths() -> Iterator[tuple]:
        for path, runs in groupby(rows(), key=lambda row: row[0]):
            _, first, total, ids = next(runs)
            digest = hashlib.sha256(ids.encode())
            for _, _, n, ids in runs:
                digest.update(b"," + ids.encode())
                total += n
            yield path, first, total, digest.hexdigest()

    yield from _batched(paths(), "path binary, conv_id long, n long, ends string")


def _batched(rows: Iterable[tuple], columns: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    fields = [field.split() for field in columns.split(", ")]
    schema = pa.schema([(name, types[kind]) for name, kind in fields])
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each distinct ``path`` with its smallest ``conv_id``, the number ``n`` of its
    conversations and ``ends``, a digest of their ids.

    Ids are first joined within tasks that each hold a range of (path, id), so a
    path that a third of all conversations share arrives as a few long texts.
    """
    runs = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    runs = runs.mapInArrow(_runs, "path binary, conv_id long, n long, ids string")
    return runs.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_digested, "path binary, conv_id long, n long, ends string")


@F.udf(T.IntegerType())
def _shared_turns(low, high):
    """How many leading turns two paths share."""
    for at in range(0, min(len(low), len(high)), ID_BYTES):
        if low[at : at + ID_BYTES] != high[at : at + ID_BYTES]:
            return at // ID_BYTES
    return min(len(low), len(high)) // ID_BYTES


def _container(turns: Column) -> Column:
    return F.md5(F.substring("path", F.lit(1), turns * ID_BYTES))


def burst(paths: DataFrame, most_paths: int, most_bytes: int) -> tuple[DataFrame, DataFrame | None]:
    """Deal ``paths`` out into small containers; returns them and the heads above.

    A container's paths share their first ``at`` turns.  ``parent`` is the smallest
    conversation of the node above its top, and ``heads`` names the heads above it,
    outermost first.  A head stands for the nodes from ``at`` to ``to`` turns.
    """
    below = paths.withColumns(
        {"at": F.lit(0), "container": F.lit("root"), "parent": F.lit(None).cast("long"), "heads": F.lit([]).cast("array<string>")}
    )
    small, heads = [], []
    while True:
        sizes = below.groupBy("container").agg(
            F.count(F.lit(1)).alias("paths"),
            F.sum(F.length("path")).alias("bytes"),
            F.sum("n").alias("convs"),
            F.min("conv_id").alias("least"),
            F.min(F.struct("path", "ends")).alias("low"),
            F.max("path").alias("high"),
            F.min(F.struct("at", "parent", "heads")).alias("top"),
        )
        big = sizes.filter((F.col("paths") > most_paths) | ((F.col("bytes") > most_bytes) & (F.col("paths") > 1)))
        big = big.withColumn("to", _shared_turns("low.path", "high")).drop("high").checkpoint(eager=True)
        if not big.limit(1).count():
            small.append(below)
            break
        heads.append(big)
        # The paths of a hot container are many rows of one key; adaptive execution splits them in this join.
        met = below.join(big.select("container", "to", "least"), "container", "left").checkpoint(eager=True)
        small.append(met.filter("to IS NULL").select(below.columns))
        onward = met.filter(F.length("path") > F.col("to") * ID_BYTES)
        below = onward.select(
            *paths.columns,
            (F.col("to") + 1).alias("at"),
            _container(F.col("to") + 1).alias("container"),
            F.col("least").alias("parent"),
            F.concat("heads", F.array("container")).alias("heads"),
        )
    return _union(small), _union(heads)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    whole = None
    for part in parts:
        whole = part if whole is None else whole.unionByName(part)
    return whole


class _Node:
    """A node that the sweep has entered and not yet left."""

    __slots__ = ("conv", "convs", "size", "ends", "leaves", "saved", "children")

    def __init__(self, size: int) -> None:
        self.conv, self.convs, self.size, self.ends = None, 0, size, NOBODY
        self.leaves, self.saved, self.children = 0, 0, []

    def add(self, conv: int, convs: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs

    def left(self, depth: int) -> Iterator[tuple]:
        """Rows of the children, whose parent is known now; then only the totals stay."""
        self.leaves = sum(child.leaves for child in self.children) or 1
        self.saved = (self.convs - 1) * self.size + sum(child.saved for child in self.children)
        for child in self.children:
            yield child.row(depth + 1, self.conv)
        self.children = len(self.children)

    def row(self, depth: int, parent: int | None, heads: list[str] | None = None) -> tuple:
        return self.conv, depth, parent, self.convs, self.children, self.leaves, self.saved, self.ends, heads


def _text_bytes(path: bytes, depth: int) -> int:
    """Length of the text of a path's turn number ``depth``; the root has none."""
    return int.from_bytes(path[depth * ID_BYTES - 4 : depth * ID_BYTES]) if depth else 0


def _swept(at: int, parent: int | None, heads: list[str], paths: Iterator[tuple[bytes, int, int, str]]) -> Iterator[tuple]:
    """Nodes of one container, whose sorted ``paths`` share their first ``at`` turns."""
    open_nodes: list[_Node] = []

    def leave(depth: int) -> Iterator[tuple]:
        while len(open_nodes) > max(depth - at + 1, 1):
            node = open_nodes.pop()
            yield from node.left(at + len(open_nodes))
            open_nodes[-1].add(node.conv, node.convs)
            open_nodes[-1].children.append(node)

    before = b""
    for path, conv, n, ends in paths:
        turns, shared = len(path) // ID_BYTES, at
        if open_nodes:
            last = min(turns, len(before) // ID_BYTES)
            while shared < last and path[shared * ID_BYTES : (shared + 1) * ID_BYTES] == before[shared * ID_BYTES : (shared + 1) * ID_BYTES]:
                shared += 1
            yield from leave(shared)
        else:
            open_nodes.append(_Node(_text_bytes(path, at)))
        open_nodes += [_Node(_text_bytes(path, depth)) for depth in range(shared + 1, turns + 1)]
        open_nodes[-1].add(conv, n)
        open_nodes[-1].ends = ends
        before = path
    yield from leave(at)
    yield from open_nodes[0].left(at)
    yield open_nodes[0].row(at, parent, heads)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("container", "at", "parent", "heads", "path", "conv_id", "n", "ends")))

    def nodes() -> Iterator[tuple]:
        for _, members in groupby(rows(), key=lambda row: row[0]):
            first = next(members)
            yield from _swept(*first[1:4], (row[4:] for row in _chained(first, members)))

    yield from _batched(nodes(), f"{_NODE}, heads array<string>")


def _chained(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def _head_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each head stands for, from the deepest up."""

    def nodes() -> Iterator[tuple]:
        for batch in batches:
            for head in batch.to_pylist():
                saved = head["saved"]
                for depth in range(head["to"], head["at"] - 1, -1):
                    saved += (head["convs"] - 1) * _text_bytes(head["path"], depth)
                    last = depth == head["to"]
                    ends = head["ends"] if last and len(head["path"]) == depth * ID_BYTES else NOBODY
                    parent = head["parent"] if depth == head["at"] else head["least"]
                    yield head["least"], depth, parent, head["convs"], head["children"] if last else 1, head["leaves"], saved, ends

    yield from _batched(nodes(), _NODE)


@F.udf(T.LongType())
def _own_bytes(path, at, to):
    """Bytes of text of a path's turns from ``at`` to ``to``."""
    return sum(_text_bytes(path, depth) for depth in range(at, to + 1))


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, most_paths: int = CONTAINER_PATHS, most_bytes: int = CONTAINER_BYTES
) -> DataFrame:
    """One row for each node of the prefix tree of all conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A conversation's turns are taken by ``turn``, null first; those with
    equal numbers by role and text, null first, and repeated rows count again.  Null
    roles and texts equal empty ones.  Rows without ``conv_id`` belong to no
    conversation.  ``conversations`` may name further ids, which then take part
    without turns.  Empty tables give no node, not even the root.

    A node is a distinct sequence of first turns.  Returned are ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (of its subtree), ``saved_tokens`` (bytes of text
    that its subtree's conversations need not repeat) and ``ends_sha256`` (digest of
    the ids of the conversations that end there, ascending and joined by commas).
    The turn ids of one conversation, 16 bytes each, are held in memory together.
    """
    workspace(turns.sparkSession)
    paths = stored(conversation_paths(turns, conversations), "conversation-trie")
    containers, heads = burst(distinct_paths(paths).checkpoint(eager=True), most_paths, most_bytes)
    swept = containers.repartition("container").sortWithinPartitions("container", "path").mapInArrow(_sweep, f"{_NODE}, heads array<string>")
    if heads is None:
        return swept.drop("heads")
    swept = stored(swept, "conversation-trie")
    heads = heads.select("container", "convs", "least", "low.*", "top.*", "to")
    tops = swept.filter("heads IS NOT NULL").select("heads", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
    own = (F.col("convs") - 1) * _own_bytes("path", "at", "to")
    tops = tops.unionByName(heads.select("heads", F.lit(0).alias("leaves"), own.alias("saved")))
    parts = tops.select(F.posexplode("heads").alias("place", "container"), "leaves", "saved", F.size("heads").alias("n"))
    totals = parts.groupBy("container").agg(
        F.count_if(F.col("place") == F.col("n") - 1).alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    return swept.drop("heads").unionByName(heads.join(totals, "container").mapInArrow(_head_nodes, _NODE))
