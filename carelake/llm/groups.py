"""Streams the groups of a sorted DataFrame through a Python function."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str, order: tuple[str, ...] = ()
) -> DataFrame:
    """Apply ``function`` to the rows of each value of the 64-bit column ``key``.

    Rows are dealt out and sorted by ``key`` (then ``order``) and read as Arrow
    batches, so thousands of small groups cost one batch.  ``function`` gets a
    table of one or more whole groups.  Callers keep groups small: a group is
    held in memory as a whole.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(keys, keys[-1], side="left"))
            if held and last == 0 and held[-1].column(key)[-1].as_py() == keys[-1]:
                held.append(batch)
                continue
            if held and last == 0:
                yield from function(pa.Table.from_batches(held))
                held = [batch]
                continue
            yield from function(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = [batch.slice(last)]
        if held:
            yield from function(pa.Table.from_batches(held))

    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(stream, schema)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbouring keys begins, and the end of the last."""
    if not len(keys):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
