"""Order statistics that stay balanced when one key holds a large share of rows.

Window functions partitioned by a key put every row of that key into one task.
The operators here instead range-partition the rows by (key, value), so a hot
key is spread over many tasks, and recover global positions from a small table
of per-partition row counts:

* ``number_rows``      - exact 1-based position in a total order
* ``exact_percentile`` - exact linearly interpolated quantile per group
* ``next_in_order``    - the next row's value within the same key

Each operator fixes the partition layout once with a reliable ``checkpoint()``
(written to the session's checkpoint folder), so recomputation after a lost
executor sees the same layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index above bit 33 and the
# record number within the partition below it.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def _tag_rows(sorted_df: DataFrame) -> DataFrame:
    tagged = sorted_df.withColumn("_row_id", F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def _part(c: str = "_row_id") -> Column:
    return F.shiftright(F.col(c), _RECORD_BITS)


def _local(c: str = "_row_id") -> Column:
    return F.col(c).bitwiseAND(F.lit(_RECORD_MASK))


def _partition_offsets(tagged: DataFrame) -> DataFrame:
    """Rows before each partition in the global order (one row per partition)."""
    counts = tagged.groupBy(_part().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``.

    The sort is a range-partitioned distributed sort; the offsets table has one
    row per partition, so broadcasting it is bounded by the partition count.
    """
    tagged = _tag_rows(df.orderBy(*order))
    offsets = _partition_offsets(tagged)
    numbered = tagged.join(F.broadcast(offsets), _part() == F.col("_part"))
    return numbered.withColumn(name, (F.col("_start") + _local() + 1).cast("long")).drop(
        "_row_id", "_part", "_start"
    )


def exact_percentile(
    df: DataFrame, keys: list[str], value: str, p: float, count_name: str = "n", name: str = "percentile"
) -> DataFrame:
    """Exact ``p`` quantile of ``value`` per group of ``keys`` (nulls skipped).

    Linear interpolation between the order statistics at positions floor and
    ceil of ``p * (n - 1)``, counted from 0.  Null keys form their own group.
    Only two rows per group are ever gathered.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    # A tie-breaker lets range partitioning split long runs of equal values
    # (which would otherwise all land in one partition); ties do not change
    # the order statistics.
    vals = vals.withColumn("_tie", F.monotonically_increasing_id())
    ordered = vals.repartitionByRange(*keys, "_v", "_tie").sortWithinPartitions(*keys, "_v", "_tie")
    tagged = _tag_rows(ordered)

    blocks = tagged.groupBy(_part().alias("_part"), *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_local()).alias("_first")
    )
    within = Window.partitionBy(*keys).orderBy("_part")
    blocks = blocks.select(
        "*",
        F.coalesce(F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
    )

    def position() -> Column:
        return F.lit(p) * (F.col("_total") - 1)

    targets = (
        blocks.select("*", F.explode(F.array_distinct(F.array(F.floor(position()), F.ceil(position())))).alias("_rank"))
        .filter((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_n")))
        .select(
            (F.shiftleft(F.col("_part"), _RECORD_BITS) + F.col("_first") + F.col("_rank") - F.col("_start")).alias("_row_id"),
            "_rank",
            "_total",
        )
    )
    picked = tagged.join(targets, "_row_id")
    agg = picked.groupBy(*keys).agg(
        F.first("_total").alias("_total"),
        F.max(F.when(F.col("_rank") == F.floor(position()), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_rank") == F.ceil(position()), F.col("_v"))).alias("_hi"),
    )
    pos = position()
    interpolated = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        (F.ceil(pos) - pos) * F.col("_lo") + (pos - F.floor(pos)) * F.col("_hi")
    )
    return agg.select(*keys, F.col("_total").alias(count_name), interpolated.cast("double").alias(name))


def next_in_order(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Distinct (key, order) pairs with ``name`` = the next greater ``order`` value
    of the same key (null for the key's last value).

    Pairs are numbered in (key, order) order and joined to their successor by
    position, an equi-join on a unique number, so no key is gathered in one task.
    """
    pairs = df.select(key, order).distinct()
    numbered = number_rows(pairs, [F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first()], "_pos")
    successor = numbered.select(
        (F.col("_pos") - 1).alias("_pos"), F.col(key).alias("_next_key"), F.col(order).alias("_next_value")
    )
    linked = numbered.join(successor, "_pos", "left")
    same_key = F.col("_next_key").eqNullSafe(F.col(key))
    return linked.select(key, order, F.when(same_key, F.col("_next_value")).alias(name))


def carry_forward(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name`` = the newest non-null ``value`` of the same key at or
    before each row, in the ascending ``order`` of columns (null first).

    Rows of a key may lie in several range partitions: within one, the value is
    carried by a window over that piece alone, and what earlier pieces end with
    comes from a table with one row per key and partition.  Joining two tables "as
    of" a time is this over their union.
    """
    ordered = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    tagged = _tag_rows(ordered).withColumn("_part", _part())
    ends = tagged.filter(F.col(value).isNotNull()).groupBy(key, "_part").agg(F.max_by(value, "_row_id").alias("_end"))
    pieces = tagged.select(key, "_part").distinct().join(ends, [key, "_part"], "left")
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.select(key, "_part", F.last("_end", ignorenulls=True).over(earlier).alias("_before")).filter("_before IS NOT NULL")
    so_far = Window.partitionBy(key, "_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(before, [key, "_part"], "left")
    found = F.coalesce(F.last(value, ignorenulls=True).over(so_far), "_before")
    return joined.withColumn(name, found).drop("_row_id", "_part", "_before")
