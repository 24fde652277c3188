"""Balanced order statistics against brute force, with a hot key."""

import numpy as np

from carelake.operators.ordering import exact_percentile, next_in_order, number_rows


def test_number_rows(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "k long, v long")
    from pyspark.sql import functions as F
    got = [(r.position, r.k, r.v) for r in number_rows(df, [F.col("k"), F.col("v")]).orderBy("position").collect()]
    want = [(i + 1, k, v) for i, (k, v) in enumerate(sorted((i % 7, i) for i in range(500)))]
    assert got == want


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(x)) for x in rng.normal(size=3000)] + [("cold", float(x)) for x in rng.normal(size=7)]
    rows += [(None, 1.0), (None, 2.0), ("one", 5.0), ("cold", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r.k: (r.n, r.percentile) for r in exact_percentile(df, ["k"], "v", 0.95).collect()}
    for key in ("hot", "cold", None, "one"):
        values = [v for k, v in rows if k == key and v is not None]
        n, p = got[key]
        assert n == len(values)
        assert abs(p - float(np.quantile(values, 0.95))) < 1e-9


def test_next_in_order(spark):
    rows = [("A", 1), ("A", 1), ("A", 3), ("A", 7), ("B", 2), ("C", 5), ("C", 6)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.t): r.nxt for r in next_in_order(df, "k", "t", "nxt").collect()}
    assert got == {("A", 1): 3, ("A", 3): 7, ("A", 7): None, ("B", 2): None, ("C", 5): 6, ("C", 6): None}
