"""Benchmark search against BM25 scores of every item for every passage."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from carelake.llm.benchmark_leaks import OVERLAP, SHINGLE, THRESHOLD, B, K1, benchmark_hits


def _windows(words, width):
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _plain_hits(items, text):
    both = {i: (q + " " + (a or "")).split() for i, q, a in items}
    mean = sum(map(len, both.values())) / len(both)
    df = Counter(w for words in both.values() for w in set(words))
    reach, words, hits = max(map(len, both.values())), text.split(), {}
    for start in range(0, max(len(words) - reach, 1), reach):
        passage = words[start : start + 2 * reach]
        for i, question, answer in items:
            weights = {
                w: math.log1p((len(both) - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(both[i]) / mean))
                for w, n in Counter(both[i]).items()
            }
            score = sum(v for w, v in weights.items() if w in passage) / sum(weights.values())
            own = [_windows(p.split(), min(SHINGLE, len(p.split()))) for p in (question, answer or "") if p.split()]
            share = min(len(s & _windows(passage, len(next(iter(s))))) / len(s) for s in own)
            if score >= THRESHOLD and share >= OVERLAP:
                hits[i] = max(hits.get(i, (0.0, 0.0)), (score, share))
    return hits


def test_hits_are_those_of_a_full_search(spark):
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(3, 25))), draw.choice([None, "", "w1", "yes it is w2 w3 w4 w5"])) for i in range(150)]
    texts = []
    for i, question, answer in draw.sample(items, 40):
        words = question.split()
        if draw.random() < 0.4:  # one word exchanged: long questions still match, short ones do not
            words[draw.randrange(len(words))] = "other"
        around = [draw.choices(vocabulary, k=draw.randint(0, 90)) for _ in range(2)]
        texts.append(" ".join([*around[0], *words, *(answer or "").split(), *around[1]]))
    texts += ["", " ".join(draw.choices(vocabulary, k=3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", benchmark_hits(spark.createDataFrame(items, "item_id long, question string, answer string")).alias("hits")).collect()
    assert len(found) == len(texts) and sum(len(r.hits) for r in found) > 20
    for row in found:
        want = _plain_hits(items, texts[row.doc_id])
        got = {h.item_id: (h.score, h.overlap) for h in row.hits}
        assert got.keys() == want.keys()
        assert all(got[i] == pytest.approx(want[i]) for i in want)
