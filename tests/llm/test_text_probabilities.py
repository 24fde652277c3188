"""Text probabilities against plain versions that follow the definitions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.llm import context_trees
from carelake.llm.context_trees import DEPTH, END, most_frequent, score_texts

COLUMNS = "doc_id long, text string, learn boolean, n long, score string, word int"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def _coded_bits(text):
    """(context, bits before, bit) of every bit of a text."""
    codes = [END] * DEPTH + [*" ".join(_words(text)).encode(), END]
    for i in range(DEPTH, len(codes)):
        bits = f"{codes[i]:08b}"
        for k in range(8):
            yield tuple(codes[i - DEPTH : i]), bits[:k], int(bits[k])


class PlainTree:
    def __init__(self, texts):
        self.counts, self.longer = {}, {}
        for text in texts:
            for context, before, bit in _coded_bits(text):
                for d in range(DEPTH + 1):
                    node = context[DEPTH - d :], before
                    self.counts.setdefault(node, [0, 0])[bit] += 1
                    if d < DEPTH:
                        self.longer.setdefault(node, set()).add((context[DEPTH - d - 1 :], before))
        self.memory = {}

    def own(self, node):
        a, b = self.counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(self, node):
        if node not in self.memory:
            own, value = self.own(node), self.own(node)
            if node in self.longer:
                below = sum(self.weighted(n) for n in self.longer[node])
                value = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
            self.memory[node] = value
        return self.memory[node]

    def chance_of_one(self, context, before, d=0, last=0.5):
        node = context[DEPTH - d :], before
        if node not in self.counts:
            return last
        a, b = self.counts[node]
        estimate = (b + 0.5) / (a + b + 1)
        if d == DEPTH:
            return estimate
        weight = math.exp(self.own(node) - math.log(2) - self.weighted(node))
        return weight * estimate + (1 - weight) * self.chance_of_one(context, before, d + 1, estimate)

    def score(self, text):
        chances = ((self.chance_of_one(context, before), bit) for context, before, bit in _coded_bits(text))
        return sum(math.log10(p if bit else 1 - p) for p, bit in chances)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: common and rare words, other scripts, copies, a long one, odd ones."""
    draw = random.Random(11)
    words = "the The cat sat on a mat été ночь 数据 x1 <b> end".split()
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(40)]
    texts += [None, "", " \n\t", "a", texts[0], "unseen zebra", "\x0b a\x1cb\xa0c ", "long " * 3000]
    return [(i, t, draw.choice((True, True, False, None)), 5, "x", 1) for i, t in enumerate(texts)] + [(None, "a cat", True, 0, None, None)]


@pytest.mark.parametrize("frequent", [0, 20, 1 << 20])
def test_scores_follow_the_definitions(spark, rows, monkeypatch, frequent):
    monkeypatch.setattr(context_trees, "FREQUENT_GRAMS", frequent)
    monkeypatch.setattr(context_trees, "FREQUENT_WORDS", frequent // 4)
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, COLUMNS), F.col("learn")).collect()}
    assert len(found) == len(rows)
    learned = [r[1] for r in rows if r[2]]
    tree, counts = PlainTree(learned), Counter(w for t in learned for w in [*_words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, text, learn, *_ in rows:
        got, tokens = found[doc_id], [*_words(text), None]
        assert (got.learned, got.n_tokens, got.train_tokens) == (bool(learn), len(tokens), total)
        assert got.n_known == sum(counts[w] > 0 for w in tokens)
        assert got.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens), abs=1e-6)
        assert got.score == pytest.approx(tree.score(text), abs=1e-6)


def test_texts_not_learned_from_do_not_change_scores(spark, rows):
    changed = [r if r[2] else (r[0], "quite another text", *r[2:]) for r in rows]
    first, second = (
        {r.doc_id: r.score for r in score_texts(spark.createDataFrame(x, COLUMNS), F.col("learn")).filter("learned").collect()} for x in (rows, changed)
    )
    assert first == pytest.approx(second)


def test_no_texts(spark):
    assert score_texts(spark.createDataFrame([], COLUMNS), F.col("learn")).collect() == []


def test_most_frequent_never_exceeds_its_room(spark):
    counts = spark.range(1, 1001).select(F.col("id").alias("seen"))
    for room in (0, 1, 100, 1000, 5000):
        kept = [r.seen for r in most_frequent(counts, room).collect()]
        assert len(kept) <= room and sorted(kept) == list(range(1001 - len(kept), 1001))
    assert len(most_frequent(counts, 1000).collect()) == 1000
