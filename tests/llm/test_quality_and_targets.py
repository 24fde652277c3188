"""Quality scores and mix targets against plain versions of their formulas."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest

from carelake.llm import jobs
from carelake.llm.quality_classifier import SHRINKAGE, score_quality, text_statistics
from carelake.llm.source_mixing import mix_sources


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts of two kinds, with unusable labels and odd texts among them."""
    draw, rows = random.Random(2), []
    for i in range(240):
        good = i % 2
        words = "the river runs past an old mill and children swim there".split() if good else "BUY now!!! $$$ 50% | click <here> 999 # win".split()
        text = " ".join(draw.choices(words, k=draw.randint(5, 80))) + draw.choice(["", "\n", ".", " 7"])
        rows.append((i, text, good if i % 11 else None))
    rows += [(240, None, 1), (241, "", 0), (242, "word " * 20000, 1), (243, "the mill", 7)]
    return rows


def test_quality_is_the_posterior_of_two_normal_densities(spark, labelled):
    docs = spark.createDataFrame(labelled, "doc_id long, text string, label int")
    measured = {r.doc_id: np.array(r.statistics) for r in text_statistics(docs).collect()}
    classes = [np.array([measured[i] for i, _, label in labelled if label == k]) for k in (0, 1)]
    covariances = [np.cov(c.T, bias=True) for c in classes]
    n = [len(c) for c in classes]
    pooled = np.diag(np.diag(sum(m * c for m, c in zip(n, covariances)) / sum(n))) + 1e-6 * np.eye(len(covariances[0]))
    shrunk = [(1 - SHRINKAGE) * c + SHRINKAGE * pooled for c in covariances]

    def density(x, k):
        away = x - classes[k].mean(axis=0)
        return np.log(n[k] + 1) - 0.5 * (np.linalg.slogdet(shrunk[k])[1] + away @ np.linalg.solve(shrunk[k], away))

    found = score_quality(docs.drop("label"), docs.select("doc_id", "label")).collect()
    assert len(found) == len(labelled)
    for row in found:
        odds = np.clip(density(measured[row.doc_id], 1) - density(measured[row.doc_id], 0), -500, 500)
        assert row.score == pytest.approx(1 / (1 + np.exp(-odds)), abs=1e-6)
        assert row.predicted == (row.score >= 0.3)


def test_quality_of_held_out_rows_ignores_their_labels(spark, labelled, tmp_path):
    results = []
    for name, turned in (("as_is", False), ("turned", True)):
        root, held = str(tmp_path / name), lambda i: zlib.crc32(str(i).encode()) % 5 == 0
        labels = [(i, 1 - label if turned and held(i) and label in (0, 1) else label) for i, _, label in labelled]
        spark.createDataFrame([r[:2] for r in labelled], "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
        rows = jobs.quality_scores(spark, root).collect()
        assert all(r.held_out == held(r.doc_id) for r in rows)
        results.append({r.doc_id: r.score for r in rows})
        right = [(r.score >= 0.5) == labelled[r.doc_id][2] for r in rows if r.held_out and labelled[r.doc_id][2] in (0, 1) and r.doc_id < 240]
        assert np.mean(right) > 0.95
    assert results[0] == pytest.approx(results[1], abs=1e-9)


def test_mix_targets_follow_weights_and_limits(spark):
    """One source is small enough to reach its limit, so that the others share the excess."""
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["b", "b", "b", "B", "é", None, "z", "z"])) for i in range(200)]
    rows += [(200, None, "a"), (201, "few words", "a"), (202, "x" * 9, None)]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        target.update({s: 2.0 * sizes[s] for s in over} if over else share)
        left -= sum(2 * sizes[s] for s in over)
        free = free - over if over else set()
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(3.0, 1.0, 2.0), total=1.5, most=2.0)
    found = mix.documents.collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(target[row.source])
