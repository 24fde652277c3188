"""Conversation trees, importance draws and duplicate vectors against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import embedding_duplicates, importance_resampling
from carelake.llm.conversation_trie import conversation_trie
from carelake.llm.embedding_duplicates import near_duplicate_vectors
from carelake.llm.importance_resampling import features_of, resample
from carelake.llm.tokens import text_slices

TURNS = "conv_id long, turn long, role string, text string, path string, n int"


def _first(value):
    return value is not None, value if value is not None else 0


def _tree(rows, further=()):
    """Nodes of all conversations by going through every prefix of each."""
    turns = {c: [] for c in further}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((_first(turn), role is not None, role or "", text is not None, text or ""))
    paths = {c: tuple((r[2], r[4]) for r in sorted(found)) for c, found in turns.items()}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += own
            leaves[node[:depth]] += not children[node]

    def row(node, convs):
        ends = ",".join(str(c) for c in convs if paths[c] == node)
        parent = members[node[:-1]][0] if node else None
        return convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()

    return Counter(row(node, convs) for node, convs in members.items())


@pytest.fixture(scope="module")
def turns():
    """Made-up chats: shared openings, copies, one very common chat and odd rows."""
    draw = random.Random(2)
    rows = []
    for conv in range(60):
        for turn in range(draw.randint(1, 6)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], draw.choice(("hi", "é?", "")), "x", 1))
    rows += [(conv, turn, "user", "same for many", "x", 1) for conv in range(100, 140) for turn in range(3)]
    rows += [(200, turn, "user", str(turn), None, None) for turn in range(70)]
    rows += [(201, None, None, None, None, None), (201, 5, "b", "later", None, None), (201, 5, "a", "earlier", None, None), (201, 5, "a", "earlier", None, None)]
    return rows + [(None, 1, "user", "no conversation", None, None), (-7, 0, "user", "hi", None, None)]


@pytest.mark.parametrize("most_paths", [16_384, 4])
def test_trie_matches_a_walk_over_all_prefixes(spark, turns, most_paths):
    further = spark.createDataFrame([(500,), (501,), (None,), (0,)], "conv_id long")
    got = conversation_trie(spark.createDataFrame(turns, TURNS), further, most_paths=most_paths).collect()
    assert Counter(tuple(r) for r in got) == _tree(turns, (500, 501))


def test_trie_of_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _features(text, longest):
    words = _words(text)
    return [crc32(" ".join(words[i : i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("piece", [5, 1 << 22])
def test_features_stay_within_their_text(monkeypatch, piece):
    monkeypatch.setattr(importance_resampling, "PIECE_BYTES", piece)
    draw = random.Random(1)
    for _ in range(100):
        texts = ["".join(draw.choices("aB é\0.9-", k=draw.randint(0, 30))) for _ in range(draw.randint(1, 6))]
        got = Counter()
        for _, _, data, offsets in text_slices(pa.array(texts)):
            for owner, bucket, _ in features_of(data, offsets, 3, 100):
                got.update(zip(owner.tolist(), bucket.tolist()))
        assert got == Counter((i, feature % 100) for i, text in enumerate(texts) for feature in _features(text, 3))


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_plain_one(spark, longest):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(("Ab", "cd", "é1", "x", "y", "z", "-"), k=draw.randint(0, 60))) for _ in range(80)] + [None, "", "word " * 5000]
    rows = [(i, text, i, "w") for i, text in enumerate(texts)] + [(3, texts[3], 3, "w"), (None, texts[4], None, None)]
    target = [("ab ab cd",), (None,), ("x é1 ab",)]
    raw, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        raw.update(f % 50 for f in _features(text, longest))
    for (text,) in target:
        wanted.update(f % 50 for f in _features(text, longest))
    gains = [
        math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 50) / ((raw[b] + 1) * (wanted.total() + 50)))) for b in range(50)
    ]
    plain = []
    for doc, text, *_ in rows:
        features = _features(text, longest)
        weight = sum(gains[f % 50] for f in features) // max(len(features), 1)
        h = int(hashlib.sha256(f"s:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        plain.append((len(_words(text)) < 20, -score, doc is None, doc or 0, len(features), weight))
    last = sum(not few for few, *_ in plain) * 30 // 100
    want = Counter(
        (None if null else doc, n, weight, -score, place if place <= last else None)
        for place, (_, score, null, doc, n, weight) in enumerate(sorted(plain), 1)
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank long, weight string")
    got = resample(docs, spark.createDataFrame(target, "text string"), percent=30, longest=longest, buckets=50, seed="s").collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got) == want


def test_draw_from_nothing(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).collect() == []
    assert [r["rank"] for r in resample(docs, docs.limit(0), percent=100, min_words=0).collect()] == [1]


def _alike(rows, similarity):
    """Links and groups of all vectors by comparing every pair."""
    units = {}
    for place, (_, vector) in enumerate(rows):
        if vector and all(v is not None and math.isfinite(v) for v in vector) and any(vector):
            x = np.array(vector) / max(map(abs, vector))
            units[place] = x / np.linalg.norm(x)
    links, label = [0] * len(rows), list(range(len(rows)))
    pairs = [(i, j) for i in units for j in units if i < j and len(units[i]) == len(units[j]) and units[i] @ units[j] >= similarity]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    moved = True
    while moved:
        moved = False
        for i, j in pairs:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                moved = True
    least = {}
    for place, (vec, _) in enumerate(rows):
        if vec is not None:
            least[label[place]] = min(vec, least.get(label[place], vec))
    return Counter((vec, links[place], least.get(label[place])) for place, (vec, _) in enumerate(rows))


@pytest.mark.parametrize("block", [2048, 16])
def test_vector_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(3)
    base = draw.standard_normal((150, 24))
    near = [base[draw.integers(12)] + 0.35 * draw.uniform(0.1, 1.4) * draw.standard_normal(24) for _ in range(150)]
    rows = [(i, (x * draw.uniform(0.1, 9)).tolist()) for i, x in enumerate([*base, *near])]
    rows += [(900 + i, (base[20] + 1e-4 * draw.standard_normal(24)).tolist()) for i in range(60)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [1.0] * 23 + [None]), (1004, [1.0] * 23 + [math.nan]), (1005, [math.inf] * 24)]
    rows += [(1006, [1.0, 2.0]), (1007, [1.1, 2.0]), (None, rows[0][1]), (None, [5.0]), (3, rows[40][1]), rows[5], (1008, [1e300] * 24), (1009, [1e-300] * 24)]
    vectors = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<double>, row int, label string")
    got = near_duplicate_vectors(vectors, 0.9).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == _alike(rows, 0.9)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_one_group_that_reaches_beyond_its_core(spark):
    angles = [0, 5, 20, 40]
    rows = [(i, [math.cos(math.radians(a)), math.sin(math.radians(a))]) for i, a in enumerate(angles)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(0, 2, 0), (1, 2, 0), (2, 3, 0), (3, 1, 0)]


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
