"""Operators for training corpora against plain versions, on small made-up rows."""

import collections
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import jobs
from carelake.llm.benchmark_leaks import benchmark_hits
from carelake.llm.chat_repair import INSERT, MERGE, RELABEL, SPELLINGS, least_states, repair_chats
from carelake.llm.context_trees import score_texts
from carelake.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from carelake.llm.page_layouts import page
from carelake.llm.page_text import choose, extract_text, features, read_page, trained
from carelake.llm.quality_classifier import score_quality
from carelake.llm.quality_rules import judge_quality
from carelake.llm.repeated_passages import cut_repeats
from carelake.llm.source_mixing import mix_sources
from carelake.llm.toxicity import score_toxicity, segments

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, label string, row int"


def _text(draw, n):
    return " ".join(draw.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(draw.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with exact copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    base = [_text(draw, draw.randint(3, 150)) for _ in range(25)]
    texts = base + base[:4] + [b + " extra" for b in base[4:8]] + [_text(draw, 5) + " " + base[9] for _ in range(3)]
    texts += [None, "", " \n\t", "one", "é" * 120 + " ü", "é" * 120 + " ö", "la " * 90]
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", None, i) for i, t in enumerate(texts)]
    return out + [out[2], (None, base[3], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(docs, rows):
    known = [(r[0], _shingles(r[1])) for r in rows if r[0] is not None]
    label = {i: i for i, _ in known}
    for _ in known:
        for i, a in known:
            for j, b in known:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_duplicate_groups(docs, 0.85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == label
    assert all(r.kept for r in got if r.doc_id is None)


def test_unrelated_texts_under_one_id_all_stay(spark):
    draw = random.Random(2)
    one, two, three = (_text(draw, 80) for _ in range(3))
    rows = [(1, one), (1, two), (2, three), (2, three), (3, two + " end"), (None, one), (4, None), (4, "")]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted(r.text for r in left if r.text and r.doc_id is not None)
    assert texts in (sorted([one, two, three]), sorted([one, two + " end", three]))
    assert (None, one) in left and {(4, None), (4, "")} & set(left)


def test_cut_repeats_match_a_scan_of_all_windows(docs, rows):
    seen, want = {}, {}
    order = sorted({(r[0] if r[0] is not None else 1 << 62, r[1] or "") for r in rows})
    for i, text in order:
        data, gone = text.encode(), set()
        for q in range(len(data) - 99):
            if seen.setdefault(data[q : q + 100], (i, q)) != (i, q):
                gone |= set(range(q, q + 100))
        want[i, text] = bytes(b for k, b in enumerate(data) if k not in gone)
    got = cut_repeats(docs).collect()
    assert len(got) == len(rows)
    assert sorted(r.kept for r in got) == sorted(want[r[0] if r[0] is not None else 1 << 62, r[1] or ""] for r in rows)


def test_mix_reaches_its_targets(docs):
    mix = mix_sources(docs, block_words=16, shard_blocks=8)
    documents = {r.row: r for r in mix.documents.collect()}
    taken, by_source = collections.Counter(), collections.Counter()
    for block in mix.blocks.collect():
        assert len(block.text.split()) == block.n_words == sum(p.words for p in block.parts) <= 16
        for part in block.parts:
            taken[part.row] += part.words
            by_source[documents[part.row].source] += part.words
    assert all(taken[row] <= 2 * d.size for row, d in documents.items())
    assert all(abs(by_source[d.source] - d.target) <= 1 for d in documents.values())


def test_source_mix_packs_the_texts_it_counts(docs, spark, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixes = []
    monkeypatch.setattr(jobs, "mix_sources", lambda *a, **b: mixes.append(mix_sources(*a, **b)) or mixes[-1])
    taken = sum(r.taken for r in jobs.source_mix(spark, str(tmp_path)).collect())
    assert taken == sum(len(block.text.split()) for block in mixes[0].blocks.select("text").collect()) > 0


def test_benchmark_hits(spark, docs, rows):
    items = spark.createDataFrame([(1, rows[9][1]), (2, "never seen words in any of these texts"), (None, "x"), (3, None)], "item_id long, question string")
    got = docs.select("doc_id", benchmark_hits(items).alias("hits")).collect()
    want = {r[0] for r in rows if r[1] and rows[9][1] in r[1]}
    assert {r.doc_id for r in got if r.hits} == want and all(h.item_id == 1 for r in got for h in r.hits)


def test_quality_counts(docs, rows):
    got = collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_quality(docs).collect())
    want = collections.Counter()
    for r in rows:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = collections.Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if count[t] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        want[r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want


def test_long_texts_without_common_words_are_not_kept(spark):
    draw = random.Random(8)

    def words(n, common):  # made up for the test
        return [draw.choice(("the", "of", "and", "to")) if draw.random() < common else "".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]

    texts = [" ".join(words(300, 0.15)) for _ in range(20)] + ["\n".join(words(300, 0.15)), " ".join(words(300, 0))]
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i != 21 for i in range(22)}


def test_another_language_does_not_excuse_junk(spark):
    draw = random.Random(9)

    def words(n, common):  # made up for the test
        return " ".join(draw.choice(("the", "of", "and", "to")) if draw.random() < common else "".join(draw.choices("abcdefgh", k=6)) for _ in range(n))

    rows = [(i, words(300, 0.15), "en") for i in range(20)] + [(i, words(300, 0), "xx") for i in range(20, 40)] + [(40, words(300, 0), "en")]
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i != 40 for i in range(41)}


def test_toxicity_folds_and_unused_labels(spark, tmp_path):
    draw = random.Random(4)
    # Made-up texts, long enough together to outweigh the prior of the word scores.
    texts = [_text(draw, 400) + (" vile nasty rotten" * 4 if i % 3 == 0 else "") for i in range(240)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/b/documents.parquet")
    held_out = {i for i in range(240) if zlib.crc32(str(i).encode()) % 4 == 2}
    for folder, flipped in (("a", set()), ("b", held_out)):
        labels = [(i, int((i % 3 == 0) != (i in flipped))) for i in range(240)]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    first, second = ({r.doc_id: r for r in jobs.toxicity_scores(spark, f"{tmp_path}/{x}").collect()} for x in "ab")
    assert {i for i, r in first.items() if r.held_out} == held_out
    assert {i: r.score for i, r in first.items()} == {i: r.score for i, r in second.items()}
    assert all(first[i].score > first[j].score for i in held_out if i % 3 == 0 for j in held_out if j % 3)


def test_scores_for_every_row_without_labels_and_texts(spark, docs, rows):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    for scored in (score_quality(docs, none), score_toxicity(docs, none), score_texts(docs, F.lit(False)), score_texts(docs, F.lit(True))):
        scores = [r.score for r in scored.collect()]
        assert len(scores) == len(rows) and np.isfinite(scores).all()


def test_segments_match_the_definition():
    draw = random.Random(3)
    for _ in range(200):
        scores = np.array([draw.choice((-2, -1, -1, 1, 2)) for _ in range(draw.randint(1, 12))], dtype=float)

        def parts(a, b):
            spans = [(scores[i:j].sum(), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            best = max(spans, default=(0,))
            if best[0] <= 0:
                return []
            return parts(a, best[3]) + [best[0]] + parts(best[4], b)

        assert sum(s for *_, s in segments(scores)) == pytest.approx(sum(parts(0, len(scores))))


def test_many_separate_segments_in_one_text():
    n = 300_000  # each begins lower than all before it
    assert segments(np.tile([1.0, -2.0], n)) == [(2 * i, 2 * i + 1, 1.0) for i in range(n)]


def test_page_text(spark):
    model = trained()
    wrong = 0
    for seed in range(90_000, 90_100):  # layouts not trained on
        read = read_page(page(seed))
        wrong += choose(read, model.log_odds(features(read))) != [t for at, t in read.blocks if read.elements[at].label == 1]
    assert wrong <= 5
    html = '<title>no</title><nav><a href="/">no</a></nav><article><h1>A &amp;\n B</h1><p>one<br>two<p>three</article><div class="comments"><p>no</p></div>'
    got = extract_text(spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["A & B\none two\nthree", "", ""]


@pytest.mark.parametrize(
    "html",
    [
        "<html><head><title>no</title><meta charset=utf-8><body>{}</body></html>",
        "<head><title>no</title>{}",
        "<body><div class=menu><button>no</div>{}</body>",
        "<body><button>no{}</body>",
        "<body><div class=menu><select><option>no</div>{}</body>",
        "<body><form action=/><input type=hidden>{}</form></body>",
        "<body><form action=/><input name=q>{}</body>",
        "<body><form action=/><label>no</label><button>no</button></form>{}</body>",
        "<body><template><div>no</div>no</template>{}</body>",
    ],
)
def test_page_text_after_elements_left_open(html):
    article = "<article><h1>Title of it</h1><p>" + "some words of text, " * 20 + "<p>" + "and some more. " * 20 + "</article>"
    read = read_page(html.format(article))
    got = choose(read, trained().log_odds(features(read)))
    assert got == ["Title of it", ("some words of text, " * 20).strip(), ("and some more. " * 20).strip()]


def test_chat_repair_is_cheapest_and_crosses_partitions(spark):
    assert least_states(bytes([3])) == [3]
    draw = random.Random(1)
    rows = [(7, i, draw.choice(["user", "assistant", "system", "?", None]), f"t{i}") for i in range(2000)] + [(None, None, None, None)]
    got = repair_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    long = [r for r in got if r.conv_id == 7]
    codes = [SPELLINGS.get(r[2] or "", 0) for r in rows[:-1]]
    alone = least_states(bytes(codes))
    assert len(got) == len(rows) and [r.turn for r in long] == list(range(2000))

    def cost(states):
        empty = {(0, 3): 1, (1, 3): 1}
        steps = sum(MERGE if a == b else INSERT * empty.get((a, b), 0) for a, b in zip([0, *states], states))
        return steps + RELABEL * sum(a != b for a, b in zip(states, codes)) + INSERT * {1: 2, 2: 1, 3: 0}[states[-1]]

    names = ("", "system", "user", "assistant")
    assert cost([names.index(r.role) for r in long]) == cost(alone)


@pytest.mark.parametrize("size", [0, None])
def test_pipeline_on_odd_and_empty_tables(spark, docs, tmp_path, size):
    docs = docs if size is None else docs.limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(1 as int) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "nothing like it anywhere at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    blocks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(blocks) == (size is None)
