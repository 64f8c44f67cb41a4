"""Document operators against plain Python versions on small rows. All texts are made up."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sluice.llm import (decontamination, jaccard_tree, licenses, line_runs, ngram_trie, passages,
                        piece_table, preferences, toxicity, vector_tiles)

SCHEMA = "doc_id long, text string, n_lines string, score string, extra string"
LONG = " ".join(f"w{k * 7919 % 4001}" for k in range(6000))
BASE = [f"t{k}" for k in range(60)]


def _edited(k):
    return " ".join(BASE[:k] + ["changed"] + BASE[k + 1:])


TEXTS = [None, "", " \t\n ", "one", "One", "one two", LONG, LONG + " end", " ".join(BASE),
         *map(_edited, range(0, 60, 7)), "a\nb\na", "shared line\nx", "Shared Line \ny"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", "y", "z") for k, t in enumerate(TEXTS)]
    rows += [rows[5], (None, "one two", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").lower().split()


def _shingles(text, n):
    w = _words(text)
    return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


@pytest.mark.parametrize("size,percent,block", [(3, 90, 1 << 18), (5, 80, 1 << 18), (5, 80, 100)])
def test_near_copies_equal_all_pairs(docs, no_docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_tree, "BLOCK_SHINGLES", block)
    rows = [(r.doc_id, _shingles(r.text, size)) for r in docs.collect()]
    group = list(range(len(rows)))
    for (i, (_, a)), (j, (_, b)) in combinations(enumerate(rows), 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    want = Counter()
    for g, (i, s) in zip(group, rows):
        ids = [r[0] for h, r in zip(group, rows) if h == g and r[0] is not None]
        want[i, len(s), min(ids, default=None)] += 1
    got = jaccard_tree.jaccard_components(docs, size, percent)
    assert Counter(map(tuple, got.collect())) == want
    assert jaccard_tree.jaccard_components(no_docs).count() == 0


@pytest.mark.parametrize("small,large", [(22, 27), (137, 165), (80, 100)])
def test_near_copies_may_differ_in_size_as_far_as_the_limit_allows(spark, small, large):
    # numbered words, made up for the test: the shorter text is the beginning of the longer one
    texts = [" ".join(f"n{k}" for k in range(n + 4)) for n in (small, large)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_tree.jaccard_components(rows, 5, 80).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(0, small, 0), (1, large, 0)]


def test_sets_of_any_size_share_a_signature_with_their_partners():
    random_ = np.random.default_rng(2)
    for percent in (80, 90):
        for n in [*range(1, 60), 150, 400]:
            for _ in range(20):
                base = random_.integers(0, 1 << 63, 2 * n).astype(np.uint64)
                changed = random_.integers(0, n // 4 + 1)
                one, other = base[:n], base[changed:n + random_.integers(0, changed + 1)]
                common = len(np.intersect1d(one, other))
                if common in (0, len(one) + len(other) - common):
                    continue
                if 100 * common >= percent * (len(one) + len(other) - common):
                    signed = [jaccard_tree.bucket_signatures(x, percent) for x in (one, other)]
                    assert len(np.intersect1d(*signed)), (percent, n, changed)


def test_unrelated_short_texts_share_no_signature():
    random_ = np.random.default_rng(6)
    for percent, n in ((80, 1), (80, 3), (80, 5), (80, 8), (90, 1), (90, 8), (90, 12), (80, 30)):
        signed = [np.unique(jaccard_tree.bucket_signatures(
            random_.integers(0, 1 << 63, n).astype(np.uint64), percent)) for _ in range(2000)]
        assert len(np.unique(np.concatenate(signed))) == sum(map(len, signed)), (percent, n)


def test_only_texts_to_be_compared_are_passed_on(spark):
    rows = spark.range(-1000, 20000).selectExpr("nullif(id, 5) AS doc_id", "'x' AS text")
    wanted = rows.where("doc_id IS NULL OR doc_id % 100 = 0").selectExpr("doc_id AS doc")
    passed = jaccard_tree._with_marks(rows, wanted)
    assert passed.join(wanted, F.expr("doc_id <=> doc")).count() == wanted.count()
    assert passed.count() < 1.1 * wanted.count()


def test_a_part_of_very_short_texts_alone(spark):
    texts = ["a b", "A  b", "c", None, "a b c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_tree.jaccard_components(rows.repartition(5), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_signature_tree_equals_all_pairs():
    random_ = np.random.default_rng(9)
    sets = []
    for _ in range(150):  # families of like sets, more than one layer of nodes
        base = random_.integers(0, 1 << 63, random_.integers(5, 60)).astype(np.uint64)
        sets += [np.unique(base[random_.random(len(base)) < 0.93]) for _ in range(6)]
    sets = sorted((s for s in sets if len(s)), key=len)
    tree = jaccard_tree.SignatureTree(sets, 80)
    root = np.arange(len(sets))
    for i, j in combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True)) if (
            len(sets[i]) * 5 >= len(sets[j]) * 4) else 0
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            root[root == root[j]] = root[i]
    got = tree.links().roots()
    assert len(tree.layers) > 2
    assert len(set(zip(root, got))) == len(set(root)) == len(set(got))


def test_common_lines_go_everywhere_and_runs_are_merged(spark, docs, no_docs, tmp_path):
    got = line_runs.drop_repeated_lines(docs, 2)
    assert sorted(got.columns) == sorted([*docs.columns, "n_dropped"])
    rows = {r.doc_id: r for r in got.where("doc_id IS NOT NULL").collect()}
    last = len(TEXTS) - 1
    assert (rows[last].text, rows[last].n_lines, rows[last].n_dropped) == ("y", 2, 1)
    assert (rows[last - 2].text, rows[0].text, rows[0].n_lines) == ("a\nb\na", "", 1)
    assert got.count() == docs.count() and line_runs.drop_repeated_lines(no_docs).count() == 0
    runs = line_runs.LineRuns(spark, str(tmp_path), 3, fan_out=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([(b"k",), (b"%d" % _,)], "key binary"))
    assert [r.key for r in runs.frequent().collect()] == [b"k"]
    assert len(runs._runs()) < 4


def test_columns_of_any_name_pass_through(spark):
    names = ["dropped_from", "dropped_keys", "kept_lines", "repeats_in", "repeats", "cut", "doc"]
    docs = spark.createDataFrame([(k, "same\nx", *names) for k in range(3)],
                                 ["doc_id", "text", *names])
    for got in (line_runs.drop_repeated_lines(docs, 3), passages.drop_repeated_passages(docs)):
        assert {tuple(r[n] for n in names) for r in got.collect()} == {tuple(names)}


def test_long_passages_are_aligned_apart_from_short_ones():
    items = [np.arange(1, 30)] * 40
    texts = [np.arange(k % 7, 40) for k in range(39)] + [np.arange(20_000)]
    batch = pa.RecordBatch.from_pydict({
        "doc_id": list(range(40)), "item_id": [1] * 40, "first_word": [0] * 40,
        "item_words": [x.tolist() for x in items], "words": [x.tolist() for x in texts]})
    sizes, align = [], decontamination.align
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "align", lambda i, t: (
            sizes.append(len(t) * max(map(len, t))), align(i, t))[1])
        (got,) = decontamination._score(iter([batch]))
    assert max(sizes) <= max(20_000, decontamination.CELLS // 8)
    want = [align([i], [t])[0][0] / (decontamination.MATCH * 29) for i, t in zip(items, texts)]
    assert got.column("similarity").to_pylist() == want


def test_repeated_passages_keep_the_first_and_original_offsets(spark, no_docs):
    passage = "Éa " + " ".join(BASE[:25]) + ". " + " ".join(BASE[25:]) + "."
    texts = {1: f"Start here. {passage} Tail one.", 2: f"Other é start. {passage} Tail two.",
             3: "Nothing in common.", 4: None}
    got = passages.drop_repeated_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[1].text == texts[1] and rows[3].text == texts[3] and rows[4].text == ""
    span = rows[2].removed[0]
    assert texts[2][span.start:span.end].strip() == passage and span.kept_doc_id == 1
    assert rows[2].text == "Other é start. Tail two."
    assert passages.drop_repeated_passages(no_docs).count() == 0


def test_edited_benchmark_items_are_found(spark, docs, no_docs):
    items = spark.createDataFrame([(1, " ".join(BASE[10:50])), (2, "q " * 30), (3, None), (4, "")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(k, 1) for k, t in enumerate(TEXTS) if t and "t1 " in t and t != LONG}
    assert decontamination.find_leaks(no_docs, items).count() == 0
    score, end = decontamination.align([np.arange(1, 6)], [np.array([9, 1, 2, 7, 3, 4, 5])])
    assert (score[0], end[0]) == (9, 6)


def test_pieces_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in piece_table.encode_documents(docs, model).collect():
        ids = library.encode(r.text or "")
        assert r.token_ids == ids and r.decoded == library.decode(ids)
    table = piece_table.load_table(model)
    for text in ["  a  b ", "▁x▁▁", "é 你好 🙂\x00", " " * 40, "a" * 300, "(x).y,,z\r\n"]:
        ids = table.encode(text)
        assert ids.tolist() == library.encode(text) and table.decode(ids) == library.decode(
            ids.tolist())


def test_pieces_of_marks_beside_letters_equal_the_library():
    """Random mixes, made up for the test, of letters, digits, marks and spaces."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    table = piece_table.load_table(model)
    rnd = random.Random(5)
    parts = [*"ab z.,'’-)(!?\n\t120²_%$#\"é中。▁\x00", "the", " www.", "'s", "  ", "://", ")."]
    for _ in range(5_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 14)))
        assert table.encode(text).tolist() == library.encode(text), text


def test_ngram_counts_and_codes(docs, no_docs):
    model = ngram_trie.NgramModel(docs)
    counts = Counter(w for r in docs.collect() for w in [*_words(r.text), None])
    total = sum(counts.values())
    assert (model.total, model.levels[0].n) == (total, len(counts))
    for r in model.score(docs).where("doc_id = 5").collect():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1))
                   for w in ("one", "two", None))
        assert (r.n_tokens, r.n_known) == (3, 3) and abs(r.base_score - base) < 1e-9
        assert r.score < 0
    assert ngram_trie.NgramModel(no_docs).score(docs).count() == docs.count()
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 50, 3000).astype(np.uint64))
    codes = ngram_trie.EliasFano.encode(values)
    assert (codes.find(values) == np.arange(len(values))).all()
    assert (codes.find(values + np.uint64(1))[np.diff(values, append=0) != 1] == -1).all()


def test_pairs_of_terms_can_decide_toxicity(docs):
    # a third word turns the meaning of the other two around, which no sum of weights can do
    texts = pa.array((["red", "green", "green blue", "red blue", "red blue", "red blue"]) * 400)
    labels = np.array([0.0, 1.0, 0.0, 1.0, 1.0, 1.0] * 400)
    model = toxicity.fit(toxicity.distinct_terms(texts), labels)
    assert ((toxicity.predict(model, texts) > 0.5) == labels).all()
    scored = toxicity.score_toxicity(docs, model)
    assert scored.count() == docs.count() and scored.where("score BETWEEN 0 AND 1").count() == docs.count()


def test_embedding_links_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(40, 8))
    near = points[:20] + random.normal(scale=0.12, size=(20, 8))
    rows = [(k, v.tolist()) for k, v in enumerate([*points, *near, *points[:3]])]
    odd = [(90, None), (91, []), (92, [0.0] * 8), (93, [None] * 8), (94, [float("nan")] * 8),
           (95, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = ((x @ x.T >= 0.95).sum(axis=1) - 1).tolist() + [0] * len(odd)
    got = vector_tiles.vector_components(frame).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == links
    assert all(r.component_id == r.vec_id for r in got if not r.n_links)


def test_shared_turns_become_the_prompt(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"),
              (2, 0, "user", None), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (2, 0, "user", None)]
    one, two = preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)
    ).orderBy("conv_id").collect()
    assert one.prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(s) for s in one.rejected] == [("<|im_start|>assistant\n", False),
                                                ("bad<|im_end|>\n", True)]
    assert two.chosen == two.rejected == [] and two.n_prompt_turns == 1


def test_license_lines_are_named(spark, docs):
    lines = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(100, "x\nReleased under the MIT License."), (101, "He has a driving license.")],
        "doc_id long, text string"))
    found = licenses.LicenseModel(spark, lines).scan(lines).collect()
    assert [(r.doc_id, r.line, r.family) for r in found if r.family != licenses.UNKNOWN] == [
        (100, 1, "mit")]
