"""Stages of the corpus pipeline on small rows. All texts are made up."""

import pytest

import corpus_pipeline

BASE = [f"t{k}" for k in range(60)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(BASE[10:40]))], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    # ids 1000 and up: half of them toxic, told by one word
    spark.createDataFrame([(1000 + k, 0, k % 2) for k in range(400)],
                          "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root


def _docs(spark, texts):
    """Rows with columns named like those that the stages use themselves."""
    names = ["score", "near_copy_id", "text_key", "kept_id", "n_lines", "id", "doc"]
    rows = [(k, t, *names) for k, t in texts]
    return spark.createDataFrame(rows, ", ".join(
        ["doc_id long", "text string", *[f"{n} string" for n in names]])), names


def _kept(stage, spark, docs, names, folder):
    got = stage(spark, docs, folder)
    assert got.columns[:2] == ["doc_id", "text"] and set(names) <= set(got.columns)
    assert stage(spark, docs.limit(0), folder).count() == 0
    rows = got.collect()
    assert all(r[n] == n for r in rows for n in names)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_one_of_each_near_copy_group_stays(spark, folder):
    text = " ".join(BASE)
    edited, other = text.replace("t30 ", "x "), " ".join(reversed(BASE))
    texts = [(1, text), (2, edited), (3, other), (4, None), (5, None), (3, other), (6, "a"),
             (None, text), (None, "b"), (None, "b"), (3, "one more text of this id")]
    docs, names = _docs(spark, texts)
    assert _kept(corpus_pipeline.keep_one_of_near_copies, spark, docs, names, folder) == sorted(
        [(1, text), (3, other), (3, "one more text of this id"), (4, None), (5, None), (6, "a"),
         (None, text), (None, "b")], key=str)


def test_toxic_documents_and_leaks_go(spark, folder):
    texts = [(1000 + k, f"w{k % 9} w{k % 7} " + ("vile" if k % 2 else "kind")) for k in range(400)]
    texts += [(1, "so vile"), (2, "so kind"), (3, None)]
    docs, names = _docs(spark, texts)
    kept = [k for k, _ in _kept(corpus_pipeline.drop_toxic, spark, docs, names, folder)]
    assert 1 not in kept and 2 in kept and {1000 + k for k in range(400)} & {*kept} == {
        1000 + k for k in range(0, 400, 2)}
    docs, names = _docs(spark, [(1, " ".join(BASE)), (2, "clean text"), (None, "no id"), (3, None)])
    assert _kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, names, folder) == sorted(
        [(2, "clean text"), (None, "no id"), (3, None)], key=str)


def test_common_lines_go(spark, folder):
    docs, names = _docs(spark, [(k, f"menu\nown {k}") for k in range(10)])
    docs = docs.withColumn("n_chars", docs.doc_id)
    got = corpus_pipeline.drop_common_lines(spark, docs, folder).collect()
    assert {(r.doc_id, r.text, r.n_chars, r.n_lines) for r in got} == {
        (k, f"own {k}", 5, "n_lines") for k in range(10)}
