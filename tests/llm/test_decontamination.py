"""Benchmark items in documents. All texts are made up."""

from sluice.llm import decontamination


def test_edited_copies_are_found_beside_exact_ones(spark):
    item = [f"b{k}" for k in range(40)]
    edited = [f"x{k}" if k % 6 == 3 else w for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited)), (3, "b1 b2 b3")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7), (2, 7)]
