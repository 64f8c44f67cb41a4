"""Embedding links across blocks. All vectors are made up."""

from sluice.llm import vector_tiles


def test_links_of_rare_lengths_count_once_whatever_the_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "BLOCK_ROWS", 8)
    rows = [(10 * n + k, [1.0] * n + [1 + 0.01 * k]) for n in range(1, 9) for k in range(2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_tiles.vector_components(vectors).collect()
    assert {r.vec_id: r.n_links for r in got} == {k: 1 for k, _ in rows}
