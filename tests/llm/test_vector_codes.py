"""Vector codes against plain loops over all entries. All vectors are made up."""

import hashlib
import math

import numpy as np

from sluice.llm.vector_codes import EntryTree, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def _plain(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    steps = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(steps.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in steps.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = [[] for _ in book]
            for v in cut.values():
                owned[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(own) for c in zip(*own)] if own else old
                        for own, old in zip(owned, book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    text = ",".join(str(c) for book in books for e in book for c in e)
    return ({i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f))
             for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest())


def _check(spark, rows, odd=()):
    got = compress_vectors(spark.createDataFrame(
        [(*r, "x", 1) for r in [*rows, *odd]], SCHEMA).repartition(3)).collect()
    want, digest = _plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(rows)
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])


def test_codes_equal_those_of_all_entries(spark):
    random = np.random.default_rng(3)
    # few distinct values, so that many distances tie
    rows = [(k * 3, (random.integers(-3, 4, 16) / 8).tolist(), [None, 1, 2][k % 3])
            for k in range(150)]
    rows += [(1000 + k, rows[5][1], None) for k in range(30)]
    odd = [(-9, None, 1), (-8, [None] * 16, 1), (-7, [float("inf")] * 16, 1), (2000, [1.0], 1),
           (2001, [], 1), (2002, [1e9] * 16, 1), (-6, [float("nan")] * 16, 1)]
    _check(spark, rows, odd)


def test_fewer_vectors_than_entries_and_none(spark):
    _check(spark, [(k, [k / 7] * 8, k) for k in range(5)])
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    # nine components in eight parts: filled up with zeros
    nine = spark.createDataFrame([(k, [float(k)] * 9, 1, "", 0) for k in range(3)], SCHEMA)
    assert {r.error for r in compress_vectors(nine).collect()} == {0}


def test_tree_finds_the_lowest_nearest_entry():
    random = np.random.default_rng(8)
    for width, spread in ((1, 5), (3, 4), (8, 1 << 20)):
        entries = random.integers(-spread, spread, (256, width))
        points = random.integers(-spread, spread, (500, width))
        squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        which, best = EntryTree(entries).nearest(points)
        assert (which == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()
