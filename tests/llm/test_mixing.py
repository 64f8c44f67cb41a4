"""Mixing sources against plain loops. All texts are made up."""

import math
import random
from collections import Counter, defaultdict

from sluice.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, target string, position string, size string"


def _targets(sizes):
    """Words to take by source: share out by weight, cap, and share out the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        free = [s for s in names if target[s] < 3 * sizes[s]]
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in names)
        target = {s: min(t, 3 * sizes[s]) for s, t in target.items()}
    return target


def test_sources_reach_their_targets(spark):
    pick = random.Random(4)
    names = ["a", "b", "B", "é", "𝒳", "￮", "tiny", None, "wordless"]
    rows = [(k, " ".join(["w"] * pick.randint(0, 60)), pick.choice([*names[:6], *["a"] * 6, None]))
            for k in range(900)]
    rows += [(1000, "only \t two", "tiny"), (1001, None, "wordless"), (1002, " \n", "wordless"),
             (1003, "", None), (1004, "q " * 3000, "b"), (None, "no id", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    got = mix_sources(docs.repartition(5)).collect()
    sizes, source_of = defaultdict(int), {i: s for i, _, s in rows}
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter(
        (i, len((t or "").split())) for i, t, _ in rows)
    target, taken = _targets(sizes), defaultdict(int)
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == sizes[s] and math.isclose(r.target, target[s], abs_tol=1e-6)
        expected = target[s] / sizes[s] if sizes[s] else 0
        assert math.floor(expected + 1e-9) <= r.copies <= math.ceil(expected - 1e-9)
        assert r.taken == r.copies * r["size"]
        taken[s] += r.taken
    longest = {s: max(r["size"] for r in got if source_of[r.doc_id] == s) for s in sizes}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)
    assert sorted(map(str, mix_sources(docs.repartition(2)).collect())) == sorted(map(str, got))


def test_no_documents_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    empty = spark.createDataFrame([(1, None, "a", "", "", ""), (2, "", None, "", "", "")], SCHEMA)
    assert {(r.target, r.taken) for r in mix_sources(empty).collect()} == {(0.0, 0)}
