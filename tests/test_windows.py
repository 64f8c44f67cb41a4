"""Windowed and order-dependent operators against brute-force versions."""

import random

from pyspark.sql import functions as F

from sluice.operators.windows import (next_time_per_key, position_in_key, prefix_max_before,
                                      running_total, sessions, sliding_count, tumbling_count)


def test_tumbling_window_bounds(spark):
    df = spark.createDataFrame([("v", 0), ("v", 9999), ("v", 10000)], "k string, t bigint")
    got = sorted((r.window_start.timestamp(), r.n) for r in
                 tumbling_count(df, ["k"], "t", 10000).collect())
    assert got == [(0.0, 2), (10.0, 1)]


def test_sliding_count_puts_a_row_in_twelve_windows(spark):
    df = spark.createDataFrame([("w", 62000)], "k string, t bigint")
    got = sorted(int(r.window_start.timestamp()) for r in
                 sliding_count(df, ["k"], "t", 60000, 5000).collect())
    assert got == list(range(5, 61, 5))


def test_sliding_count_matches_brute_force(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 400000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t bigint")
    want = {}
    for k, t in rows:
        for s in range((t // 5000) * 5000 - 55000, t + 1, 5000):
            if s <= t < s + 60000:
                want[(k, s)] = want.get((k, s), 0) + 1
    got = {(r.k, int(r.window_start.timestamp() * 1000)): r.n
           for r in sliding_count(df, ["k"], "t", 60000, 5000).collect()}
    assert got == want


def test_sessions_merge_rows_exactly_a_gap_apart(spark):
    df = spark.createDataFrame([("v", 0), ("v", 10), ("v", 21)], "k string, s bigint")
    df = df.withColumn("ts", F.timestamp_seconds("s"))
    got = sorted((int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n)
                 for r in sessions(df, ["k"], "ts", "10 seconds").collect())
    assert got == [(0, 20, 2), (21, 31, 1)]


def test_running_total_edge_vector_and_peers(spark):
    df = spark.createDataFrame([("w", 1, 2), ("w", 2, 1), ("w", 3, 4), ("x", 1, 5), ("x", 1, 5)],
                               "k string, t int, n int")
    got = sorted((r.k, r.t, r.running_total) for r in
                 running_total(df, ["k"], ["t"], F.col("n")).collect())
    assert got == [("w", 1, 2), ("w", 2, 3), ("w", 3, 7), ("x", 1, 10), ("x", 1, 10)]


def test_rows_without_a_key_form_one_key(spark):
    df = spark.createDataFrame([(None, 1, 2), (None, 5, 1), ("x", 1, 5)], "k string, t long, n int")
    totals = running_total(df, ["k"], ["t"], F.col("n")).collect()
    assert {(r.k, r.t, r.running_total) for r in totals} == {(None, 1, 2), (None, 5, 3), ("x", 1, 5)}
    following = next_time_per_key(df, ["k"], "t").collect()
    assert {(r.k, r.t, r.next_t) for r in following} == {(None, 1, 5), (None, 5, None), ("x", 1, None)}


def test_prefix_max_before_matches_scan(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.randint(0, 10 ** 6), rnd.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "o bigint, v bigint, b bigint")
    got = {r.o: r.max_before for r in
           prefix_max_before(df, "v", ["o"], F.floor(F.col("o") / 37)).collect()}
    best = None
    for o, v, _ in rows:
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_next_time_per_key_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "hot"]), rnd.randint(0, 10 ** 6)) for _ in range(500)]
    rows += [("hot", rows[0][1]), ("c", None)]
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = {(r.k, r.t): r.next_t for r in next_time_per_key(df, ["k"], "t", 50000).collect()}
    ranged = {(r.k, r.t): r.next_t for r in next_time_per_key(df, ["k"], "t").collect()}
    assert ranged == got
    for k in {"a", "b", "hot"}:
        ts = sorted({t for kk, t in rows if kk == k and t is not None})
        for i, t in enumerate(ts):
            assert got[(k, t)] == (ts[i + 1] if i + 1 < len(ts) else None)
    assert len(got) == len({(k, t) for k, t in rows if t is not None})


def test_position_in_key_matches_row_number(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["s1", "s2"]), rnd.randint(0, 10 ** 6), f"id{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t bigint, id string")
    got = {r.id: r.position for r in position_in_key(df, ["k"], ["t", "id"], "t", 77777)
           .collect()}
    ranged = {r.id: r.position for r in position_in_key(df, ["k"], ["t", "id"]).collect()}
    assert ranged == got
    for k in ("s1", "s2"):
        ordered = sorted((t, i) for kk, t, i in rows if kk == k)
        for pos, (_, i) in enumerate(ordered, start=1):
            assert got[i] == pos


def test_prefix_max_before_with_range_buckets_and_ties(spark):
    rnd = random.Random(9)
    # Many rows share one time, as in a replayed dump.
    rows = [(0 if i % 3 else rnd.randint(0, 5), i, rnd.randint(0, 10 ** 6)) for i in range(500)]
    df = spark.createDataFrame(rows, "t bigint, o bigint, v bigint")
    got = {r.o: r.max_before for r in prefix_max_before(df, "v", ["t", "o"], ranges=7).collect()}
    best = None
    for t, o, v in sorted(rows):
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_running_total_with_many_copies(spark):
    rows = [("o", 1, "a", 2)] * 50 + [("o", 2, "b", 3), ("o", 0, "c", None)]
    df = spark.createDataFrame(rows, "k string, t int, id string, q int")
    got = sorted({(r.id, r.rt) for r in running_total(
        df, ["k"], ["t", "id"], F.coalesce(F.col("q"), F.lit(0)), "rt").collect()})
    assert got == [("a", 100), ("b", 103), ("c", 0)]
    assert running_total(df, ["k"], ["t", "id"], F.col("q"), "rt").count() == 52


def test_bucketed_running_total_matches_brute_force(spark):
    rnd = random.Random(13)
    rows = [(rnd.choice(["hot", "hot", "cold"]), rnd.randint(0, 5 * 86400000),
             f"i{rnd.randint(0, 50)}", rnd.choice([None, 1, 3])) for _ in range(400)]
    rows += rows[:30]  # copies
    df = spark.createDataFrame(rows, "k string, t bigint, id string, q int")
    got = [(r.k, r.t, r.id, r.rt) for r in running_total(
        df, ["k"], ["t", "id"], F.coalesce(F.col("q"), F.lit(0)), "rt", time_ms="t",
        bucket_ms=86400000).collect()]
    ranged = [(r.k, r.t, r.id, r.rt) for r in running_total(
        df, ["k"], ["t", "id"], F.coalesce(F.col("q"), F.lit(0)), "rt").collect()]
    assert sorted(ranged) == sorted(got)
    for k, t, i, rt in got:
        want = sum((q or 0) for kk, tt, ii, q in rows if kk == k and (tt, ii) <= (t, i))
        assert rt == want
    assert len(got) == len(rows)


def test_sessions_of_a_busy_key_equal_a_plain_scan(spark):
    rnd = random.Random(8)
    gap = 10_000
    rows = [(k, rnd.randrange(0, 400_000)) for k in ("a", None) for _ in range(40)]
    rows += [("busy", 1_000 * rnd.randrange(0, 30)) for _ in range(500)]
    # exactly the gap apart, also across stretches and before 1970, and just beyond it
    rows += [("b", 5_000), ("b", 15_000), ("b", 25_001), ("b", -5_000), ("b", None)]
    df = spark.createDataFrame(rows, "k string, ms long").withColumn(
        "ts", F.timestamp_millis("ms"))
    want = set()
    for key in {k for k, _ in rows}:
        group = []
        for t in [*sorted(ms for k, ms in rows if k == key and ms is not None), None]:
            if group and (t is None or t - group[-1] > gap):
                want.add((key, group[0], group[-1] + gap, len(group)))
                group = []
            group.append(t)
    got = sessions(df, ["k"], "ts", "10 seconds").select(
        "k", F.unix_millis("session_start"), F.unix_millis("session_end"), "n")
    assert {tuple(r) for r in got.collect()} == want
    assert sessions(df.limit(0), ["k"], "ts", "10 seconds").count() == 0
