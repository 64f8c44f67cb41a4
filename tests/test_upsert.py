"""Keyed reductions and table merges against sequential, row-by-row versions."""

import random

from pyspark.sql import functions as F

from sluice.operators.upsert import (latest_per_key, monotonic_rejects, monotonic_winner,
                                     purge_before, replace_rows)
from sluice.sinks.tables import LandingTable, TableSpec
from sluice.config import new_work_dir

METRIC_DDL = "seq bigint, timestamp bigint, tag string, value bigint"


def test_latest_per_key_keeps_whole_last_row(spark):
    df = spark.createDataFrame([("k", "2024-01", "a", 1), ("k", "2024-01", "b", 2),
                                ("k", "2024-02", "c", 3), (None, None, "d", 4),
                                (None, None, "e", 5)], "k string, part string, v string, seq int")
    got = sorted(((r.part or ""), r.v) for r in
                 latest_per_key(df, ["k", "part"], ["seq"]).collect())
    assert got == [("", "e"), ("2024-01", "b"), ("2024-02", "c")]


def _sequential_monotonic(rows):
    """The store as a row-at-a-time writer leaves it, plus the rows it refuses."""
    store, rejects = {}, []
    for seq, ts, tag, value in sorted(rows, key=lambda r: r[0]):
        if ts is None:
            rejects.append(seq)
            continue
        key = (ts, tag)
        old = store.get(key)
        present = old is not None and old[3] is not None and old[3] >= 0
        new_ok = value is not None and value >= 0
        if present and not new_ok:
            rejects.append(seq)
        elif present and old[3] > value:
            continue
        else:
            store[key] = (seq, ts, tag, value)
    return store, rejects


def test_monotonic_edge_vector(spark):
    df = spark.createDataFrame([(1, 1, "t", 5), (2, 1, "t", 3), (3, 1, "t", 5), (4, 1, "t", 4)],
                               METRIC_DDL)
    r = monotonic_winner(df, ["timestamp", "tag"]).collect()
    assert [(x.seq, x.value) for x in r] == [(3, 5)]


def test_monotonic_matches_sequential_writer(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(600):
        ts = rnd.choice([1, 2, 3, None])
        tag = rnd.choice(["a", "b", "b "])
        value = rnd.choice([None, -1, 0, 3, 5, 5, 9, rnd.randint(-3, 20)])
        rows.append((seq, ts, tag, value))
    df = spark.createDataFrame(rows, METRIC_DDL)
    store, rejects = _sequential_monotonic(rows)
    keyed = df.where(F.col("timestamp").isNotNull())
    got = {(r.timestamp, r.tag): (r.seq, r.timestamp, r.tag, r.value)
           for r in monotonic_winner(keyed, ["timestamp", "tag"]).collect()}
    assert got == store
    got_rejects = sorted([r.seq for r in monotonic_rejects(keyed, ["timestamp", "tag"]).collect()]
                         + [r.seq for r in df.where("timestamp is null").collect()])
    assert got_rejects == sorted(rejects)


def test_replace_rows_reverts_nulls_to_defaults(spark):
    df = spark.createDataFrame([(1, 10, "t", 7, "x"), (2, 10, "t", None, None)],
                               "seq bigint, timestamp bigint, tag string, value bigint, "
                               "update_time string")
    r = replace_rows(df, ["timestamp", "tag"], "seq", {"value": 0, "update_time": ""}).first()
    assert (r.seq, r.value, r.update_time) == (2, 0, "")


def test_purge_is_inclusive_and_keeps_null_times(spark):
    df = spark.createDataFrame([(99,), (100,), (101,), (None,)], "timestamp bigint")
    assert sorted(r.timestamp or -1 for r in purge_before(df, 100).collect()) == [-1, 101]


SPEC = TableSpec("m", [("seq", "bigint"), ("timestamp", "bigint"), ("tag", "string"),
                       ("value", "bigint"), ("day", "string")], ("timestamp", "tag"), ("day",),
                 properties={}, extra_fields=(), order_by=("seq",))


def _rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for seq in range(n):
        ts = rnd.choice([86400000, 2 * 86400000, 3 * 86400000, None])
        day = None if ts is None else str(ts // 86400000)
        out.append((seq, ts, rnd.choice(["a", "b"]), rnd.randint(0, 9), day))
    return out


def _table(spark, name):
    work = new_work_dir(spark, name)
    return LandingTable(spark, f"t_{name}", SPEC, f"{work}/table").create_if_missing()


def _expected(rows):
    last = {}
    for r in sorted(rows):
        last[(r[1], r[2])] = r
    return sorted(last.values(), key=lambda r: r[0])


def test_merge_does_not_depend_on_batches_or_replays(spark):
    rows = _rows(300, 3)
    df = spark.createDataFrame(rows, "seq bigint, timestamp bigint, tag string, value bigint, "
                                     "day string")
    once = _table(spark, "once")
    once.merge(df)
    cut = _table(spark, "cut")
    batches = [df.where(F.col("seq") % 3 == i) for i in range(3)]
    for b in [batches[2], batches[0], batches[1], batches[0]]:  # out of order, one replayed
        cut.merge(b)
    want = _expected(rows)
    for t in (once, cut):
        got = sorted((tuple(r) for r in t.read().collect()), key=lambda r: r[0])
        assert got == want


def test_delete_drops_emptied_partitions(spark):
    rows = [(1, 86400000, "a", 1, "1"), (2, 2 * 86400000, "a", 1, "2"), (3, None, "a", 1, None)]
    t = _table(spark, "purge")
    t.merge(spark.createDataFrame(rows, "seq bigint, timestamp bigint, tag string, "
                                        "value bigint, day string"))
    t.delete_where(F.col("timestamp") <= 86400000)
    assert sorted(r.seq for r in t.read().collect()) == [2, 3]
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {t.name}").collect()]
    assert "day=1" not in parts and "day=2" in parts
    t.delete_where(F.col("seq") == 3)  # the only row of the partition without a day
    assert [r.seq for r in t.read().collect()] == [2]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {t.name}").collect()] == ["day=2"]


def test_count_window_matches_sequential_groups(spark):
    from sluice.plans.orders import count_window

    rnd = random.Random(12)
    rows = []
    for i in range(300):
        row = (rnd.choice(["s1", "s2", "hot"]), rnd.randint(0, 3 * 3600000), f"id{i % 40}",
               rnd.choice([None, 1, 2, 7]))
        rows += [row] * rnd.choice([1, 1, 1, 4])  # some copies
    rows += [("hot", 5, "copy", 3)] * 23  # a large group of copies
    df = spark.createDataFrame(rows, "sku string, serverTime bigint, id string, quantity int")
    order = ["serverTime", "id", "quantity"]
    for mode in ("purge", "fire"):
        got = {(r.sku, r.group_no): (r.n, r.sum_quantity)
               for r in count_window(df, "sku", order, 5, mode).collect()}
        want = {}
        for sku in {r[0] for r in rows}:
            seq = sorted((r for r in rows if r[0] == sku),
                         key=lambda r: (r[1], r[2], -1 if r[3] is None else r[3]))
            total = 0
            for g in range(len(seq) // 5):
                part = sum(r[3] or 0 for r in seq[g * 5:(g + 1) * 5])
                total += part
                want[(sku, g)] = (5, part) if mode == "purge" else ((g + 1) * 5, total)
        assert got == want, mode


def test_merge_into_statement_for_table_formats():
    """Formats with MERGE INTO get one set-based statement; no such format is installed here,
    so the statement is checked rather than run."""
    from dataclasses import replace

    table = LandingTable(None, "t_fmt", replace(SPEC, format="delta"), "/unused")
    stmt = table.merge_statement("batch_view")
    assert stmt == ("MERGE INTO `t_fmt`.`m` t USING batch_view s ON "
                    "t.`timestamp` <=> s.`timestamp` AND t.`tag` <=> s.`tag` "
                    "WHEN MATCHED AND (s.`seq` > t.`seq`) THEN UPDATE SET * "
                    "WHEN NOT MATCHED THEN INSERT *")


def test_staged_copy_is_removed_after_success_and_kept_after_failure(spark):
    import glob

    from sluice.sinks.staging import staged

    root = new_work_dir(spark, "staging")
    df = spark.createDataFrame([(1,)], "x int")
    with staged(df, root) as copy:
        assert copy.count() == 1
    assert glob.glob(f"{root}/_staging-*") == []
    try:
        with staged(df, root):
            raise RuntimeError("write failed")
    except RuntimeError:
        pass
    assert len(glob.glob(f"{root}/_staging-*")) == 1


def test_concurrent_merges_leave_the_session_untouched(spark):
    from concurrent.futures import ThreadPoolExecutor

    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    rows = _rows(200, 5)
    df = spark.createDataFrame(rows, "seq bigint, timestamp bigint, tag string, value bigint, "
                                     "day string")
    tables = [_table(spark, f"conc{i}") for i in range(2)]

    def land(table):
        for b in range(3):
            table.merge(df.where(F.col("seq") % 3 == b))
        return sorted((tuple(r) for r in table.read().collect()), key=lambda r: r[0])

    with ThreadPoolExecutor(2) as pool:
        results = list(pool.map(land, tables))
    assert results[0] == results[1] == _expected(rows)
    assert spark.conf.get(key) == before
