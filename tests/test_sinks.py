"""Sinks: versioned cells, bulk document indexing, topics and JSON round trips."""

import json
import random

from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.functions.json import to_compact_json
from sluice.sinks.cells import CellStore, put_async, to_cells
from sluice.sinks.documents import bulk_index, documents
from sluice.sinks.topics import TopicSink, json_messages


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, "
                                       "version bigint, value string")


def test_cell_keeps_three_latest_versions_across_puts(spark):
    store = CellStore(spark, new_work_dir(spark, "cells"), max_versions=3)
    counts = [2, 1, 4, 3]  # window counts of one visitor, oldest first
    for i, n in enumerate(counts):
        store.put(_cells(spark, [("v", "visitor", "visitor_count", (i + 1) * 10, str(n))]))
    store.put(_cells(spark, [("w", "visitor", "visitor_count", 10, "9")]))
    got = sorted((r.row_key, r.version, r.value) for r in store.read().collect())
    assert got == [("v", 20, "1"), ("v", 30, "4"), ("v", 40, "3"), ("w", 10, "9")]
    latest = store.latest(spark.createDataFrame([("v",), ("x",)], "row_key string")).collect()
    assert [(r.row_key, r.version, r.value) for r in latest] == [("v", 40, "3")]


def test_same_version_put_replaces_value(spark):
    store = CellStore(spark, new_work_dir(spark, "cells"))
    store.put(_cells(spark, [("k", "o", "q", 1, "old")]))
    store.put(_cells(spark, [("k", "o", "q", 1, "new")]))
    assert [r.value for r in store.read().collect()] == ["new"]


def test_many_puts_are_merged_and_a_broken_one_is_ignored(spark, tmp_path):
    rnd = random.Random(4)
    path = str(tmp_path / "cells")
    want = {}
    for n in range(9):
        # a new object each fourth put, like a restarted job
        store = store if n % 4 else CellStore(spark, path, max_versions=2, merge_after=2)
        batch = {(f"k{rnd.randrange(3)}", rnd.randrange(6)): f"v{n}" for _ in range(4)}
        store.put(_cells(spark, [(k, "o", "q", v, text) for (k, v), text in batch.items()]))
        want |= batch
        want = {(k, v): text for (k, v), text in want.items()
                if v in sorted(u for j, u in want if j == k)[-2:]}
        if n == 5:
            # made up for the test: what a job leaves that died while writing
            (tmp_path / "cells" / "put-0000000099").mkdir()
        got = {(r.row_key, r.version): r.value for r in store.read().collect()}
        assert got == want
    assert len(store._folders()) <= 3


def test_to_cells_skips_nulls_and_null_keys(spark):
    df = spark.createDataFrame([("o1", 5, "u", None), (None, 6, "u", "x")],
                               "orderId string, serverTime bigint, userId string, payType string")
    cells = to_cells(df, "orderId", "o", ["serverTime", "userId", "payType"], "serverTime")
    assert sorted((r.qualifier, r.value, r.version) for r in cells.collect()) == [
        ("serverTime", "5", 5), ("userId", "u", 5)]


def test_put_async_reports_status_per_cell(spark):
    cells = _cells(spark, [(f"k{i}", "o", "q", i, "v") for i in range(30)])

    def flaky(cell):
        if cell["row_key"] == "k7":
            raise RuntimeError("refused")

    rows = {r.row_key: (r.status, r.attempts) for r in
            put_async(cells, flaky, max_in_flight=4, retries=2, backoff_s=0.0).collect()}
    assert rows["k7"] == ("failed", 2)
    assert all(v == ("ok", 1) for k, v in rows.items() if k != "k7")


def test_documents_one_per_id_and_bulk_limits(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, None), (None, 3, "z")],
                               "orderId string, serverTime bigint, userId string")
    docs = documents(df, "idx", "orderId", ["serverTime"])
    got = {r.doc_id: json.loads(r.source) for r in docs.collect()}
    assert got == {"a": {"orderId": "a", "serverTime": 2, "userId": "y"},
                   "b": {"orderId": "b", "serverTime": 1}}
    many = spark.createDataFrame([(str(i), '{"x": 1}') for i in range(25)],
                                 "doc_id string, source string").select(
        F.lit("idx").alias("index_name"), "doc_id", "source").coalesce(1)
    status = bulk_index(many, lambda index, actions: None, max_actions=10).collect()
    assert len(status) == 25 and {r.status for r in status} == {"ok"}


def test_failed_bulks_are_sent_again_and_sizes_are_in_bytes(spark):
    docs = spark.createDataFrame([("i", str(k), "\u5b57" * 100) for k in range(4)],
                                 "index_name string, doc_id string, source string").coalesce(1)

    def refuse_several(index, actions):
        if len(actions) > 1:
            raise ConnectionError

    # each document takes 300 bytes and 100 characters, so only one fits a bulk
    alone = bulk_index(docs, refuse_several, max_bytes=400, backoff_s=0).collect()
    assert {(r.status, r.attempts) for r in alone} == {("ok", 1)}
    refused = bulk_index(docs, refuse_several, backoff_s=0).collect()
    assert {(r.status, r.attempts) for r in refused} == {("failed", 4)}


def test_compact_json_round_trip(spark):
    df = spark.createDataFrame([("l1", 5, None, 1.5, False), ("l2", None, "s", 100.0, True)],
                               "id string, quantity int, sku string, price double, isGift boolean")
    enc = df.select(to_compact_json(*df.columns).alias("j"))
    texts = [r.j for r in enc.collect()]
    assert texts[0] == '{"id":"l1","quantity":5,"price":1.5,"isGift":false}'
    back = enc.select(F.from_json("j", df.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_topic_sink_round_trip(spark):
    df = spark.createDataFrame([("o1", "u1"), ("o1", "u1"), ("o2", None)],
                               "orderId string, userId string")
    sink = TopicSink(new_work_dir(spark, "topic"))
    sink.write(json_messages(df), topic="t1")
    got = sorted((r.topic, r.key, r.value) for r in sink.read().collect())
    assert got == [("t1", '{"orderId":"o1","userId":"u1"}', '{"orderId":"o1","userId":"u1"}')] * 2 \
        + [("t1", '{"orderId":"o2"}', '{"orderId":"o2"}')]


def test_text_reader_and_console_sink(spark, capsys):
    from sluice.sinks.console import write_console
    from sluice.sources.topics import read_text

    path = new_work_dir(spark, "text")
    spark.createDataFrame([("a = b",), ("c = null",)], "value string").write.text(path)
    lines = read_text(spark, path)
    assert sorted(r.value for r in lines.collect()) == ["a = b", "c = null"]
    assert write_console(lines, rows=5) is None
    assert "a = b" in capsys.readouterr().out
