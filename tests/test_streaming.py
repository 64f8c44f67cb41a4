"""Stream equals batch: window counts kept by an update-mode stream over several batches."""

import random

from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.operators.windows import sliding_count, tumbling_count
from sluice.streaming.windows import event_time, run_window_counts


def _files(spark, rows, n_files):
    path = new_work_dir(spark, "lines")
    per = -(-len(rows) // n_files)
    for i in range(n_files):
        chunk = rows[i * per:(i + 1) * per]
        spark.createDataFrame(chunk, "word string, server_time bigint").coalesce(1).write.parquet(
            f"{path}/f{i:02d}")
    return path


def _stream(spark, path):
    return (spark.readStream.schema("word string, server_time bigint")
            .option("maxFilesPerTrigger", 1).parquet(path + "/*")
            .withColumn("event_ts", event_time(F.col("server_time"))))


def _as_set(df):
    return {(r.word, r.window_start, r.n) for r in df.select("word", "window_start", "n").collect()}


def test_stream_window_counts_equal_batch(spark):
    rnd = random.Random(5)
    # Times are out of order across files: later batches revise earlier windows.
    rows = [(rnd.choice(["Hi", "hi", "x_1"]), rnd.randint(0, 600_000)) for _ in range(400)]
    path = _files(spark, rows, 4)
    batch = spark.createDataFrame(rows, "word string, server_time bigint")

    sliding = run_window_counts(spark, _stream(spark, path), ["word"], [("word", "string")],
                                "event_ts", "60 seconds", "5 seconds", name="s_test")
    assert _as_set(sliding.read()) == _as_set(
        sliding_count(batch, ["word"], "server_time", 60_000, 5_000))

    tumbling = run_window_counts(spark, _stream(spark, path), ["word"], [("word", "string")],
                                 "event_ts", "10 seconds", name="t_test")
    assert _as_set(tumbling.read()) == _as_set(
        tumbling_count(batch, ["word"], "server_time", 10_000))


def test_delta_alerts_stream_equals_batch_scan(spark):
    from sluice.streaming.state import delta_alerts_stream

    rnd = random.Random(8)
    rows = []
    t = 0
    for seq in range(300):
        t += rnd.randint(0, 1000)
        rows.append((seq, rnd.choice(["a", "b", "c"]), t, rnd.choice([None, rnd.randint(0, 400)])))
    path = new_work_dir(spark, "metrics")
    for i in range(3):  # files in time order, one per micro-batch
        chunk = rows[i * 100:(i + 1) * 100]
        spark.createDataFrame(chunk, "seq bigint, tag string, raw_time bigint, value bigint") \
            .coalesce(1).write.parquet(f"{path}/f{i}")
    stream = (spark.readStream.schema("seq bigint, tag string, raw_time bigint, value bigint")
              .option("maxFilesPerTrigger", 1).parquet(path + "/*"))
    out = new_work_dir(spark, "alerts")
    q = (delta_alerts_stream(stream, 100).writeStream.format("parquet")
         .option("checkpointLocation", out + "/ck").trigger(availableNow=True).start(out + "/data"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out + "/data").select(
        "tag", "seq", "value", "previous").collect())
    want, last = [], {}
    for seq, tag, _, value in rows:
        if value is None:
            continue
        if tag not in last or abs(value - last[tag]) > 100:
            want.append((tag, seq, value, last.get(tag)))
            last[tag] = value
    assert got == sorted(want)


def test_quiet_keys_stream_matches_batch_gaps(spark):
    from sluice.streaming.state import quiet_keys_stream

    rnd = random.Random(21)
    rows, t = [], 0
    for _ in range(240):
        t += rnd.choice([10_000, 60_000, 3_000_000])
        rows.append((rnd.choice(["v1", "v2", "v3"]), t))
    path = new_work_dir(spark, "visits")
    for i in range(4):
        spark.createDataFrame(rows[i * 60:(i + 1) * 60], "visitor_id string, ms bigint") \
            .coalesce(1).write.parquet(f"{path}/f{i}")
    stream = (spark.readStream.schema("visitor_id string, ms bigint")
              .option("maxFilesPerTrigger", 1).parquet(path + "/*")
              .withColumn("ts", event_time(F.col("ms"))))
    timeout = 1_800_000
    final = {}

    def keep(batch, batch_id):
        for r in batch.collect():  # a handful of gap rows per batch in this test
            final[(r.visitor_id, r.last_seen)] = r.resumed

    q = (quiet_keys_stream(stream, "visitor_id", "ts", timeout, "0 seconds").writeStream
         .outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", new_work_dir(spark, "quiet_ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    want = {}
    for v in ("v1", "v2", "v3"):
        ts = sorted({ms for vv, ms in rows if vv == v})
        for a, b in zip(ts, ts[1:]):
            if b - a > timeout:
                want[(v, a)] = b
    assert {k: v for k, v in final.items() if v is not None} == want
    # An alert still open at the end can only be a visitor's last event.
    last_events = {(v, max(ms for vv, ms in rows if vv == v)) for v in ("v1", "v2", "v3")}
    assert {k for k, v in final.items() if v is None} <= last_events


def test_count_window_stream_equals_batch(spark):
    from sluice.plans.orders import count_window
    from sluice.streaming.state import count_window_stream

    rnd = random.Random(30)
    rows, t = [], 0
    for i in range(240):
        t += rnd.randint(1, 1000)
        rows.append((rnd.choice(["s1", "s2", "s3"]), t, f"id{i:04d}", rnd.choice([None, 1, 4])))
    ddl = "sku string, serverTime bigint, id string, quantity int"
    path = new_work_dir(spark, "lines")
    for i in range(4):  # files in time order, one per micro-batch
        spark.createDataFrame(rows[i * 60:(i + 1) * 60], ddl).coalesce(1).write.parquet(
            f"{path}/f{i}")
    batch = spark.createDataFrame(rows, ddl)
    for mode in ("purge", "fire"):
        stream = spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(path + "/*")
        out = new_work_dir(spark, "cw")
        q = (count_window_stream(stream, 5, mode).writeStream.format("parquet")
             .option("checkpointLocation", out + "/ck").trigger(availableNow=True)
             .start(out + "/data"))
        q.awaitTermination()
        got = sorted(tuple(r) for r in spark.read.parquet(out + "/data").select(
            "sku", "group_no", "n", "sum_quantity").collect())
        want = sorted(tuple(r) for r in count_window(
            batch, "sku", ["serverTime", "id", "quantity"], 5, mode).collect())
        assert got == want, mode


def test_split_late_stream_equals_batch(spark, data_root):
    import os

    from pyspark.sql import Window

    from sluice.operators.records import event_lines
    from sluice.plans.clicks import LINE_ORDER, lateness
    from sluice.schemas import TOPIC_DDL
    from sluice.streaming.lateness import run_split_late_stream

    base = os.path.join(data_root, "sf0.01")
    topic = spark.read.parquet(f"{base}/event_topic.parquet")
    order = ["arrival_time", "topic_partition", "topic_offset", "message_id"]
    chunks = topic.withColumn("_c", F.ntile(3).over(Window.orderBy(*order)))
    path = new_work_dir(spark, "events")
    for i in range(1, 4):  # arrival-ordered files, one per micro-batch
        chunks.where(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(f"{path}/f{i}")
    stream = spark.readStream.schema(TOPIC_DDL).option("maxFilesPerTrigger", 1).parquet(
        path + "/*")
    out = new_work_dir(spark, "late")
    keep = ["message_id", "line_no", "uuid"]
    run_split_late_stream(event_lines(stream), out, out + "_ck", 600_000, "server_time",
                          LINE_ORDER, keep).awaitTermination()
    got = spark.read.parquet(out + "/main").unionByName(spark.read.parquet(out + "/late")) \
        .select(*keep, "is_late")
    want = lateness(event_lines(topic), 600_000).select(*keep, "is_late")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(out + "/late").count() > 0
