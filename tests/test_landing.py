"""Landing streams over small made-up topic dumps, run in several micro-batches."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.operators.records import event_lines, split_payload_lines
from sluice.plans.landing import (decode_trades, land_message_receipts, land_message_sends,
                                  land_trades)
from sluice.schemas import TOPIC_DDL

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _dump(spark, topic, values, files=2):
    """Write messages as a topic dump folder of ``files`` files in arrival order."""
    rows = [(i, topic, i % 3, i, T0 + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    path = new_work_dir(spark, "topic")
    per = -(-len(rows) // files)
    for f in range(files):
        chunk = rows[f * per:(f + 1) * per]
        spark.createDataFrame(chunk, TOPIC_DDL).coalesce(1).write.parquet(f"{path}/f{f}")
    return path + "/*"


def trade(order, shop, created, status, payment, **extra):
    # Made-up trade header for the test.
    d = {"uni_order_id": order, "uni_shop_id": shop, "created": created,
         "order_status": status, "payment": payment}
    d.update(extra)
    return json.dumps(d)


def test_land_trades_keeps_last_arrival_per_month_and_key(spark):
    values = [
        trade("P|1", "S|1", "2024-02-10 10:00:00", "WAIT", 10.5),
        trade("P|2", "S|1", "2024-02-11 10:00:00", "WAIT", "20.25", part="2024-02"),
        "   ",
        "{bad",
        "null",
        "[{}]",
        trade("P|3", "S|2", "", "WAIT", 1.0),
        trade("P|4", "S|2", "2024-02-30 10:00:00", "WAIT", 1.0),
        trade("P|1", "S|1", "2024-02-10 10:00:00", "PAID", 10.5),
        trade("P|1", "S|1", "2024-03-01 09:00:00", "PAID", 10.5),
        trade("P|2", "S|1", "2024-02-11 10:00:00", "FINISHED", "x", part="2024-02"),
        trade("P|1", "S|1", "2024-02-10 10:00:00", "STALE", 9.0),
    ]
    work = new_work_dir(spark, "land")
    table = land_trades(spark, _dump(spark, "std_trade", values, files=3), work_dir=work,
                        max_files_per_trigger=1)
    got = {(r.part, r.de_duplication_key): (r.order_status, r.payment)
           for r in table.read().collect()}
    assert got == {
        ("2024-02", "P|1|S|1|null"): ("STALE", 9.0),
        ("2024-03", "P|1|S|1|null"): ("PAID", 10.5),
        ("2024-02", "P|2|S|1|2024-02"): ("FINISHED", None),
    }
    quarantine = spark.read.parquet(f"{work}/quarantine")
    reasons = sorted(r._status for r in quarantine.collect())
    assert reasons == ["bad_created"] + ["not_a_json_object"] * 3


def test_decode_trades_types_numeric_text(spark):
    df = spark.createDataFrame(
        [(1, "std_trade", 0, 1, T0, trade("P|1", "S|1", "2024-02-10 10:00:00", "W", "12.5",
                                          product_num="3", extra=1))], TOPIC_DDL)
    r = decode_trades(df).first()
    assert (r._status, r.payment, r.product_num, r.part) == ("ok", 12.5, 3, "2024-02")


def test_land_sends_and_receipts(spark):
    clock = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    # Made-up SMS sends and receipts for the test.
    sends = [
        json.dumps({"primary_key": "k1", "charge_submit_num": "2",
                    "business_request_time": 1650001568004, "channel_send_time": "1650001568004",
                    "submit_system_time": None}),
        json.dumps({"primary_key": "k2", "business_request_time": "", "channel_send_time": "abc"}),
        json.dumps({"primary_key": None}),
        json.dumps({"primary_key": "k1", "charge_submit_num": "x",
                    "business_request_time": 1650001568004}),
    ]
    table = land_message_sends(spark, _dump(spark, "note_send", sends), clock=clock)
    rows = {r.primary_key: r for r in table.read().collect()}
    assert set(rows) == {"k1", "k2"}
    assert rows["k1"].charge_submit_num is None and rows["k1"].channel_send_time is None
    assert rows["k1"].business_request_time == "2022-04-15 13:46:08"
    assert rows["k1"].submit_system_time == "2024-04-01 08:00:00"
    assert rows["k2"].business_request_time == "2024-04-01 08:00:00"
    assert rows["k2"].channel_send_time == "2024-04-01 08:00:00"
    assert rows["k1"].dt == "2024-03-01"

    receipts = [
        json.dumps({"primary_key": "k1", "sp_result": "true", "sp_send_time": 1650001568004}),
        json.dumps({"primary_key": "k1", "sp_result": "false", "sp_send_time": 1650001568004}),
        json.dumps({"primary_key": "k2", "sp_send_time": None}),
        json.dumps({"primary_key": "k3"}),
        json.dumps({"sp_send_time": 1650001568004}),
    ]
    table = land_message_receipts(spark, _dump(spark, "note_receipt", receipts), clock=clock)
    rows = table.read().collect()
    assert [(r.primary_key, r.sp_result, r.dt, r.receive_system_time) for r in rows] == [
        ("k1", "false", "2022-04-15", "2024-04-01 08:00:00")]


def test_split_lines_and_decode_events(spark):
    # Made-up click events for the test.
    ev = json.dumps({"uuid": "u1", "server_time": "17", "header": {"visitor_id": "v"},
                     "body": {"event_name": "item.click",
                              "parameters": [{"name": "sku", "value": "A"}]}})
    payload = ev + "\n\n" + json.dumps({"uuid": "u2", "header": None}) + "\n{bad\n \n"
    df = spark.createDataFrame([(1, "app_click_log", 0, 0, T0, payload),
                                (2, "app_click_log", 0, 1, T0, None)], TOPIC_DDL)
    lines = split_payload_lines(df).collect()
    assert [(r.message_id, r.line_no) for r in lines] == [(1, 1), (1, 3), (1, 4)]
    events = event_lines(df).collect()
    assert [(r.uuid, r.server_time, r.line_no) for r in events] == [("u1", 17, 1),
                                                                    ("u2", None, 3)]
    assert events[1].header is None
    assert events[0].header.visitor_id == "v"


def test_landed_view_equals_streamed_tables(spark, data_root):
    import os

    from sluice.plans.landing import (RECEIPT_SPEC, SEND_SPEC, decode_receipts, decode_sends,
                                      landed_view)
    from sluice.plans.landing import clock_column
    from sluice.sources.topics import read_table, table_path

    base = os.path.join(data_root, "sf0.01")
    clock = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    c = clock_column(clock)
    notes = read_table(spark, base, "note_topic")
    path = table_path(base, "note_topic")
    for land, spec, decode in [(land_message_sends, SEND_SPEC, decode_sends),
                               (land_message_receipts, RECEIPT_SPEC, decode_receipts)]:
        streamed = land(spark, path, clock=clock).read()
        view = landed_view(notes, spec, lambda b, d=decode: d(b, c))
        assert streamed.exceptAll(view).count() == 0 and view.exceptAll(streamed).count() == 0
        assert streamed.count() > 0


def test_archive_restart_writes_no_duplicate_files(spark):
    import glob

    from sluice.plans.clicks import ARCHIVE_DDL, archive_rows, archive_stream
    from sluice.sources.topics import stream_topic_dump

    # Made-up click events for the test.
    values = [json.dumps({"uuid": f"u{i}", "server_time": 1000 * i,
                          "header": {"visitor_id": "v"}}) for i in range(6)]
    topic = _dump(spark, "app_click_log", values, files=2)
    work = new_work_dir(spark, "archive")
    clock = F.lit(T0)
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        q = archive_stream(stream_topic_dump(spark, topic),
                           lambda s: archive_rows(event_lines(s), clock),
                           f"{work}/data", f"{work}/checkpoint")
        q.awaitTermination()
    files = glob.glob(f"{work}/data/**/*.parquet", recursive=True)
    back = spark.read.schema(ARCHIVE_DDL).parquet(f"{work}/data")
    assert back.count() == 6 and len(files) >= 1
    assert sorted((r.year, r.month, r.day) for r in back.select("year", "month", "day")
                  .distinct().collect()) == [("2024", "03", "01")]


def test_normalize_epoch_times_job(spark):
    from sluice.plans.messages import run_normalize_epoch_times

    # Made-up SMS sends for the test.
    sends = [
        json.dumps({"business_request_time": 1650001568004, "channel_send_time": "1650001568004",
                    "submit_system_time": None}),
        json.dumps({"business_request_time": "", "channel_send_time": "abc"}),
        "{bad",
        "",
    ]
    folder = new_work_dir(spark, "tables")
    rows = [(i, "note_send", 0, i, T0, v) for i, v in enumerate(sends)]
    spark.createDataFrame(rows, TOPIC_DDL).write.parquet(f"{folder}/note_topic.parquet")
    clock = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    got = sorted(tuple(r) for r in run_normalize_epoch_times(spark, folder, clock).collect())
    now = "2024-04-01 08:00:00"
    assert got == [(0, "2022-04-15 13:46:08", "2022-04-15 13:46:08", None), (1, now, now, now)]


def test_key_parts_are_a_parameter(spark):
    from sluice import schemas as S
    from sluice.plans.landing import decode_order_messages

    # Made-up trade header for the test.
    value = trade("P|1", "S|1", "2024-02-10 10:00:00", "W", 1.0, partner="ptn_a")
    df = spark.createDataFrame([(1, "std_trade", 0, 1, T0, value)], TOPIC_DDL)
    default = decode_order_messages(df, S.TRADE_FIELDS, ("uni_order_id", "uni_shop_id", "part"))
    chosen = decode_order_messages(df, S.TRADE_FIELDS, ("uni_order_id", "uni_shop_id", "partner"))
    assert default.first().de_duplication_key == "P|1|S|1|null"
    assert chosen.first().de_duplication_key == "P|1|S|1|ptn_a"


def test_interval_match_bounds(spark):
    from sluice.plans.messages import interval_match

    sends = spark.createDataFrame(
        [("k", "2024-03-01", "2024-03-01 12:00:00", "gw")],
        "primary_key string, dt string, channel_send_time string, gateway_id string")
    receipts = spark.createDataFrame(
        [("k", "2024-02-29 12:00:00", "true", None),   # exactly 24 h before: inside
         ("k", "2024-02-29 11:59:59", "false", None),  # just outside the lower bound
         ("k", "2024-03-01 13:00:00", "true", None),   # exactly 1 h after: inside
         ("k", "2024-03-01 13:00:01", "true", None),   # just outside the upper bound
         ("j", "2024-03-01 12:00:00", "true", None)],
        "primary_key string, sp_send_time string, sp_result string, "
        "channel_receive_time string")
    got = sorted(r.sp_send_time for r in interval_match(sends, receipts).collect())
    assert got == ["2024-02-29 12:00:00", "2024-03-01 13:00:00"]
    none = interval_match(sends.withColumn("primary_key", F.lit("z")), receipts).collect()
    assert [(r.primary_key, r.sp_send_time) for r in none] == [("z", None)]
