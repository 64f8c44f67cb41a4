"""Column helpers on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions import crypto, json as J, text, times
from sluice.operators import records as R
from sluice.plans.landing import dedup_key, partition_value


def col_values(df, name):
    return [r[name] for r in df.collect()]


def test_blank_follows_java_whitespace(spark):
    rows = [(None,), ("",), ("\t",), ("　",), (" ",), ("a",), (" \n ",)]
    df = spark.createDataFrame(rows, "t string")
    kept = col_values(df.where(text.not_blank(F.col("t"))), "t")
    assert kept == [" ", "a"]


def test_dedup_key_writes_null_parts(spark):
    df = spark.createDataFrame([("o1", "s1", None), ("", None, "p")],
                               "a string, b string, c string")
    assert col_values(df.select(dedup_key(["a", "b", "c"]).alias("k")), "k") == [
        "o1|s1|null", "|null|p"]


def test_partition_value_rejects_impossible_times(spark):
    df = spark.createDataFrame([("2024-02-21 14:41:56",), ("2024-02-30 10:00:00",),
                                ("2024-03-01 24:00:00",), ("2024/03/01 10:00:00",),
                                ("1709251519611",), (None,)], "c string")
    got = col_values(df.select(partition_value(F.col("c")).alias("p")), "p")
    assert got == ["2024-02", None, None, None, None, None]
    day = col_values(df.limit(1).select(partition_value(F.col("c"), "day").alias("p")), "p")
    assert day == ["2024-02-21"]


def test_epoch_text_null_blank_junk_and_absent(spark):
    clock = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    df = spark.createDataFrame(
        [('{"t": 1650001568004}',), ('{"t": "1650001568004"}',), ('{"t": ""}',),
         ('{"t": "abc"}',), ('{"t": null}',), ('{}',)], "value string")
    p = F.from_json("value", "t string")
    present = F.coalesce(J.has_key(F.col("value"), "t"), F.lit(False))
    out = df.select(times.lenient_epoch_text(p["t"], present, clock, True).alias("a"),
                    times.lenient_epoch_text(p["t"], present, clock, False).alias("b"))
    a = col_values(out, "a")
    b = col_values(out, "b")
    now = "2024-01-01 08:00:00"
    assert a == ["2022-04-15 13:46:08", "2022-04-15 13:46:08", now, now, None, now]
    assert b[-1] is None and b[:5] == a[:5]


def test_export_reads_local_time_in_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 4, 15, 13, 46, 8, 4000),)], "t timestamp_ntz")
    got = df.select(times.epoch_ms_from_local(F.col("t"), "UTC").alias("ms")).first().ms
    assert got == 1650030368004
    sh = df.select(times.epoch_ms_from_local(F.col("t"), "Asia/Shanghai").alias("ms")).first().ms
    assert sh == 1650001568004


def _ms(s):
    return int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_five_minute_keys(spark):
    cases = [("2024-01-01 18:05:59", "202401011005"), ("2024-01-01 18:06:00", "202401011010"),
             ("2024-01-02 07:56:00", "202401020000"), ("2024-03-10 09:58:00", "202403100300"),
             ("2024-01-01 18:05:00", "202401011005")]
    df = spark.createDataFrame([(_ms(a), b) for a, b in cases], "ms bigint, want string")
    for r in df.select(times.five_minute_key(F.col("ms")).alias("k"), "want").collect():
        assert r.k == r.want


def test_calendar_keys_share_the_repeated_hour(spark):
    df = spark.createDataFrame([(_ms("2024-11-03 08:30:00"),), (_ms("2024-11-03 09:30:00"),)],
                               "ms bigint")
    keys = col_values(df.select(times.calendar_key(F.col("ms"), "minute").alias("k")), "k")
    assert keys == ["202411030130", "202411030130"]
    day = col_values(df.select(times.calendar_key(F.col("ms"), "day").alias("k")), "k")
    assert day == ["20241103", "20241103"]


def test_restore_takes_later_instant_and_moves_gap_forward(spark):
    df = spark.createDataFrame([("202411030130",), ("202403100230",), ("202401011005",)],
                               "k string")
    got = col_values(df.select(times.restore_key_ms(F.col("k")).alias("ms")), "ms")
    assert got[0] == 1730626200000
    assert got[1] == _ms("2024-03-10 10:30:00")
    assert got[2] == _ms("2024-01-01 18:05:00")


def test_clean_numeric_columns(spark):
    df = spark.createDataFrame([("12",), ("-5",), ("1.5",), ("",), (None,), (" 7",)], "v string")
    assert col_values(R.clean_numeric_columns(df, ["v"], 0), "v") == [12, 0, 0, 0, 0, 0]
    assert col_values(R.clean_numeric_columns(df, ["v"], None), "v") == [12] + [None] * 5


def test_coerce_map_records(spark):
    df = spark.createDataFrame(
        [('{"primary_key": " ", "sp_charge_submit_num": "-5", "sp_send_time": 12}',),
         ('{"primary_key": "k", "sp_charge_submit_num": "x1", "sp_result": "true"}',),
         ('[{}]',)], "value string")
    rows = R.coerce_map_records(df).collect()
    assert len(rows) == 2
    assert (rows[0].primary_key, rows[0].sp_charge_submit_num, rows[0].sp_send_time,
            rows[0].charge) == (None, -1, 12, -5.0)
    assert (rows[1].primary_key, rows[1].sp_charge_submit_num, rows[1].sp_send_time,
            rows[1].charge) == ("k", -1, None, None)


def test_words_split_on_non_ascii(spark):
    df = spark.createDataFrame([(" Hi, hi_2 café 中文!",), (None,)], "t string")
    got = df.select(text.words(F.col("t")).alias("w")).collect()
    assert got[0].w == ["Hi", "hi_2", "caf"]
    assert got[1].w is None


def test_encrypt_matches_known_cipher_and_round_trips(spark):
    df = spark.createDataFrame([(" hello ",), (None,), ("13800000000",)], "t string")
    enc = df.select("t", crypto.encrypt_text(F.col("t"), "1234").alias("e"))
    rows = enc.collect()
    assert rows[0].e == "G12LzMOJQgrJdGe4IVlnDA=="
    assert rows[1].e is None
    back = enc.select("t", crypto.decrypt_text(F.col("e"), "1234").alias("p")).collect()
    assert [r.p for r in back] == ["hello", None, "13800000000"]
    bad = spark.createDataFrame([("not-base64",), ("AAAA",), ("",)], "e string")
    assert col_values(bad.select(crypto.decrypt_text(F.col("e"), "1234").alias("p")), "p") == [
        None, None, None]


def test_json_object_validity(spark):
    rows = [('{"charge_submit_num":"12","extra":1}',), ("{bad",), ("null",), ("[{}]",),
            ("",), (None,)]
    df = spark.createDataFrame(rows, "value string")
    decoded = R.decode_object(df, [("charge_submit_num", "bigint")])
    assert [r.charge_submit_num for r in decoded.collect()] == [12]


def test_tracking_header_aliases(spark):
    # A made-up tracking log for the test.
    log = ('{"uuid": "u", "channel": "web", "server_time": "5", "properties": {"header": '
           '{"token": "t", "distinct_id": "d", "channel": "other", "os": "x", "$app_version": "2"}}}')
    df = spark.createDataFrame([(log,)], "value string")
    r = R.normalize_tracking_log(R.decode_tracking_logs(df)).first()
    assert (r.token, r.user_name, r.platform, r.os, r.app_version, r.server_time) == (
        "d", "t", "other", None, "2", 5)


def test_gcm_mode_round_trips_and_hides_equal_values(spark):
    df = spark.createDataFrame([("same",), ("same",)], "t string")
    enc = df.select(crypto.encrypt_text(F.col("t"), "pw", mode="GCM").alias("e"))
    values = [r.e for r in enc.collect()]
    assert values[0] != values[1]
    back = enc.select(crypto.decrypt_text(F.col("e"), "pw", mode="GCM").alias("p")).collect()
    assert [r.p for r in back] == ["same", "same"]


def test_sends_can_be_dated_by_send_time(spark):
    from sluice.plans.landing import decode_sends
    from sluice.schemas import TOPIC_DDL

    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up SMS sends for the test.
    rows = [(1, "note_send", 0, 1, t0, '{"primary_key": "k", "channel_send_time": 1650001568004}'),
            (2, "note_send", 0, 2, t0, '{"primary_key": "j"}')]
    df = spark.createDataFrame(rows, TOPIC_DDL)
    got = [(r.primary_key, r.dt, r._status) for r in
           decode_sends(df, F.lit(t0), dt_from="send").orderBy("message_id").collect()]
    assert got == [("k", "2022-04-15", "ok"), ("j", None, "null_send_time")]


def test_topic_list_is_trimmed_and_deduplicated():
    from sluice.sources.topics import parse_topic_list

    assert parse_topic_list(" note_send, note_receipt ,note_send,,") == ["note_send",
                                                                          "note_receipt"]
