"""Click-event jobs without exact SQL: defaults, flattening and approximate counts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sluice.operators import records as R
from sluice.plans import clicks, messages
from sluice.schemas import TOPIC_DDL

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _events(spark, payloads):
    rows = [(i, "app_click_log", 0, i, T0, p) for i, p in enumerate(payloads)]
    return R.event_lines(spark.createDataFrame(rows, TOPIC_DDL))


def test_fill_defaults(spark):
    # Made-up click events for the test.
    payloads = [json.dumps({"uuid": " ", "server_time": None, "header": None,
                            "body": {"event_name": "x", "parameters": None}}),
                json.dumps({"uuid": "u2", "server_time": "7", "header": {"visitor_id": "v"},
                            "body": {"parameters": [{"name": "a", "value": "1"}]}})]
    clock = F.lit(T0)
    rows = R.fill_defaults(_events(spark, payloads), clock).orderBy("message_id").collect()
    assert len(rows[0].uuid) == 36 and rows[0].uuid != " "
    assert rows[0].server_time == int(T0.timestamp() * 1000)
    assert rows[0].header.visitor_id is None and rows[0].body.parameters == []
    assert (rows[1].uuid, rows[1].server_time, rows[1].header.visitor_id) == ("u2", 7, "v")


def test_flatten_event_keeps_parameter_order_and_repeats(spark):
    # Made-up click event for the test.
    payload = json.dumps({"uuid": "u", "server_time": 1, "source": "web",
                          "header": {"platform": "ios", "action_time": "5", "wifi": "true"},
                          "body": {"event_name": "e", "event_type": "t",
                                   "parameters": [{"name": "sku", "value": "A"},
                                                  {"name": "sku", "value": "B"}],
                                   "utm": {"utm_source": "x"}}})
    flat = R.flatten_event(_events(spark, [payload]))
    assert len(flat.columns) == 39 and "utm" not in flat.columns
    r = flat.first()
    assert (r.platform, r.action_time, r.wifi, r.event_name) == ("ios", 5, "true", "e")
    assert [(p.name, p.value) for p in r.parameters] == [("sku", "A"), ("sku", "B")]


def test_approx_distinct_visitors_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    est = {r.hour_start: r.visitors for r in
           clicks.run_approx_distinct_visitors(spark, base).collect()}
    lines = clicks.timed_lines(clicks.event_lines_of(spark, base))
    exact = {r.h: r.n for r in lines.groupBy(F.date_trunc("hour", "event_ts").alias("h")).agg(
        F.count_distinct(F.when(F.col("header.visitor_id").rlike(r"\P{javaWhitespace}"),
                                F.col("header.visitor_id"))).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for h, n in exact.items():
        if n < 100:
            assert est[h] == n
        else:
            assert abs(est[h] - n) <= 0.05 * n


def test_receipt_delay_quantiles_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.gateway_id: r for r in
           messages.run_approx_receipt_delay_quantiles(spark, base).collect()}
    sends, receipts = messages._landed_pairs(spark, base)
    matched = messages.interval_match(sends, receipts).where(F.col("_r_key").isNotNull())
    from sluice.functions.times import epoch_ms_from_local, parse_local_text

    recv = epoch_ms_from_local(parse_local_text(F.col("channel_receive_time")), "Asia/Shanghai")
    delays = matched.select("gateway_id", ((recv - F.col("_s_ms")) / 1000.0).alias("d")).where(
        F.col("d").isNotNull())
    per = {}
    for r in delays.collect():
        per.setdefault(r.gateway_id, []).append(r.d)
    assert per.keys() == got.keys()
    for g, values in per.items():
        values.sort()
        n = len(values)
        assert got[g].n == n
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90), (0.99, got[g].p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (g, q)
