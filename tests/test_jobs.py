"""Jobs without exact reference SQL, checked on the sf0.01 tables against brute-force
versions, round trips and invariants."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.times import calendar_key
from sluice.plans import clicks, orders, tables, text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_read_line_stream_stamps_every_line(spark, base):
    out = text.run_read_line_stream(spark, base)
    src = spark.read.parquet(f"{base}/text_lines.parquet")
    assert out.count() == src.count()
    assert out.select("uuid").distinct().count() == out.count()
    assert out.select("text").exceptAll(src.select("text")).count() == 0
    assert out.where("server_time is null").count() == 0


def test_landing_tables_layout_is_stable(spark, base):
    first = tables.run_ensure_landing_tables(spark, base)
    rows = {(r.table_name, r.column_name): r for r in first.collect()}
    assert len(rows) == 60 + 49 + 18 + 7
    assert rows[("trade", "part")].is_partition and rows[("trade", "part")].is_key
    assert rows[("send", "dt")].is_partition and rows[("receipt", "primary_key")].is_key
    assert rows[("trade", "payment")].data_type == "double"
    assert rows[("order_item", "is_refund")].data_type == "bigint"


def test_encoded_json_decodes_back_to_rows(spark, base):
    src = spark.read.parquet(f"{base}/purchase_order_lines.parquet")
    enc = orders.run_encode_json_records(spark, base)
    back = enc.select(F.from_json("json", src.schema).alias("r")).select("r.*")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    one = json.loads(enc.first().json)
    assert all(v is not None for v in one.values())


def test_archive_rows_and_folders(spark, base):
    out = clicks.run_archive_clickstream(spark, base)
    lines = clicks.event_lines_of(spark, base)
    assert out.count() == lines.count()
    assert out.where("uuid is null or trim(uuid) = '' or server_time is null").count() == 0
    assert out.where(~F.col("month").rlike("^[0-9]{2}$") | ~F.col("hour").rlike("^[0-9]{2}$")
                     ).count() == 0


def test_index_holds_one_document_per_order(spark, base):
    idx = orders.run_index_documents(spark, base)
    src = spark.read.parquet(f"{base}/purchase_orders.parquet").where("orderId is not null")
    assert idx.count() == src.select("orderId").distinct().count()
    best = src.groupBy("orderId").agg(F.max("serverTime").alias("t"))
    docs = idx.select("doc_id", F.get_json_object("source", "$.serverTime").cast("bigint")
                      .alias("t"))
    assert docs.join(best, (docs.doc_id == best.orderId) & (docs.t == best.t)).count() \
        == idx.count()


def test_state_reader_sees_per_visitor_counts(spark, base):
    state = clicks.run_query_state(spark, base)
    lines = clicks.event_lines_of(spark, base).where(
        F.col("header.visitor_id").rlike(r"\P{javaWhitespace}"))
    want = {r.v: r.n for r in lines.groupBy(F.col("header.visitor_id").alias("v"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.visitor_id: r.events for r in state.collect()} == want


def test_async_cell_writes_report_every_cell(spark, base):
    status = orders.run_write_cells_async(spark, base)
    cells = orders.order_cells(spark, base)
    assert status.count() == cells.count()
    assert status.where("status <> 'ok'").count() == 0
